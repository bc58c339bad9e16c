"""quotelake: land paginated market-quote feeds as raw JSON and load them into a
date-partitioned price table, with the analyses a data team runs on that table.

Layout:
    functions/  column expressions: JSON access, lenient casts, dates, search keys
    sources/    readers and writers: raw zone, HTTP pages, catalog table, scratch space
    operators/  DataFrame -> DataFrame steps: paging, envelopes, flattening, snapshots
    plans/      whole jobs and reports, each a function of (spark, data folder)
    streaming/  continuous versions of the landing and loading jobs
"""

__all__ = ["schemas"]
