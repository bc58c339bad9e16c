"""Shapes shared by every job: the price table, page rows and raw lines."""

from pyspark.sql import types as T

# The nine columns of the price table, in table order; ingestion_date is the partition.
PRICE_COLUMNS = [
    "id", "symbol", "name", "price_usd", "market_cap", "volume_24h",
    "api_timestamp", "ingestion_time", "ingestion_date",
]

PRICE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("volume_24h", T.DoubleType()),
    T.StructField("api_timestamp", T.LongType()),
    T.StructField("ingestion_time", T.TimestampType()),
    T.StructField("ingestion_date", T.DateType()),
])

PRICE_DDL = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in PRICE_SCHEMA.fields)

PARTITION_COLUMN = "ingestion_date"

# Raw record field -> table column: three strings kept as they are, three measures renamed.
TEXT_FIELDS = {"id": "id", "symbol": "symbol", "name": "name"}
MEASURE_FIELDS = {"current_price": "price_usd", "market_cap": "market_cap", "total_volume": "volume_24h"}

# One fetched page of the quote service.
PAGE_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("dt", T.DateType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_ms", T.LongType()),
    T.StructField("error", T.StringType()),
])

# One line of a landed raw JSON-lines file.
RAW_LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("dt", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Columns that identify one load (one write) in the price table.
LOAD_KEY = ["ingestion_date", "ingestion_time", "api_timestamp"]
