"""The price table: namespace and table creation, appends, partition replacement, scans.

The table is a catalog table partitioned by ``ingestion_date``. Parquet is the default
provider; any provider whose writes go through ``insertInto`` works the same way.
Appends match columns by name and never deduplicate, so loading twice doubles rows.
"""

import datetime
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quotelake.schemas import PARTITION_COLUMN, PRICE_COLUMNS, PRICE_DDL


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create ``namespace`` unless it exists."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}{where}")


def ensure_table(spark: SparkSession, table: str, location: str | None = None,
                 provider: str = "parquet", ddl: str = PRICE_DDL,
                 partition_by: str = PARTITION_COLUMN) -> None:
    """Create the partitioned table unless it exists; an existing table is left as it is."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING {provider} "
              f"PARTITIONED BY ({partition_by}){where}")


def table_columns(spark: SparkSession, table: str) -> list[str]:
    return [f.name for f in spark.table(table).schema.fields]


def _by_name(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    wanted = table_columns(spark, table)
    have = set(df.columns)
    missing = [c for c in wanted if c not in have]
    extra = [c for c in df.columns if c not in set(wanted)]
    if missing or extra:
        raise ValueError(f"columns do not match {table}: missing {missing}, extra {extra}")
    return df.select(*wanted)


def append_rows(spark: SparkSession, df: DataFrame, table: str) -> int:
    """Append ``df`` to ``table`` by column name; returns the rows this write added,
    counted while writing, without reading the input again.

    Rows are rebalanced by ingestion_date first, so each date gets a few large files
    instead of one per input task; adaptive execution splits a date holding a large share
    of the rows over several writers instead of one.
    """
    obs = Observation("append")
    rows = _by_name(spark, df, table).hint("rebalance", PARTITION_COLUMN)
    rows.observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(table)
    return int(obs.get.get("rows", 0))


def append_missing(spark: SparkSession, df: DataFrame, table: str, at: datetime.datetime) -> int:
    """Append those rows of ``df``, all stamped ``at``, that ``table`` doesn't hold yet.

    Finishes an append that was cut off. A commit moves files into place one by one, so it
    may have left all, some or none of the rows. Only the partitions that ``df`` writes to
    are read; a write touches few days, so this stays small however large the table grows.
    """
    rows = _by_name(spark, df, table)
    days = [r[0] for r in rows.select(PARTITION_COLUMN).distinct().collect()]
    there = spark.table(table).where(of_days(days) & (F.col("ingestion_time") == F.lit(at)))
    return append_rows(spark, rows.exceptAll(there), table)


def table_property(spark: SparkSession, table: str, name: str) -> str:
    """A line of the table's description, such as ``Location`` or ``Provider``."""
    lines = spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
    return lines.where(F.col("col_name") == name).first()["data_type"]


def replace_partition(spark: SparkSession, df: DataFrame, table: str, day: datetime.date) -> int:
    """Replace the ``ingestion_date = day`` partition with ``df``'s rows for that day.

    The new rows go to a folder of their own inside the table's location. The catalog
    points the partition there once they are complete, so a failed job leaves the old rows
    in place; an empty ``df`` leaves the partition empty. Other partitions are never
    touched. The old files stay until the table is dropped.
    """
    obs = Observation("replace")
    fields = [f for f in spark.table(table).schema.fields if f.name != PARTITION_COLUMN]
    rows = _by_name(spark, df, table).where(F.col(PARTITION_COLUMN) == F.lit(day))
    path = new_files_path(spark, table)
    (rows.select(*[F.col(f.name).cast(f.dataType) for f in fields])
     .observe(obs, F.count(F.lit(1)).alias("rows"))
     .write.format(table_property(spark, table, "Provider")).save(path))
    point_partition(spark, table, day, path)
    return int(obs.get.get("rows", 0))


def new_files_path(spark: SparkSession, table: str) -> str:
    """An unused folder inside the table's location, for files that replace others."""
    return f"{table_property(spark, table, 'Location')}/_replaced/{uuid.uuid4().hex}"


def point_partition(spark: SparkSession, table: str, day: datetime.date | None, path: str) -> None:
    """Make the files under ``path`` the ``ingestion_date = day`` partition, in one step of the
    catalog. A day of None is the partition of rows without a date."""
    value = "NULL" if day is None else f"DATE'{day.isoformat()}'"
    partition = f"PARTITION ({PARTITION_COLUMN} = {value})"
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def replace_partitions(spark: SparkSession, df: DataFrame, table: str, days: list[datetime.date | None]) -> None:
    """Replace the partitions of ``days``, each of which ``df`` must have rows for.

    One job writes all of them to a new folder. The catalog then takes them over day by day,
    so a failure at any point leaves every day with either its old or its new rows."""
    path = new_files_path(spark, table)
    (_by_name(spark, df, table).hint("rebalance", PARTITION_COLUMN).write.partitionBy(PARTITION_COLUMN)
     .format(table_property(spark, table, "Provider")).save(path))
    for day in days:
        folder = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
        point_partition(spark, table, day, f"{path}/{PARTITION_COLUMN}={folder}")


def of_days(days: list[datetime.date | None]) -> Column:
    """A partition filter for the given dates; None stands for rows without one."""
    there = F.col(PARTITION_COLUMN).isin([d for d in days if d is not None])
    return there | F.col(PARTITION_COLUMN).isNull() if None in days else there


def file_sizes(rows: DataFrame) -> list[int]:
    """Bytes of every file that ``rows`` are read from."""
    files = rows.select("_metadata.file_path", "_metadata.file_size").distinct()
    return [r["file_size"] for r in files.collect()]


def is_compact(sizes: list[int], file_bytes: int) -> bool:
    """Whether all files but one are between a quarter and twice ``file_bytes`` in size, and
    that one isn't larger."""
    small = sum(size < file_bytes / 4 for size in sizes)
    return small <= 1 and all(size <= 2 * file_bytes for size in sizes)


def compact_partition(spark: SparkSession, table: str, day: datetime.date, file_bytes: int = 512 << 20) -> list[int]:
    """Rewrite the partition of ``day`` into files of about ``file_bytes``; returns their sizes.

    The number of files is planned from the stored bytes. Many small files may shrink when
    they are written as a few large ones, so the new files are measured, and written again
    with a better number if they miss the size. Only then does the catalog point to them: a
    job that fails leaves the day as it was. A compact or empty partition isn't touched."""
    rows = spark.table(table).where(F.col(PARTITION_COLUMN) == F.lit(day))
    sizes, path = file_sizes(rows), None
    while not is_compact(sizes, file_bytes):
        files = max(1, round(sum(sizes) / file_bytes))
        if path is not None and files == len(sizes):
            break  # rows too large or uneven for a better division
        path = new_files_path(spark, table)
        provider = table_property(spark, table, "Provider")
        rows.drop(PARTITION_COLUMN).repartition(files).write.format(provider).save(path)
        sizes = file_sizes(spark.read.format(provider).load(path))
    if path is not None:
        point_partition(spark, table, day, path)
    return sizes


def scan_dates(prices: DataFrame, start: datetime.date | str | None = None,
               end: datetime.date | str | None = None) -> DataFrame:
    """Rows with ``ingestion_date`` in ``[start, end]``; a missing bound is open.

    On a partitioned table the bounds become partition filters, so only the
    matching day folders are read.
    """
    cond: Column | None = None
    day = F.col(PARTITION_COLUMN)
    if start is not None:
        cond = day >= F.lit(start).cast("date")
    if end is not None:
        upper = day <= F.lit(end).cast("date")
        cond = upper if cond is None else cond & upper
    return prices if cond is None else prices.where(cond)


def rows_written_per_date(spark: SparkSession, table: str, at: datetime.datetime) -> DataFrame:
    """Rows per ingestion_date that the load stamped ``at`` wrote."""
    return (spark.table(table).where(F.col("ingestion_time") == F.lit(at))
            .groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("rows_written")))


def report_written(spark: SparkSession, counts: DataFrame, table: str, per: str, at: datetime.datetime) -> DataFrame:
    """Add a load's row counts to ``<table>_written_per_<per>``, the log beside the price
    table, under the load's instant; returns the counts as logged."""
    log = f"{table}_written_per_{per}"
    stamped = counts.withColumn("ingestion_time", F.lit(at).cast("timestamp"))
    stamped.write.mode("append").saveAsTable(log)
    return spark.table(log).where(F.col("ingestion_time") == F.lit(at)).drop("ingestion_time")


__all__ = [
    "PRICE_COLUMNS", "append_missing", "append_rows", "compact_partition", "ensure_namespace", "ensure_table",
    "replace_partition", "replace_partitions", "report_written", "rows_written_per_date", "scan_dates", "table_columns", "table_property",
]
