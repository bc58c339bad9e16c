"""The raw zone: JSON-lines files under ``<root>/dt=YYYY-MM-DD/``.

Landing replaces whole day folders (dynamic partition overwrite) and leaves other days
alone; reading returns one row per line with the file path and the folder value as text,
the shape every raw-side operator takes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def land_lines(lines: DataFrame, root: str, day_col: str = "dt", value_col: str = "value") -> None:
    """Write ``value`` lines under ``root/dt=<day>/``, replacing only the days present.

    A day that should become empty must still carry a line (an envelope with
    ``data: []``), because a dynamic overwrite with no rows for a day keeps it.
    Lines are rebalanced by day so each day gets few files, while adaptive execution
    still splits a day holding a large share of the lines over several tasks.
    """
    out = lines.select(F.col(value_col).alias("value"),
                       F.date_format(F.col(day_col), "yyyy-MM-dd").alias("dt"))
    (out.hint("rebalance", "dt").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt").text(root))


def day_folder(root: str, day: Column) -> Column:
    """Where the lines of a date are under ``root``."""
    return F.concat(F.lit(f"{root.rstrip('/')}/dt="), F.date_format(day, "yyyy-MM-dd"))


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per line under ``root``: ``path``, ``dt`` (folder value, text) and ``value``.

    ``line_no`` is not tracked by the text reader and is NULL here.
    """
    df = spark.read.schema("value STRING, dt STRING").text(root)
    return df.select(
        F.col("_metadata.file_path").alias("path"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("dt"),
        F.col("value"),
    )


def read_envelopes(spark: SparkSession, root: str, schema: T.StructType | str | None = None) -> DataFrame:
    """The lines under ``root`` as columns, with the folder value in ``dt``.

    Without a ``schema`` it is inferred from all lines, which reads them once more and keeps
    every field that the service sent, also ones that the price table doesn't know. Lines that
    don't parse have NULLs, and with an inferred schema their text in ``_corrupt_record``."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.json(root)
