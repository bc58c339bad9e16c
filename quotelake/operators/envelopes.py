"""From raw envelope lines to typed quote rows.

A raw line is ``{"data": [record, ...], "timestamp": epoch_ms}``. Each line is parsed
once, into one VARIANT for each record; records are exploded with their position and the line's stamp,
and the six table fields are read with lenient casts. Everything stays in one
narrow stage: no shuffle and no Python.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.casts import NUMBER_TEXT, day_from_text, epoch_ms_from_text, number_from_text
from quotelake.functions.json import accept_repeated_keys, field_text, parse_envelope, parse_json
from quotelake.schemas import MEASURE_FIELDS, PRICE_COLUMNS, TEXT_FIELDS


def parse_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``is_object`` (the line is one JSON object), ``data`` (ARRAY<VARIANT>, NULL when
    missing or not an array) and ``api_timestamp``."""
    accept_repeated_keys(lines.sparkSession)
    parsed = lines.withColumn("doc", parse_envelope(F.col(value_col)))
    return parsed.select(
        *lines.columns,
        F.col("doc").isNotNull().alias("is_object"),
        F.col("doc.data").alias("data"),
        _stamp_of(F.col("doc")).alias("api_timestamp"),
    )


def _stamp_of(envelope: Column) -> Column:
    return epoch_ms_from_text(F.try_variant_get(envelope["timestamp"], "$", "string"))


def keep_where(df: DataFrame, flag: str) -> DataFrame:
    """Rows whose boolean column ``flag`` is true, tested after ``df`` computes it.

    A ``where`` on a column computed from parsed JSON is pushed below the projection
    that parses, so each value would be parsed once for the test and again for the
    output. A generator over an expression stays above that projection, so here each
    value is parsed once.
    """
    kept = df.select("*", F.explode(F.when(F.col(flag), F.array(F.lit(True)))).alias("__kept"))
    return kept.drop("__kept")


def envelope_summary(lines: DataFrame, keep: list[str]) -> DataFrame:
    """One row per line: ``keep`` columns, ``is_corrupt``, ``data_size``, ``api_timestamp``."""
    p = parse_lines(lines)
    return p.select(
        *keep,
        (~F.col("is_object")).alias("is_corrupt"),
        F.when(F.col("is_object"), F.array_size("data")).alias("data_size"),
        F.when(F.col("is_object"), F.col("api_timestamp")).alias("api_timestamp"),
    )


def explode_records(lines: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of ``data`` with ``pos``, the element as ``record`` and the
    line's ``api_timestamp``. Empty, NULL or non-array data gives no rows; a JSON null
    element gives a row.

    Each line is parsed exactly once. There is no filter on the line: a line that is
    not an object has no ``data`` array and so yields nothing. The generator reads the
    array through a condition, because a generator over a plain column lets the optimizer infer a
    non-empty filter on it, and pushing that filter below the parse would parse every
    line again.
    """
    accept_repeated_keys(lines.sparkSession)
    doc = lines.select(*keep, parse_envelope(F.col("value")).alias("doc"))
    stamped = doc.select(*keep, "doc", _stamp_of(F.col("doc")).alias("api_timestamp"))
    data = F.when(F.col("doc").isNotNull(), F.col("doc.data"))
    return stamped.select(*keep, F.posexplode(data).alias("pos", "record"), "api_timestamp")


def project_fields(records: DataFrame, keep: list[str], record_col: str = "record") -> DataFrame:
    """Take id, symbol and name as text and the three measures as DOUBLE, renamed for the
    table; every other record field is dropped."""
    rec = F.col(record_col)
    texts = [field_text(rec, src).alias(dst) for src, dst in TEXT_FIELDS.items()]
    measures = [number_from_text(field_text(rec, src)).alias(dst) for src, dst in MEASURE_FIELDS.items()]
    return records.select(*keep, *texts, *measures)


def stamp(rows: DataFrame, day: Column | str | None, at: datetime.datetime | None) -> DataFrame:
    """Add ``ingestion_time`` (``at``, or the query's start instant) and ``ingestion_date``
    parsed from ``day``: a column of day text, or one text for the whole load."""
    when = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    day_col = day if isinstance(day, Column) else F.lit(day).cast("string")
    return rows.withColumn("ingestion_time", when).withColumn("ingestion_date", day_from_text(day_col))


def quote_rows(lines: DataFrame, day: Column | str | None, at: datetime.datetime | None = None,
               keep: list[str] | None = None) -> DataFrame:
    """The price-table rows a load of ``lines`` makes: explode, project, cast, stamp.

    ``day`` gives the partition date text: a literal for one load (the run's argument),
    or a column such as ``F.col("dt")`` to file each line under its own folder date.
    """
    keep = list(keep or [])
    carry = keep + (["__day"] if isinstance(day, Column) else [])
    src = lines.withColumn("__day", day) if isinstance(day, Column) else lines
    recs = explode_records(src, carry)
    rows = project_fields(recs, carry + ["api_timestamp"])
    rows = stamp(rows, F.col("__day") if isinstance(day, Column) else day, at)
    return rows.select(*keep, *PRICE_COLUMNS)


def quarantine_lines(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Lines that give no rows when loaded, with ``reason`` and ``length`` (characters).

    Reasons, first match wins: unparseable, not_object, no_data (data NULL, missing or
    not an array), empty_data.
    """
    p = parse_lines(lines)
    reason = (
        F.when(~F.col("is_object"), F.when(parse_json(F.col("value")).isNull(), "unparseable").otherwise("not_object"))
        .when(F.col("data").isNull(), "no_data")
        .when(F.size("data") == 0, "empty_data")
    )
    judged = p.select(*keep, reason.alias("reason"), F.length("value").alias("length"))
    return keep_where(judged.withColumn("__bad", F.col("reason").isNotNull()), "__bad").drop("__bad")


def unparseable_measures(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Measure values present in records that the load turns into NULL: strings that are
    not decimal numbers, booleans, objects and arrays; one row per record and field."""
    recs = explode_records(lines, keep)
    fields = F.array(*[
        F.struct(F.lit(src).alias("field"), F.try_variant_get(F.col("record"), f"$['{src}']", "variant").alias("v"))
        for src in MEASURE_FIELDS
    ])
    per_field = recs.select(*keep, "pos", field_text(F.col("record"), "id").alias("id"),
                            F.explode(fields).alias("f"))
    kind = F.schema_of_variant(F.col("f.v"))
    text = F.try_variant_get(F.col("f.v"), "$", "string")
    bad = (F.col("f.v").isNotNull() & (kind != "VOID")
           & (((kind == "STRING") & ~text.rlike(NUMBER_TEXT))
              | kind.isin("BOOLEAN") | kind.startswith("OBJECT") | kind.startswith("ARRAY")))
    return (per_field.where(bad)
            .select(*keep, "pos", "id", F.col("f.field").alias("field"),
                    F.when(kind == "STRING", text).otherwise(F.to_json(F.col("f.v"))).alias("raw_value")))


__all__ = ["envelope_summary", "explode_records", "field_text", "keep_where", "parse_lines", "project_fields",
           "quarantine_lines", "quote_rows", "stamp", "unparseable_measures"]
