"""Wide rows that keep every field the quote service sent, known or not.

The fields are found by walking the records level by level, one grouping for each level of
nesting, and their types follow from the kinds of all their values. What reaches the driver
is one row per field and kind.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.json import accept_repeated_keys, array_elements, object_entries, parse_envelope, parse_json

@dataclass
class Field:
    """A column, or a field inside one: its spellings, the kinds of its values, its fields."""

    names: set[str] = field(default_factory=set)
    kinds: set[str] = field(default_factory=set)
    inner: dict[str, "Field"] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return min(self.names, key=str.encode)

    @property
    def type(self) -> str:
        """The kind of all values, DOUBLE for numbers of both kinds, else STRING."""
        kinds = self.kinds - {"VOID"}
        if kinds == {"BIGINT", "DOUBLE"}:
            return "DOUBLE"
        return kinds.pop() if len(kinds) == 1 else "STRING"

    @property
    def fields(self) -> list["Field"]:
        return list(self.inner.values()) if self.type == "STRUCT" else []


def wide_records(lines: DataFrame) -> DataFrame:
    """``record``: for each element of ``data`` that is an object or null, the line's object
    with ``data`` replaced by it. Other lines and elements give no rows.

    Of a line too large for one VARIANT only ``data`` and ``timestamp`` are kept."""
    accept_repeated_keys(lines.sparkSession)
    docs = lines.select("value", parse_json(F.col("value")).alias("doc"))
    large = F.when(F.col("doc").isNull(), parse_envelope(F.col("value")))
    parts = docs.select(object_entries(F.col("doc")).alias("all"), array_elements(F.col("doc"), "$.data").alias("data"),
                        large.alias("large"))
    stamp = F.when(F.col("large.timestamp").isNotNull(), F.create_map(F.lit("timestamp"), F.col("large.timestamp")))
    rest = F.coalesce(F.map_filter("all", lambda name, _: name != "data"), stamp, F.create_map().cast("map<string,variant>"))
    # Chosen before data is spread: each element takes a copy of rest, which "all" would fill with the whole line.
    parts = parts.select(rest.alias("rest"), F.coalesce("data", "large.data").alias("data"))
    rows = parts.select("rest", F.explode("data").alias("element"))
    wide = F.to_variant_object(F.map_concat("rest", F.create_map(F.lit("data"), F.col("element"))))
    return rows.where(_kind(F.col("element")).isin("STRUCT", "VOID")).select(wide.alias("record"))


def _kind(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return (F.when(kind.startswith("OBJECT"), "STRUCT").when(kind.startswith("ARRAY"), "ARRAY")
            .when(kind.isin("BIGINT", "BOOLEAN", "STRING", "VOID"), kind).otherwise("DOUBLE"))


def infer_fields(records: DataFrame) -> list[Field]:
    """The columns that hold all of ``records``; names that differ only in case are one."""
    root = Field(kinds={"STRUCT"})
    level = records.select(F.array().cast("array<string>").alias("path"), F.col("record").alias("value"))
    while True:
        entries = level.select("path", F.explode(object_entries(F.col("value"))).alias("name", "value"))
        level = entries.select(F.array_append("path", F.col("name")).alias("path"), "value", _kind(F.col("value")).alias("kind"))
        found = level.select("path", "kind").distinct().collect()
        for path, kind in found:
            at = root
            for name in path:
                at = at.inner.setdefault(name.lower(), Field())
            at.names.add(path[-1])
            at.kinds.add(kind)
        if all(kind != "STRUCT" for _, kind in found):
            return root.fields
        level = level.where(F.col("kind") == "STRUCT")


def _ddl(f: Field) -> str:
    if f.type == "ARRAY":
        return "array<variant>"
    if f.type != "STRUCT":
        return f.type
    inner = ",".join(f"`{i.name.replace('`', '``')}`:{_ddl(i)}" for i in f.fields)
    return f"struct<{inner}>" if inner else "map<string,variant>"  # objects that are all empty


def _one_spelling(f: Field) -> bool:
    return len(f.names) == 1 and all(map(_one_spelling, f.fields))


def _read(value: Column, f: Field) -> Column:
    """``value`` as the type of ``f``; of several spellings in one object the first that isn't
    null counts."""
    if all(map(_one_spelling, f.fields)):
        return F.try_variant_get(value, "$", _ddl(f))
    entries = object_entries(value)
    return F.when(entries.isNotNull(), F.struct(*[_column(entries, i) for i in f.fields]))


def _column(entries: Column, f: Field) -> Column:
    spellings = sorted(f.names, key=str.encode)
    return F.coalesce(*[_read(F.try_element_at(entries, F.lit(s)), f) for s in spellings]).alias(f.name)


def wide_rows(records: DataFrame, fields: list[Field]) -> DataFrame:
    """``records`` with a typed column for each field, objects as structs."""
    entries = records.select(object_entries(F.col("record")).alias("entries"))
    return entries.select(*[_column(F.col("entries"), f) for f in fields])


def describe_fields(table: DataFrame, fields: list[Field]) -> DataFrame:
    """(field, column_type, filled_rows) of every column and nested field of a wide table.

    Nested names are joined by dots, and a dot within a name is written ``\\.``."""
    found = []

    def visit(f: Field, path: str, parent: Column | None) -> None:
        path += f.name.replace(".", "\\.")
        at = F.col(f"`{f.name.replace('`', '``')}`") if parent is None else parent.getField(f.name)
        found.append(F.struct(F.lit(path).alias("field"), F.lit(f.type).alias("column_type"), F.count(at).alias("filled_rows")))
        for inner in f.fields:
            visit(inner, path + ".", at)

    for f in fields:
        visit(f, "", None)
    return table.agg(F.array(*found).alias("found")).select(F.inline("found"))
