"""JSON access through Spark's VARIANT type.

Every JSON text is parsed once; fields are then read from the binary variant without
parsing again. Text that is not exactly one JSON value gives NULL instead of an error,
which is how corrupt lines and truncated page bodies are recognised. Spark's parsers
ignore what follows the first value, so a text is parsed as the first of two elements of an
array. The second is an end mark with the text's own hash, which no text can bring along:
where anything follows the value, a bracket too many included, the mark isn't second.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects repeat a key; the last value counts. Spark has this as a session
    setting only, and without it one repeated key makes a whole text NULL."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


_END = "quotelake:end"


def _with_end(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',{{"{_END}":'), F.xxhash64(text).cast("string"), F.lit("}]"))


def _first_of_two(elements: Column, end_of, text: Column) -> Column:
    """The first element, if the second and last is the end mark that ``end_of`` reads."""
    whole = lambda e: (F.array_size(e) == 2) & (
        F.try_variant_get(end_of(F.get(e, F.lit(1))), "$", "bigint") == F.xxhash64(text))
    return F.get(F.get(F.filter(F.array(elements), whole), F.lit(0)), F.lit(0))


def parse_json(text: Column) -> Column:
    """VARIANT of ``text``; NULL for NULL or text that is not one JSON value."""
    elements = F.try_variant_get(F.try_parse_json(_with_end(text)), "$", "array<variant>")
    return _first_of_two(elements, lambda e: F.try_variant_get(e, f"$['{_END}']", "variant"), text)


def parse_envelope(text: Column) -> Column:
    """STRUCT<data: ARRAY<VARIANT>, timestamp: VARIANT, ...> of a JSON object; NULL for other
    text.

    ``data`` is NULL when missing or not an array. Every record is a VARIANT of its own, so
    the size limit of a VARIANT holds for records and not for the whole line."""
    shape = f"array<struct<data:array<variant>,timestamp:variant,`{_END}`:variant>>"
    elements = F.from_json(_with_end(text), shape, {"allowSingleQuotes": "false"})
    return _first_of_two(elements, lambda e: e[_END], text)


def array_elements(doc: Column, path: str = "$") -> Column:
    """ARRAY<VARIANT> at ``path``; NULL when the value there is missing or not an array."""
    return F.try_variant_get(doc, path, "array<variant>")


def is_json_object(doc: Column) -> Column:
    """True when ``doc`` is a JSON object, false for other JSON values and NULL input."""
    return F.coalesce(F.try_variant_get(doc, "$", "struct<k: variant>").isNotNull(), F.lit(False))


def object_entries(doc: Column) -> Column:
    """MAP<STRING, VARIANT> of an object's top-level fields; NULL for non-objects."""
    return F.try_variant_get(doc, "$", "map<string,variant>")


def field_text(doc: Column, name: str) -> Column:
    """A top-level field as text: a string's content, other scalars and nested values as
    JSON text, NULL when the field is missing or JSON null or ``doc`` is no object."""
    return F.try_variant_get(doc, f"$['{name}']", "string")


def json_type(value: Column) -> Column:
    """JSON kind of a VARIANT: string, number, boolean, null, object or array."""
    kind = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "VOID", "null")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .otherwise("number")
    )
