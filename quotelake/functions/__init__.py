"""Column expressions, all built from Spark's own functions unless noted."""

from quotelake.functions.casts import (
    day_from_text,
    epoch_millis,
    epoch_ms_from_text,
    number_from_text,
    utc_date_from_millis,
)
from quotelake.functions.json import (
    array_elements,
    field_text,
    is_json_object,
    json_type,
    object_entries,
    parse_json,
)

__all__ = [
    "array_elements", "day_from_text", "epoch_millis", "epoch_ms_from_text", "field_text",
    "is_json_object", "json_type", "number_from_text", "object_entries", "parse_json",
    "utc_date_from_millis",
]
