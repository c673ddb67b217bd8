"""Column -> Column functions built from Spark's own expressions."""

from strata.functions.json import document, json_field, json_scalar
from strata.functions.scalars import (
    cast_int64,
    int_difference,
    load_day,
    load_timestamp,
    map_labels,
    result_label,
    safe_divide,
    safe_timestamp_date,
    utc_date,
    utc_timestamp,
)

__all__ = [
    "document",
    "json_field",
    "json_scalar",
    "cast_int64",
    "int_difference",
    "load_day",
    "load_timestamp",
    "map_labels",
    "result_label",
    "safe_divide",
    "safe_timestamp_date",
    "utc_date",
    "utc_timestamp",
]
