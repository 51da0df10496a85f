"""Column expressions: every function takes and returns ``Column`` objects and
uses only Spark built-ins, so it runs inside whole-stage code generation."""

from modmetrics.functions.json import (
    checked_string_array,
    first_present,
    json_path,
    json_string_array,
    require_string_arrays,
    nested_matches,
    other_rule_flag,
)
from modmetrics.functions.time import (
    day_text,
    hour_text,
    is_iso_second,
    local_date,
    minutes_between,
    month_text,
    received_utc,
    site_local_time,
    wall_micros,
    year_text,
)
from modmetrics.functions.tokens import decode_token, token_field, token_fields

__all__ = [
    "checked_string_array",
    "day_text",
    "decode_token",
    "first_present",
    "hour_text",
    "is_iso_second",
    "json_path",
    "json_string_array",
    "require_string_arrays",
    "local_date",
    "minutes_between",
    "month_text",
    "nested_matches",
    "other_rule_flag",
    "received_utc",
    "site_local_time",
    "token_field",
    "token_fields",
    "wall_micros",
    "year_text",
]
