"""Declared schemas of the three input logs and the four output tables.

Inputs are read with these schemas instead of inferring them, so the load-day
columns stay zero-padded text (``'03'``, never ``3``) even when a table is a
directory tree ``year=2024/month=03/day=31``.
"""

from __future__ import annotations

from pyspark.sql import types as T

PARTITION_COLUMNS = ["year", "month", "day"]
TOKEN_COLUMNS = ["filter_id", "filter_version", "filter_body", "filter_default_decision"]
KEY = ["ad_id", "site_code"]


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "array<string>": T.ArrayType(T.StringType(), True),
}

_DAY = "year string, month string, day string"

# Automatic and manual decisions on ads; filter rows carry a JSON token array.
DECISIONS = _schema(
    "ad_id string, site_code string, source string, decision string, category string, "
    "received string, matches string, " + _DAY
)
# Moderator reviews taken from the review queue; times are UTC wall clocks.
DEQUEUED = _schema(
    "ad_id bigint, site_code string, decision string, received_ts timestamp_ntz, " + _DAY
)
# Verdicts of the filters, the scorer and other rule engines.
VERDICTS = _schema(
    "ad_id string, site_code string, source string, verdict_type string, matches string, "
    "rules string, other_verdicts string, " + _DAY
)

INPUTS = {"decisions": DECISIONS, "dequeued": DEQUEUED, "verdicts": VERDICTS}

HIT_FACTS = _schema(
    "ad_id string, site_code string, filter_id string, filter_version string, "
    "filter_body string, filter_default_decision string, filter_legacy array<string>, "
    "moderator_decision string, filter_decision string, date_diff_min string, "
    "trigger_timestamp timestamp_ntz, moderator_decision_timestamp timestamp_ntz, "
    "hours string, " + _DAY
)
REDUNDANCY_SCORE = _schema(
    "site_code string, filter_id string, filter_version string, filter_body string, "
    "filter_default_decision string, filter_detection int, filter_detection_only int, "
    "avg_filter_false_positive double, filter_false_positive_only int, " + _DAY
)
DECISION_COUNTS = _schema(
    "site_code string, filter_id string, filter_version string, filter_body string, "
    "filter_default_decision string, moderator_decision string, filter_decision string, "
    "trigger_timestamp timestamp_ntz, hours string, total_decisions int, " + _DAY
)
FP_SAMPLES = _schema(
    "site_code string, filter_id string, filter_version string, filter_body string, "
    "filter_default_decision string, moderator_decision string, filter_decision string, "
    "trigger_timestamp timestamp_ntz, ad_id string, hours string, " + _DAY
)

OUTPUTS = {
    "hit_facts": HIT_FACTS,
    "redundancy_score": REDUNDANCY_SCORE,
    "decision_counts": DECISION_COUNTS,
    "fp_samples": FP_SAMPLES,
}

# Result of a refresh: one row per table and partition written.
REFRESH_REPORT = _schema("table_name string, year string, month string, day string, row_count bigint")
