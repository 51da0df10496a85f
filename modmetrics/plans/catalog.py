"""The filter dimension: every filter version seen, maintained one load day at a time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modmetrics.config import FILTER_SOURCE, as_date
from modmetrics.functions import json_string_array, received_utc, wall_micros
from modmetrics.functions.text import normalized_body
from modmetrics.functions.tokens import token_field
from modmetrics.plans.activity import token_hits
from modmetrics.sources.scan import load_date
from modmetrics.sources.tables import DayTable, database_at

CATALOG_COLUMNS = [
    "filter_id",
    "filter_version",
    "filter_body",
    "filter_default_decision",
    "first_seen_utc",
    "last_seen_utc",
    "triggers",
    "sites",
]

# Stored snapshots keep the winning token text (for exact tie-breaks when
# merging) and are partitioned by the load day they are complete through.
CATALOG_TABLE = T.StructType(
    [
        T.StructField("filter_id", T.StringType()),
        T.StructField("filter_version", T.StringType()),
        T.StructField("first_token", T.StringType()),
        T.StructField("first_seen_utc", T.TimestampNTZType()),
        T.StructField("last_seen_utc", T.TimestampNTZType()),
        T.StructField("triggers", T.LongType()),
        T.StructField("sites", T.ArrayType(T.StringType())),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
    ]
)


def _summary(rows: DataFrame) -> DataFrame:
    """Per filter version: earliest token, first/last time, occurrences, sites."""
    first = F.min(F.when(F.col("t").isNotNull(), F.struct("t", "token")))
    return rows.groupBy("filter_id", "filter_version").agg(
        first.alias("_first"),
        F.min("token").alias("_any_token"),
        F.min("t").alias("first_seen_utc"),
        F.max("t").alias("last_seen_utc"),
        F.count(F.lit(1)).cast("bigint").alias("triggers"),
        F.array_sort(F.collect_set("site_code")).alias("sites"),
    ).select(
        "filter_id",
        "filter_version",
        F.coalesce(F.col("_first.token"), F.col("_any_token")).alias("first_token"),
        "first_seen_utc",
        "last_seen_utc",
        "triggers",
        "sites",
    )


def day_tokens(decisions: DataFrame) -> DataFrame:
    """Token occurrences of filter decisions with their UTC time and raw site code."""
    rows = decisions.where(F.col("source") == FILTER_SOURCE).select(
        "site_code", received_utc("received").alias("t"), F.explode(json_string_array("matches", False)).alias("token")
    )
    return rows.select(
        "site_code",
        "t",
        "token",
        token_field("token", 1).alias("filter_id"),
        token_field("token", 2).alias("filter_version"),
    ).where(F.col("filter_id").isNotNull() & F.col("filter_version").isNotNull())


def catalog_through(decisions: DataFrame, run_date) -> DataFrame:
    """Catalog summary over every load day up to and including D (stored form)."""
    d = as_date(run_date)
    return _summary(day_tokens(decisions.where(load_date() <= F.lit(d))))


def merge_catalog(previous: DataFrame, day: DataFrame) -> DataFrame:
    """Merge a day's summary into a previous catalog snapshot (both in stored form)."""
    both = previous.select(*_STORED).unionByName(day.select(*_STORED))
    first = F.min(F.when(F.col("first_seen_utc").isNotNull(), F.struct("first_seen_utc", "first_token")))
    return both.groupBy("filter_id", "filter_version").agg(
        first.alias("_first"),
        F.min("first_token").alias("_any"),
        F.min("first_seen_utc").alias("first_seen_utc"),
        F.max("last_seen_utc").alias("last_seen_utc"),
        F.sum("triggers").cast("bigint").alias("triggers"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("sites")))).alias("sites"),
    ).select(
        "filter_id",
        "filter_version",
        F.coalesce(F.col("_first.first_token"), F.col("_any")).alias("first_token"),
        "first_seen_utc",
        "last_seen_utc",
        "triggers",
        "sites",
    )


_STORED = ["filter_id", "filter_version", "first_token", "first_seen_utc", "last_seen_utc", "triggers", "sites"]


def catalog_view(stored: DataFrame) -> DataFrame:
    """The published columns of a stored snapshot."""
    return stored.select(
        "filter_id",
        "filter_version",
        token_field("first_token", 3).alias("filter_body"),
        token_field("first_token", 4).alias("filter_default_decision"),
        "first_seen_utc",
        "last_seen_utc",
        "triggers",
        "sites",
    )


def upsert_catalog(spark: SparkSession, decisions: DataFrame, root: str, run_date) -> DataFrame:
    """Bring the stored catalog up to load day D and return its published view.

    The snapshot through D is the snapshot through D-1 merged with day D's
    summary; without a stored D-1 it is built from every day up to D.  It is
    written to partition D, so rerunning D replaces it and changes nothing.
    """
    d = as_date(run_date)
    table = DayTable(spark, f"{database_at(spark, root)}.filter_catalog", CATALOG_TABLE, f"{root}/filter_catalog")
    prev_day = d - dt.timedelta(days=1)
    if prev_day in table.partitions():
        day_rows = decisions.where(load_date() == F.lit(d))
        snapshot = merge_catalog(table.read([prev_day]), _summary(day_tokens(day_rows)))
    else:
        snapshot = catalog_through(decisions, d)
    stamped = snapshot.select(
        *_STORED, F.lit(f"{d.year:04d}").alias("year"), F.lit(f"{d.month:02d}").alias("month"),
        F.lit(f"{d.day:02d}").alias("day"),
    )
    table.replace_days(stamped, [d])
    return catalog_view(table.read([d]))


def with_previous_versions(catalog: DataFrame) -> DataFrame:
    """Versions with a first sighting, and the version of the same filter that each replaced."""
    # Strictly earlier first sightings of the same filter; the latest wins,
    # then the greatest version text.
    earlier = (
        Window.partitionBy("filter_id")
        .orderBy(wall_micros("first_seen_utc"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prev = F.max(F.struct("first_seen_utc", "filter_version")).over(earlier)
    return catalog.where(F.col("first_seen_utc").isNotNull()).select(
        "filter_id",
        "filter_version",
        "first_seen_utc",
        prev.getField("filter_version").alias("previous_version"),
        prev.getField("first_seen_utc").alias("previous_first_seen_utc"),
    )


def new_filter_versions(catalog: DataFrame, run_date) -> DataFrame:
    """Versions first seen on UTC day D, with the version each replaced."""
    return with_previous_versions(catalog).where(F.to_date("first_seen_utc") == F.lit(as_date(run_date)))


def duplicate_filter_bodies(decisions: DataFrame) -> DataFrame:
    """Groups of different filters whose bodies match after NFKC, case and space normalising."""
    bodies = token_hits(decisions, []).select(
        "filter_id", token_field("token", 3).alias("body")
    ).where(F.col("filter_id").isNotNull() & F.col("body").isNotNull()).distinct()
    norm = bodies.withColumn("normalized_body", normalized_body("body")).where(
        F.col("normalized_body").isNotNull() & (F.col("normalized_body") != "")
    )
    grouped = norm.groupBy("normalized_body").agg(F.array_sort(F.collect_set("filter_id")).alias("filter_ids"))
    return grouped.select("normalized_body", "filter_ids", F.size("filter_ids").cast("int").alias("n")).where(
        F.col("n") >= 2
    )
