"""Activity reports over the filter triggers: volumes, trends and heavy hitters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modmetrics.config import FILTER_SOURCE, KNOWN_SITES, as_date
from modmetrics.functions import json_string_array, local_date, received_utc, site_local_time
from modmetrics.functions.tokens import token_field
from modmetrics.operators import top_n_per_group
from modmetrics.plans.facts import filter_triggers, moderator_reviews
from modmetrics.sources.scan import load_date, on_load_days

DAY = ["year", "month", "day"]


def filter_rows(decisions: DataFrame) -> DataFrame:
    return decisions.where(F.col("source") == FILTER_SOURCE)


def token_hits(decisions: DataFrame, keep: list[str], strict: bool = False) -> DataFrame:
    """One row per token of each filter decision row, with ``filter_id`` (field 1)."""
    rows = filter_rows(decisions).select(*keep, F.explode(json_string_array("matches", strict)).alias("token"))
    return rows.withColumn("filter_id", token_field("token", 1))


def _n(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def site_daily_summary(decisions: DataFrame, dequeued: DataFrame, run_date) -> DataFrame:
    """One line per site for local day D: triggers, auto-rejects, reviews by outcome, distinct ads."""
    d = as_date(run_date)
    t = filter_triggers(decisions, d).where(
        F.col("site_code").isin(*KNOWN_SITES) & (local_date("trigger_local") == F.lit(d))
    ).select("site_code", "ad_id", F.lit("trigger").alias("kind"), F.col("filter_decision").alias("outcome"))
    r = moderator_reviews(dequeued, d).where(
        F.col("site_code").isin(*KNOWN_SITES) & (local_date("review_local") == F.lit(d))
    ).select("site_code", "ad_id", F.lit("review").alias("kind"), F.col("moderator_decision").alias("outcome"))
    ev = t.unionByName(r)
    kind, outcome = F.col("kind"), F.col("outcome")
    return ev.groupBy("site_code").agg(
        _n(kind == "trigger").alias("triggers"),
        _n((kind == "trigger") & (outcome == "reject")).alias("auto_rejects"),
        _n(kind == "review").alias("reviews"),
        _n((kind == "review") & (outcome == "accept")).alias("accepts"),
        _n((kind == "review") & (outcome == "edit")).alias("edits"),
        _n((kind == "review") & (outcome == "reject")).alias("rejects"),
        F.count_distinct("ad_id").cast("bigint").alias("ads"),
    )


def heavy_hitter_ads(decisions: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` ads triggering the filters most on each site and load day, with their share."""
    rows = filter_rows(decisions)
    per_ad = rows.where(F.col("ad_id").isNotNull()).groupBy("site_code", *DAY, "ad_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("triggers")
    )
    totals = rows.groupBy("site_code", *DAY).agg(F.count(F.lit(1)).alias("_total"))
    top = top_n_per_group(
        per_ad,
        ["site_code", *DAY],
        [F.col("triggers").desc(), F.col("ad_id").asc()],
        n,
        rank_col="rank_in_group",
    )
    # Site codes can be NULL; match them null-safely.
    cond = (
        top["site_code"].eqNullSafe(totals["site_code"])
        & (top["year"] == totals["year"])
        & (top["month"] == totals["month"])
        & (top["day"] == totals["day"])
    )
    return top.join(totals, cond, "left").select(
        top["site_code"],
        top["year"],
        top["month"],
        top["day"],
        top["rank_in_group"].cast("int").alias("rank_in_group"),
        top["ad_id"],
        top["triggers"],
        (top["triggers"] / totals["_total"]).alias("share"),
    )


def top_filters_per_site(decisions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` filters with the most hits on each raw site code and load day."""
    hits = token_hits(decisions, ["site_code", *DAY])
    counted = hits.where(F.col("filter_id").isNotNull()).groupBy("site_code", *DAY, "filter_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("hits")
    )
    top = top_n_per_group(
        counted, ["site_code", *DAY], [F.col("hits").desc(), F.col("filter_id").asc()], n, rank_col="rank_in_group"
    )
    return top.select("site_code", *DAY, F.col("rank_in_group").cast("int"), "filter_id", "hits")


def hourly_trigger_volume_local(decisions: DataFrame) -> DataFrame:
    """Triggers per known site, local date and local hour over the whole log."""
    utc = received_utc("received")
    local = site_local_time(utc, "site_code")
    rows = filter_rows(decisions).where(F.col("site_code").isin(*KNOWN_SITES) & utc.isNotNull()).select(
        "site_code", F.to_date(local).alias("local_date"), F.hour(local).alias("local_hour"), "decision"
    )
    return rows.groupBy("site_code", "local_date", "local_hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("triggers"),
        _n(F.col("decision") == "reject").alias("auto_rejects"),
    )


def daily_trigger_trend_7d(decisions: DataFrame) -> DataFrame:
    """Daily hits per site and filter on every date of the log, with a trailing 7-day mean.

    Silent days count as zero.  The date grid is generated per (site, filter)
    from the log's first and last local dates (two scalars), so no cross join.
    """
    utc = received_utc("received")
    hits = (
        filter_rows(decisions)
        .where(F.col("site_code").isin(*KNOWN_SITES) & utc.isNotNull())
        .select("site_code", F.to_date(site_local_time(utc, "site_code")).alias("local_date"), "matches")
    )
    tokens = hits.select(
        "site_code", "local_date", F.explode(json_string_array("matches", strict=False)).alias("token")
    ).withColumn("filter_id", token_field("token", 1))
    daily = tokens.groupBy("site_code", "filter_id", "local_date").agg(F.count(F.lit(1)).alias("hits"))
    bounds = daily.agg(F.min("local_date").alias("lo"), F.max("local_date").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return daily.select(
            "site_code", "filter_id", "local_date", F.col("hits").cast("bigint"), F.lit(0.0).alias("avg_7d")
        ).limit(0)
    grid = (
        daily.select("site_code", "filter_id")
        .distinct()
        .withColumn("local_date", F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]))))
    )
    g, d = grid.alias("g"), daily.alias("d")
    same = [F.col(f"g.{c}").eqNullSafe(F.col(f"d.{c}")) for c in ("site_code", "filter_id", "local_date")]
    dense = g.join(d, same, "left").select("g.*", F.coalesce("d.hits", F.lit(0)).cast("bigint").alias("hits"))
    w = Window.partitionBy("site_code", "filter_id").orderBy("local_date").rowsBetween(-6, 0)
    return dense.select(
        "site_code", "filter_id", "local_date", "hits", (F.sum("hits").over(w) / F.lit(7.0)).alias("avg_7d")
    )


def approx_distinct_ads_per_filter(decisions: DataFrame, error: float = 0.015) -> DataFrame:
    """Estimated number of distinct ads each filter matched per load day, within a few ``error``.

    Sketches are merged map-side, so a busy filter sends a few kilobytes per task.
    """
    rows = decisions.where((F.col("source") == FILTER_SOURCE) & F.col("ad_id").isNotNull() & F.col("site_code").isNotNull())
    tokens = rows.select(
        "year", "month", "day", "ad_id", "site_code", F.explode(json_string_array("matches", strict=False)).alias("token")
    ).withColumn("filter_id", token_field("token", 1))
    return (
        tokens.where(F.col("filter_id").isNotNull())
        .groupBy("filter_id", "year", "month", "day")
        .agg(F.approx_count_distinct(F.struct("ad_id", "site_code"), error).cast("double").alias("ads_estimate"))
    )


def trigger_volume_anomalies(decisions: DataFrame, history: int = 14, threshold: float = 3.0) -> DataFrame:
    """Sites whose daily filter-trigger count departs from the previous ``history`` days by > ``threshold`` sd."""
    rows = filter_rows(decisions).select("site_code", load_date().alias("load_date"))
    daily = rows.groupBy("site_code", "load_date").agg(F.count(F.lit(1)).alias("n"))
    bounds = decisions.agg(F.min(load_date()).alias("lo"), F.max(load_date()).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark_empty_anomalies(daily)
    grid = (
        rows.select(F.col("site_code").alias("g_site"))
        .distinct()
        .withColumn("g_date", F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]))))
    )
    cond = F.col("g_site").eqNullSafe(F.col("site_code")) & (F.col("g_date") == F.col("load_date"))
    dense = grid.join(daily, cond, "left").select(
        F.col("g_site").alias("site_code"),
        F.col("g_date").alias("load_date"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )
    w = Window.partitionBy("site_code").orderBy("load_date")
    prev = w.rowsBetween(-history, -1)
    stats = dense.select(
        "site_code",
        "load_date",
        "n",
        F.avg("n").over(prev).alias("mean_14"),
        F.stddev_samp("n").over(prev).alias("std_14"),
        F.row_number().over(w).alias("_pos"),
    ).where(F.col("_pos") > history)
    z = F.when(F.col("std_14") != 0, (F.col("n") - F.col("mean_14")) / F.col("std_14"))
    return stats.select(
        "site_code",
        "load_date",
        "n",
        "mean_14",
        "std_14",
        z.alias("z"),
        F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("anomaly"),
    )


def spark_empty_anomalies(daily: DataFrame) -> DataFrame:
    return daily.select(
        "site_code",
        "load_date",
        F.col("n").cast("bigint"),
        F.lit(None).cast("double").alias("mean_14"),
        F.lit(None).cast("double").alias("std_14"),
        F.lit(None).cast("double").alias("z"),
        F.lit(False).alias("anomaly"),
    ).limit(0)


def cross_site_filters(decisions: DataFrame, run_date) -> DataFrame:
    """Filters active on load day D with the known sites they fired on."""
    day = decisions.where(on_load_days([run_date]) & F.col("site_code").isin(*KNOWN_SITES))
    hits = token_hits(day, ["site_code"]).where(F.col("filter_id").isNotNull())
    return hits.groupBy("filter_id").agg(
        F.array_sort(F.collect_set("site_code")).alias("sites"),
        F.count(F.lit(1)).cast("bigint").alias("hits"),
    ).select("filter_id", "sites", F.size("sites").cast("int").alias("n_sites"), "hits")


def dormant_filters(decisions: DataFrame, run_date, days: int = 7) -> DataFrame:
    """Filters with hits in the ``days`` load days before D but none on D."""
    d = as_date(run_date)
    window = [d - dt.timedelta(days=k) for k in range(days, -1, -1)]
    hits = token_hits(decisions.where(on_load_days(window)), [load_date().alias("load_day")]).where(
        F.col("filter_id").isNotNull()
    )
    per = hits.groupBy("filter_id").agg(
        _n(F.col("load_day") < F.lit(d)).alias("hits_prev7"),
        _n(F.col("load_day") == F.lit(d)).alias("hits_today"),
        F.max(F.when(F.col("load_day") < F.lit(d), F.col("load_day"))).alias("last_load_day"),
    )
    return per.where((F.col("hits_prev7") > 0) & (F.col("hits_today") == 0)).select(
        "filter_id", "hits_prev7", "last_load_day"
    )
