"""Hit facts: each moderator review paired with the filter trigger before it.

Stages of the daily fact load for run date ``D``:

1. :func:`filter_triggers` - filter decisions loaded on ``D-1`` and ``D``,
   with the token array, the UTC instant and the site-local time;
2. :func:`moderator_reviews` - accept, edit and reject reviews of the same days;
3. each distinct review (ad, site, instant) on local day ``D`` takes the latest
   strictly earlier premoderate or postmoderate trigger of its ad
   (:func:`~modmetrics.operators.asof_join_backward`);
4. :func:`auto_rejects` - reject triggers on local day ``D`` are added as
   ``autoreject`` rows with no review;
5. one fact row per token of the trigger's array.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modmetrics.config import FILTER_SOURCE, KNOWN_SITES, MODERATED_DECISIONS, REVIEW_DECISIONS, as_date, stored
from modmetrics.functions import (
    checked_string_array,
    day_text,
    hour_text,
    json_string_array,
    require_string_arrays,
    local_date,
    minutes_between,
    month_text,
    received_utc,
    site_local_time,
    year_text,
)
from modmetrics.operators import asof_join_backward, explode_tokens
from modmetrics.schemas import HIT_FACTS
from modmetrics.sources.scan import load_date, on_load_days, scan_trailing_days

TRIGGER_COLUMNS = ["ad_id", "site_code", "filter_decision", "filters", "trigger_utc", "trigger_local"]
RUN_KEY = ["ad_id", "site_code", "run_date"]
REVIEW_COLUMNS = ["ad_id", "site_code", "moderator_decision", "review_utc", "review_local"]


def triggers_of(decisions: DataFrame, strict: bool = True) -> DataFrame:
    """Filter-sourced decisions, normalised (any load days; keeps the raw ``matches``).

    Rows whose time :func:`timed` has read already keep it.
    """
    utc = F.col("trigger_utc") if "trigger_utc" in decisions.columns else received_utc("received")
    return decisions.where(F.col("source") == FILTER_SOURCE).select(
        "ad_id",
        "site_code",
        F.col("decision").alias("filter_decision"),
        json_string_array("matches", strict=strict).alias("filters"),
        utc.alias("trigger_utc"),
        site_local_time(utc, "site_code").alias("trigger_local"),
        "matches",
        "year",
        "month",
        "day",
        *_carried(decisions),
    )


def timed(decisions: DataFrame) -> DataFrame:
    """The columns that the facts need, with the received text read once as ``trigger_utc``."""
    return decisions.withColumn("trigger_utc", received_utc("received")).drop("received", "category")


def _carried(df: DataFrame) -> list[str]:
    return [c for c in ("run_date", "published", "complete") if c in df.columns]


def look_back(run_dates: Sequence[dt.date | str]) -> list[dt.date]:
    """The load days that the runs read: each date and the day before."""
    return sorted({as_date(d) - dt.timedelta(days=k) for d in run_dates for k in (0, 1)})


def serving(rows: DataFrame, day: Column, run_dates: Sequence[dt.date | str]) -> DataFrame:
    """Rows once for every run date that is their ``day`` or the day after it, as ``run_date``."""
    dates = [as_date(d) for d in run_dates]
    return rows.withColumn("run_date", F.explode(F.array(day, F.date_add(day, 1)))).where(F.col("run_date").isin(*dates))


def run_dates_of(rows: DataFrame, run_dates: Sequence[dt.date | str]) -> DataFrame:
    """Tag rows with every run date ``R`` whose look-back (load days ``R-1`` and ``R``) holds them.

    Rows outside every look-back are pruned at the scan.  With several run
    dates a row loaded on ``L`` serves ``L`` and ``L+1``, so one job computes
    each date exactly as a separate daily run would.
    """
    dates = sorted({as_date(d) for d in run_dates})
    rows = rows.where(on_load_days(look_back(dates)))
    if len(dates) == 1:
        return rows.withColumn("run_date", F.lit(dates[0]))
    return serving(rows, load_date(), dates)


def filter_triggers(decisions: DataFrame, run_date: dt.date | str, strict: bool = True) -> DataFrame:
    """Filter triggers loaded on ``D-1`` and ``D``, repeats kept.

    ``filters`` is the parsed token array; a ``matches`` text that is not a
    JSON array fails the run (``strict=True``).  ``trigger_utc`` is the
    received time cut to whole seconds, ``trigger_local`` its wall clock on the
    site's zone (NULL for unknown sites).
    """
    rows = scan_trailing_days(decisions, run_date, 1)
    if strict:
        require_string_arrays(rows.where(F.col("source") == FILTER_SOURCE), "matches")
    return triggers_of(rows, strict)


def reviews_of(dequeued: DataFrame) -> DataFrame:
    """Accept, edit and reject reviews (any load days), normalised."""
    return dequeued.where(F.col("decision").isin(*REVIEW_DECISIONS)).select(
        F.col("ad_id").cast("string").alias("ad_id"),
        "site_code",
        F.col("decision").alias("moderator_decision"),
        F.col("received_ts").alias("review_utc"),
        site_local_time("received_ts", "site_code").alias("review_local"),
        "year",
        "month",
        "day",
        *_carried(dequeued),
    )


def moderator_reviews(dequeued: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Moderator reviews loaded on ``D-1`` and ``D`` with UTC and site-local times."""
    return reviews_of(scan_trailing_days(dequeued, run_date, 1))


def auto_rejects(triggers: DataFrame, run_date: dt.date | str | None = None) -> DataFrame:
    """Reject triggers whose site-local date is the run date (unknown sites and NULL times drop out).

    Without ``run_date`` the triggers must carry a ``run_date`` column.
    """
    day = F.lit(as_date(run_date)) if run_date is not None else F.col("run_date")
    return triggers.where(
        (F.col("filter_decision") == "reject") & (local_date("trigger_local") == day)
    ).select(
        "ad_id",
        "site_code",
        "filters",
        "trigger_local",
        hour_text("trigger_local").alias("hours"),
    )


def moderated_triggers(triggers: DataFrame) -> DataFrame:
    """The triggers that asked for a review, on known sites."""
    return triggers.where(
        F.col("filter_decision").isin(*MODERATED_DECISIONS) & F.col("site_code").isin(*KNOWN_SITES)
    )


def smallest_decision(decision: Column) -> Column:
    """The smallest review decision of a group, found from its rank: texts would be sorted, numbers are not."""
    ranked = F.array(*map(F.lit, sorted(REVIEW_DECISIONS)))
    return F.try_element_at(ranked, F.min(F.nullif(F.array_position(ranked, decision), F.lit(0))).cast("int"))


def on_run_day() -> Column:
    """Whether a review on a known site has its run date as local date."""
    return F.col("site_code").isin(*KNOWN_SITES) & (local_date("review_local") == F.col("run_date"))


def day_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct reviews on their run's local day; those of an ad at one instant count as the smallest decision."""
    decision = smallest_decision(F.col("moderator_decision")).alias("moderator_decision")
    return reviews.where(on_run_day()).groupBy(*RUN_KEY, "review_utc").agg(decision)


def paired_reviews(triggers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each of the :func:`day_reviews` with the latest strictly earlier trigger.

    Both inputs carry ``run_date``; a review only pairs with triggers of the
    same run.  Triggers at the same second rank by decision, then ``matches``.
    """
    candidates = moderated_triggers(triggers).select(*RUN_KEY, "trigger_utc", "filter_decision", "matches")
    return asof_join_backward(
        reviews,
        candidates,
        on=RUN_KEY,
        left_time="review_utc",
        right_time="trigger_utc",
        right_order=["filter_decision", "matches"],
    ).withColumns(
        {
            "filters": json_string_array("matches", strict=False),
            "trigger_local": site_local_time("trigger_utc", "site_code"),
            "review_local": site_local_time("review_utc", "site_code"),
        }
    )


def hit_facts_from(triggers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Hit facts from normalised triggers and the :func:`day_reviews`, both tagged with ``run_date``."""
    reviewed = paired_reviews(triggers, reviews).select(
        "ad_id",
        "site_code",
        "filters",
        "moderator_decision",
        "filter_decision",
        minutes_between("trigger_utc", "review_utc").cast("string").alias("date_diff_min"),
        F.col("trigger_local").alias("trigger_timestamp"),
        F.col("review_local").alias("moderator_decision_timestamp"),
        hour_text("review_local").alias("hours"),
        year_text("review_local").alias("year"),
        month_text("review_local").alias("month"),
        day_text("review_local").alias("day"),
    )
    rejected = auto_rejects(triggers).select(
        "ad_id",
        "site_code",
        "filters",
        F.lit("autoreject").alias("moderator_decision"),
        F.lit("reject").alias("filter_decision"),
        F.lit(None).cast("string").alias("date_diff_min"),
        F.col("trigger_local").alias("trigger_timestamp"),
        F.lit(None).cast("timestamp_ntz").alias("moderator_decision_timestamp"),
        "hours",
        year_text("trigger_local").alias("year"),
        month_text("trigger_local").alias("month"),
        day_text("trigger_local").alias("day"),
    )
    outcomes = reviewed.unionByName(rejected).withColumn("filter_legacy", F.col("filters"))
    keep = [c for c in outcomes.columns if c != "filters"]
    facts = explode_tokens(outcomes, "filters", keep)
    return facts.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in HIT_FACTS.fields])


def needed_rows(
    decisions: DataFrame, dequeued: DataFrame, run_dates: Sequence[dt.date | str], strict: bool = True
) -> tuple[DataFrame, DataFrame]:
    """The rows and columns of the two logs that the fact load of some run dates uses.

    With ``strict`` a trigger whose ``matches`` is not a JSON array of strings fails the
    pass over these rows, whatever the later steps would skip.
    """
    raw = decisions.where(on_load_days(look_back(run_dates)) & (F.col("source") == FILTER_SOURCE))
    if strict:
        raw = raw.withColumn("matches", checked_string_array("matches"))
    reviews = dequeued.where(F.col("decision").isin(*REVIEW_DECISIONS) & F.col("site_code").isin(*KNOWN_SITES))
    return run_dates_of(timed(raw), run_dates), run_dates_of(reviews, run_dates)


def run_inputs(
    decisions: DataFrame, dequeued: DataFrame, run_dates: Sequence[dt.date | str], strict: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Normalised triggers and the :func:`day_reviews` of several run dates, tagged with ``run_date``.

    Each log is read once: what the fact load needs of it is stored, and its steps read that.
    """
    triggers, reviews = needed_rows(decisions, dequeued, run_dates, strict)
    return triggers_of(stored(triggers, "triggers"), strict=False), stored(day_reviews(reviews_of(reviews)), "reviews")


def hit_facts_for_dates(
    decisions: DataFrame, dequeued: DataFrame, run_dates: Sequence[dt.date | str], strict: bool = True
) -> DataFrame:
    """The union of the hit facts of several run dates, computed in one job.

    Each run date sees only its own load days (``R-1`` and ``R``), so the
    result equals running :func:`hit_facts` for every date separately; the
    rows of date ``R`` are exactly those with partition ``R``.
    """
    return hit_facts_from(*run_inputs(decisions, dequeued, run_dates, strict))


def hit_facts(
    decisions: DataFrame, dequeued: DataFrame, run_date: dt.date | str, strict: bool = True
) -> DataFrame:
    """The hit facts of run date ``D`` (see the module docstring)."""
    return hit_facts_for_dates(decisions, dequeued, [run_date], strict)


def malformed_triggers(decisions: DataFrame, run_dates: Sequence[dt.date | str]) -> DataFrame:
    """Filter triggers of the run dates' look-back whose ``matches`` is not a JSON string array.

    These are the rows a lenient fact load treats as matching no filter; they
    keep their load day and raw text for inspection.
    """
    rows = decisions.where(on_load_days(look_back(run_dates)) & (F.col("source") == FILTER_SOURCE))
    return rows.where(F.col("matches").isNotNull() & json_string_array("matches", strict=False).isNull())
