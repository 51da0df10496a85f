"""Review-side reports: latency, backlog, sessions and outcome mixes.

Reports over hit facts take the facts as a DataFrame (one run date or the
union of several, see :func:`~modmetrics.plans.facts.hit_facts_for_dates`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modmetrics.config import FILTER_SOURCE, KNOWN_SITES, MODERATED_DECISIONS, REVIEW_DECISIONS, as_date
from modmetrics.functions import local_date, received_utc, wall_micros
from modmetrics.functions.tokens import token_field
from modmetrics.operators import asof_join
from modmetrics.operators.groups import all_not_null, explode_tokens
from modmetrics.plans.facts import auto_rejects, filter_triggers, moderator_reviews, reviews_of, triggers_of
from modmetrics.sources.scan import on_load_days

HOUR_MICROS = 3_600_000_000


def _n(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def orphan_reviews(decisions: DataFrame, dequeued: DataFrame, run_date) -> DataFrame:
    """Reviews on local day D with no earlier filter trigger in the look-back, per site."""
    d = as_date(run_date)
    reviews = (
        moderator_reviews(dequeued, d)
        .where(F.col("site_code").isin(*KNOWN_SITES) & (local_date("review_local") == F.lit(d)))
        .select("ad_id", "site_code", "review_utc")
        .distinct()
    )
    triggers = filter_triggers(decisions, d).where(F.col("filter_decision").isin(*MODERATED_DECISIONS)).select(
        "ad_id", "site_code", "trigger_utc"
    )
    matched = asof_join(reviews, triggers, ["ad_id", "site_code"], "review_utc", "trigger_utc")
    total = reviews.groupBy("site_code").agg(F.count(F.lit(1)).cast("bigint").alias("reviews"))
    hit = matched.groupBy("site_code").agg(F.count(F.lit(1)).cast("bigint").alias("matched"))
    j = total.join(hit, "site_code", "left").withColumn("matched", F.coalesce("matched", F.lit(0)).cast("bigint"))
    return j.select(
        "site_code",
        "reviews",
        "matched",
        (F.col("reviews") - F.col("matched")).alias("orphans"),
        ((F.col("reviews") - F.col("matched")) / F.col("reviews")).alias("orphan_share"),
    )


def review_latencies(facts: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Distinct reviews of hit facts with their whole minutes from trigger to review."""
    cols = ["ad_id", "site_code", "moderator_decision_timestamp", "date_diff_min", *extra]
    return (
        facts.where(F.col("date_diff_min").isNotNull())
        .select(*cols)
        .distinct()
        .withColumn("minutes", F.col("date_diff_min").cast("bigint"))
    )


def exact_percentiles(values: DataFrame, keys: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Exact lower percentiles: the smallest value with at least p% of the group at or below it.

    Values are counted per distinct value first, so each group sorts only its
    distinct values (bounded by the value range), never all its rows.
    """
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value)
    cum = counts.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(*keys))
    )
    aggs = [
        F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * p, F.col(value))).alias(name)
        for name, p in percents.items()
    ]
    return cum.groupBy(*keys).agg(*aggs)


def review_latency_by_site(facts: DataFrame) -> DataFrame:
    """Exact p50/p90/p99, max and mean minutes from trigger to review per site."""
    lat = review_latencies(facts)
    base = lat.groupBy("site_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.max("minutes").cast("bigint").alias("max_minutes"),
        F.avg("minutes").alias("mean_minutes"),
    )
    pct = exact_percentiles(lat, ["site_code"], "minutes", {"p50": 50, "p90": 90, "p99": 99})
    return base.join(pct, "site_code").select(
        "site_code", "reviews", F.col("p50").cast("bigint"), F.col("p90").cast("bigint"),
        F.col("p99").cast("bigint"), "max_minutes", "mean_minutes",
    )


def review_sla_breaches(facts: DataFrame, limit_minutes: int = 60) -> DataFrame:
    """Share of reviews slower than ``limit_minutes`` per site, local day and hour."""
    lat = review_latencies(facts, ["hours", "year", "month", "day"])
    return lat.groupBy("site_code", "year", "month", "day", "hours").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        _n(F.col("minutes") > limit_minutes).alias("breaches"),
    ).withColumn("breach_share", F.col("breaches") / F.col("reviews"))


def approx_review_latency_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 per site and local day from mergeable sketches.

    Ranks are within ``1/accuracy`` of the group size of the exact ones.
    """
    lat = review_latencies(facts, ["year", "month", "day"])
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    agg = lat.groupBy("site_code", "year", "month", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"), q.alias("_q")
    )
    return agg.select(
        "site_code", "year", "month", "day", "reviews",
        *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    )


def _premoderate_triggers(decisions: DataFrame, loads: list[dt.date]) -> DataFrame:
    return triggers_of(decisions.where(on_load_days(loads))).where(
        (F.col("filter_decision") == "premoderate") & F.col("site_code").isin(*KNOWN_SITES)
    )


def unreviewed_triggers(decisions: DataFrame, dequeued: DataFrame, run_date, within_hours: int = 24) -> DataFrame:
    """Premoderate triggers on local day D with no review of the ad within ``within_hours``."""
    d = as_date(run_date)
    t = (
        _premoderate_triggers(decisions, [d - dt.timedelta(days=1), d])
        .where(local_date("trigger_local") == F.lit(d))
        .groupBy("ad_id", "site_code", "trigger_utc")
        .agg(F.min("trigger_local").alias("trigger_local"), F.min("filters").alias("filters"))
    )
    loads = [d + dt.timedelta(days=k) for k in range(-1, 3)]
    reviews = reviews_of(dequeued.where(on_load_days(loads)))
    r = reviews.select("ad_id", "site_code", F.col("review_utc").alias("next_review"))
    nxt = asof_join(
        t.select("ad_id", "site_code", "trigger_utc"), r, ["ad_id", "site_code"], "trigger_utc", "next_review",
        direction="forward",
    )
    in_time = nxt.where(
        wall_micros("next_review") - wall_micros("trigger_utc") <= F.lit(within_hours * HOUR_MICROS)
    ).select("ad_id", "site_code", "trigger_utc")
    return t.join(in_time, ["ad_id", "site_code", "trigger_utc"], "left_anti").select(
        "ad_id", "site_code", "trigger_utc", "trigger_local", "filters"
    )


def review_queue_backlog_hourly(decisions: DataFrame, dequeued: DataFrame, run_date) -> DataFrame:
    """Distinct ads waiting for review at the end of each UTC hour of day D, per site.

    An ad waits at hour end ``h`` when it has a premoderate trigger at ``t`` with
    ``h-24h <= t < h`` and no review in ``(t, h)``.  Each trigger is expanded to
    the (at most 24) hour ends it is pending at, using the first review after it.
    """
    d = as_date(run_date)
    loads = [d + dt.timedelta(days=k) for k in range(-1, 3)]
    t = _premoderate_triggers(decisions, loads).select("ad_id", "site_code", "trigger_utc")
    reviews = reviews_of(dequeued.where(on_load_days(loads)))
    r = reviews.select("ad_id", "site_code", F.col("review_utc").alias("next_review"))
    nxt = asof_join(t, r, ["ad_id", "site_code"], "trigger_utc", "next_review", direction="forward")
    t_all = t.where(F.col("trigger_utc").isNotNull()).join(
        nxt.select("ad_id", "site_code", "trigger_utc", "next_review").distinct(),
        ["ad_id", "site_code", "trigger_utc"],
        "left",
    )
    h0 = dt.datetime(d.year, d.month, d.day)
    base = F.lit((h0 - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1))
    rel = wall_micros("trigger_utc") - base
    k_lo = F.floor(rel / F.lit(HOUR_MICROS)) + 1
    k_hi = F.floor((rel + F.lit(24 * HOUR_MICROS)) / F.lit(HOUR_MICROS))
    k_rev = F.floor((wall_micros("next_review") - base) / F.lit(HOUR_MICROS))
    lo = F.greatest(k_lo, F.lit(1))
    hi = F.least(k_hi, F.lit(24), F.coalesce(k_rev, F.lit(24)))
    pending = t_all.where(lo <= hi).select(
        "ad_id", "site_code", F.explode(F.sequence(lo, hi)).alias("k")
    )
    counts = pending.groupBy("site_code", "k").agg(F.count_distinct("ad_id").cast("bigint").alias("pending"))
    grid = t.select("site_code").distinct().withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(24))))
    j = grid.join(counts, ["site_code", "k"], "left")
    return j.select(
        "site_code",
        (F.lit(h0.isoformat(sep=" ")).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("k"))).alias(
            "hour_end_utc"
        ),
        F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending"),
    )


def ad_moderation_sessions(decisions: DataFrame, dequeued: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions of each ad: triggers and reviews split by quiet gaps over ``gap_minutes``.

    Events are dealt once, by ad and hour, so a very active ad spreads over many
    tasks; repeats are dropped and runs of events without a gap are formed inside
    each hour.  Runs of neighbouring hours are then joined where no gap lies between
    them.  An ad has few runs an hour however many events it has.
    """
    trig = decisions.where(F.col("source") == FILTER_SOURCE).select(
        "ad_id", "site_code", received_utc("received").alias("t"), F.lit(None).cast("string").alias("review"),
        F.struct(*decisions.columns).alias("trigger"), F.lit(None).cast(dequeued.schema).alias("reviewed"),
    )
    rev = dequeued.select(
        F.col("ad_id").cast("string").alias("ad_id"), "site_code", F.col("received_ts").alias("t"),
        F.col("decision").alias("review"),
        F.lit(None).cast(decisions.schema).alias("trigger"), F.struct(*dequeued.columns).alias("reviewed"),
    )
    key = ["ad_id", "site_code"]
    events = (
        trig.unionByName(rev)
        .where(F.col("ad_id").isNotNull() & F.col("site_code").isNotNull() & F.col("t").isNotNull())
        .withColumn("hour", F.floor(wall_micros("t") / HOUR_MICROS))
        .repartition(*key, "hour")
        .distinct()
    )
    last_review = F.max(F.when(F.col("reviewed").isNotNull(), F.struct("t", "review"))).alias("last_review")
    instants = events.groupBy(*key, "hour", "t").agg(
        F.count("trigger").alias("triggers"), F.count("reviewed").alias("reviews"), last_review
    )

    def run_start(first: Column, last: Column, order: Window) -> Column:
        """Start of the run that a row belongs to: the latest one not close to the row before."""
        before = F.lag(last).over(order)
        apart = before.isNull() | (wall_micros(first) - wall_micros(before) > gap_minutes * 60_000_000)
        return F.when(apart, first)

    def joined(rows: DataFrame, by: list[str], first: str, last: str, name: str) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(first)
        return (
            rows.withColumn("_start", run_start(F.col(first), F.col(last), order))
            .withColumn(name, F.max("_start").over(order))
            .groupBy(*by, name)
            .agg(
                F.max(last).alias("session_end"),
                F.sum("triggers").alias("triggers"),
                F.sum("reviews").alias("reviews"),
                F.max("last_review").alias("last_review"),
            )
        )

    runs = joined(instants, [*key, "hour"], "t", "t", "run_start")
    return joined(runs, key, "run_start", "session_end", "session_start").withColumn(
        "last_review", F.col("last_review.review")
    )


def repeat_offender_ads(dequeued: DataFrame, min_days: int = 3) -> DataFrame:
    """Ads moderators rejected on at least ``min_days`` distinct UTC dates."""
    rej = dequeued.where(
        (F.col("decision") == "reject") & F.col("ad_id").isNotNull() & F.col("site_code").isNotNull()
    ).distinct()
    agg = rej.groupBy("ad_id", "site_code").agg(
        F.count_distinct(F.to_date("received_ts")).cast("bigint").alias("reject_days"),
        F.count(F.lit(1)).cast("bigint").alias("rejects"),
        F.min("received_ts").alias("first_reject"),
        F.max("received_ts").alias("last_reject"),
    )
    return agg.where(F.col("reject_days") >= min_days)


def auto_reject_counts_by_hour(decisions: DataFrame, run_date) -> DataFrame:
    """Ads and hits each filter version auto-rejected on local day D, by site and local hour."""
    rejected = auto_rejects(filter_triggers(decisions, run_date), run_date)
    return explode_tokens(rejected, "filters", ["ad_id", "site_code", "hours"]).groupBy(
        "site_code", "filter_id", "filter_version", "hours"
    ).agg(
        F.count_distinct("ad_id").cast("bigint").alias("ads"),
        F.count(F.lit(1)).cast("bigint").alias("hits"),
    )


def auto_reject_reversals(decisions: DataFrame, dequeued: DataFrame) -> DataFrame:
    """How often the next review of an auto-rejected ad accepts it, per site and filter version.

    An auto-reject is answered by the earliest later review of its ad, however late.
    A filter version named twice by one auto-reject counts once.
    """
    key = ["ad_id", "site_code"]
    rejects = (
        triggers_of(decisions, strict=False)
        .where((F.col("filter_decision") == "reject") & all_not_null([*key, "trigger_utc"]))
        .select(*key, "trigger_utc", "matches", "filters")
        .distinct()
    )
    answers = reviews_of(dequeued).groupBy(*key, "review_utc").agg(F.min("moderator_decision").alias("answer"))
    answered = asof_join(rejects, answers, key, "trigger_utc", "review_utc", direction="forward")
    both = rejects.select("site_code", "filters", F.lit(None).cast("string").alias("answer")).unionByName(
        answered.select("site_code", "filters", "answer")
    )
    version = F.transform(
        "filters", lambda t: F.struct(token_field(t, 1).alias("filter_id"), token_field(t, 2).alias("filter_version"))
    )
    counts = (
        both.select("site_code", "answer", F.explode(F.array_distinct(version)).alias("version"))
        .groupBy("site_code", "version.filter_id", "version.filter_version")
        .agg(
            _n(F.col("answer").isNull()).alias("auto_rejects"),
            _n(F.col("answer").isNotNull()).alias("reviewed"),
            _n(F.col("answer") == "accept").alias("reversed"),
        )
    )
    return counts.withColumn("reversed_share", F.try_divide("reversed", "reviewed"))


def filter_switch_off_impact(facts: DataFrame) -> DataFrame:
    """What switching each filter off would save and lose, per site.

    ``reviews_saved`` are reviews that no other filter asked for; ``rejected_ads_lost``
    are ads whose every rejection rests on this filter alone.  Facts without an ad or
    a filter id are ignored.
    """
    facts = facts.where(all_not_null(["ad_id", "filter_id"]))
    event = [
        "ad_id", "site_code", "moderator_decision", "trigger_timestamp", "moderator_decision_timestamp", "filter_legacy",
    ]
    # Both sets hold filter ids, so the filter catalogue bounds them.
    filters = F.collect_set("filter_id").alias("filters")
    events = facts.where(F.col("moderator_decision").isin(*REVIEW_DECISIONS)).groupBy(*event).agg(filters)
    ads = facts.where(F.col("moderator_decision").isin("reject", "autoreject")).groupBy("ad_id", "site_code").agg(filters)

    def per_filter(rows: DataFrame, is_review: int) -> DataFrame:
        alone = F.size("filters") == 1
        return rows.select("site_code", F.explode("filters").alias("filter_id"), alone.alias("alone"), F.lit(is_review).alias("is_review"))

    review = F.col("is_review") == 1
    return per_filter(events, 1).unionByName(per_filter(ads, 0)).groupBy("site_code", "filter_id").agg(
        _n(review).alias("reviews"),
        _n(review & F.col("alone")).alias("reviews_saved"),
        _n(~review).alias("rejected_ads"),
        _n(~review & F.col("alone")).alias("rejected_ads_lost"),
    )


def filter_edit_ratio(facts: DataFrame) -> DataFrame:
    """Share of reviews after each filter version's trigger that were edits (and rejects)."""
    reviewed = facts.where(F.col("moderator_decision").isin(*REVIEW_DECISIONS))
    md = F.col("moderator_decision")
    return reviewed.groupBy("site_code", "filter_id", "filter_version").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        _n(md == "edit").alias("edits"),
        _n(md == "reject").alias("rejects"),
    ).select(
        "site_code", "filter_id", "filter_version", "reviews", "edits", "rejects",
        (F.col("edits") / F.col("reviews")).alias("edit_ratio"),
        (F.col("rejects") / F.col("reviews")).alias("reject_ratio"),
    )


def moderator_agreement_matrix(facts: DataFrame) -> DataFrame:
    """Trigger outcomes: the filters' combined decision against the moderator's, per site."""
    event_cols = [
        "ad_id", "site_code", "trigger_timestamp", "moderator_decision_timestamp",
        "moderator_decision", "filter_decision",
    ]
    per_event = facts.groupBy(*event_cols).agg(F.count(F.lit(1)).alias("_facts"))
    return per_event.groupBy("site_code", "filter_decision", "moderator_decision").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.sum("_facts").cast("bigint").alias("facts"),
    )


def filter_precision_trend(facts: DataFrame, z: float = 1.96) -> DataFrame:
    """Moderator-confirmed precision per filter version and local day, with a Wilson lower bound."""
    reviewed = facts.where(F.col("moderator_decision").isin(*REVIEW_DECISIONS))
    agg = reviewed.groupBy("site_code", "filter_id", "filter_version", "year", "month", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviewed"),
        _n(F.col("moderator_decision") == "reject").alias("confirmed"),
    )
    n = F.col("reviewed").cast("double")
    p = F.col("confirmed") / n
    zz = F.lit(z * z)
    wilson = (p + zz / (2 * n) - F.lit(z) * F.sqrt(p * (1 - p) / n + zz / (4 * n * n))) / (1 + zz / n)
    return agg.select(
        "site_code", "filter_id", "filter_version", "year", "month", "day", "reviewed", "confirmed",
        p.alias("confirmed_share"), wilson.alias("wilson_low"),
    )
