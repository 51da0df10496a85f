"""Entry points: one function per job or report, taking ``(spark, root)``.

``root`` is the folder holding the three input logs (``decisions``,
``dequeued``, ``verdicts``, each a Parquet file or a day-partitioned tree).
Run parameters are optional keyword arguments; when left out they come from
the session (``spark.modmetrics.runDate``, ``spark.modmetrics.startDate``,
``spark.modmetrics.endDate``) and default to the sample run date.  Jobs that
store tables write them under ``spark.modmetrics.workDir`` or the session's
shared checkpoint folder, in a fresh folder per call, and return what they
stored.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modmetrics import config, operators, streaming
from modmetrics.plans import (
    activity,
    audits,
    catalog,
    dashboard,
    facts,
    model,
    overlap,
    pairing,
    promotion,
    refresh,
    reliability,
    restatement,
    reviews,
    scores,
)
from modmetrics.sources.scan import EventLogs
from modmetrics.sources.scan import scan_day as _scan_day
from modmetrics.sources.scan import scan_trailing_days as _scan_trailing_days
from modmetrics.sources.tables import replace_load_days


def _logs(spark: SparkSession, root: str) -> EventLogs:
    return EventLogs.at(spark, root)


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    logs = _logs(spark, root)
    return logs.read_decisions(spark), logs.read_dequeued(spark), logs.read_verdicts(spark)


def _out(spark: SparkSession, out_root: str | None, label: str) -> str:
    return out_root or config.fresh_dir(spark, label)


def _tables(spark: SparkSession, out_root: str | None = None) -> refresh.Warehouse:
    """Tables in a folder, by default in a new one."""
    return refresh.Warehouse(spark, _out(spark, out_root, "warehouse"))


def _new_database(spark: SparkSession) -> refresh.Warehouse:
    """Tables in a database of the catalogue that no other run uses."""
    return refresh.Warehouse(spark, database=f"modmetrics_{uuid.uuid4().hex}")


# -- scans --------------------------------------------------------------------
def scan_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Every decisions row with the declared schema (load-day columns stay text)."""
    return _logs(spark, root).read_decisions(spark)


def scan_day(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Verdicts loaded on the run date."""
    return _scan_day(_logs(spark, root).read_verdicts(spark), config.run_date(spark, run_date))


def scan_trailing_days(
    spark: SparkSession, root: str, run_date: dt.date | str | None = None, n: int = 2
) -> DataFrame:
    """Reviews loaded on the run date and the ``n`` days before it."""
    return _scan_trailing_days(_logs(spark, root).read_dequeued(spark), config.run_date(spark, run_date), n)


# -- stages of the fact load --------------------------------------------------
def filter_triggers(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Normalised filter triggers of load days D-1 and D."""
    decisions, _, _ = _inputs(spark, root)
    return facts.filter_triggers(decisions, config.run_date(spark, run_date)).select(*facts.TRIGGER_COLUMNS)


def moderator_reviews(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Accept, edit and reject reviews of load days D-1 and D with UTC and local times."""
    _, dequeued, _ = _inputs(spark, root)
    return facts.moderator_reviews(dequeued, config.run_date(spark, run_date)).select(*facts.REVIEW_COLUMNS)


def auto_rejects(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Filter triggers that rejected an ad outright on site-local day D."""
    decisions, _, _ = _inputs(spark, root)
    d = config.run_date(spark, run_date)
    return facts.auto_rejects(facts.filter_triggers(decisions, d), d)


def direct_hits(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Filter hits from the filters' own verdicts of day D."""
    _, _, verdicts = _inputs(spark, root)
    return scores.direct_hits(verdicts, config.run_date(spark, run_date)).select(*scores.HIT_COLUMNS)


def nested_hits(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Filter hits nested in other producers' verdicts of day D."""
    _, _, verdicts = _inputs(spark, root)
    return scores.nested_hits(verdicts, config.run_date(spark, run_date)).select(*scores.HIT_COLUMNS)


# -- the four daily tables ----------------------------------------------------
def hit_facts(
    spark: SparkSession, root: str, run_date: dt.date | str | None = None, out_root: str | None = None
) -> DataFrame:
    """Compute the hit facts of D, replace partition D of the stored table, return it."""
    d = config.run_date(spark, run_date)
    decisions, dequeued, _ = _inputs(spark, root)
    table = _tables(spark, out_root).table("hit_facts")
    table.replace_days(facts.hit_facts(decisions, dequeued, d), [d])
    return table.read([d])


def hit_facts_lenient(
    spark: SparkSession, root: str, run_date: dt.date | str | None = None, out_root: str | None = None
) -> DataFrame:
    """Hit facts that survive malformed token arrays.

    A trigger whose ``matches`` is not a JSON array still pairs with reviews
    (hiding older triggers) but yields no rows; such triggers are written to
    ``hit_facts_quarantine`` with their load day and raw text.
    """
    d = config.run_date(spark, run_date)
    decisions, dequeued, _ = _inputs(spark, root)
    out = _out(spark, out_root, "hit_facts")
    replace_load_days(
        facts.malformed_triggers(decisions, [d]), f"{out}/hit_facts_quarantine", [d - dt.timedelta(days=1), d]
    )
    table = refresh.Warehouse(spark, out).table("hit_facts")
    table.replace_days(facts.hit_facts(decisions, dequeued, d, strict=False), [d])
    return table.read([d])


def redundancy_score(
    spark: SparkSession, root: str, run_date: dt.date | str | None = None, out_root: str | None = None
) -> DataFrame:
    """Score every filter token of day D, replace partition D of the stored table, return it."""
    d = config.run_date(spark, run_date)
    decisions, _, verdicts = _inputs(spark, root)
    table = _tables(spark, out_root).table("redundancy_score")
    table.replace_days(scores.redundancy_score(decisions, verdicts, d), [d])
    return table.read([d])


def decision_counts(
    spark: SparkSession, root: str, run_date: dt.date | str | None = None, out_root: str | None = None
) -> DataFrame:
    """Store the facts of D, count them from the stored partition, store and return the counts."""
    d = config.run_date(spark, run_date)
    decisions, dequeued, _ = _inputs(spark, root)
    wh = _tables(spark, out_root)
    facts_t, counts_t = wh.table("hit_facts"), wh.table("decision_counts")
    facts_t.replace_days(facts.hit_facts(decisions, dequeued, d), [d])
    counts_t.replace_days(dashboard.decision_counts(facts_t.read([d])), [d])
    return counts_t.read([d])


def fp_samples(
    spark: SparkSession, root: str, run_date: dt.date | str | None = None, out_root: str | None = None
) -> DataFrame:
    """Store the facts of D-2..D, then write and return the sample snapshot of D."""
    d = config.run_date(spark, run_date)
    decisions, dequeued, _ = _inputs(spark, root)
    wh = _tables(spark, out_root)
    window = refresh.sample_window(d)
    wh.table("hit_facts").replace_days(facts.hit_facts_for_dates(decisions, dequeued, window), window)
    refresh.write_fp_snapshot(wh, d)
    return wh.table("fp_samples").read()


def coverage_pct(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Share of each token's confirmed detections that something else also caught."""
    decisions, _, verdicts = _inputs(spark, root)
    return scores.coverage_pct(scores.redundancy_score(decisions, verdicts, config.run_date(spark, run_date)))


def precision_pct(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Percentage of each token's hits that fell on ads moderation rejected."""
    decisions, _, verdicts = _inputs(spark, root)
    return scores.precision_pct(scores.redundancy_score(decisions, verdicts, config.run_date(spark, run_date)))


def redundancy_score_scorer_on_hit(
    spark: SparkSession, root: str, run_date: dt.date | str | None = None
) -> DataFrame:
    """Redundancy score with the scorer test made on each hit's own ad."""
    decisions, _, verdicts = _inputs(spark, root)
    return scores.redundancy_score(decisions, verdicts, config.run_date(spark, run_date), scorer_on_hit=True)


def redundancy_score_all_paths(
    spark: SparkSession, root: str, run_date: dt.date | str | None = None
) -> DataFrame:
    """Redundancy score reading nested matches at any index under either key spelling."""
    decisions, _, verdicts = _inputs(spark, root)
    return scores.redundancy_score(decisions, verdicts, config.run_date(spark, run_date), all_paths=True)


def weekly_redundancy_rollup(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Seven-day roll-up of the redundancy score per site and token."""
    decisions, _, verdicts = _inputs(spark, root)
    return scores.weekly_redundancy_rollup(decisions, verdicts, config.run_date(spark, run_date))


def scorer_filter_agreement(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """For ads rejected on D: flagged by the filters, the scorer, both or neither, per site."""
    decisions, _, verdicts = _inputs(spark, root)
    return scores.scorer_filter_agreement(decisions, verdicts, config.run_date(spark, run_date))


# -- scheduled runs and table maintenance --------------------------------------
def daily_refresh(
    spark: SparkSession, root: str, run_date: dt.date | str | None = None, out_root: str | None = None
) -> DataFrame:
    """One scheduled run: store all four tables for D; rows written per table and day."""
    return refresh.daily_refresh(_tables(spark, out_root), _logs(spark, root), config.run_date(spark, run_date))


def refresh_restart(
    spark: SparkSession, root: str, run_date: dt.date | str | None = None, out_root: str | None = None,
    stopped_after: int = 2,
) -> DataFrame:
    """Rerun a refresh of D that stopped after ``stopped_after`` steps, to completion."""
    d = config.run_date(spark, run_date)
    logs, wh = _logs(spark, root), _tables(spark, out_root)
    refresh.daily_refresh(wh, logs, d, steps=stopped_after)
    return refresh.daily_refresh(wh, logs, d)


def backfill_range(
    spark: SparkSession, root: str, start: dt.date | str | None = None, end: dt.date | str | None = None,
    out_root: str | None = None,
) -> DataFrame:
    """Recompute the daily tables for every date of a range in one job."""
    s, e = config.date_range(spark, start, end)
    return refresh.backfill_range(_tables(spark, out_root), _logs(spark, root), s, e)


def late_day_restatement(
    spark: SparkSession, root: str, run_date: dt.date | str | None = None, out_root: str | None = None
) -> DataFrame:
    """Restate the stored fact days that the rows loaded on D change; one row per day restated."""
    decisions, dequeued, _ = _inputs(spark, root)
    return restatement.restate_late_days(_tables(spark, out_root), decisions, dequeued, config.run_date(spark, run_date))


def fp_samples_run_sequence(
    spark: SparkSession, root: str, start: dt.date | str | None = None, end: dt.date | str | None = None
) -> DataFrame:
    """Snapshot table after daily snapshot runs from start to end with the date-wise purge."""
    s, e = config.date_range(spark, start, end)
    return refresh.fp_samples_run_sequence(_tables(spark), _logs(spark, root), s, e)


def fp_samples_componentwise_purge(
    spark: SparkSession, root: str, start: dt.date | str | None = None, end: dt.date | str | None = None
) -> DataFrame:
    """Snapshot table after daily runs with the original component-wise purge."""
    s, e = config.date_range(spark, start, end)
    return refresh.fp_samples_run_sequence(_tables(spark), _logs(spark, root), s, e, componentwise=True)


def named_tables_dashboard(
    spark: SparkSession, root: str, run_date: dt.date | str | None = None, database: str | None = None
) -> DataFrame:
    """Refresh the tables of a database for D, then read the filter dashboard from them by name."""
    d = config.run_date(spark, run_date)
    wh = refresh.Warehouse(spark, database=database) if database else _new_database(spark)
    refresh.daily_refresh(wh, _logs(spark, root), d)
    return refresh.filter_dashboard(wh, d)


def named_partition_inventory(
    spark: SparkSession, root: str, start: dt.date | str | None = None, end: dt.date | str | None = None
) -> DataFrame:
    """The partitions that the catalogue lists after a refresh for every date from start to end."""
    s, e = config.date_range(spark, start, end, default_days=4)  # one more than a sample covers
    wh = _new_database(spark)
    for d in config.days_between(s, e):
        refresh.daily_refresh(wh, _logs(spark, root), d)
    return refresh.named_partition_inventory(wh)


def append_partitions(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Append the samples of D-1 and then of D to an empty snapshot table, without purging."""
    d = config.run_date(spark, run_date)
    decisions, dequeued, _ = _inputs(spark, root)
    wh = _tables(spark)
    days = refresh.sample_window(d - dt.timedelta(days=1)) + [d]
    facts_t, samples_t = wh.table("hit_facts"), wh.table("fp_samples")
    facts_t.replace_days(facts.hit_facts_for_dates(decisions, dequeued, days), days)
    for r in (d - dt.timedelta(days=1), d):
        samples_t.append(dashboard.fp_samples(facts_t.read(refresh.sample_window(r))))
    return samples_t.read()


def replace_day(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Write the facts of D, then D+1, then D again, each replacing only its partition."""
    d = config.run_date(spark, run_date)
    decisions, dequeued, _ = _inputs(spark, root)
    table = _tables(spark).table("hit_facts")
    for r in (d, d + dt.timedelta(days=1), d):
        table.replace_days(facts.hit_facts(decisions, dequeued, r), [r])
    return table.read()


# -- data-quality audits -------------------------------------------------------
def input_validation(
    spark: SparkSession, root: str, run_date: dt.date | str | None = None, out_root: str | None = None
) -> DataFrame:
    """Check load day D of the three logs; store clean and quarantined rows; count rows per reason."""
    d = config.run_date(spark, run_date)
    decisions, dequeued, verdicts = _inputs(spark, root)
    tagged = audits.validation_reasons(decisions, dequeued, verdicts, d)
    out = _out(spark, out_root, "validation")
    for name, rows in tagged.items():
        cols = [c for c in rows.columns if c not in ("reason", "_n", "_copies")]
        clean = rows.where(F.col("reason") == "valid").select(*cols)
        bad = audits.expand_copies(rows.where(F.col("reason") != "valid"))
        replace_load_days(clean, f"{out}/clean/{name}", [d])
        replace_load_days(bad, f"{out}/quarantine/{name}", [d])
    return audits.input_validation_counts(tagged)


def token_decode_audit(spark: SparkSession, root: str) -> DataFrame:
    """Distinct filter tokens with their id, field count and occurrences."""
    return audits.token_decode_audit(_logs(spark, root).read_decisions(spark))


def received_text_audit(spark: SparkSession, root: str) -> DataFrame:
    """Formats of the received time text per load day."""
    return audits.received_text_audit(_logs(spark, root).read_decisions(spark))


def site_code_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw site codes per log and what normalising them would recover."""
    return audits.site_code_audit(*_inputs(spark, root))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows per log, load day and days of lag behind their event."""
    decisions, dequeued, _ = _inputs(spark, root)
    return audits.late_arrival_profile(decisions, dequeued)


def duplicate_event_profile(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows per log and load day."""
    return audits.duplicate_event_profile(*_inputs(spark, root))


def nested_path_usage(spark: SparkSession, root: str) -> DataFrame:
    """Where nested filter matches sit inside other producers' verdicts, per load day."""
    return audits.nested_path_usage(_logs(spark, root).read_verdicts(spark))


def verdict_rule_mix(spark: SparkSession, root: str) -> DataFrame:
    """Rule engines firing with the filters, per load day."""
    return audits.verdict_rule_mix(_logs(spark, root).read_verdicts(spark))


def input_log_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Whether the logs behind the facts and those behind the score report the same hits and rejections."""
    return audits.input_log_agreement(*_inputs(spark, root))


# -- activity --------------------------------------------------------------------
def site_daily_summary(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """One line per site for local day D."""
    decisions, dequeued, _ = _inputs(spark, root)
    return activity.site_daily_summary(decisions, dequeued, config.run_date(spark, run_date))


def heavy_hitter_ads(spark: SparkSession, root: str) -> DataFrame:
    """The five ads triggering the filters most per site and load day."""
    return activity.heavy_hitter_ads(_logs(spark, root).read_decisions(spark))


def top_filters_per_site(spark: SparkSession, root: str) -> DataFrame:
    """The ten filters with most hits per site and load day."""
    return activity.top_filters_per_site(_logs(spark, root).read_decisions(spark))


def hourly_trigger_volume_local(spark: SparkSession, root: str) -> DataFrame:
    """Filter triggers per site, local date and local hour."""
    return activity.hourly_trigger_volume_local(_logs(spark, root).read_decisions(spark))


def daily_trigger_trend_7d(spark: SparkSession, root: str) -> DataFrame:
    """Daily hits per site and filter with a trailing seven-day mean."""
    return activity.daily_trigger_trend_7d(_logs(spark, root).read_decisions(spark))


def trigger_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Site-days whose trigger volume departs sharply from the previous two weeks."""
    return activity.trigger_volume_anomalies(_logs(spark, root).read_decisions(spark))


def cross_site_filters(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Filters active on several sites on load day D."""
    return activity.cross_site_filters(_logs(spark, root).read_decisions(spark), config.run_date(spark, run_date))


def dormant_filters(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Filters that fired in the previous week but not on day D."""
    return activity.dormant_filters(_logs(spark, root).read_decisions(spark), config.run_date(spark, run_date))


# -- reviews -------------------------------------------------------------------------
def _facts(spark: SparkSession, root: str, dates) -> DataFrame:
    decisions, dequeued, _ = _inputs(spark, root)
    return facts.hit_facts_for_dates(decisions, dequeued, dates)


def orphan_reviews(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Reviews on local day D with no earlier trigger in the look-back, per site."""
    decisions, dequeued, _ = _inputs(spark, root)
    return reviews.orphan_reviews(decisions, dequeued, config.run_date(spark, run_date))


def review_latency_by_site(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Exact latency percentiles per site on local day D."""
    return reviews.review_latency_by_site(_facts(spark, root, [config.run_date(spark, run_date)]))


def review_sla_breaches(
    spark: SparkSession, root: str, start: dt.date | str | None = None, end: dt.date | str | None = None
) -> DataFrame:
    """Share of reviews slower than an hour, per site, local day and hour, over a range."""
    s, e = config.date_range(spark, start, end)
    return reviews.review_sla_breaches(_facts(spark, root, config.days_between(s, e)))


def approx_review_latency_quantiles(
    spark: SparkSession, root: str, start: dt.date | str | None = None, end: dt.date | str | None = None
) -> DataFrame:
    """Approximate latency percentiles per site and local day over a range."""
    s, e = config.date_range(spark, start, end)
    return reviews.approx_review_latency_quantiles(_facts(spark, root, config.days_between(s, e)))


def unreviewed_triggers(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Premoderate triggers on local day D that nobody reviewed within 24 hours."""
    decisions, dequeued, _ = _inputs(spark, root)
    return reviews.unreviewed_triggers(decisions, dequeued, config.run_date(spark, run_date))


def review_queue_backlog_hourly(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Ads waiting for review at the end of each UTC hour of day D, per site."""
    decisions, dequeued, _ = _inputs(spark, root)
    return reviews.review_queue_backlog_hourly(decisions, dequeued, config.run_date(spark, run_date))


def ad_moderation_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions of every ad over the whole logs."""
    decisions, dequeued, _ = _inputs(spark, root)
    return reviews.ad_moderation_sessions(decisions, dequeued)


def repeat_offender_ads(spark: SparkSession, root: str) -> DataFrame:
    """Ads rejected by moderators on at least three different days."""
    return reviews.repeat_offender_ads(_logs(spark, root).read_dequeued(spark))


def auto_reject_counts_by_hour(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Ads each filter version auto-rejected on local day D, by site and hour."""
    return reviews.auto_reject_counts_by_hour(_logs(spark, root).read_decisions(spark), config.run_date(spark, run_date))


def auto_reject_reversals(spark: SparkSession, root: str) -> DataFrame:
    """How often moderators later accept what a filter rejected on its own, over the whole logs."""
    decisions, dequeued, _ = _inputs(spark, root)
    return reviews.auto_reject_reversals(decisions, dequeued)


def filter_switch_off_impact(
    spark: SparkSession, root: str, start: dt.date | str | None = None, end: dt.date | str | None = None
) -> DataFrame:
    """Reviews saved and rejected ads lost if a filter were switched off, over a range of local days."""
    s, e = config.date_range(spark, start, end)
    return reviews.filter_switch_off_impact(_facts(spark, root, config.days_between(s, e)))


def filter_edit_ratio(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Share of reviews after each filter version's trigger that were edits, on local day D."""
    return reviews.filter_edit_ratio(_facts(spark, root, [config.run_date(spark, run_date)]))


def moderator_agreement_matrix(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Filters' combined decision against the moderator's, per site, on local day D."""
    return reviews.moderator_agreement_matrix(_facts(spark, root, [config.run_date(spark, run_date)]))


def filter_precision_trend(
    spark: SparkSession, root: str, start: dt.date | str | None = None, end: dt.date | str | None = None
) -> DataFrame:
    """Confirmed precision per filter version and local day over a range, with a Wilson bound."""
    s, e = config.date_range(spark, start, end)
    return reviews.filter_precision_trend(_facts(spark, root, config.days_between(s, e)))


def review_trigger_candidates_bounded(
    spark: SparkSession, root: str, start: dt.date | str | None = None, end: dt.date | str | None = None
) -> DataFrame:
    """Every filter trigger that competes for each review of a range of dates, ranked by nearness."""
    decisions, dequeued, _ = _inputs(spark, root)
    return pairing.trigger_candidates(decisions, dequeued, config.days_between(*config.date_range(spark, start, end)))


def late_fact_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """How far each day's published review pairs differ from those that complete logs give."""
    decisions, dequeued, _ = _inputs(spark, root)
    return pairing.late_fact_reconciliation(decisions, dequeued)


def repeat_review_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often two successive reviews of an unchanged ad agree, per site."""
    decisions, dequeued, _ = _inputs(spark, root)
    return pairing.repeat_review_agreement(decisions, dequeued)


def filter_reliability_em(
    spark: SparkSession, root: str, start: dt.date | str | None = None, end: dt.date | str | None = None
) -> DataFrame:
    """Precision of filters, scorer and moderators, estimated together over a range of dates."""
    days = config.days_between(*config.date_range(spark, start, end))
    return reliability.filter_reliability(_facts(spark, root, days), _logs(spark, root).read_verdicts(spark), days)


def filter_version_impact(spark: SparkSession, root: str) -> DataFrame:
    """Whether moderators confirm each new filter version more often than the one it replaced."""
    decisions, dequeued, _ = _inputs(spark, root)
    dates = pairing.load_dates(decisions, dequeued)
    last = max(pairing.load_dates(decisions), default=config.run_date(spark))
    versions = catalog.catalog_view(catalog.catalog_through(decisions, last))
    return promotion.filter_version_impact(versions, facts.hit_facts_for_dates(decisions, dequeued, dates))


def auto_reject_promotion_plan(
    spark: SparkSession, root: str, start: dt.date | str | None = None, end: dt.date | str | None = None
) -> DataFrame:
    """Reviews saved and good ads lost if filters rejected on their own, the most reliable first."""
    return promotion.auto_reject_promotion_plan(_facts(spark, root, config.days_between(*config.date_range(spark, start, end))))


def filter_combination_precision(
    spark: SparkSession, root: str, start: dt.date | str | None = None, end: dt.date | str | None = None, least_ads: int = 5
) -> DataFrame:
    """Two or three filters that moderators confirm more often together than each alone."""
    days = config.days_between(*config.date_range(spark, start, end))
    return promotion.filter_combination_precision(_facts(spark, root, days), least_ads)


# -- filter catalogue and overlap -------------------------------------------------------
def filter_catalog_upsert(
    spark: SparkSession, root: str, run_date: dt.date | str | None = None, out_root: str | None = None
) -> DataFrame:
    """Merge load day D into the stored filter catalogue and return it."""
    d = config.run_date(spark, run_date)
    return catalog.upsert_catalog(spark, _logs(spark, root).read_decisions(spark), _out(spark, out_root, "catalog"), d)


def new_filter_versions(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Filter versions first seen on UTC day D, with the version they replace."""
    d = config.run_date(spark, run_date)
    decisions = _logs(spark, root).read_decisions(spark)
    cat = catalog.catalog_view(catalog.catalog_through(decisions, d + dt.timedelta(days=4)))
    return catalog.new_filter_versions(cat, d)


def duplicate_filter_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Different filters whose bodies are equal after normalising."""
    return catalog.duplicate_filter_bodies(_logs(spark, root).read_decisions(spark))


def filter_cooccurrence_pairs(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """How often two filters match in the same trigger on load day D."""
    return overlap.filter_cooccurrence_pairs(
        _logs(spark, root).read_decisions(spark), config.run_date(spark, run_date)
    )


def filter_overlap_jaccard(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Exact weekly ad-set overlap of filter pairs."""
    return overlap.filter_overlap_jaccard(_logs(spark, root).read_decisions(spark), config.run_date(spark, run_date))


def approx_distinct_ads_per_filter(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct ads per filter and load day over the whole log."""
    return activity.approx_distinct_ads_per_filter(_logs(spark, root).read_decisions(spark))


def approx_filter_overlap(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Similar filter pairs by MinHash LSH over their weekly ad sets."""
    return overlap.approx_filter_overlap(_logs(spark, root).read_decisions(spark), config.run_date(spark, run_date))


def filter_redundancy_clusters(
    spark: SparkSession, root: str, run_date: dt.date | str | None = None, threshold: float = 0.8
) -> DataFrame:
    """Clusters of filters linked by strong ad-set overlap."""
    return overlap.filter_redundancy_clusters(
        _logs(spark, root).read_decisions(spark), config.run_date(spark, run_date), threshold
    )


def greedy_filter_set_cover(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Filters ordered by how many rejected ads each adds."""
    decisions, _, verdicts = _inputs(spark, root)
    return overlap.greedy_filter_set_cover(decisions, verdicts, config.run_date(spark, run_date))


def moderator_reject_model(
    spark: SparkSession, root: str, run_date: dt.date | str | None = None, start: dt.date | str | None = None
) -> DataFrame:
    """Train a reject model on the reviews before D and score the reviews of D."""
    d = config.run_date(spark, run_date)
    s = config.as_date(start) if start is not None else d - dt.timedelta(days=13)
    return model.moderator_reject_model(_facts(spark, root, config.days_between(s, d)), d)


# -- streaming -------------------------------------------------------------------
def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    base = config.fresh_dir(spark, label)
    return f"{base}/out", f"{base}/_checkpoint"


def stream_verdict_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct verdict delivered once from the verdicts stream."""
    out, chk = _stream_dirs(spark, "verdict_dedup")
    return streaming.verdict_dedup(spark, _logs(spark, root).verdicts, out, chk)


def stream_trigger_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly event-time hits and distinct ads per site and filter from the decisions stream."""
    out, chk = _stream_dirs(spark, "trigger_counts")
    return streaming.trigger_counts_hourly(spark, _logs(spark, root).decisions, out, chk)


def stream_auto_reject_alerts(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Ten-minute windows where one filter auto-rejected at least k ads on a site."""
    out, chk = _stream_dirs(spark, "alerts")
    return streaming.auto_reject_alerts(spark, _logs(spark, root).decisions, out, chk, k=k)


def stream_hit_facts(spark: SparkSession, root: str) -> DataFrame:
    """Hit facts maintained as the decision and review logs arrive."""
    base = config.fresh_dir(spark, "stream_facts")
    return streaming.hit_facts_stream(spark, _logs(spark, root), base, f"{base}/_checkpoint")


# -- stages of the core jobs, for inspection ---------------------------------------
def asof_join_backward(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Each distinct review of local day D with the latest strictly earlier trigger of its ad."""
    d = config.run_date(spark, run_date)
    decisions, dequeued, _ = _inputs(spark, root)
    triggers = facts.triggers_of(facts.run_dates_of(decisions, [d]))
    reviews = facts.day_reviews(facts.reviews_of(facts.run_dates_of(dequeued, [d])))
    return facts.paired_reviews(triggers, reviews).select(
        "ad_id", "site_code", "review_utc", "moderator_decision", "trigger_utc", "filter_decision",
        "filters", "trigger_local", "review_local",
    )


def union_all(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Direct and nested filter hits of day D together, repeats kept."""
    _, _, verdicts = _inputs(spark, root)
    return scores.filter_hits(verdicts, [config.run_date(spark, run_date)]).select(*scores.HIT_COLUMNS)


def distinct_keys(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Ads of day D that moderation rejected or the scorer flagged, with both flags."""
    decisions, _, verdicts = _inputs(spark, root)
    flags = scores.ad_flags(decisions, verdicts, [config.run_date(spark, run_date)], scorer_on_hit=True)
    return flags.select("ad_id", "site_code", "rejected", F.col("scored").alias("scorer_flagged"))


def decode_tokens(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Every token of the filter triggers loaded on D-1 and D, split into its four fields."""
    decisions, _, _ = _inputs(spark, root)
    t = facts.filter_triggers(decisions, config.run_date(spark, run_date))
    return operators.explode_tokens(t, "filters", ["ad_id", "site_code", "filter_decision", "trigger_utc"])
