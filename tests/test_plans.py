"""Physical plans: pruning reaches the scan, no row-at-a-time Python, partial top-n, skew-safe windows."""

from __future__ import annotations

import pytest

from modmetrics import jobs
from modmetrics.plans import dashboard, facts, scores
from modmetrics.config import SAMPLE_RUN_DATE
from modmetrics.sources import EventLogs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def logs(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")  # or the plans cut their filters short
    found = EventLogs.at(spark, sf0001)
    yield found.read_decisions(spark), found.read_dequeued(spark), found.read_verdicts(spark)
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_hit_facts_plan(logs):
    dec, deq, _ = logs
    for rows in facts.needed_rows(dec, deq, [SAMPLE_RUN_DATE]):
        scans = [line for line in _plan(rows).splitlines() if "PushedFilters" in line]
        assert len(scans) == 1 and "EqualTo(year,2024)" in scans[0]
    plan = _plan(facts.hit_facts(dec, deq, SAMPLE_RUN_DATE))
    # The logs themselves are not read again.
    assert "decisions.parquet" not in plan and "dequeued.parquet" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    # The running window of a crowded ad is keyed by ad and time bucket, never by ad alone.
    assert "_asof_bucket" in plan


def test_time_texts_are_read_once(logs):
    dec, deq, _ = logs
    plan = _plan(facts.hit_facts(dec, deq, SAMPLE_RUN_DATE))
    assert "trigger_utc" in plan and "received#" not in plan


def test_token_arrays_are_parsed_once(logs):
    """Once where they are unnested: no filter parses them before."""
    dec, deq, _ = logs
    plan = facts.hit_facts(dec, deq, SAMPLE_RUN_DATE)._jdf.queryExecution().optimizedPlan().toString()
    parsing = [line for line in plan.splitlines() if "from_json" in line]
    assert parsing and all("Project" in line and line.count("from_json") == 1 for line in parsing)


def test_late_rows_are_paired_in_the_same_pass(spark, sf0001):
    """Published and complete pairs come from one window over the rows, not from a join of two pairings."""
    report = jobs.late_fact_reconciliation(spark, sf0001)
    assert report.collect()
    plan = _plan(report).split("== Initial Plan ==")[0]
    assert plan.count("Window [") == 1 and "SortMergeJoin" not in plan


def test_scan_reads_only_needed_columns(logs):
    _, _, ver = logs
    plan = _plan(scores.direct_hits(ver, SAMPLE_RUN_DATE))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "other_verdicts" not in read_schema and "verdict_type" not in read_schema


def test_fp_samples_plans_partial_group_limit(logs):
    dec, deq, _ = logs
    f = facts.hit_facts(dec, deq, SAMPLE_RUN_DATE)
    assert "WindowGroupLimit" in _plan(dashboard.fp_samples(f))


def test_scores_aggregate_before_the_join(logs):
    dec, _, ver = logs
    plan = _plan(scores.redundancy_score(dec, ver, SAMPLE_RUN_DATE))
    assert "partial_count" in plan or "partial_sum" in plan


def test_cooccurrence_has_one_shuffle(spark, sf0001):
    plan = _plan(jobs.filter_cooccurrence_pairs(spark, sf0001))
    assert "monotonically_increasing_id" not in plan


def test_reject_model_pairs_reviews_once(spark, sf0001):
    """Training and scoring read stored examples instead of pairing all reviews again."""
    assert "_asof_bucket" not in _plan(jobs.moderator_reject_model(spark, sf0001))
