"""Output tables and scheduled runs: idempotent replacement, purges, restarts, backfill."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import fixtures as fx
import pytest
from pyspark.sql import functions as F

from modmetrics.plans import refresh
from modmetrics.plans.facts import hit_facts
from modmetrics.schemas import FP_SAMPLES, OUTPUTS
from modmetrics.sources import EventLogs


@pytest.fixture()
def logs_root(spark, tmp_path):
    root = str(tmp_path / "logs")
    fx.decisions(spark).write.parquet(f"{root}/decisions.parquet")
    fx.dequeued(spark).write.parquet(f"{root}/dequeued.parquet")
    fx.verdicts(spark).write.parquet(f"{root}/verdicts.parquet")
    return root


def _rows(df) -> Counter:
    return Counter(tuple(str(v) for v in r) for r in df.collect())


def test_replace_day_is_idempotent_and_empties(spark, tmp_path):
    table = refresh.Warehouse(spark, str(tmp_path)).table("hit_facts")
    facts = hit_facts(fx.decisions(spark), fx.dequeued(spark), fx.RUN_DATE)
    table.replace_days(facts, [fx.RUN_DATE])
    first = _rows(table.read())
    table.replace_days(facts, [fx.RUN_DATE])
    assert _rows(table.read()) == first and sum(first.values()) == 8
    other = fx.RUN_DATE + dt.timedelta(days=1)
    table.replace_days(facts.limit(0), [other])
    table.replace_days(facts.limit(0), [fx.RUN_DATE])
    assert table.read().count() == 0 and table.partitions() == []


def test_replace_several_days_keeps_others(spark, tmp_path):
    table = refresh.Warehouse(spark, str(tmp_path)).table("hit_facts")
    facts = hit_facts(fx.decisions(spark), fx.dequeued(spark), fx.RUN_DATE)
    table.replace_days(facts, [fx.RUN_DATE])
    days = [fx.RUN_DATE - dt.timedelta(days=2), fx.RUN_DATE - dt.timedelta(days=1)]
    table.replace_days(facts, days)
    assert table.read().count() == 8


def test_append_lands_in_own_partitions(spark, tmp_path):
    table = refresh.Warehouse(spark, str(tmp_path)).table("fp_samples")
    rows = [("pl", "f", "1", None, None, "accept", "premoderate", dt.datetime(2022, 3, d, 1), "1", "1", "2022", "03", f"{d:02d}")
            for d in (25, 26, 27)]
    df = spark.createDataFrame(rows, FP_SAMPLES)
    table.append(df)
    table.append(df)
    assert table.partitions() == [dt.date(2022, 3, d) for d in (25, 26, 27)]
    assert table.read().count() == 6


@pytest.mark.parametrize(
    "componentwise, kept",
    [(False, ["2022-03-02"]), (True, ["2021-12-31", "2022-02-28", "2022-03-02"])],
)
def test_purge_rules(componentwise, kept):
    parts = [dt.date.fromisoformat(s) for s in ("2021-12-31", "2022-02-01", "2022-02-28", "2022-03-01", "2022-03-02")]
    rule = refresh.purge_componentwise if componentwise else refresh.purge_datewise
    removed = rule(parts, dt.date(2022, 3, 1))
    assert sorted(p.isoformat() for p in parts if p not in removed) == kept


def test_tables_are_created_once_with_their_schema(spark, tmp_path):
    wh = refresh.Warehouse(spark, str(tmp_path))
    for name in refresh.TABLES:
        assert wh.table(name).read().schema == OUTPUTS[name]
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {wh.database}.{name}").collect()
        assert {"year", "month", "day"} <= {r.col_name for r in rows[[r.col_name for r in rows].index("# Partition Information"):]}


def test_another_session_takes_up_a_folder(spark, logs_root, tmp_path):
    """The catalogue forgets the tables; what lies in the folder counts."""
    wh, logs = refresh.Warehouse(spark, str(tmp_path / "wh")), EventLogs.at(spark, logs_root)
    first = _report(refresh.daily_refresh(wh, logs, fx.RUN_DATE))
    for name in refresh.TABLES:
        spark.sql(f"DROP TABLE {wh.database}.{name}")
    again = refresh.Warehouse(spark, str(tmp_path / "wh"))
    assert again.table("hit_facts").partitions() == [fx.RUN_DATE]
    assert _report(refresh.daily_refresh(again, logs, fx.RUN_DATE)) == first


def test_one_run_writes_at_a_time_and_a_failed_one_blocks_nothing(spark, logs_root, tmp_path):
    wh, logs = refresh.Warehouse(spark, str(tmp_path / "wh")), EventLogs.at(spark, logs_root)
    with wh.writing(), pytest.raises(RuntimeError):
        refresh.daily_refresh(wh, logs, fx.RUN_DATE)
    with pytest.raises(ZeroDivisionError), wh.writing():
        1 / 0
    with wh.writing():
        pass


def _report(df):
    return sorted((r.table_name, r.year, r.month, r.day, r.row_count) for r in df.collect())


def test_daily_refresh_and_rerun(spark, logs_root, tmp_path):
    logs = EventLogs.at(spark, logs_root)
    out = str(tmp_path / "wh")
    wh = refresh.Warehouse(spark, out)
    first = _report(refresh.daily_refresh(wh, logs, fx.RUN_DATE))
    assert ("hit_facts", "2022", "03", "27", 8) in first
    assert ("decision_counts", "2022", "03", "27", 7) in first
    assert ("fp_samples", "2022", "03", "27", 3) in first
    snapshot = {n: _rows(wh.table(n).read()) for n in refresh.TABLES}
    assert _report(refresh.daily_refresh(wh, logs, fx.RUN_DATE)) == first
    assert {n: _rows(wh.table(n).read()) for n in refresh.TABLES} == snapshot


@pytest.mark.parametrize("steps", [0, 1, 2, 3])
def test_a_run_after_a_stopped_one_leaves_what_a_clean_run_leaves(spark, logs_root, tmp_path, steps):
    logs = EventLogs.at(spark, logs_root)
    clean, broken = (refresh.Warehouse(spark, str(tmp_path / name)) for name in ("clean", "broken"))
    refresh.daily_refresh(clean, logs, fx.RUN_DATE)
    refresh.daily_refresh(broken, logs, fx.RUN_DATE, steps=steps)
    # Half of a partition was written, and samples were stored before the old ones went.
    broken.table("decision_counts").append(clean.table("decision_counts").read().limit(2))
    old = clean.table("fp_samples").read().withColumn("day", F.lit("01"))
    broken.table("fp_samples").append(old)
    refresh.daily_refresh(broken, logs, fx.RUN_DATE)
    for name in refresh.TABLES:
        assert _rows(clean.table(name).read()) == _rows(broken.table(name).read()), name
        assert clean.table(name).partitions() == broken.table(name).partitions()


def test_backfill_equals_daily_runs(spark, sf0001, tmp_path):
    logs = EventLogs.at(spark, sf0001)
    start, end = dt.date(2024, 3, 29), dt.date(2024, 4, 1)
    a, b = (refresh.Warehouse(spark, str(tmp_path / name)) for name in ("back", "daily"))
    report = refresh.backfill_range(a, logs, start, end)
    assert len(report.collect()) == 3 * 4
    for k in range((end - start).days + 1):
        refresh.daily_refresh(b, logs, start + dt.timedelta(days=k))
    days = [start + dt.timedelta(days=k) for k in range(4)]
    for name in ("hit_facts", "redundancy_score", "decision_counts"):
        assert _rows(a.table(name).read(days)) == _rows(b.table(name).read(days)), name
    assert _rows(a.table("fp_samples").read()) == _rows(b.table("fp_samples").read())


def test_input_validation_stores_clean_and_quarantined_rows(spark, odd, tmp_path):
    from modmetrics import jobs

    out = str(tmp_path / "validation")
    counts = {(r.table_name, r.reason): r.row_count for r in jobs.input_validation(spark, odd, out_root=out).collect()}
    for name in ("decisions", "dequeued", "verdicts"):
        clean = spark.read.parquet(f"{out}/clean/{name}").count()
        bad = spark.read.parquet(f"{out}/quarantine/{name}").count()
        assert clean == counts.get((name, "valid"), 0)
        assert bad == sum(n for (t, reason), n in counts.items() if t == name and reason != "valid")


def test_a_second_validation_day_keeps_the_first(spark, odd, tmp_path):
    from modmetrics import jobs

    out = str(tmp_path / "validation")
    for day in ("2024-03-30", "2024-03-31"):
        jobs.input_validation(spark, odd, day, out_root=out)
        jobs.hit_facts_lenient(spark, odd, day, out_root=out)
    for path in ("clean/decisions", "quarantine/decisions"):
        days = {r["day"] for r in spark.read.parquet(f"{out}/{path}").select("day").distinct().collect()}
        assert days == {30, 31}


def test_one_day_backfill_leaves_other_days_alone(spark, sf0001, tmp_path):
    wh, day = refresh.Warehouse(spark, str(tmp_path / "wh")), dt.date(2024, 3, 31)
    refresh.backfill_range(wh, EventLogs.at(spark, sf0001), day, day)
    assert wh.table("hit_facts").partitions() == [day]
    assert wh.table("fp_samples").read().select("day").distinct().count() == 3


def test_refresh_reports_only_what_it_wrote(spark, logs_root, tmp_path):
    report = _report(refresh.daily_refresh(refresh.Warehouse(spark, str(tmp_path / "wh")), EventLogs.at(spark, logs_root), fx.RUN_DATE))
    assert [r[:4] for r in report] == [
        (name, "2022", "03", "27") for name in ("decision_counts", "fp_samples", "hit_facts", "redundancy_score")
    ]
