"""Scheduled loads: the daily refresh, its restart, and a backfill of a range.

The four output tables stand in Spark's catalogue under their names.  A refresh for
``D`` writes, in dependency order:

1. ``hit_facts`` partition ``D``;
2. ``redundancy_score`` partition ``D``;
3. ``decision_counts`` partition ``D``, from the *stored* facts of ``D``;
4. the ``fp_samples`` snapshot, sampled from the stored facts of ``D-2`` to ``D``:
   the new samples are stored, then all other partitions dated on or before ``D``
   are dropped.

Every step replaces whole partitions, so a run that stopped part way is repaired by
running it again, and it leaves nothing that blocks the next run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modmetrics.config import as_date, checkpointed, days_between
from modmetrics.plans.dashboard import decision_counts, fp_samples
from modmetrics.plans.facts import hit_facts_for_dates
from modmetrics.plans.scores import redundancy_score_for_days
from modmetrics.schemas import OUTPUTS, PARTITION_COLUMNS, REFRESH_REPORT
from modmetrics.sources.scan import EventLogs, on_load_days
from modmetrics.sources.tables import DayTable, database_at

TABLES = ("hit_facts", "redundancy_score", "decision_counts", "fp_samples")
SAMPLE_DAYS = 3

_being_written: set[str] = set()


class Warehouse:
    """The output tables: in a database of the catalogue, or in a folder that gets one."""

    def __init__(self, spark: SparkSession, root: str | None = None, database: str = "modmetrics"):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        if self.root:
            self.database = database_at(spark, self.root)
        else:
            self.database = database
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def table(self, name: str) -> DayTable:
        """The table of this name, created if it is absent."""
        return DayTable(self.spark, f"{self.database}.{name}", OUTPUTS[name], self.root and f"{self.root}/{name}")

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Lets one run of this application write the tables at a time.

        Runs of several applications are kept apart by what schedules them.
        """
        if self.database in _being_written:
            raise RuntimeError(f"another run is writing the tables of {self.database}")
        _being_written.add(self.database)
        try:
            yield
        finally:
            _being_written.discard(self.database)


def sample_window(run_date: dt.date) -> list[dt.date]:
    """The fact partitions one snapshot samples: ``D-2`` to ``D``."""
    return [run_date - dt.timedelta(days=k) for k in range(SAMPLE_DAYS - 1, -1, -1)]


def purge_datewise(partitions: Sequence[dt.date], run_date: dt.date) -> list[dt.date]:
    """Snapshot partitions a run for ``run_date`` removes: those dated on or before it."""
    return [p for p in partitions if p <= run_date]


def purge_componentwise(partitions: Sequence[dt.date], run_date: dt.date) -> list[dt.date]:
    """The original purge rule: year, month and day compared separately as padded text.

    A run on 1 March leaves 27 and 28 February in place, so their samples are
    appended again; December partitions survive until the next December.
    """
    r = (f"{run_date.year:04d}", f"{run_date.month:02d}", f"{run_date.day:02d}")
    return [
        p
        for p in partitions
        if f"{p.year:04d}" <= r[0] and f"{p.month:02d}" <= r[1] and f"{p.day:02d}" <= r[2]
    ]


def write_fp_snapshot(
    wh: Warehouse,
    run_date: dt.date,
    purge: Callable[[Sequence[dt.date], dt.date], list[dt.date]] = purge_datewise,
    unstored: DataFrame | None = None,
) -> list[dt.date]:
    """Sample the facts of ``D-2..D``, store the samples, drop the partitions they replace.

    ``unstored`` holds facts of days that the fact table is not to keep; they are
    sampled in place of what the table has for their days.  Partitions that the purge
    rule spares keep their samples and get the new ones too.  Returns the dates of the
    partitions written.
    """
    table, window = wh.table("fp_samples"), sample_window(run_date)
    facts = wh.table("hit_facts").read(window)
    if unstored is not None:
        facts = facts.join(unstored.select(*PARTITION_COLUMNS).distinct(), PARTITION_COLUMNS, "left_anti")
        facts = facts.unionByName(wh.table("hit_facts").conform(unstored))
    samples = checkpointed(fp_samples(facts))
    present = table.partitions()
    purged = purge(present, run_date)
    spared = [d for d in window if d in present and d not in purged]
    order = ["site_code", "filter_id", "filter_version"]
    if spared:
        table.append(samples.where(on_load_days(spared)), sort_by=order)
    written = table.replace_days(samples, [d for d in window if d not in spared], sort_by=order)
    table.drop_days(set(purged) - set(written))
    return sorted({*written, *spared})


def report(wh: Warehouse, written: dict[str, Sequence[dt.date]]) -> DataFrame:
    """Row counts of the partitions a run wrote, one row per table and day."""
    frames = [wh.table(name).row_counts(days) for name, days in written.items() if days]
    return reduce(DataFrame.unionByName, frames, wh.spark.createDataFrame([], REFRESH_REPORT))


def daily_refresh(wh: Warehouse, logs: EventLogs, run_date: dt.date | str, steps: int = len(TABLES)) -> DataFrame:
    """Compute and store the four tables for ``D``; return the partitions written.

    ``steps`` stops the run after so many tables.
    """
    d, spark = as_date(run_date), wh.spark
    decisions, dequeued, verdicts = logs.read_decisions(spark), logs.read_dequeued(spark), logs.read_verdicts(spark)
    tasks = {
        "hit_facts": lambda t: t.replace_days(hit_facts_for_dates(decisions, dequeued, [d]), [d]),
        "redundancy_score": lambda t: t.replace_days(redundancy_score_for_days(decisions, verdicts, [d]), [d]),
        "decision_counts": lambda t: t.replace_days(decision_counts(wh.table("hit_facts").read([d])), [d]),
        "fp_samples": lambda t: write_fp_snapshot(wh, d),
    }
    written = {}
    with wh.writing():
        for name in TABLES[:steps]:
            days = tasks[name](wh.table(name))
            written[name] = days if name == "fp_samples" else [d]
    return report(wh, written)


def backfill_range(wh: Warehouse, logs: EventLogs, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Recompute hit facts, scores and counts for every date of a range in one job each.

    Every load day of the logs behind the facts is read once: a row is tagged with each
    run date it serves, and run dates never mix.  The sample snapshot is written once,
    for ``end``.  Returns one row per table and run date.
    """
    s, e = as_date(start), as_date(end)
    dates, spark = days_between(s, e), wh.spark
    decisions, dequeued, verdicts = logs.read_decisions(spark), logs.read_dequeued(spark), logs.read_verdicts(spark)
    # The snapshot also samples days before the range, whose stored facts stay as they are.
    before = [d for d in sample_window(e) if d not in dates]
    facts = hit_facts_for_dates(decisions, dequeued, [*before, *dates])
    with wh.writing():
        facts_t = wh.table("hit_facts")
        facts_t.replace_days(facts, dates)
        wh.table("redundancy_score").replace_days(redundancy_score_for_days(decisions, verdicts, dates), dates)
        wh.table("decision_counts").replace_days(decision_counts(facts_t.read(dates)), dates)
        write_fp_snapshot(wh, e, unstored=facts.where(on_load_days(before)) if before else None)
    return report(wh, {"hit_facts": dates, "redundancy_score": dates, "decision_counts": dates})


def fp_samples_run_sequence(
    wh: Warehouse, logs: EventLogs, start: dt.date | str, end: dt.date | str, componentwise: bool = False
) -> DataFrame:
    """Run the snapshot step for every date from ``start`` to ``end`` in order.

    The facts of all needed dates are computed in one job first.  Returns the
    final snapshot table.  ``componentwise=True`` uses the original purge rule.
    """
    s, e = as_date(start), as_date(end)
    needed = days_between(s - dt.timedelta(days=SAMPLE_DAYS - 1), e)
    facts = hit_facts_for_dates(logs.read_decisions(wh.spark), logs.read_dequeued(wh.spark), needed)
    wh.table("hit_facts").replace_days(facts, needed)
    for d in days_between(s, e):
        write_fp_snapshot(wh, d, purge_componentwise if componentwise else purge_datewise)
    return wh.table("fp_samples").read()


def named_partition_inventory(wh: Warehouse) -> DataFrame:
    """Every partition that the catalogue lists for the four tables, with its rows."""
    return report(wh, {name: wh.table(name).partitions() for name in TABLES})


def filter_dashboard(wh: Warehouse, run_date: dt.date | str) -> DataFrame:
    """What moderators did with each filter token of ``D``, and how the token scored, from the named tables."""
    token = ["site_code", "filter_id", "filter_version", "filter_body", "filter_default_decision"]
    outcomes = {"accept": "accepted", "edit": "edited", "reject": "rejected", "autoreject": "autorejected"}
    counts = wh.table("decision_counts").read([run_date]).groupBy(*token).agg(
        *(F.sum(F.when(F.col("moderator_decision") == o, F.col("total_decisions"))).alias(name) for o, name in outcomes.items())
    )
    scores = wh.table("redundancy_score").read([run_date])
    measures = ["filter_detection", "filter_detection_only", "avg_filter_false_positive"]
    # Grouping, unlike a join, takes nulls in a token as equal.
    both = counts.unionByName(scores.select(*token, *measures), allowMissingColumns=True).groupBy(*token).agg(
        *(F.coalesce(F.max(name), F.lit(0)).cast("bigint").alias(name) for name in outcomes.values()),
        *(F.max(measure).alias(measure) for measure in measures),
    )
    detected, only = F.col("filter_detection"), F.col("filter_detection_only")
    return both.select(
        *token,
        *outcomes.values(),
        "filter_detection",
        "filter_detection_only",
        F.try_divide(100.0 * (detected - only), detected.cast("double")).alias("coverage_pct"),
        (100.0 - 100.0 * F.col("avg_filter_false_positive")).alias("precision_pct"),
    )
