"""Declared-schema scans of the three event logs, pruned to load days.

A log is either one Parquet file (``root/decisions.parquet``) or a Hive-style
tree (``root/decisions/year=2024/month=03/day=31/``).  Either way the
load-day predicate is written as plain equalities on ``year``, ``month`` and
``day`` so that Spark prunes partitions of a tree and pushes the same
predicate into the Parquet reader of a single file.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modmetrics.config import as_date, days_between
from modmetrics.schemas import DECISIONS, DEQUEUED, VERDICTS


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder, in any store that Spark reads."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a log with its declared schema (never inferred)."""
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class EventLogs:
    """Locations of the three input logs."""

    decisions: str
    dequeued: str
    verdicts: str

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "EventLogs":
        """Find the logs under ``root``, as ``name.parquet`` files or ``name/`` trees."""
        root = root.rstrip("/")

        def locate(name: str) -> str:
            single = f"{root}/{name}.parquet"
            return single if path_exists(spark, single) else f"{root}/{name}"

        return cls(locate("decisions"), locate("dequeued"), locate("verdicts"))

    def read_decisions(self, spark: SparkSession) -> DataFrame:
        return read_log(spark, self.decisions, DECISIONS)

    def read_dequeued(self, spark: SparkSession) -> DataFrame:
        return read_log(spark, self.dequeued, DEQUEUED)

    def read_verdicts(self, spark: SparkSession) -> DataFrame:
        return read_log(spark, self.verdicts, VERDICTS)


def load_date() -> Column:
    """The load day as a date, from the zero-padded text columns."""
    return F.concat_ws("-", F.col("year"), F.col("month"), F.col("day")).try_cast("date")


def on_load_days(dates: Iterable[dt.date | str]) -> Column:
    """Predicate selecting rows loaded on any of ``dates``."""
    days = sorted({as_date(d) for d in dates})
    if not days:
        return F.lit(False)
    months: dict[tuple[int, int], list[str]] = {}
    for d in days:
        months.setdefault((d.year, d.month), []).append(f"{d.day:02d}")
    parts = [
        (F.col("year") == f"{year:04d}") & (F.col("month") == f"{month:02d}") & F.col("day").isin(*listed)
        for (year, month), listed in months.items()
    ]
    return reduce(lambda a, b: a | b, parts)


def scan_day(df: DataFrame, day: dt.date | str) -> DataFrame:
    """Rows loaded on one day."""
    return df.where(on_load_days([day]))


def scan_trailing_days(df: DataFrame, day: dt.date | str, n: int) -> DataFrame:
    """Rows loaded from ``day - n`` to ``day``, both included (``n >= 0``)."""
    if n < 0:
        raise ValueError("n must be >= 0")
    end = as_date(day)
    return df.where(on_load_days(days_between(end - dt.timedelta(days=n), end)))
