"""Run parameters shared by every job.

Jobs take their parameters as arguments.  When an argument is left out it is
read from the Spark session configuration, so a scheduled run can be steered
with ``spark-submit --conf spark.modmetrics.runDate=2024-03-31``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

# Site code -> IANA time zone of the country site.  Only these seven exact
# codes have a local time; any other value (upper case, padded, unknown) has none.
SITE_ZONES: dict[str, str] = {
    "bg": "Europe/Sofia",
    "kz": "Asia/Almaty",
    "pl": "Europe/Warsaw",
    "pt": "Europe/Lisbon",
    "ro": "Europe/Bucharest",
    "ua": "Europe/Kiev",
    "uz": "Asia/Tashkent",
}
KNOWN_SITES: tuple[str, ...] = tuple(SITE_ZONES)

# Producer and decision labels used by the logs.
FILTER_SOURCE = "ad-filters"
SCORER_SOURCE = "ad-scorer"
REVIEW_DECISIONS = ("accept", "edit", "reject")
MODERATED_DECISIONS = ("premoderate", "postmoderate")
SCORER_FLAG_TYPES = ("ad.verdict.reject", "ad.verdict.premoderate")

# Run date used when neither an argument nor ``spark.modmetrics.runDate`` is
# given: the European spring clock change inside the sample logs the README
# and benchmarks use, so the examples exercise a 23-hour local day.
SAMPLE_RUN_DATE = dt.date(2024, 3, 31)

RUN_DATE_CONF = "spark.modmetrics.runDate"
START_DATE_CONF = "spark.modmetrics.startDate"
END_DATE_CONF = "spark.modmetrics.endDate"
WORK_DIR_CONF = "spark.modmetrics.workDir"


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``date`` or ISO ``yyyy-mm-dd`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip())


def run_date(spark: SparkSession, value: dt.date | str | None = None) -> dt.date:
    """The run date D: the argument, else the session setting, else the sample date."""
    if value is not None:
        return as_date(value)
    conf = spark.conf.get(RUN_DATE_CONF, None)
    return as_date(conf) if conf else SAMPLE_RUN_DATE


def date_range(
    spark: SparkSession,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    default_days: int = 7,
) -> tuple[dt.date, dt.date]:
    """A ``(start, end)`` pair; by default the week ending on the run date."""
    end_d = as_date(end) if end is not None else None
    if end_d is None:
        conf = spark.conf.get(END_DATE_CONF, None)
        end_d = as_date(conf) if conf else run_date(spark)
    start_d = as_date(start) if start is not None else None
    if start_d is None:
        conf = spark.conf.get(START_DATE_CONF, None)
        start_d = as_date(conf) if conf else end_d - dt.timedelta(days=default_days - 1)
    if start_d > end_d:
        raise ValueError(f"start {start_d} is after end {end_d}")
    return start_d, end_d


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    """Every date from ``start`` to ``end``, both included."""
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def shared_dir(spark: SparkSession) -> str:
    """The shared folder jobs may write scratch tables to.

    It is ``spark.modmetrics.workDir``, else the session's checkpoint folder
    (``spark.checkpoint.dir``).  A session with neither is an error, because no
    other folder is sure to be visible to all executors.
    """
    path = spark.conf.get(WORK_DIR_CONF, None) or checkpoint_dir(spark)
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors before running jobs")
    return path.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The folder for checkpoints; a session that names only a work folder keeps them there."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        path = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(WORK_DIR_CONF, None)
        if path:
            sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder."""
    if not checkpoint_dir(df.sparkSession):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors before running jobs")
    return df.checkpoint()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under :func:`shared_dir` for one run's tables."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once and written to a folder of its own, so that later steps read only the columns they need."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
