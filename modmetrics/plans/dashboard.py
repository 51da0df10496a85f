"""Dashboard tables built from stored hit facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modmetrics.operators import top_n_per_group
from modmetrics.schemas import DECISION_COUNTS, FP_SAMPLES

COUNT_KEYS = [
    "site_code",
    "filter_id",
    "filter_version",
    "filter_body",
    "filter_default_decision",
    "moderator_decision",
    "filter_decision",
    "trigger_timestamp",
    "hours",
    "year",
    "month",
    "day",
]
SAMPLE_GROUP = ["site_code", "filter_id", "filter_version"]


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def decision_counts(facts: DataFrame) -> DataFrame:
    """Facts counted by site, token, both decisions, trigger second and hour.

    ``total_decisions`` counts facts with an ad id, repeats included; NULLs in
    the keys form their own groups.
    """
    counted = facts.groupBy(*COUNT_KEYS).agg(F.count("ad_id").alias("total_decisions"))
    return _conform(counted, DECISION_COUNTS)


def fp_samples(facts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` latest accepted hits of each site, filter id and version.

    Facts qualify when a moderator accepted a trigger whose combined decision
    was present and not ``reject``.  Ties on the trigger time are broken by the
    remaining columns, ascending with NULLs last, so the sample is
    deterministic; each row keeps its own partition.
    """
    accepted = facts.where(
        (F.col("moderator_decision") == "accept")
        & F.col("filter_decision").isNotNull()
        & (F.col("filter_decision") != "reject")
    )
    rest = [c for c in FP_SAMPLES.fieldNames() if c not in (*SAMPLE_GROUP, "trigger_timestamp")]
    order = [F.col("trigger_timestamp").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in rest]]
    return _conform(top_n_per_group(accepted, SAMPLE_GROUP, order, n), FP_SAMPLES)
