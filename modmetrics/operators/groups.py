"""Grouping, ranking and unnesting operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modmetrics.functions.tokens import decode_token


def all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def explode_tokens(df: DataFrame, array_col: str, keep: Sequence[str]) -> DataFrame:
    """One row per element of a token array, decoded into the four token columns.

    NULL and empty arrays give no rows (an inner unnest); a NULL element gives
    a row whose token columns are NULL.  ``keep`` columns are carried along.
    """
    # An inner explode would test the array before it unnests it, and so parse its text three times.
    exploded = df.select(*keep, F.size(array_col).alias("_tokens"), F.explode_outer(array_col).alias("_token"))
    return exploded.where(F.col("_token").isNotNull() | (F.col("_tokens") > 0)).select(*keep, *decode_token("_token"))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str | None = None
) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order`` (give a total order for ties).

    The rank test is a literal comparison, so Spark plans a partial top-n
    before the shuffle and a hot group sends at most ``n`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= F.lit(n))
    if rank_col:
        return ranked.withColumnRenamed("_rank", rank_col)
    return ranked.drop("_rank")


def flag_keys(keys: DataFrame, on: Sequence[str], flag: str) -> DataFrame:
    """Distinct non-NULL key set with a constant ``True`` column, for left joins."""
    return keys.select(*on).where(all_not_null(on)).distinct().withColumn(flag, F.lit(True))
