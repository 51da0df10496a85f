"""Which filters, alone or together, could reject ads without a review, and what new versions bring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modmetrics.config import REVIEW_DECISIONS
from modmetrics.plans.catalog import with_previous_versions
from modmetrics.schemas import KEY

REVIEW = [*KEY, "moderator_decision_timestamp", "moderator_decision"]


def reviewed_filters(facts: DataFrame) -> DataFrame:
    """Each distinct review with the set of filters that matched, and whether it rejected."""
    reviews = facts.where(F.col("moderator_decision").isin(*REVIEW_DECISIONS) & F.col("filter_id").isNotNull())
    return reviews.groupBy(*REVIEW).agg(F.array_sort(F.collect_set("filter_id")).alias("filters")).withColumn(
        "rejected", (F.col("moderator_decision") == "reject").cast("long")
    )


def auto_reject_promotion_plan(facts: DataFrame) -> DataFrame:
    """Filters in the order in which they would best start to reject on their own, per site.

    A review is saved by the first of its filters in that order, so each counts once.
    """
    reviews = reviewed_filters(facts).withColumn("review", F.struct(*REVIEW))
    of_filter = reviews.select("site_code", "review", "rejected", F.explode("filters").alias("filter_id"))
    totals = of_filter.groupBy("site_code", "filter_id").agg(F.count(F.lit(1)).alias("reviews"), F.sum("rejected").alias("rejects"))
    reliable = (F.col("rejects") + 1) / (F.col("reviews") + 2)
    best = Window.partitionBy("site_code").orderBy(reliable.desc(), F.col("reviews").desc(), "filter_id")
    ranked = totals.withColumn("position", F.row_number().over(best).cast("bigint"))
    first = (
        of_filter.join(ranked.select("site_code", "filter_id", "position"), ["site_code", "filter_id"])
        .groupBy("site_code", "review")
        .agg(F.min("position").alias("position"), F.max("rejected").alias("rejected"))
        .groupBy("site_code", "position")
        .agg(F.count(F.lit(1)).alias("added"), F.sum(1 - F.col("rejected")).alias("wrong"))
    )
    so_far = Window.partitionBy("site_code").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    plan = ranked.join(first, ["site_code", "position"], "left").withColumn("reviews_added", F.coalesce("added", F.lit(0)))
    plan = plan.withColumns(
        {"reviews_saved": F.sum("reviews_added").over(so_far), "wrongly_rejected": F.coalesce(F.sum("wrong").over(so_far), F.lit(0))}
    )
    return plan.select(
        "site_code", "filter_id", "position", "reviews", "rejects", "reviews_added", "reviews_saved", "wrongly_rejected",
        (F.col("wrongly_rejected") / F.col("reviews_saved")).alias("wrong_share"),
    )


def combinations(filters: Column) -> Column:
    """All pairs and triples of a sorted array, as structs whose third field is null for a pair."""
    n = F.size(filters)

    def after(i: Column) -> Column:
        return F.slice(filters, i + 2, n)

    def pairs(first: Column, i: Column) -> Column:
        rest = after(i)

        def with_second(second: Column, j: Column) -> Column:
            thirds = F.concat(F.array(F.lit(None).cast("string")), F.slice(rest, j + 2, n))
            return F.transform(thirds, lambda third: F.struct(first.alias("filter_a"), second.alias("filter_b"), third.alias("filter_c")))

        return F.flatten(F.transform(rest, with_second))

    return F.flatten(F.transform(filters, pairs))


def filter_combination_precision(facts: DataFrame, least_ads: int = 5) -> DataFrame:
    """Pairs and triples of filters that moderators confirm more often together than each alone.

    Reviews are counted for each ad and set of filters before the sets are taken apart.
    """
    per_set = reviewed_filters(facts).groupBy(*KEY, "filters").agg(F.count(F.lit(1)).alias("reviews"), F.sum("rejected").alias("rejects"))
    sums = (F.sum("reviews").alias("reviews"), F.sum("rejects").alias("rejects"))
    single = per_set.select("reviews", "rejects", F.explode("filters").alias("member")).groupBy("member").agg(*sums)
    single = single.select("member", (F.col("rejects") / F.col("reviews")).alias("share"))
    names = ["filter_a", "filter_b", "filter_c"]
    together = (
        per_set.where(F.size("filters") > 1)
        .select(*KEY, "reviews", "rejects", F.explode(combinations(F.col("filters"))).alias("of"))
        .groupBy(*KEY, "of").agg(*sums)
        .groupBy("of").agg(F.count(F.lit(1)).alias("ads"), *sums)
        .where(F.col("ads") >= least_ads)
    )
    for name in names:
        alone = single.select(F.col("member").alias(name), F.col("share").alias(f"{name}_share"))
        together = together.withColumn(name, F.col("of")[name]).join(alone, name, "left")
    return (
        together.withColumn("reject_share", F.col("rejects") / F.col("reviews"))
        .withColumn("best_single_share", F.greatest(*(f"{name}_share" for name in names)))
        .where("reject_share > best_single_share")
        .select(*names, "ads", "reviews", "rejects", "reject_share", "best_single_share")
    )


def filter_version_impact(catalog: DataFrame, facts: DataFrame) -> DataFrame:
    """Each filter version that replaced another: how much more often moderators confirm it, with a z-score."""
    version = ["filter_id", "filter_version"]
    counts = (
        facts.where(F.col("moderator_decision").isin(*REVIEW_DECISIONS))
        .groupBy(*version)
        .agg(F.count(F.lit(1)).alias("reviewed"), F.count_if(F.col("moderator_decision") == "reject").alias("confirmed"))
    )
    before = counts.toDF("filter_id", "previous_version", "previous_reviewed", "previous_confirmed")
    replaced = with_previous_versions(catalog).where("previous_version is not null").select(*version, "previous_version")
    numbers = ["reviewed", "confirmed", "previous_reviewed", "previous_confirmed"]
    both = replaced.join(counts, version, "left").join(before, ["filter_id", "previous_version"], "left").select(
        *version, "previous_version", *(F.coalesce(n, F.lit(0)).alias(n) for n in numbers)
    )
    change = F.try_divide("confirmed", "reviewed") - F.try_divide("previous_confirmed", "previous_reviewed")
    p = F.try_divide(F.col("confirmed") + F.col("previous_confirmed"), F.col("reviewed") + F.col("previous_reviewed"))
    error = F.sqrt(p * (1 - p) * (F.try_divide(F.lit(1), "reviewed") + F.try_divide(F.lit(1), "previous_reviewed")))
    return both.withColumn("share_change", change).withColumn("z_score", F.try_divide("share_change", error))
