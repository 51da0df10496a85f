"""Which filters catch the same ads: co-occurrence, exact and approximate overlap,
clusters of redundant filters and a greedy cover of the rejected ads.

Pairs are only ever formed *within one small set*: the distinct filters of one
trigger row, or of one ad (bounded by the filter catalogue, not by traffic).
An ad's filter set is built with a partially aggregated ``collect_set``, so a
very active ad sends one set per task, not one row per event.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modmetrics.config import FILTER_SOURCE, as_date, checkpointed
from modmetrics.functions import json_string_array
from modmetrics.functions.tokens import token_field
from modmetrics.operators.graph import connected_components
from modmetrics.operators.groups import all_not_null
from modmetrics.plans.activity import token_hits
from modmetrics.plans.scores import ad_flags, filter_hits
from modmetrics.schemas import KEY
from modmetrics.sources.scan import on_load_days


def pairs_of(ids: Column) -> Column:
    """All pairs ``(a, b)`` with ``a < b`` from an array of distinct sorted ids."""
    return F.flatten(
        F.transform(
            ids,
            lambda x, i: F.transform(
                F.slice(ids, i + 2, F.greatest(F.size(ids) - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("filter_a"), y.alias("filter_b")),
            ),
        )
    )


def row_filter_ids(matches: Column) -> Column:
    """Sorted distinct non-NULL filter ids of one row's token array (no shuffle)."""
    ids = F.transform(json_string_array(matches, strict=False), lambda t: token_field(t, 1))
    return F.array_sort(F.array_distinct(F.filter(ids, lambda x: x.isNotNull())))


def filter_cooccurrence_pairs(decisions: DataFrame, run_date) -> DataFrame:
    """How often two filters match in the same trigger row on load day D.

    Pairs are formed inside each row with array functions, so the only
    shuffle is the final (partially aggregated) count per pair.
    """
    day = decisions.where(on_load_days([run_date]) & (F.col("source") == FILTER_SOURCE))
    pairs = day.select(*KEY, F.explode(pairs_of(row_filter_ids(F.col("matches")))).alias("p")).select(*KEY, "p.*")
    ad = F.when(all_not_null(KEY), F.struct(*KEY))
    return pairs.groupBy("filter_a", "filter_b").agg(
        F.count(F.lit(1)).cast("bigint").alias("triggers"),
        F.count_distinct(ad).cast("bigint").alias("ads"),
    )


def filter_ads(decisions: DataFrame, run_date, days: int = 7) -> DataFrame:
    """Distinct (filter_id, ad) pairs of the ``days`` load days ending on D."""
    d = as_date(run_date)
    window = [d - dt.timedelta(days=k) for k in range(days)]
    hits = token_hits(decisions.where(on_load_days(window)), KEY)
    return hits.where(F.col("filter_id").isNotNull() & all_not_null(KEY)).select("filter_id", *KEY).distinct()


def filter_overlap_jaccard(decisions: DataFrame, run_date, days: int = 7) -> DataFrame:
    """Exact Jaccard overlap of the weekly ad sets of every pair of filters sharing an ad."""
    fa = filter_ads(decisions, run_date, days)
    sizes = fa.groupBy("filter_id").agg(F.count(F.lit(1)).alias("ads"))
    per_ad = fa.groupBy(*KEY).agg(F.array_sort(F.collect_set("filter_id")).alias("ids"))
    shared = (
        per_ad.select(F.explode(pairs_of(F.col("ids"))).alias("p"))
        .select("p.*")
        .groupBy("filter_a", "filter_b")
        .agg(F.count(F.lit(1)).cast("bigint").alias("shared"))
    )
    a = sizes.select(F.col("filter_id").alias("filter_a"), F.col("ads").cast("bigint").alias("ads_a"))
    b = sizes.select(F.col("filter_id").alias("filter_b"), F.col("ads").cast("bigint").alias("ads_b"))
    j = shared.join(a, "filter_a").join(b, "filter_b")
    return j.select(
        "filter_a", "filter_b", "ads_a", "ads_b", "shared",
        (F.col("shared") / (F.col("ads_a") + F.col("ads_b") - F.col("shared"))).alias("jaccard"),
    )


def minhash_signatures(fa: DataFrame, num_hashes: int) -> DataFrame:
    """MinHash signature of each filter's ad set: per seed, the least hash over its ads.

    One partially aggregated ``min`` per seed, so each task ships one
    signature per filter whatever the number of ads.
    """
    hashes = [F.min(F.xxhash64(F.lit(seed), *KEY)).alias(f"h{seed}") for seed in range(num_hashes)]
    sig = fa.groupBy("filter_id").agg(*hashes)
    return sig.select("filter_id", F.array(*[F.col(f"h{s}") for s in range(num_hashes)]).alias("sig"))


def least_hashes(fa: DataFrame, k: int) -> DataFrame:
    """The ``k`` least hashes of each filter's ads: a uniform sample that two filters draw alike."""
    order = Window.partitionBy("filter_id").orderBy("hash")
    ranked = fa.select("filter_id", F.xxhash64(*KEY).alias("hash")).withColumn("n", F.row_number().over(order))
    return ranked.where(F.col("n") <= k).groupBy("filter_id").agg(F.collect_set("hash").alias("least"))


def approx_filter_overlap(
    decisions: DataFrame,
    run_date,
    days: int = 7,
    num_hashes: int = 255,
    bands: int = 85,
    sample: int = 1024,
    report_threshold: float = 0.5,
) -> DataFrame:
    """Similar filter pairs by MinHash with banded LSH, without comparing every pair.

    Filters whose signatures agree on a whole band become candidates: with three
    hashes in each of 85 bands a pair at Jaccard 0.6 is missed once in a billion.
    A candidate's overlap is estimated from the ``sample`` least hashes of both
    ad sets together; the standard error is at most 0.016, and sets that are
    smaller than the sample are compared exactly.  Pairs estimated at
    ``report_threshold`` or more are reported.
    """
    rows = num_hashes // bands
    fa = checkpointed(filter_ads(decisions, run_date, days))
    banded = minhash_signatures(fa, num_hashes).select(
        "filter_id",
        F.posexplode(
            F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows)))
        ).alias("band", "bucket"),
    )
    a = banded.withColumnRenamed("filter_id", "filter_a")
    b = banded.withColumnRenamed("filter_id", "filter_b")
    pairs = a.join(b, ["band", "bucket"]).where(F.col("filter_a") < F.col("filter_b")).select("filter_a", "filter_b").distinct()
    least = checkpointed(least_hashes(fa, sample))
    both = pairs.join(least.toDF("filter_a", "least_a"), "filter_a").join(least.toDF("filter_b", "least_b"), "filter_b")
    drawn = F.slice(F.array_sort(F.array_union("least_a", "least_b")), 1, sample)
    both = both.withColumn("drawn", drawn)
    shared = F.size(F.array_intersect(F.array_intersect("drawn", "least_a"), F.col("least_b")))
    est = both.select("filter_a", "filter_b", (shared / F.size("drawn")).alias("jaccard_estimate"))
    return est.where(F.col("jaccard_estimate") >= report_threshold)


def filter_redundancy_clusters(decisions: DataFrame, run_date, threshold: float = 0.8) -> DataFrame:
    """Clusters of filters connected by ad-set Jaccard at or above ``threshold``."""
    jac = filter_overlap_jaccard(decisions, run_date)
    nodes = filter_ads(decisions, run_date).select(F.col("filter_id").alias("node")).distinct()
    edges = jac.where(F.col("jaccard") >= threshold).select(F.col("filter_a").alias("src"), F.col("filter_b").alias("dst"))
    joined = connected_components(edges).withColumnRenamed("node", "of")
    labels = nodes.join(joined, F.col("node") == F.col("of"), "left").select(
        "node", F.coalesce("label", "node").alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("filter_id"), F.col("label").alias("cluster_id"), "cluster_size"
    )


def greedy_filter_set_cover(decisions: DataFrame, verdicts: DataFrame, run_date) -> DataFrame:
    """Order filters by how many not-yet-covered rejected ads each adds (greedy set cover).

    The universe is the ads rejected on D that have a direct or nested hit on D.
    Ads caught by the same filters are one row with their number first, so the
    steps work on filter sets, not on ads.  A step picks the filter with the most
    uncovered ads and drops the sets that hold it, until no set is left.
    """
    spark = decisions.sparkSession
    hits = filter_hits(verdicts, [run_date]).where(F.col("filter_id").isNotNull() & all_not_null(KEY))
    flags = ad_flags(decisions, verdicts, [run_date]).where("rejected").select(*KEY)
    sets = checkpointed(
        hits.join(flags, KEY, "left_semi")
        .groupBy(*KEY)
        .agg(F.array_sort(F.collect_set("filter_id")).alias("filters"))
        .groupBy("filters")
        .agg(F.count(F.lit(1)).alias("ads"))
    )
    picked: list[str] = []
    picks: list[tuple[int, str, int, int]] = []
    covered = 0
    while True:
        left = sets.where(~F.arrays_overlap("filters", F.array(*map(F.lit, picked)))) if picked else sets
        best = (
            left.select(F.explode("filters").alias("filter_id"), "ads")
            .groupBy("filter_id")
            .agg(F.sum("ads").alias("n"))
            .orderBy(F.col("n").desc(), F.col("filter_id").asc())
            .first()
        )
        if best is None:
            break
        covered += best["n"]
        picked.append(best["filter_id"])
        picks.append((len(picks) + 1, best["filter_id"], best["n"], covered))
    return spark.createDataFrame(picks, "step int, filter_id string, new_ads bigint, covered_total bigint")
