"""Results worked out by hand on the small made-up logs of ``fixtures``."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import fixtures as fx
from modmetrics.operators.graph import connected_components
from modmetrics.plans import activity, facts, scores


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_direct_hits(spark):
    got = scores.direct_hits(fx.verdicts(spark), fx.RUN_DATE)
    assert rows(got, "ad_id", "filter_id", "other_rule") == sorted(
        [("4", "f1", 0), ("3", "f1", 1), ("3", "f2", 1), ("20", "f1", 0), (None, "f1", 0)], key=str
    )


def test_nested_hits(spark):
    got = scores.nested_hits(fx.verdicts(spark), fx.RUN_DATE)
    assert ("3", "f2", 1) in rows(got, "ad_id", "filter_id", "other_rule")
    assert "21" not in {r["ad_id"] for r in got.collect()}  # index 0 is read under the other spelling only


MESSAGE = "not a JSON array of strings"


@pytest.mark.parametrize("text", ["[1]", '["f1|1", {"a": 2}]', "null", "[", '"f1"'])
def test_a_bad_array_stops_the_run_wherever_it_is(spark, text):
    good = fx.decisions(spark)
    row = good.where("source = 'ad-filters'").limit(1).withColumn("matches", F.lit(text))
    for bad in (row.withColumn("site_code", F.lit("md")), row.withColumn("ad_id", F.lit(None).cast("string"))):
        logs = good.unionByName(bad)
        with pytest.raises(PySparkException, match=MESSAGE):
            facts.hit_facts(logs, fx.dequeued(spark), fx.RUN_DATE)
        with pytest.raises(ValueError):
            facts.filter_triggers(logs, fx.RUN_DATE)
        assert facts.malformed_triggers(logs, [fx.RUN_DATE]).count() == 1
        facts.hit_facts(logs, fx.dequeued(spark), fx.RUN_DATE, strict=False).collect()
    verdict = fx.verdicts(spark).where("source = 'ad-filters'").withColumn("matches", F.lit(text))
    with pytest.raises(PySparkException, match=MESSAGE):
        scores.direct_hits(verdict, fx.RUN_DATE).collect()


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert connected_components(edges.repartition(4)).select("label").distinct().collect() == [(0,)]


def test_hits_without_a_filter_id_count_in_the_trend(spark):
    df = fx.decisions(spark).where("source = 'ad-filters' and ad_id = '5'").withColumn("matches", F.lit("[null]"))
    got = activity.daily_trigger_trend_7d(df).collect()
    assert [r["hits"] for r in got] == [1]


def test_distinct_ads_are_estimated_closely(spark, sf001):
    decisions = spark.read.parquet(f"{sf001}/decisions.parquet")
    keys = ["filter_id", "year", "month", "day"]
    tokens = decisions.where("source = 'ad-filters' and ad_id is not null and site_code is not null").select(
        "*", F.explode(F.from_json("matches", "array<string>")).alias("token")
    )
    exact = tokens.withColumn("filter_id", F.split("token", r"\|")[0]).groupBy(*keys).agg(
        F.countDistinct("ad_id", "site_code").alias("n")
    )
    both = exact.where("filter_id is not null").join(activity.approx_distinct_ads_per_filter(decisions), keys, "full")
    errors = [abs(r["ads_estimate"] - r["n"]) / r["n"] for r in both.collect()]
    assert max(errors) <= 0.15 and sum(e > 0.05 for e in errors) <= 0.01 * len(errors)
