"""Redundancy score: how each filter token performs against moderation.

For a load day ``D`` every filter *hit* (one token of one verdict group) is
judged against two ad sets of the same day:

* ``rejected`` - the ad has a ``decisions`` row ``reject`` in category ``default``;
* ``scored``   - the scorer also flagged it (``ad-scorer`` verdict of type
  reject or premoderate).  By default, as the dashboard has always computed
  it, the scorer test is only made for rejected ads; ``scorer_on_hit=True``
  applies it to every hit's own ad.

Hits come from two branches: verdicts the filters issued themselves
(:func:`direct_hits`) and filter tokens nested in other producers' verdicts
(:func:`nested_hits`).  Each branch collapses repeated verdicts of one ad and
token array before unnesting, so an ad counts once per distinct array and
branch.

Scale: hits are counted per ad and token *before* the join with the ad sets,
so a hot ad contributes one row per distinct token to the join and to the
final shuffle, however many verdicts it has.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modmetrics.config import FILTER_SOURCE, SCORER_FLAG_TYPES, SCORER_SOURCE, as_date
from modmetrics.functions import json_string_array, nested_matches, other_rule_flag
from modmetrics.functions.json import STRING_ARRAY
from modmetrics.operators import explode_tokens
from modmetrics.operators.groups import all_not_null
from modmetrics.schemas import KEY, PARTITION_COLUMNS, REDUNDANCY_SCORE, TOKEN_COLUMNS
from modmetrics.sources.scan import on_load_days

HIT_COLUMNS = [*KEY, *TOKEN_COLUMNS, "other_rule"]


def _days(days: Sequence[dt.date | str] | dt.date | str) -> list[dt.date]:
    if isinstance(days, (str, dt.date)):
        return [as_date(days)]
    return sorted({as_date(d) for d in days})


def direct_hits(verdicts: DataFrame, days, strict: bool = True) -> DataFrame:
    """Hits of verdicts issued by the filters, one row per token of each group.

    Groups are (ad, site, parsed token array, day); ``other_rule`` is 1 when
    any verdict of the group names another rule engine in ``rules``.
    """
    v = verdicts.where(on_load_days(_days(days)) & (F.col("source") == FILTER_SOURCE))
    groups = v.groupBy(
        *KEY, json_string_array("matches", strict=strict).alias("filters"), *PARTITION_COLUMNS
    ).agg(F.max(other_rule_flag("rules")).alias("other_rule"))
    return explode_tokens(groups, "filters", [*KEY, "other_rule", *PARTITION_COLUMNS])


def nested_hits(verdicts: DataFrame, days, matches: Column | None = None) -> DataFrame:
    """Hits nested in other producers' verdicts; ``other_rule`` is 1 for the scorer.

    ``matches`` picks the token array out of ``other_verdicts`` (by default the
    fixed path list of :func:`~modmetrics.functions.nested_matches`).
    """
    arr = nested_matches("other_verdicts") if matches is None else matches
    v = verdicts.where(
        on_load_days(_days(days)) & F.col("source").isNotNull() & (F.col("source") != FILTER_SOURCE)
    )
    groups = v.groupBy(*KEY, arr.alias("filters"), *PARTITION_COLUMNS).agg(
        F.max(F.when(F.col("source") == SCORER_SOURCE, 1).otherwise(0)).alias("other_rule")
    )
    return explode_tokens(groups, "filters", [*KEY, "other_rule", *PARTITION_COLUMNS])


def nested_matches_any_index(other_verdicts: Column | str = "other_verdicts") -> Column:
    """Token array of the first element of ``other_verdicts`` that carries one.

    Any index is read, under ``extra.matchesCompressed`` or else the misspelled
    ``extra.matchesComressed``; elements without an array there are skipped.
    """
    elems = F.try_variant_get(F.try_parse_json(other_verdicts), "$", "array<variant>")
    arrays = F.transform(
        elems,
        lambda e: F.coalesce(
            F.try_variant_get(e, "$.extra.matchesCompressed", STRING_ARRAY),
            F.try_variant_get(e, "$.extra.matchesComressed", STRING_ARRAY),
        ),
    )
    return F.try_element_at(F.filter(arrays, lambda a: a.isNotNull()), F.lit(1))


def filter_hits(verdicts: DataFrame, days, strict: bool = True, all_paths: bool = False) -> DataFrame:
    """Direct and nested hits together, repeats kept."""
    nested = nested_hits(verdicts, days, nested_matches_any_index() if all_paths else None)
    return direct_hits(verdicts, days, strict).unionByName(nested)


def ad_flags(decisions: DataFrame, verdicts: DataFrame, days, scorer_on_hit: bool = False) -> DataFrame:
    """Per ad and day: ``rejected`` and ``scored`` (see the module docstring)."""
    wanted = on_load_days(_days(days))
    rejected = (
        decisions.where(wanted & (F.col("decision") == "reject") & (F.col("category") == "default"))
        .select(*KEY, *PARTITION_COLUMNS)
        .where(all_not_null(KEY))
        .distinct()
        .withColumn("rejected", F.lit(True))
    )
    scorer = (
        verdicts.where(
            wanted & (F.col("source") == SCORER_SOURCE) & F.col("verdict_type").isin(*SCORER_FLAG_TYPES)
        )
        .select(*KEY, *PARTITION_COLUMNS)
        .where(all_not_null(KEY))
        .distinct()
        .withColumn("scorer", F.lit(True))
    )
    how = "full" if scorer_on_hit else "left"
    flags = rejected.join(scorer, [*KEY, *PARTITION_COLUMNS], how)
    rejected_c = F.coalesce(F.col("rejected"), F.lit(False))
    scorer_c = F.coalesce(F.col("scorer"), F.lit(False))
    scored = scorer_c if scorer_on_hit else rejected_c & scorer_c
    return flags.select(*KEY, *PARTITION_COLUMNS, rejected_c.alias("rejected"), scored.alias("scored"))


def judged_hits(
    decisions: DataFrame,
    verdicts: DataFrame,
    days,
    scorer_on_hit: bool = False,
    all_paths: bool = False,
    strict: bool = True,
) -> DataFrame:
    """Hit counts per ad, token and day with the ad's flags.

    Columns: key, token, day, ``hits``, ``hits_other0`` (hits whose group had no
    other rule), ``has_ad`` (non-NULL ad id), ``rejected``, ``scored``.
    """
    hits = filter_hits(verdicts, days, strict, all_paths)
    per_ad = hits.groupBy(*KEY, *TOKEN_COLUMNS, *PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum(F.when(F.col("other_rule") == 0, 1).otherwise(0)).alias("hits_other0"),
    )
    flags = ad_flags(decisions, verdicts, days, scorer_on_hit)
    joined = per_ad.join(flags, [*KEY, *PARTITION_COLUMNS], "left")
    has_ad = F.col("ad_id").isNotNull()
    return joined.select(
        *KEY,
        *TOKEN_COLUMNS,
        *PARTITION_COLUMNS,
        "hits",
        "hits_other0",
        has_ad.alias("has_ad"),
        (has_ad & F.coalesce("rejected", F.lit(False))).alias("rejected"),
        (has_ad & F.coalesce("scored", F.lit(False))).alias("scored"),
    )


def _sum_if(cond: Column, value: str = "hits") -> Column:
    return F.sum(F.when(cond, F.col(value)).otherwise(0))


def redundancy_score_for_days(
    decisions: DataFrame,
    verdicts: DataFrame,
    days,
    scorer_on_hit: bool = False,
    all_paths: bool = False,
    strict: bool = True,
) -> DataFrame:
    """The redundancy score of each listed load day (each day judged on its own)."""
    j = judged_hits(decisions, verdicts, days, scorer_on_hit, all_paths, strict)
    rejected, scored, has_ad = F.col("rejected"), F.col("scored"), F.col("has_ad")
    agg = j.groupBy("site_code", *TOKEN_COLUMNS, *PARTITION_COLUMNS).agg(
        _sum_if(rejected).cast("int").alias("filter_detection"),
        _sum_if(rejected & ~scored, "hits_other0").cast("int").alias("filter_detection_only"),
        (_sum_if(has_ad & ~rejected) / F.sum("hits")).alias("avg_filter_false_positive"),
        _sum_if(has_ad & ~rejected & ~scored).cast("int").alias("filter_false_positive_only"),
    )
    return agg.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in REDUNDANCY_SCORE.fields])


def redundancy_score(decisions: DataFrame, verdicts: DataFrame, run_date, **options) -> DataFrame:
    """Daily score per site and filter token for load day ``D``."""
    return redundancy_score_for_days(decisions, verdicts, [run_date], **options)


def coverage_pct(score: DataFrame) -> DataFrame:
    """Share (0-100) of confirmed detections that something else also caught; NULL without detections."""
    keys = ["site_code", *TOKEN_COLUMNS, *PARTITION_COLUMNS]
    det, only = F.col("filter_detection"), F.col("filter_detection_only")
    return score.select(
        *keys, F.try_divide(F.lit(100.0) * (det - only), det.cast("double")).alias("coverage_pct")
    )


def precision_pct(score: DataFrame) -> DataFrame:
    """Percentage (0-100) of a filter's hits on ads that moderation rejected."""
    keys = ["site_code", *TOKEN_COLUMNS, *PARTITION_COLUMNS]
    return score.select(
        *keys, (F.lit(100.0) - F.lit(100.0) * F.col("avg_filter_false_positive")).alias("precision_pct")
    )


def weekly_redundancy_rollup(decisions: DataFrame, verdicts: DataFrame, run_date, days: int = 7) -> DataFrame:
    """Seven-day roll-up per site and token, each day judged on its own flags."""
    end = as_date(run_date)
    window = [end - dt.timedelta(days=k) for k in range(days)]
    j = judged_hits(decisions, verdicts, window)
    rejected, scored, has_ad = F.col("rejected"), F.col("scored"), F.col("has_ad")
    day = F.concat_ws("-", *PARTITION_COLUMNS)
    return j.groupBy("site_code", *TOKEN_COLUMNS).agg(
        F.sum("hits").cast("bigint").alias("hits"),
        _sum_if(rejected).cast("bigint").alias("filter_detection"),
        _sum_if(rejected & ~scored, "hits_other0").cast("bigint").alias("filter_detection_only"),
        _sum_if(has_ad & ~rejected & ~scored).cast("bigint").alias("filter_false_positive_only"),
        (_sum_if(has_ad & ~rejected) / F.sum("hits")).alias("fp_rate"),
        F.count_distinct(day).cast("int").alias("days_active"),
    )


def scorer_filter_agreement(decisions: DataFrame, verdicts: DataFrame, run_date) -> DataFrame:
    """For ads rejected on ``D``: how many the filters, the scorer, both or neither flagged, per site."""
    wanted = on_load_days([run_date])
    rejected = (
        decisions.where(wanted & (F.col("decision") == "reject") & (F.col("category") == "default"))
        .select(*KEY)
        .where(all_not_null(KEY))
        .distinct()
    )
    v = verdicts.where(wanted & all_not_null(KEY))
    marks = v.groupBy(*KEY).agg(
        F.max(F.col("source") == FILTER_SOURCE).alias("f"),
        F.max((F.col("source") == SCORER_SOURCE) & F.col("verdict_type").isin(*SCORER_FLAG_TYPES)).alias("s"),
    )
    j = rejected.join(marks, KEY, "left").select(
        "site_code", F.coalesce("f", F.lit(False)).alias("f"), F.coalesce("s", F.lit(False)).alias("s")
    )
    f, s = F.col("f"), F.col("s")

    def n(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return j.groupBy("site_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("rejected_ads"),
        n(f & ~s).alias("filters_only"),
        n(~f & s).alias("scorer_only"),
        n(f & s).alias("both"),
        n(~f & ~s).alias("neither"),
    )
