"""How far filters, the scorer and moderators can be trusted, estimated together.

A moderator's decision is not the truth: moderators err, and so does the scorer.  Each
reviewed ad is taken as truly bad or not, unseen.  Given that, moderator and scorer judge
independently, each with its own rate of hits and of false alarms, and a filter's
precision is the share of truly bad ads among those it matched.  Expectation
maximisation finds the rates that explain best how often the judgements occur together.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modmetrics.config import SCORER_FLAG_TYPES, SCORER_SOURCE
from modmetrics.schemas import KEY
from modmetrics.sources.scan import on_load_days

RESULT = (
    "observer string, filter_id string, reviews bigint, rejected_share double, precision double, "
    "hit_rate double, false_alarm_rate double"
)


def outcome_patterns(facts: DataFrame, verdicts: DataFrame, days) -> DataFrame:
    """``filter_id, rejected, scored, n``: reviews of each filter by what moderator and scorer said.

    ``scored`` is null when the scorer gave no verdict on the ad.  A review counts once
    for each filter that matched.
    """
    reviews = facts.where(F.col("moderator_decision").isin("accept", "edit", "reject") & F.col("filter_id").isNotNull())
    reviews = reviews.select(*KEY, "moderator_decision_timestamp", "filter_id", (F.col("moderator_decision") == "reject").alias("rejected")).distinct()
    scored = (
        verdicts.where(on_load_days(days) & (F.col("source") == SCORER_SOURCE))
        .groupBy(*KEY)
        .agg(F.max(F.coalesce(F.col("verdict_type").isin(*SCORER_FLAG_TYPES), F.lit(False))).alias("scored"))
    )
    # Counted before the join, so an active ad is one row for each filter.
    per_ad = reviews.groupBy(*KEY, "filter_id", "rejected").agg(F.count(F.lit(1)).alias("n"))
    return per_ad.join(scored, KEY, "left").groupBy("filter_id", "rejected", "scored").agg(F.sum("n").alias("n"))


def estimate(counts: np.ndarray, rounds: int = 500) -> tuple[np.ndarray, np.ndarray]:
    """Precision of each filter, and the rates of moderator and scorer.

    ``counts[filter, rejected, scored]`` with 2 for an ad that was not scored.  The rates
    are ``[observer, good or bad] -> share judged bad``.
    """
    total = counts.sum(axis=(1, 2))
    start = (counts[:, 1].sum(axis=1) + 1) / (total + 2)
    precision, rates = start, np.array([[0.1, 0.9], [0.2, 0.8]])
    judged = np.array([0, 1])
    for _ in range(rounds):
        moderator = np.where(judged[:, None] == 1, rates[0], 1 - rates[0])  # judgement x truth
        scorer = np.vstack([np.where(judged[:, None] == 1, rates[1], 1 - rates[1]), [1, 1]])
        prior = np.stack([1 - precision, precision], axis=1)
        joint = prior[:, None, None, :] * moderator[None, :, None, :] * scorer[None, None, :, :]
        expected = counts[..., None] * joint / joint.sum(axis=-1, keepdims=True)
        # One made-up ad of each kind keeps rare filters and rates off 0 and 1.
        precision = (expected[..., 1].sum(axis=(1, 2)) + start) / (total + 1)
        by_moderator, by_scorer = expected.sum(axis=(0, 2)), expected.sum(axis=(0, 1))[:2]
        rates = np.stack([(x[1] + 0.5) / (x.sum(axis=0) + 1) for x in (by_moderator, by_scorer)])
    return precision, rates


def filter_reliability(facts: DataFrame, verdicts: DataFrame, days) -> DataFrame:
    """Estimated precision of every filter, the scorer and the moderators over some days.

    ``rejected_share`` is what moderators confirmed, ``precision`` the estimated share of
    truly bad ads among those that the observer flagged.  The driver holds six numbers for
    each filter, never reviews.
    """
    rows = outcome_patterns(facts, verdicts, days).collect()
    names = sorted({r["filter_id"] for r in rows})
    place = {name: i for i, name in enumerate(names)}
    counts = np.zeros((len(names), 2, 3))
    for r in rows:
        counts[place[r["filter_id"]], int(r["rejected"]), 2 if r["scored"] is None else int(r["scored"])] += r["n"]
    precision, rates = estimate(counts)
    total, rejected = counts.sum(axis=(1, 2)), counts[:, 1].sum(axis=1)
    out = [("filter", n, int(t), float(r / t), float(p), None, None) for n, t, r, p in zip(names, total, rejected, precision, strict=True)]
    bad = float((precision * total).sum() / total.sum()) if names else 0.0
    seen = (("moderator", counts[:, 1], counts), ("scorer", counts[:, :, 1], counts[:, :, :2]))
    for (name, flagged, judged), (alarm, hit) in zip(seen if names else (), rates, strict=False):
        confirmed = rejected.sum() / total.sum() if name == "moderator" else flagged[:, 1].sum() / max(flagged.sum(), 1)
        out.append((name, None, int(judged.sum()), float(confirmed), float(hit * bad / (hit * bad + alarm * (1 - bad))), float(hit), float(alarm)))
    return facts.sparkSession.createDataFrame(out, RESULT)
