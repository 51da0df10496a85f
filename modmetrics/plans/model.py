"""How likely a moderator rejects a reviewed trigger, learned from past reviews.

Each review event (ad, site, review time) of the hit facts becomes one
example; its features are the site, the filters' combined decision, the local
hour and every matched token (id and id with version), hashed into a sparse
vector.  A Bernoulli naive Bayes model from Spark ML (one distributed pass
of counts, robust with few examples per filter) is trained on the run dates
before D and scores the review events of D.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modmetrics.config import REVIEW_DECISIONS, as_date, stored
from modmetrics.functions.tokens import token_field

EVENT = ["ad_id", "site_code", "moderator_decision_timestamp"]


def review_events(facts: DataFrame) -> DataFrame:
    """One row per reviewed event with its feature terms and label."""
    reviewed = facts.where(F.col("moderator_decision").isin(*REVIEW_DECISIONS))
    events = reviewed.groupBy(*EVENT, "year", "month", "day").agg(
        F.first("filter_legacy").alias("tokens"),
        F.first("filter_decision").alias("filter_decision"),
        F.first("hours").alias("hours"),
        F.max(F.when(F.col("moderator_decision") == "reject", 1.0).otherwise(0.0)).alias("label"),
    )
    token_terms = F.transform(
        F.coalesce("tokens", F.array().cast("array<string>")),
        lambda t: F.concat(F.lit("f="), F.coalesce(token_field(t, 1), F.lit("")), F.lit("|"),
                           F.coalesce(token_field(t, 2), F.lit(""))),
    )
    id_terms = F.transform(
        F.coalesce("tokens", F.array().cast("array<string>")),
        lambda t: F.concat(F.lit("i="), F.coalesce(token_field(t, 1), F.lit(""))),
    )
    fixed = F.array(
        F.concat(F.lit("s="), F.coalesce("site_code", F.lit(""))),
        F.concat(F.lit("d="), F.coalesce("filter_decision", F.lit(""))),
        F.concat(F.lit("h="), F.coalesce("hours", F.lit(""))),
        F.concat(F.lit("sd="), F.coalesce("site_code", F.lit("")), F.lit("/"), F.coalesce("filter_decision", F.lit(""))),
    )
    return events.withColumn("terms", F.concat(fixed, token_terms, id_terms))


def moderator_reject_model(facts: DataFrame, run_date, num_features: int = 1 << 12, smoothing: float = 1.0) -> DataFrame:
    """Train on review events of dates before D, score the events of D with ``p_reject``."""
    d = as_date(run_date)
    events = stored(review_events(facts), "events")  # training and scoring both read them
    day = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))
    hasher = HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features, binary=True)
    train = hasher.transform(events.where(day < F.lit(d)))
    test = hasher.transform(events.where(day == F.lit(d)))
    model = NaiveBayes(modelType="bernoulli", smoothing=smoothing).fit(train)
    scored = model.transform(test)
    return scored.select(*EVENT, vector_to_array("probability")[1].alias("p_reject"))
