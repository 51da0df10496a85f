"""Single rows of the decisions and review logs, made up for the tests."""

from __future__ import annotations

import datetime as dt

from modmetrics.schemas import DECISIONS, DEQUEUED


def load(d: dt.date) -> tuple[str, str, str]:
    return f"{d.year}", f"{d.month:02d}", f"{d.day:02d}"


def trigger(at: dt.datetime, ad="1", decision="premoderate", matches='["f|1|b|premoderate"]', loaded=None, site="pl"):
    return (ad, site, "ad-filters", decision, "default", at.strftime("%Y-%m-%dT%H:%M:%SZ"), matches, *load(loaded or at.date()))


def review(at: dt.datetime, ad=1, decision="accept", loaded=None, site="pl"):
    return (ad, site, decision, at, *load(loaded or at.date()))


def logs(spark, triggers, reviews):
    return spark.createDataFrame(triggers, DECISIONS), spark.createDataFrame(reviews, DEQUEUED)
