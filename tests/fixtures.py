"""Hand-built logs around the European spring clock change of 2022-03-27.

All rows are made up for the tests.  Times are UTC; each row is loaded on the
UTC day of its time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from modmetrics.schemas import DECISIONS, DEQUEUED, VERDICTS

RUN_DATE = dt.date(2022, 3, 27)

A = "f1|1|cash|premoderate"
B = "f2|3|gun|reject"
C = "f3|1|a|b|postmoderate"
S = "f4|2"


def _arr(*tokens: str) -> str:
    return "[" + ",".join(f'"{t}"' for t in tokens) + "]"


def _day(ts: str) -> tuple[str, str, str]:
    return ts[0:4], ts[5:7], ts[8:10]


def decisions(spark: SparkSession) -> DataFrame:
    rows = [
        ("1", "pl", "ad-filters", "premoderate", "auto", "2022-03-27T00:10:00Z", _arr(B)),
        ("1", "pl", "ad-filters", "premoderate", "auto", "2022-03-27T00:50:00.900Z", _arr(A, S)),
        ("2", "kz", "ad-filters", "reject", "auto", "2022-03-26T19:30:00Z", _arr(B)),
        ("10", "kz", "ad-filters", "reject", "auto", "2022-03-26T19:30:00.500Z", _arr(B)),
        ("3", "kz", "ad-filters", "reject", "default", "2022-03-27T19:30:00Z", _arr(B)),
        ("4", "pt", "ad-filters", "postmoderate", "auto", "2022-03-26T23:00:00Z", _arr(C)),
        ("4", "pt", "moderator", "reject", "default", "2022-03-27T09:00:00Z", None),
        ("5", "ro", "ad-filters", "premoderate", "auto", "2022-03-27T08:00:00Z", _arr(A)),
        ("6", "xx", "ad-filters", "reject", "auto", "2022-03-27T08:00:00Z", _arr(B)),
        ("7", "bg", "ad-filters", "premoderate", "auto", "2022-03-27T07:00:00Z", _arr(A)),
        ("7", "bg", "ad-filters", "premoderate", "auto", "2022-03-27T08:00:00Z", "[]"),
        ("8", "ua", "ad-filters", "premoderate", "auto", "2022-03-27T08:00:00Z", _arr(A)),
        ("9", "uz", "ad-filters", "premoderate", "auto", "2022-03-27T06:00:10Z", _arr(A)),
        ("9", "uz", "ad-filters", "postmoderate", "auto", "2022-03-27T06:00:40Z", _arr(B)),
    ]
    return spark.createDataFrame([(*r, *_day(r[5])) for r in rows], DECISIONS)


def dequeued(spark: SparkSession) -> DataFrame:
    rows = [
        (1, "pl", "accept", "01:10:00"),
        (1, "pl", "edit", "05:00:30"),
        (4, "pt", "reject", "09:00:00"),
        (5, "ro", "accept", "08:00:00"),
        (7, "bg", "accept", "08:30:00"),
        (8, "ua", "skip", "08:30:00"),
        (9, "uz", "accept", "06:05:50"),
    ]
    out = [
        (ad, site, dec, dt.datetime.fromisoformat(f"2022-03-27 {t}"), "2022", "03", "27")
        for ad, site, dec, t in rows
    ]
    return spark.createDataFrame(out, DEQUEUED)


def verdicts(spark: SparkSession) -> DataFrame:
    def nested(i: int, *tokens: str) -> str:
        return "[" + "{}," * i + '{"extra":{"matchesCompressed":' + _arr(*tokens) + "}}]"

    rows = [
        ("4", "pt", "ad-filters", "ad.verdict.premoderate", _arr(A), '["ad-filters"]', None),
        ("4", "pt", "ad-filters", "ad.verdict.premoderate", _arr(A), "[]", None),
        ("3", "kz", "ad-filters", "ad.verdict.reject", _arr(A, B), '["ad-filters","x"]', None),
        ("3", "kz", "ad-scorer", "ad.verdict.premoderate", None, None, nested(1, B)),
        ("20", "pt", "ad-filters", "ad.verdict.premoderate", _arr(A), None, None),
        ("20", "pt", "ad-scorer", "ad.verdict.reject", None, None, None),
        ("21", "pt", "other-rule", "ad.verdict.premoderate", None, None, nested(0, A)),
        ("22", "pt", None, "ad.verdict.premoderate", None, None, nested(1, A)),
        (None, "pt", "ad-filters", "ad.verdict.premoderate", _arr(A), None, None),
    ]
    return spark.createDataFrame([(*r, "2022", "03", "27") for r in rows], VERDICTS)
