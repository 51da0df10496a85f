"""Toxicity: letter ratios against a plain version, held-out accuracy, odd rows."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from modmetrics.llm.toxicity import letter_ratios, score_toxicity

WORDS = [("abba", 4, 0), ("abbey", 1, 2), ("bad", 0, 5), ("a", 3, 1), ("über", 0, 1), ("unlabelled", 0, 0)]


def test_letter_ratios_follow_the_formula(spark):
    counts = [{}, {}]
    for word, *ns in WORDS:
        framed = f"<<<{word}>"
        for i in range(len(word) + 1):
            for of, n in zip(counts, ns, strict=True):
                of[framed[i : i + 4]] = of.get(framed[i : i + 4], 0) + n
    grams = list(counts[0])

    def likelihood(of, gram):
        after = [of[g] for g in grams if g[:3] == gram[:3]]
        shared = sum(g[1:] == gram[1:] for g in grams) / sum(g[1:3] == gram[1:3] for g in grams)
        own = max(of[gram] - 0.75, 0) + 0.75 * sum(n > 0 for n in after) * shared
        return own / sum(after) if sum(after) else shared

    got = {r.gram: r.ratio for r in letter_ratios(spark.createDataFrame(WORDS, "word string, ordinary long, toxic long")).collect()}
    assert got.keys() == set(grams)
    for gram in grams:
        assert math.isclose(got[gram], math.log(likelihood(counts[1], gram) / likelihood(counts[0], gram)), abs_tol=1e-9)


def test_held_out_documents(spark):
    """Made-up texts; every insult has endings that vary, and half of the labels are held back."""
    chance = random.Random(3)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sa", "ve"]

    def word():
        return "".join(chance.choice(syllables) for _ in range(chance.randint(1, 4)))

    rows = []
    for i in range(1200):
        text = [word() for _ in range(chance.choice([8, 40, 300]))]
        if toxic := i % 6 == 0:
            for at in range(0, len(text), 20):
                text[at] = "grobx" + chance.choice(syllables)
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = score_toxicity(docs.drop("toxic"), docs.where("doc_id % 12 < 7").drop("text")).join(docs, "doc_id").where("doc_id % 12 >= 7")
    wrong = scored.where("predicted != toxic").count()
    assert wrong <= 0.02 * scored.count()
    assert scored.where("(score >= 0.5) != (predicted = 1) or score < 0 or score > 1").count() == 0


def test_odd_rows(spark, odd_documents):
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (3, 1), (99, 1), (None, 1), (6, None)], "doc_id long, toxic int")
    got = score_toxicity(odd_documents, labels, columns=[F.col("doc_id"), F.col("score").alias("old")]).collect()
    assert len(got) == odd_documents.count()
    assert all(r.score == 0 and r.predicted == 0 for r in got if r.doc_id in (3, 4, 5, 8))
    assert score_toxicity(odd_documents.limit(0), labels).count() == 0
