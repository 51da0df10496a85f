from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    """Path of a public vocabulary file."""
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """A few rows with nulls, ties, repeated rows and columns whose names clash with results."""
    long_text = "word " * 30_000
    rows = [
        (1, "a b  c", "en", "s1", "x"),
        (2, "abc", "en", None, "x"),
        (2, "abc", "en", None, "x"),
        (3, None, None, "s1", None),
        (4, "", "de", "s2", "x"),
        (5, " \t\n", "de", "s2", "x"),
        (6, long_text, "en", "s1", "x"),
        (7, long_text + "end", "en", "s3", "x"),
        (None, "no id here", "en", "s1", "x"),
        (8, "1234 !!", None, "s1", "x"),
    ]
    names = "doc_id long, text string, lang string, source string, keep_id string"
    df = spark.createDataFrame(rows, names)
    for name in ("size", "digest", "id", "row", "score", "lang_pred", "n_tokens"):
        df = df.withColumn(name, df["keep_id"])
    return df
