"""From raw documents to packed training sequences, in five stages.

Every stage reads what the one before it kept; its result is stored as Parquet,
so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modmetrics.config import fresh_dir
from modmetrics.llm import exact, language, mixture, packing, similar
from modmetrics.llm.queries import vocabulary


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with words, whose language the labelled documents teach; mixed texts stay.

    If no document has a label, all with a letter stay.
    """
    model = language.learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    labelled = language.language_columns(docs, model, columns=[row])
    return labelled.where(F.col("lang_pred") != "und").select("row.*")


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    return exact.drop_exact_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles."""
    return similar.drop_near_copies(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixture.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces and their places in the training sequences."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("languages", keep_known_languages),
    ("exact copies", keep_distinct_texts),
    ("near copies", keep_one_of_near_copies),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents.parquet`` of a folder; returns the packed pieces."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
