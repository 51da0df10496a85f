"""The corpus operators applied to the whole tables of a folder.

Each function takes the session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``embeddings.parquet`` and ``pages.parquet``.  Vocabulary files are read from the
folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modmetrics.config import fresh_dir
from modmetrics.llm import exact, filters, language, mixture, neighbors, packing, pages, secrets, shards, similar, tokens, toxicity


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """For every document the one that stands for its text."""
    return exact.exact_copies(table(spark, root, "documents"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return tokens.token_counts(table(spark, root, "documents"), vocabulary("byte_bpe_50k.json"))


def ngram_jaccard_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles agree to 85 percent."""
    return similar.similar_groups(table(spark, root, "documents"), n=4, percent=85)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others."""
    return neighbors.top_k_neighbors(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.learn_languages(docs.where(~held_out))
    return language.language_columns(docs, model, columns=[F.col("doc_id"), held_out.alias("held_out")])


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens."""
    packed = packing.pack_documents(table(spark, root, "documents"), vocabulary("word_bpe_49k.json"))
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    mix = mixture.mix_sources(table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def training_order(spark: SparkSession, root: str) -> DataFrame:
    """The index of the binary shards written for all documents."""
    folder = fresh_dir(spark, "training-order")
    return shards.write_training_order(table(spark, root, "documents"), vocabulary("word_bpe_49k.json"), folder)


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    return pages.extract_main_text(table(spark, root, "pages"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts and a digest of the strong ones, and all spans."""
    found = secrets.find_secrets(table(spark, root, "documents"))

    def count(kind: str) -> Column:
        number = secrets.ORDER.index(kind)
        return F.size(F.filter("base", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, secrets.BASE),
        F.sha2(secrets.span_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        secrets.span_text(F.col("spans")).alias("spans"),
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return toxicity.score_toxicity(
        table(spark, root, "documents"),
        table(spark, root, "labels").where(~held_out),
        columns=[F.col("doc_id"), held_out.alias("held_out")],
    )


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove in every order, by source."""
    return filters.filter_interactions(table(spark, root, "documents"), table(spark, root, "labels"))
