"""Exact de-duplication of texts in which only possible copies are shuffled.

Two passes over the text hashes share one Bloom filter of fixed size.  The
first marks every filter position that two or more rows set; the second lets a
row pass straight through when one of its positions was set once, as its text
then cannot have a copy.  Only the other rows are grouped and joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modmetrics.config import checkpointed

#: Deleted before texts are compared.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def text_digest(text_col: str) -> Column:
    """SHA-256 of the text without white space, in lower-case hex; null counts as empty."""
    return F.sha2(without_white_space(F.coalesce(F.col(text_col), F.lit(""))).cast("binary"), 256)


def filter_positions(digest: Column, filter_bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(digest, F.lit(seed)), F.lit(filter_bits)) for seed in (1, 2)]


def repeat_filter(digests: DataFrame, filter_bits: int, least: int = 2) -> DataFrame:
    """The filter as 64-bit words: a set bit is a position that ``least`` rows or more set.

    It has ``filter_bits / 64`` rows at most, whatever the input size.
    """
    position = F.explode(F.array_distinct(F.array(*filter_positions(F.col("digest"), filter_bits))))
    return (
        digests.select(position.alias("position"))
        .groupBy("position")
        .count()
        .where(F.col("count") >= least)
        .groupBy(F.shiftright("position", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(position & 63 as int)))").alias("bits"))
    )


def split_by_filter(rows: DataFrame, words: DataFrame, filter_bits: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` (with a ``digest``) without a copy for certain, and those that may have one."""
    columns = rows.columns
    for i, position in enumerate(filter_positions(F.col("digest"), filter_bits)):
        # Bounded by filter_bits / 64 rows of two longs.
        side = F.broadcast(words.select(F.col("word").alias(f"_word{i}"), F.col("bits").alias(f"_bits{i}")))
        rows = (
            rows.withColumn(f"_position{i}", position)
            .join(side, F.shiftright(f"_position{i}", 6) == F.col(f"_word{i}"), "left")
            .withColumn(f"_set{i}", F.coalesce(F.getbit(f"_bits{i}", F.col(f"_position{i}") % 64), F.lit(0)) == 1)
        )
    may_repeat = F.col("_set0") & F.col("_set1")
    return rows.where(~may_repeat).select(*columns), rows.where(may_repeat).select(*columns)


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bits: int = 1 << 27
) -> DataFrame:
    """For every row the document that stands for its text.

    Returns ``id, keep_id, group_size, kept, text_sha256``.  Texts are equal
    when they are the same without white space; the longest original text stays,
    then the smallest id.  Null and empty texts are one group.  A row that
    repeats an id and its text counts in ``group_size`` and has the same
    ``kept``.  A null id is kept only if the group has no other id.  Only the
    two named columns are read, so other names cannot clash.

    ``filter_bits`` bounds the broadcast filter (a quarter of a byte a bit).  A
    filter too small for the input only lets more rows be shuffled; the result
    is the same.
    """
    digests = checkpointed(
        docs.select(
            F.col(id_col).alias("id"),
            F.coalesce(F.length(text_col), F.lit(0)).alias("n_chars"),
            text_digest(text_col).alias("digest"),
        )
    )
    single, repeated = split_by_filter(digests, repeat_filter(digests, filter_bits), filter_bits)
    best = F.min(F.struct((-F.col("n_chars")).alias("rank"), F.col("id").isNull().alias("no_id"), F.col("id")))
    # Stored, so that the join below reads plain shuffles and Spark can split a hot group.
    groups = checkpointed(
        repeated.groupBy(F.col("digest").alias("of"))
        .agg(best.alias("best"), F.count("*").alias("group_size"))
        .select("of", F.col("best.id").alias("keep_id"), "group_size")
    )
    one = single.select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    many = repeated.join(groups, F.col("digest") == F.col("of")).select("id", "keep_id", "group_size", "digest")
    return one.unionByName(many).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bits: int = 1 << 27
) -> DataFrame:
    """``docs`` with one row for each distinct text; see :func:`exact_copies`.

    Rows whose text has no copy are not shuffled.  Rows that repeat an id and
    its text leave one row.  All columns of ``docs`` come back as they are.
    """
    whole = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(id_col).alias("id"),
        text_digest(text_col).alias("digest"),
    )
    decisions = checkpointed(exact_copies(docs, id_col, text_col, filter_bits))
    words = repeat_filter(decisions.select(F.col("text_sha256").alias("digest")), filter_bits)
    single, repeated = split_by_filter(whole, words, filter_bits)
    kept = decisions.where("kept").select(F.col(id_col).alias("keep"), F.col("text_sha256").alias("of")).distinct()
    stay = repeated.join(kept, F.col("id").eqNullSafe(F.col("keep")) & (F.col("digest") == F.col("of")), "left_semi")
    first = stay.dropDuplicates(["digest"])
    return single.unionByName(first).select("row.*")
