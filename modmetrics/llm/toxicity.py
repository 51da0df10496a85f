"""Toxicity of texts by two letter models, one of toxic and one of ordinary documents.

Both are Kneser-Ney models of the letters of words: the probability of a letter after
the three before it comes from the counts of the own class, discounted, and for rare
combinations from shared counts over all texts (how many letters a pair follows).
A word speaks against a text when the toxic model finds it much likelier; the sum of
that evidence is divided by the number of words, so long and short texts compare.
Letters also reach inflected and compound forms that no labelled text holds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modmetrics.config import checkpointed
from modmetrics.llm.exact import repeat_filter, split_by_filter

#: Runs of letters; longer ones, as in scripts without spaces, are several words.
WORD = re.compile(r"[^\W\d_]{1,64}")
#: Letters of an n-gram: one and those before it.
ORDER = 4
#: Taken off every class count and given to the shared counts.
DISCOUNT = 0.75
#: Log-likelihood ratio from which on a word is evidence.
MARGIN = 3.0
CLASSES = ("ordinary", "toxic")
#: Distinct words that a task holds at once.
HELD = 500_000


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word, ordinary, toxic`` of rows ``label, text``; words of unlabelled texts count for neither."""
    counts = {None: Counter(), 0: Counter(), 1: Counter()}

    def table() -> pa.RecordBatch:
        words = list(set().union(*counts.values()))
        return pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), *(pa.array([counts[c][w] for w in words], pa.int64()) for c in (0, 1))],
            ["word", *CLASSES],
        )

    for batch in batches:
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            counts[label].update(words_of(text.as_py()))
            if sum(map(len, counts.values())) > HELD:
                yield table()
                for counter in counts.values():
                    counter.clear()
    yield table()


def letter_ratios(words: DataFrame) -> DataFrame:
    """``gram, ratio, weight``: log-likelihood ratio of the last letter of each n-gram between the classes."""
    framed = F.concat(F.lit("<" * (ORDER - 1)), "word", F.lit(">"))
    starts = F.sequence(F.lit(1), F.length("word") + 1)
    grams = (
        words.select(F.explode(F.transform(starts, lambda i: F.substr(framed, i, F.lit(ORDER)))).alias("gram"), *CLASSES)
        .groupBy("gram")
        .agg(*(F.sum(c).alias(c) for c in CLASSES))
    )
    head, tail, middle = F.substring("gram", 1, ORDER - 1), F.substring("gram", 2, ORDER), F.substring("gram", 2, ORDER - 2)
    after, within, ends = (Window.partitionBy(part) for part in (head, middle, tail))
    shared = F.count(F.lit(1)).over(ends) / F.count(F.lit(1)).over(within)

    def likelihood(count: str) -> Column:
        total, kinds = F.sum(count).over(after), F.sum((F.col(count) > 0).cast("int")).over(after)
        own = (F.greatest(F.col(count) - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds * shared) / total
        return F.when(total > 0, own).otherwise(shared)

    ordinary, toxic = map(likelihood, CLASSES)
    return grams.select("gram", F.log(toxic / ordinary).alias("ratio"), (F.col("ordinary") + F.col("toxic") + 1).alias("weight"))


class WordEvidence(dict):
    """How far each word's log-likelihood ratio exceeds the margin; emptied when it holds many words."""

    def __init__(self, ratios: np.ndarray):
        super().__init__()
        self.ratios = ratios

    def add(self, words: list[str]) -> None:
        slots, ends = [], []
        for word in words:
            framed = "<" * (ORDER - 1) + word + ">"
            slots += [crc32(framed[i : i + ORDER].encode()) for i in range(len(word) + 1)]
            ends.append(len(slots))
        if words:
            sums = np.add.reduceat(self.ratios[np.array(slots) % len(self.ratios)], [0, *ends[:-1]])
            self.update(zip(words, np.maximum(sums - MARGIN, 0).tolist(), strict=True))

    def of(self, text: str | None) -> float:
        words = words_of(text)
        total = 0.0
        for i in range(0, len(words), 100_000):
            part = Counter(words[i : i + 100_000])
            new = [w for w in part if w not in self]
            if len(self) + len(new) > HELD:
                self.clear()
                new = list(part)
            self.add(new)
            total += sum(n * self[w] for w, n in part.items())
        return total / max(len(words), 1)


def evidence(docs: DataFrame, ratios: np.ndarray, text_col: str, columns: list[Column]) -> DataFrame:
    """``columns`` of every row and the ``evidence`` per word of its whole text."""
    rows = docs.select(F.col(f"`{text_col}`").alias("_text"), *columns)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordEvidence(ratios)
        for batch in batches:
            found = pa.array([known.of(text.as_py()) for text in batch.column(0)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], found], [*batch.schema.names[1:], "evidence"])

    return rows.mapInArrow(weigh, rows.drop("_text").schema.add("evidence", "double"))


def best_threshold(counts: list[tuple[float, int, int]]) -> float:
    """The evidence that tells the classes apart best (F1), from ``evidence, ordinary, toxic``; none if no text is toxic."""
    rows = sorted(counts, reverse=True)
    everything, taken, right, best = sum(r[2] for r in rows), 0, 0, (0.0, float("inf"))
    for (value, ordinary, toxic), below in zip(rows, [*(r[0] for r in rows[1:]), 0.0], strict=False):
        taken, right = taken + ordinary + toxic, right + toxic
        if value > 0 and right:
            best = max(best, (2 * right / (taken + everything), (value + below) / 2))
    return best[1]


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    columns: list[Column] | None = None,
    slots: int = 1 << 22,
    filter_bits: int = 1 << 27,
) -> DataFrame:
    """``columns`` (by default the id) of every document, with ``score`` and ``predicted``.

    ``labels`` holds the ids to learn from and their label, 0 or 1; of several labels
    the larger counts.  One in five of them sets the threshold, the others give the
    class counts; all texts of ``docs``, labelled or not, are read for the counts.
    ``score`` is 0 without evidence and 0.5 at the threshold; ``predicted`` is 1 from
    there on.  Null texts and texts without letters score 0, and so does everything
    when no document that sets the threshold is toxic.  Repeated ids are scored one by one.

    The counts grow with the texts.  Tasks get one ratio for each of ``slots``
    (4 bytes each); n-grams that share a slot have their weighted mean.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("of")).agg(F.max(label_col).cast("int").alias("label"))
    tests = F.pmod(F.xxhash64("of"), F.lit(5)) == 0
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).where("text is not null")
    taught = known.where(~tests)
    # Only texts that may be labelled are shuffled; the filter has a fixed size.
    ids = repeat_filter(taught.select(F.col("of").alias("digest")), filter_bits, least=1)
    others, may_have = split_by_filter(texts.select("text", F.col("id").alias("digest")), ids, filter_bits)
    # Merged at every size: labels grow with the texts.
    labelled = may_have.join(taught.hint("merge"), F.col("digest") == F.col("of"), "left").select("label", "text")
    every = labelled.unionByName(others.select(F.lit(None).cast("int").alias("label"), "text"))
    words = every.mapInArrow(word_counts, f"word string, {', '.join(f'{c} long' for c in CLASSES)}")
    slot = (F.crc32(F.col("gram").cast("binary")) % slots).alias("slot")
    table = letter_ratios(words).groupBy(slot).agg((F.sum(F.col("ratio") * F.col("weight")) / F.sum("weight")).cast("float").alias("ratio"))
    ratios = np.zeros(slots, np.float32)
    found = table.toArrow()  # one row a slot at most
    ratios[found.column("slot").to_numpy()] = found.column("ratio").to_numpy()

    kept = [F.col(f"`{id_col}`")] if columns is None else columns
    row = F.struct(*kept).alias("row")
    weighed = checkpointed(evidence(docs, ratios, text_col, [F.col(f"`{id_col}`").alias("id"), row]))
    counts = (
        weighed.join(known.where(tests), F.col("id") == F.col("of"))
        .groupBy(F.round("evidence", 3).alias("evidence"))
        .agg(*(F.sum((F.col("label") == i).cast("int")).alias(c) for i, c in enumerate(CLASSES)))
    )
    threshold = best_threshold([tuple(r) for r in counts.collect()])  # evidence is a small number, so this has a bound
    score = F.col("evidence") / (F.col("evidence") + threshold)
    return weighed.select("row.*", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
