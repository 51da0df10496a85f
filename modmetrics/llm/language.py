"""Language of texts, word by word, with a linear-chain conditional random field.

Words are labelled in context: every word has a score for each language from its
affixes, letter n-grams and its entry in the learned lexicon, and transitions
between neighbouring labels are learned too, so a foreign phrase inside a text is
told apart from the text around it.  Forward-backward gives each word's label
probabilities; a document gets the language with the largest share of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words of one chain; longer texts are several chains.
CHAIN = 64
#: Characters of a word at most; longer runs, as in scripts without spaces, are several words.
LETTERS = 64


def words_of(text: str) -> list[str]:
    """The runs of characters other than white space, in pieces of ``LETTERS`` at most."""
    runs = text.split()
    if max(map(len, runs), default=0) <= LETTERS:
        return runs
    return [run[i : i + LETTERS] for run in runs for i in range(0, len(run), LETTERS)]


def scattered(first: np.ndarray, second: np.ndarray, third: np.ndarray, kind: int) -> np.ndarray:
    """A 64-bit number for every three characters and kind of feature."""
    x = (first << np.uint64(42)) ^ (second << np.uint64(21)) ^ third
    x = (x + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


def word_features(words: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words, one word after the other, and how many each has.

    A word has its first and last one to three letters, itself and its letter
    trigrams, all in lower case and without what surrounds the letters; a word
    without letters has none.
    """
    codes = np.frombuffer("\n".join(words).lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    counts = np.zeros(len(words), np.int64)
    letter = np.zeros(int(codes.max(initial=0)) + 1, bool)
    letter[[c for c in np.flatnonzero(np.bincount(codes)).tolist() if chr(c).isalpha()]] = True
    at = np.flatnonzero(letter[codes])
    if not len(at):
        return np.zeros(0, np.int64), counts
    word = np.cumsum(codes == ord("\n"))[at]
    begins = np.flatnonzero(np.diff(word, prepend=-1))
    first, last = at[begins], at[np.append(begins[1:], len(at)) - 1]
    length = last - first + 1
    counts[word[begins]] = length + 7

    start = np.cumsum(length) - length
    place = np.arange(length.sum()) - np.repeat(start, length)
    here = codes[np.repeat(first, length) + place].astype(np.uint64)
    before, after = np.roll(here, 1), np.roll(here, -1)
    before[start], after[start + length - 1] = ord("<"), ord(">")
    none = np.zeros(len(first), np.uint64)
    head = [np.where(length > i, codes[np.minimum(first + i, last)], 0).astype(np.uint64) for i in range(3)]
    tail = [np.where(length > i, codes[np.maximum(last - i, first)], 0).astype(np.uint64) for i in range(3)]
    whole = np.add.reduceat(scattered(here, place.astype(np.uint64), np.zeros_like(here), 1), start)
    affixes = [whole]
    for kind, (a, b, c) in ((2, head), (3, tail)):
        affixes += [scattered(a, none, none, kind), scattered(a, b, none, kind), scattered(a, b, c, kind)]

    flat = np.empty(len(here) + 7 * len(first), np.uint64)
    trigrams = np.ones(len(flat), bool)
    begin = start + 7 * np.arange(len(first))
    for i, feature in enumerate(affixes):
        flat[begin + i] = feature
        trigrams[begin + i] = False
    flat[trigrams] = scattered(before, here, after, 4)
    return (flat % np.uint64(size)).astype(np.int64), counts


def chains_of(lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every chain over the joined words of several texts, longest first."""
    starts, sizes, at = [], [], 0
    for n in lengths:
        for i in range(0, n, CHAIN):
            starts.append(at + i)
            sizes.append(min(CHAIN, n - i))
        at += n
    order = np.argsort(-np.array(sizes, dtype=np.int64), kind="stable")
    return np.array(starts, dtype=np.int64)[order], np.array(sizes, dtype=np.int64)[order]


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and the expected transitions between labels.

    All chains advance together; ``sizes`` must not increase, so the chains that
    still run are the first ones.
    """
    running = [int((sizes > t).sum()) for t in range(int(sizes.max(initial=0)))]
    # Word t of all chains that have one, then word t + 1: every step reads and writes one slice.
    order = np.concatenate([starts[:0], *(starts[:n] + t for t, n in enumerate(running))])
    bounds = np.cumsum([0, *running])
    potential = np.exp(emissions - emissions.max(axis=1, keepdims=True))[order]
    step, ones = np.exp(transitions), np.ones((len(transitions), 1))
    forward = np.empty_like(potential)
    for t, n in enumerate(running):
        now = potential[bounds[t] : bounds[t + 1]]
        if t:
            now = (forward[bounds[t - 1] : bounds[t - 1] + n] @ step) * now
        forward[bounds[t] : bounds[t + 1]] = now / (now @ ones)
    backward = np.ones_like(potential)
    moves = np.zeros_like(step)
    for t in range(len(running) - 2, -1, -1):
        at, after = slice(bounds[t], bounds[t] + running[t + 1]), slice(bounds[t + 1], bounds[t + 2])
        ahead = potential[after] * backward[after]
        now = ahead @ step.T
        moves += step * ((forward[at] / ((forward[at] * now) @ ones)).T @ ahead)
        backward[at] = now / (now @ ones)
    both = forward * backward
    marginals = np.empty_like(potential)
    marginals[order] = both / (both @ ones)
    return marginals, moves


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # feature x language
    transitions: np.ndarray  # language x language


def fit(texts: list[str], labels: list[str], size: int = 1 << 16, rounds: int = 25, rate: float = 0.15) -> LanguageModel:
    """A model of the labelled texts, by gradient steps on the conditional likelihood (Adam)."""
    languages = sorted(set(labels))
    number: dict[str, int] = {}
    words, lengths, truth = [], [], []
    for text, label in zip(texts, labels, strict=True):
        found = words_of(text)
        words += [number.setdefault(w, len(number)) for w in found]
        lengths.append(len(found))
        truth += [languages.index(label)] * len(found)
    at, target = np.array(words, dtype=np.int64), np.array(truth, dtype=np.int64)
    flat, counts = word_features(list(number), size)
    owner = np.repeat(np.arange(len(counts)), counts)
    share = 1 / np.sqrt(np.maximum(counts, 1))
    starts, sizes = chains_of(lengths)
    k = len(languages)
    weights, transitions = np.zeros((size, k)), np.zeros((k, k))
    seen = np.zeros((k, k))
    same = np.ones(max(len(at) - 1, 0), dtype=bool)
    same[starts[starts > 0] - 1] = False
    np.add.at(seen, (target[:-1][same], target[1:][same]), 1)
    moments = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(transitions), np.zeros_like(transitions)]
    for turn in range(1, rounds + 1 if len(at) else 1):
        scores = np.stack(
            [np.bincount(owner, weights[flat, j] * share[owner], minlength=len(counts)) for j in range(k)], axis=1
        )
        marginals, moves = forward_backward(scores[at], transitions, starts, sizes)
        marginals[np.arange(len(at)), target] -= 1
        per_word = np.stack([np.bincount(at, marginals[:, j], minlength=len(counts)) for j in range(k)], axis=1)
        slope = np.stack(
            [np.bincount(flat, per_word[owner, j] * share[owner], minlength=size) for j in range(k)], axis=1
        )
        for x, gradient, i in ((weights, slope / len(at) + 1e-6 * weights, 0), (transitions, (moves - seen) / len(at) + 1e-3 * transitions, 2)):
            moments[i] = 0.9 * moments[i] + 0.1 * gradient
            moments[i + 1] = 0.99 * moments[i + 1] + 0.01 * gradient**2
            x -= rate * (moments[i] / (1 - 0.9**turn)) / (np.sqrt(moments[i + 1] / (1 - 0.99**turn)) + 1e-8)
    return LanguageModel(languages, weights.astype(np.float32), transitions)


class WordScores(dict):
    """Row of each distinct word in a table of language scores; emptied before it exceeds ``limit`` words."""

    def __init__(self, model: LanguageModel, limit: int = 1_000_000):
        super().__init__()
        self.model = model
        self.table = np.zeros((limit, len(model.languages) + 1), np.float32)
        self.limit = limit

    def add(self, words: list[str]) -> None:
        flat, counts = word_features(words, len(self.model.weights))
        rows = np.arange(len(self), len(self) + len(words))
        self.update(zip(words, rows.tolist(), strict=True))
        self.table[rows] = 0
        known = counts > 0
        if known.any():
            starts = (np.cumsum(counts) - counts)[known]
            sums = np.add.reduceat(self.model.weights[flat], starts, axis=0)
            self.table[rows[known], :-1] = sums / np.sqrt(counts[known])[:, None]
            self.table[rows[known], -1] = 1  # has a letter

    def look_up(self, words: list[str]) -> np.ndarray:
        """Scores of the words, and as last column whether each has a letter."""
        if len(words) > self.limit:
            return np.concatenate([self.look_up(words[i : i + self.limit]) for i in range(0, len(words), self.limit)])
        distinct = set(words)
        new = [w for w in distinct if w not in self]
        if len(self) + len(new) > self.limit:
            self.clear()
            new = list(distinct)
        self.add(new)
        return self.table[np.fromiter(map(self.__getitem__, words), np.int64, len(words))]


def word_labels(texts: list[str], scores: WordScores) -> list[np.ndarray]:
    """For each text the label probabilities of its words with letters (words x languages)."""
    words, lengths = [], []
    for text in texts:
        found = words_of(text)
        words += found
        lengths.append(len(found))
    if not words or not scores.model.languages:
        return [np.zeros((0, len(scores.model.languages)))] * len(texts)
    table = scores.look_up(words)
    probabilities, _ = forward_backward(table[:, :-1].astype(np.float64), scores.model.transitions, *chains_of(lengths))
    ends = np.cumsum(lengths)
    return [probabilities[e - n : e][table[e - n : e, -1] > 0] for e, n in zip(ends, lengths, strict=True)]


def training_sample(docs: DataFrame, per_language: int, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """``text, lang`` of up to ``per_language`` documents of each language, picked by a hash of their id."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    ids = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    )
    return ids.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).select("text", "lang")


def learn_languages(
    docs: DataFrame,
    per_language: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """A model fitted on ``per_language`` labelled documents of each language at most."""
    rows = training_sample(docs, per_language, id_col, text_col, lang_col).collect()
    rows.sort(key=lambda r: (r["lang"], r["text"]))
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def language_columns(docs: DataFrame, model: LanguageModel, text_col: str = "text", columns: list[Column] | None = None) -> DataFrame:
    """``columns`` (by default all) of every row, with ``lang_pred`` and ``score``.

    ``lang_pred`` is the language with the largest share of the words and
    ``score`` that share; ``und`` and 0 when the text is null or has no letter,
    or when nothing was learned.  Whole texts are read.  Input columns named like
    the two new ones must be left out of ``columns``.
    """
    rows = docs.select(F.col(text_col).alias("_text"), *(columns if columns is not None else [F.col(f"`{c}`") for c in docs.columns]))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(model)
        for batch in batches:
            found: list[tuple[str, float]] = []
            texts: list[str] = []
            held = 0

            def settle(texts: list[str]) -> None:
                for labels in word_labels(texts, scores):
                    share = labels.mean(axis=0) if len(labels) and model.languages else None
                    if share is None:
                        found.append(("und", 0.0))
                    else:
                        best = int(share.argmax())
                        found.append((model.languages[best], min(1.0, float(share[best]))))

            for text in batch.column(0):
                texts.append(text.as_py() or "")
                held += len(texts[-1])
                if held > 1_000_000:
                    settle(texts)
                    texts, held = [], 0
            settle(texts)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [*batch.schema.names[1:], "lang_pred", "score"],
            )

    schema = rows.drop("_text").schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(predict, schema)
