"""Token counts of whole texts, also of very long ones, with bounded memory.

A text is read in overlapping chunks.  Each chunk is split into *units* (a run
of white space with the word that follows it) and every unit is encoded on its
own, once per distinct unit: the byte-level vocabulary never merges across the
start of a white-space run, so unit counts add up to the count of the text.

A chunk is cut anywhere, so its first and last units may be torn.  Neighbouring
chunks are therefore joined at a *stable boundary*: an offset inside their
overlap at which both encodings start a unit.  Both read the same characters
from there on, so both continue alike.  When an overlap holds no such offset
(one word longer than the overlap), it is widened until one appears.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: White space as the vocabulary's split pattern understands it.
SPACE = " \t-\r" + "".join(map(chr, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
UNIT = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: A Latin word with an optional leading space, then closing punctuation.
PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the others, in order, for
    the characters from U+0100 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


SYMBOLS = byte_symbols()


def as_symbols(text: str) -> str:
    return text if text.isascii() and " " not in text else "".join(SYMBOLS[b] for b in text.encode())


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a vocabulary file, read once per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class UnitCounts(dict):
    """Token count of each unit seen so far; emptied when it holds ``limit`` units."""

    def __init__(self, path: str, limit: int = 600_000):
        super().__init__()
        self.tokenizer = load_tokenizer(path)
        self.model = self.tokenizer.model
        self.limit = limit

    def __missing__(self, unit: str) -> int:
        plain = PLAIN.fullmatch(unit)
        if plain:
            n = sum(len(self.model.tokenize(as_symbols(part))) for part in plain.groups() if part)
        else:
            n = len(self.tokenizer.encode(unit, add_special_tokens=False).ids)
        if len(self) >= self.limit:
            self.clear()
        self[unit] = n
        return n


def encode_chunk(text: str, start: int, end: int, counts: UnitCounts) -> tuple[list[int], list[int]]:
    """Start offsets and token counts of the units of ``text[start:end]``."""
    starts, sizes = [], []
    for unit in UNIT.finditer(text, start, end):
        starts.append(unit.start())
        sizes.append(counts[unit.group()])
    return starts, sizes


def count_tokens(text: str, counts: UnitCounts, chunk: int = 1 << 18, overlap: int = 1 << 10) -> int:
    """Tokens of ``text``, read in chunks of ``chunk`` characters that overlap by ``overlap``."""
    if len(text) <= chunk:
        return sum(map(counts.__getitem__, UNIT.findall(text)))
    total, start, end = 0, 0, chunk
    left = encode_chunk(text, start, end, counts)
    settled = 0  # everything before this offset is counted
    while end < len(text):
        width, boundary = overlap, None
        while boundary is None:
            start = max(settled, end - width)
            right_end = min(len(text), start + max(chunk, 2 * width))
            right = encode_chunk(text, start, right_end, counts)
            # The right chunk's first unit and the left chunk's last one may be torn.
            common = set(right[0][1:]) & set(left[0][1:])
            boundary = max(common, default=None)
            if boundary is None:
                if start == settled:  # one unit fills the whole left chunk: read on from its start
                    boundary = settled
                width *= 4
        total += sum(n for at, n in zip(*left, strict=True) if settled <= at < boundary)
        settled, end, left = boundary, right_end, right
    return total + sum(n for at, n in zip(*left, strict=True) if at >= settled)


def token_counts(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Bytes and tokens of every text: ``id, n_bytes, n_tokens, over_limit``.

    One row comes back for each input row, repeated rows and null ids included.
    A null text counts as empty (0 bytes, 0 tokens).  Strings of special tokens
    inside a text are handled as the tokenizer does by default.  Columns other
    than the two named ones are not read, so their names cannot clash.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = UnitCounts(tokenizer_path)
        for batch in batches:
            sizes = [count_tokens(text.as_py() or "", counts) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64())],
                ["id", "n_bytes", "n_tokens"],
            )

    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
    )
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long").select(
        F.col("id").alias(id_col),
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > max_tokens).alias("over_limit"),
    )
