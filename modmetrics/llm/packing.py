"""Pack tokenised documents into training sequences of a fixed capacity.

Every input partition is packed on its own, block by block, so nothing is
shuffled and a task holds one block of tokens at most.  A block is packed by
bin completion: take the longest piece left, list the fullest sets of
pieces that complete its sequence, and branch over them, giving up a branch once
its waste rules out an improvement on the best packing so far.  Best-fit
decreasing gives the first such packing.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modmetrics.llm.tokens import as_symbols, load_tokenizer

#: Words of Latin letters, then closing punctuation: the two are separate tokens.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
#: Characters that str.split() takes as white space and the vocabulary does not.
SEPARATORS = re.compile("[\x1c-\x1f]")


class WordIds(dict):
    """Token ids of each word seen so far, as little-endian unsigned 32-bit integers.

    The vocabulary drops white space, so the ids of a text are those of its
    words in turn.  Emptied when it holds ``limit`` words.
    """

    def __init__(self, path: str, limit: int = 600_000):
        super().__init__()
        self.tokenizer = load_tokenizer(path)
        self.model = self.tokenizer.model
        self.limit = limit

    def __missing__(self, word: str) -> bytes:
        plain = PLAIN.fullmatch(word)
        if plain:
            ids = [t.id for part in plain.groups() if part for t in self.model.tokenize(as_symbols(part.lower()))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        if len(self) >= self.limit:
            self.clear()
        self[word] = encoded = np.array(ids, "<u4").tobytes()
        return encoded

    def encode(self, text: str) -> bytes:
        if SEPARATORS.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, text.split()))


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers; each item goes to the fullest bin that still takes it."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []  # (space left, bin), ascending
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = bisect_left(room, (lengths[item], -1))
        if at == len(room):
            bins.append([item])
            left = (capacity - lengths[item], len(bins) - 1)
        else:
            space, target = room.pop(at)
            bins[target].append(item)
            left = (space - lengths[item], target)
        if left[0]:
            insort(room, left)
    return bins


def fullest_fillings(count: np.ndarray, space: int, width: int) -> list[tuple[int, ...]]:
    """Up to ``width`` sets of lengths that fit into ``space``, least waste first.

    ``count[n]`` items of length ``n`` are left.  For every length there is the
    fullest set in which it is the shortest, found among all sums of the longer
    items.  Longer lengths come first, so short items are left for later gaps,
    and the search ends once ``width`` sets leave no waste.
    """
    present = np.flatnonzero(count[: space + 1])[::-1]
    if not len(present):
        return [()]
    rooms = 1 << space  # bit r is set if some of the items so far leave room r
    steps: list[tuple[int, int]] = []  # each item's length and the rooms before it
    ends: list[int] = []  # the last step of each length
    full: list[tuple[int, int]] = []  # waste of each set and the step of its shortest item
    for n, left in zip(present.tolist(), count[present].tolist(), strict=True):
        for _ in range(min(left, space // n)):
            before = rooms
            steps.append((n, before))
            rooms |= before >> n
        ends.append(len(steps) - 1)
        if before >> n & 1:
            full.append((0, ends[-1]))
            if len(full) == width:
                break
    else:
        full = []
        for end in ends:
            n, before = steps[end]
            fits = before >> n
            waste = (fits & -fits).bit_length() - 1
            # A set with room for the shortest item is never better than the same with it.
            if waste < steps[-1][0] or end == ends[-1]:
                full.append((waste, end))
        full.sort()
    fillings = []
    for waste, step in full[:width]:
        n = steps[step][0]
        taken, room = [n], waste + n
        while room < space:
            step -= 1
            n, before = steps[step]
            if not before >> room & 1:
                taken.append(n)
                room += n
        fillings.append(tuple(taken))
    return fillings


def bin_completion(lengths: list[int], capacity: int, nodes: int = 4000, width: int = 4) -> list[list[int]]:
    """Items packed into as few bins as found within ``nodes`` search steps.

    The search never loses an item: when the steps run out, the best packing so
    far stands.  Items must be between 1 and ``capacity`` long.
    """
    best = best_fit_decreasing(lengths, capacity)
    least = -(-sum(lengths) // capacity)
    if len(best) <= least:
        return best
    spare = (len(best) - 1) * capacity - sum(lengths)  # waste that a better packing may have
    count = np.bincount(lengths, minlength=capacity + 1)
    path: list[tuple[int, ...]] = []
    waste = 0
    branches: list[list[tuple[int, ...]]] = []
    left = len(lengths)
    while left and nodes > 0:
        nodes -= 1
        if len(branches) == len(path):
            longest = int(np.flatnonzero(count)[-1])
            count[longest] -= 1
            fillings = fullest_fillings(count, capacity - longest, width)
            count[longest] += 1
            branches.append([(longest, *f) for f in reversed(fillings)])
        options = branches[-1]
        filling = options.pop() if options else None
        if filling is not None and (waste + capacity - sum(filling) <= spare or left == len(filling)):
            for n in filling:
                count[n] -= 1
            path.append(filling)
            waste += capacity - sum(filling)
            left -= len(filling)
            continue
        # Later fillings waste more: go back to the bin before.
        branches.pop()
        if not path:
            return best
        undone = path.pop()
        for n in undone:
            count[n] += 1
        waste -= capacity - sum(undone)
        left += len(undone)
    if left or len(path) >= len(best):
        return best
    by_length: dict[int, list[int]] = {}
    for item, n in enumerate(lengths):
        by_length.setdefault(n, []).append(item)
    return [[by_length[n].pop() for n in filling] for filling in path]


PACKED = "piece int, start long, length long, ids binary, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 1,
    block_tokens: int = 8_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of documents with their place in a sequence of ``capacity`` tokens.

    Returns ``id, piece, start, length, ids, sequence_id, offset``: ``ids`` holds
    the piece's tokens as little-endian unsigned 32-bit integers, ``start`` the
    document's tokens before it and ``offset`` its place in the sequence.  The
    pieces of a sequence follow each other in one partition, without gaps.

    A document is its tokens and ``end_id``; a null or empty text is ``end_id``
    alone.  Only documents longer than ``capacity`` are cut.  Repeated rows are
    packed as often as they occur; null ids are kept.  An empty table gives no
    rows.  Only the two named columns are read, so other names cannot clash.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 32
        block: list[tuple] = []
        held = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            out: list[tuple] = []
            size = 0
            for items in bin_completion([len(p[3]) // 4 for p in block], capacity):
                offset = 0
                for i in items:
                    key, piece, start, ids = block[i]
                    out.append((key, piece, start, len(ids) // 4, ids, sequence, offset))
                    offset += len(ids) // 4
                sequence += 1
                size += offset
                if size >= 1_000_000:
                    yield batch_of(out)
                    out, size = [], 0
            if out:
                yield batch_of(out)

        def batch_of(out: list[tuple]) -> pa.RecordBatch:
            kinds = [batch_type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            names = ["id", "piece", "start", "length", "ids", "sequence_id", "offset"]
            columns = zip(*out, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        batch_type = pa.null()
        for batch in batches:
            batch_type = batch.column(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = words.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    block.append((key, piece, at // 4, part))
                    held += len(part) // 4
                if held >= block_tokens:
                    yield from packed()
                    block, held = [], 0
        if block:
            yield from packed()

    return rows.mapInArrow(pack, f"id {id_type.simpleString()}, {PACKED}").withColumnRenamed("id", id_col)
