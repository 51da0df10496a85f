"""Group documents whose word n-gram sets have a high Jaccard similarity.

Each set is ordered by one global order, rare n-grams first.  Two sets that
link must share an n-gram among the first few of both (the *prefix*), which
gives small posting lists instead of all pairs:

1. every text is reduced to its set's size, a digest of the set and its prefix;
   texts with the same set are one class from there on;
2. an n-gram in the prefixes of several classes of similar size puts them into
   one block, so every linked pair meets in at least one block;
3. each block is divided by *profiles*, how many n-grams of a set fall in each of
   some ranges: profiles that differ too much rule a link out, so only sets that may
   have a partner go on and only their texts are shuffled;
4. a block stores its sets in a prefix tree and looks each one up in it:
   overlaps are summed once per shared branch, and a branch is left with all
   that departs from it when the n-grams that remain cannot reach the threshold.
   A block returns only links that connect something new;
5. the links are joined to components.

Blocks above a set size are divided into parts, so no block has to fit one task.
Their sets first meet a few hubs of the block.  Sets that this joins into one group
need not be compared with each other again: only sets outside the largest group go on
to meet all parts of the block, each two parts in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modmetrics.config import checkpointed
from modmetrics.llm.exact import repeat_filter, split_by_filter
from modmetrics.operators.graph import connected_components

#: Counters of the n-gram frequency sketch, and the slices it is summed in.
COUNTERS = 1 << 20
SLICES = 16
#: Bits of the filter that finds the documents of a block.
FILTER_BITS = 1 << 27


class WordHashes(dict):
    """64-bit hash of each distinct word; emptied when it holds ``limit`` words."""

    def __init__(self, limit: int = 1_000_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = value = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers scattered so that every input bit counts."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str, n: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct ``n``-word shingles; shorter texts are one shingle."""
    words = text.encode("utf-8", "replace").lower().split()  # both treat ASCII only
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(n, len(h))
    total = np.full(len(h) - width + 1, np.uint64(width))
    for i in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + h[i : len(h) - width + 1 + i]
    return np.unique(mixed(total))


def digest_of(shingles: np.ndarray) -> bytes:
    """Equal for equal sets."""
    return blake2b(shingles.tobytes(), digest_size=12).digest()


def prefix_length(size: int, percent: int) -> int:
    """How many first n-grams of a set must hold one of any linked set's."""
    return size - -(-size * percent // 100) + 1 if size else 0


def rare_first(shingles: np.ndarray, frequency: np.ndarray, keep: int) -> np.ndarray:
    """The first ``keep`` n-grams of a set in the global order: by frequency class, then by hash."""
    rank = frequency[shingles % np.uint64(len(frequency))]
    key = (rank.astype(np.uint64) << np.uint64(56)) | (shingles >> np.uint64(8))
    return shingles[np.argpartition(key, keep - 1)[:keep]] if keep < len(key) else shingles


def profile_of(shingles: np.ndarray) -> bytes:
    """How many n-grams of a set fall in each range of hashes, 255 for more.

    There are 16 to 1024 ranges, a power of two, with 8 to 16 n-grams in each where
    that is possible: then unrelated sets of any size differ clearly.
    """
    bits = min(10, max(4, (len(shingles) // 8).bit_length() - 1))
    counts = np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def set_summaries(docs: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """``id, size, digest, profile`` of every document, and the sketch's ``slice, counts``, from one pass."""
    id_type = docs.schema["id"].dataType.simpleString()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = WordHashes(), np.zeros(COUNTERS, np.uint32)
        pending, held, id_kind = [], 0, pa.int64()

        def counted() -> None:
            nonlocal pending, held
            if pending:
                np.add(counts, np.bincount(np.concatenate(pending), minlength=COUNTERS).astype(np.uint32), out=counts)
            pending, held = [], 0

        def rows(ids: pa.Array, sizes: list, digests: list, profiles: list, slices: list, sums: list) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.binary(), pa.binary(), pa.int32(), pa.binary()]
            arrays = [pa.array(c, k) for c, k in zip((sizes, digests, profiles, slices, sums), kinds, strict=True)]
            return pa.RecordBatch.from_arrays([ids, *arrays], ["id", "size", "digest", "profile", "slice", "counts"])

        for batch in batches:
            id_kind = batch.column(0).type
            sizes, digests, profiles = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py() or "", n, hashes)
                sizes.append(len(shingles))
                digests.append(digest_of(shingles))
                profiles.append(profile_of(shingles))
                pending.append((shingles % np.uint64(COUNTERS)).astype(np.int64))
                held += len(shingles)
                if held > COUNTERS:
                    counted()
            nothing = [None] * len(sizes)
            yield rows(batch.column(0), sizes, digests, profiles, nothing, nothing)
        counted()
        if counts.any():
            parts = [part.tobytes() for part in np.split(counts, SLICES)]
            nothing = [None] * SLICES
            yield rows(pa.nulls(SLICES, id_kind), nothing, nothing, nothing, list(range(SLICES)), parts)

    schema = f"id {id_type}, size long, digest binary, profile binary, slice int, counts binary"
    both = checkpointed(docs.select("id", "text").mapInArrow(summarise, schema))
    return both.where("slice is null").select("id", "size", "digest", "profile"), both.where("slice is not null").select("slice", "counts")


def frequency_classes(sketch: DataFrame) -> np.ndarray:
    """How far each counter stands out: one byte per counter, whatever the input size.

    Rare n-grams fill all counters about evenly.  What a counter holds beyond
    that, in standard deviations and as a power of two, is due to a frequent one.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}

        def excess(counts: np.ndarray) -> np.ndarray:
            even = np.median(counts)
            return np.ceil(np.log2(1 + np.maximum(0, (counts - even) / np.sqrt(even + 1) - 3))).astype(np.uint8)

        for batch in batches:
            for number, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                part = np.frombuffer(counts.as_py(), np.uint32).astype(np.float64)
                sums[number] = sums[number] + part if number in sums else part
        if sums:
            classes = [excess(s).tobytes() for s in sums.values()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums), pa.int32()), pa.array(classes, pa.binary())], ["slice", "classes"]
            )

    rows = sketch.repartition(SLICES, "slice").mapInArrow(add, "slice int, classes binary").collect()
    found = {r["slice"]: np.frombuffer(r["classes"], np.uint8) for r in rows}
    return np.concatenate([found.get(i, np.zeros(COUNTERS // SLICES, np.uint8)) for i in range(SLICES)])


def prefixes(docs: DataFrame, n: int, percent: int, frequency: np.ndarray) -> DataFrame:
    """``gram, member, size`` for the prefix of every distinct set; ``member`` is the start of its digest.

    A task emits a set once, so many copies of a text weigh no more than one per task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequency)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        seen: set[int] = set()
        grams: list[np.ndarray] = []
        members: list[tuple[int, int]] = []
        held = 0

        def rows() -> pa.RecordBatch:
            names, sizes = np.repeat(np.array(members, np.int64), [len(g) for g in grams], axis=0).T
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(grams).view(np.int64)), pa.array(names), pa.array(sizes.astype(np.int32))],
                ["gram", "member", "size"],
            )

        for batch in batches:
            for text in batch.column(0):
                shingles = shingle_set(text.as_py() or "", n, hashes)
                member = int.from_bytes(digest_of(shingles)[:7], "big")
                if not len(shingles) or member in seen:
                    continue
                if len(seen) >= 1_000_000:
                    seen.clear()
                seen.add(member)
                grams.append(rare_first(shingles, shared.value, prefix_length(len(shingles), percent)))
                members.append((member, len(shingles)))
                held += len(grams[-1])
                if held > 200_000:
                    yield rows()
                    grams, members, held = [], [], 0
        if grams:
            yield rows()

    return docs.select("text").mapInArrow(emit, "gram long, member long, size int")


def blocks_of(grams: DataFrame, percent: int) -> DataFrame:
    """``member, block``: the blocks in which a set may meet a linked one.

    The sets that share an n-gram are put in order of size and divided wherever
    the next one is too large to link with the one before.  What remains
    together is a block, named by its smallest member.
    """
    by_size = Window.partitionBy("gram").orderBy("size", "member")
    before = F.lag("size").over(by_size)
    apart = F.when(before * 100 < F.col("size") * percent, 1).otherwise(0)
    run = Window.partitionBy("gram", "run")
    return (
        grams.withColumn("apart", apart)
        .withColumn("run", F.sum("apart").over(by_size))
        .select("member", F.min("member").over(run).alias("block"), F.max("member").over(run).alias("last"))
        .where("block < last")
        .select("member", "block")
        .distinct()
    )


def hub_rooms(members: DataFrame, most: int, hubs: int = 32) -> DataFrame:
    """``of, room`` for the blocks of more than ``most`` members: a first meeting that copies little.

    Such a block is divided into parts, and about ``hubs`` of its members visit all of
    them: what links with a hub, directly or over others of its part, becomes one group.
    A member of several such blocks goes to one of them, its hubs to all.
    """
    sizes = members.groupBy(F.col("block").alias("whole")).agg(F.count("*").alias("n")).where(F.col("n") > most)
    large = members.join(sizes, F.col("block") == F.col("whole")).withColumn("parts", F.ceil(F.col("n") / most).cast("int"))
    homes = large.groupBy("member").agg(F.min_by("parts", "block").alias("parts"), F.min("block").alias("block"))
    part = F.pmod(F.xxhash64("member"), "parts").cast("int")
    visits = large.where(F.pmod(F.xxhash64("member", F.lit("hub")), "n") < hubs).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    columns = [F.col("member").alias("of"), F.xxhash64("block", "part").alias("room")]
    return homes.withColumn("part", part).select(*columns).union(visits.select(*columns)).distinct()


def in_rooms(members: DataFrame, most: int, groups: DataFrame) -> DataFrame:
    """``of, block, parts, room, settled`` of ``member, block`` rows: the rooms in which the members of a block meet.

    A block of up to ``most`` members is one room.  In a larger one, members of its
    largest group so far (``groups``: ``known, label``) are *settled* and need not meet
    each other.  The others are divided into parts, which meet each other and each part
    of the settled ones.  So a block of near copies is copied as often as it has parts
    of others: hardly ever more than once.
    """
    labelled = members.join(groups, F.col("member") == F.col("known"), "left").select("member", "block", "label")
    counts = labelled.groupBy(F.col("block").alias("whole"), F.col("label").alias("main")).agg(F.count("*").alias("n"))
    largest = F.max(F.when(F.col("main").isNotNull(), F.struct("n", "main"))).alias("largest")
    sizes = counts.groupBy("whole").agg(F.sum("n").alias("n"), largest)
    held = F.coalesce("largest.n", F.lit(0))
    placed = (
        labelled.join(sizes, F.col("block") == F.col("whole"))
        .withColumn("settled", F.coalesce(F.col("label") == F.col("largest.main"), F.lit(False)))
        .withColumn("inner", F.ceil(held / most).cast("int"))
        .withColumn("outer", F.ceil((F.col("n") - held) / most).cast("int"))
        .withColumn("parts", F.when(F.col("n") <= most, 1).otherwise(F.col("inner") + F.col("outer")))
    )
    number = F.xxhash64("member")
    part = F.when(F.col("n") <= most, 0).when(
        F.col("settled"), F.col("outer") + F.pmod(number, F.greatest("inner", F.lit(1)))
    ).otherwise(F.pmod(number, F.greatest("outer", F.lit(1))))
    others = F.when(F.col("n") <= most, F.array(F.lit(0))).when(
        F.col("settled"), F.slice(F.sequence(F.lit(0), "outer"), F.lit(1), F.col("outer"))
    ).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("part")))
    return placed.withColumn("part", part.cast("int")).withColumn("other", F.explode(others)).select(
        F.col("member").alias("of"),
        "block",
        "parts",
        F.xxhash64("block", F.least("part", "other"), F.greatest("part", "other")).alias("room"),
        "settled",
    )


def possible_groups(sizes: np.ndarray, profiles: list[bytes], percent: int) -> list[list[int]]:
    """Sets joined by profiles that do not rule out a link; sets without a partner are left out.

    Two sets differ in at least as many n-grams as their profiles do, and linked
    sets in no more than ``(100 - percent) / (100 + percent)`` of both sizes.
    """
    ranges = np.array([len(p) for p in profiles])
    tables: dict[int, np.ndarray] = {}

    def table(width: int) -> np.ndarray:
        """Profiles of at least ``width`` ranges, with neighbouring ranges added up to that many."""
        if width not in tables:
            tables[width] = np.zeros((len(profiles), width), np.int32)
            for i in np.flatnonzero(ranges >= width):
                tables[width][i] = np.frombuffer(profiles[i], np.uint8).reshape(width, -1).sum(axis=1)
        return tables[width]

    groups, left = [], np.arange(len(sizes))
    while len(left) > 1:
        group, left = [int(left[0])], left[1:]
        for i in group:  # grows meanwhile
            fits = (100 * sizes[left] >= percent * sizes[i]) & (100 * sizes[i] >= percent * sizes[left])
            if not fits.any():
                continue
            others = left[fits]
            counts = table(min(ranges[i], ranges[others].min()))
            apart = np.abs(counts[others] - counts[i]).sum(axis=1)
            near = apart * (100 + percent) <= (100 - percent) * (sizes[others] + sizes[i])
            group += others[near].tolist()
            fits[fits] = near
            left = left[~fits]
        if len(group) > 1:
            groups.append(group)
    return groups


def divided_blocks(rooms: DataFrame, percent: int) -> DataFrame:
    """``member, block`` of the sets that may have a partner, from ``room, block, parts, member, size, profile, settled``.

    Rows arrive sorted by room.  What holds together is a new block, named by its
    smallest member; a block in parts keeps its name, as its rooms know only parts.
    Settled sets alone have nothing left to find.
    """

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        found: list[tuple[int, int]] = []

        def solved() -> None:
            if len(held) > 1:
                blocks, parts, members, sizes, profiles, settled = zip(*held, strict=True)
                for group in possible_groups(np.array(sizes, np.int64), profiles, percent):
                    if all(settled[i] for i in group):
                        continue
                    name = min(members[i] for i in group) if parts[0] == 1 else blocks[0]
                    found.extend((members[i], name) for i in group)

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found, strict=True)], ["member", "block"])

        for batch in batches:
            for room, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if room != current:
                    solved()
                    current, held = room, []
                held.append(row)
            if found:
                yield rows()
                found.clear()
        solved()
        if found:
            yield rows()

    return rooms.mapInArrow(divide, "member long, block long").distinct()


class PrefixTree:
    """Sets as paths of runs, with shared beginnings stored once, searched branch by branch.

    The paths are put in lexical order; each adds a *branch* of the runs in which
    it departs from the path before.  ``weight`` counts the n-grams of each run.
    """

    def __init__(self, paths: list[np.ndarray], weight: np.ndarray):
        self.weight = weight
        self.order = sorted(range(len(paths)), key=lambda i: paths[i].tolist())
        runs, starts, ends, parents, owner, levels = [], [], [], [], [], []
        nodes = np.zeros(0, np.int64)  # of the path before, by depth
        before = np.zeros(0, np.int64)
        size = 0
        for branch, i in enumerate(self.order):
            path = paths[i]
            common = min(len(path), len(before))
            differs = np.flatnonzero(path[:common] != before[:common])
            common = int(differs[0]) if len(differs) else common
            parent = int(nodes[common - 1]) if common else -1
            parents.append(parent)
            levels.append(levels[owner[parent]] + 1 if parent >= 0 else 0)
            runs.append(path[common:])
            starts.append(size)
            nodes = np.concatenate([nodes[:common], np.arange(size, size + len(path) - common)])
            owner += [branch] * (len(path) - common)
            size += len(path) - common
            ends.append(size)
            before = path
        self.runs = np.concatenate(runs)
        self.starts, self.ends, self.parents = map(np.array, (starts, ends, parents))
        self.above = np.where(self.parents >= 0, np.array(owner)[self.parents], -1)
        self.levels = [np.flatnonzero(np.array(levels) == k) for k in range(max(levels) + 1)]
        # N-grams above each branch, and of the longest set that begins with it or departs from it.
        self.depth = np.zeros(len(paths), np.int64)
        total = np.concatenate([[0], np.cumsum(weight[self.runs])])
        for level in self.levels[1:]:
            up = self.above[level]
            self.depth[level] = self.depth[up] + total[self.parents[level] + 1] - total[self.starts[up]]
        self.sizes = self.depth + total[self.ends] - total[self.starts]
        self.longest = self.sizes.copy()
        for level in reversed(self.levels[1:]):
            np.maximum.at(self.longest, self.above[level], self.longest[level])

    def linked(self, path: np.ndarray, percent: int) -> np.ndarray:
        """Numbers of the sets whose similarity to the set of this path reaches ``percent``."""
        own = np.zeros(len(self.weight), np.int64)
        own[path] = self.weight[path]
        size = int(own.sum())
        upto = np.concatenate([[0], np.cumsum(own[self.runs])])
        shared = np.zeros(len(self.order), np.int64)  # above each branch
        alive = np.zeros(len(self.order), bool)
        for k, level in enumerate(self.levels):
            if k:
                up = self.above[level]
                level, up = level[alive[up]], up[alive[up]]
                shared[level] = shared[up] + upto[self.parents[level] + 1] - upto[self.starts[up]]
            have, depth = shared[level], self.depth[level]
            possible = have + np.minimum(size - have, self.longest[level] - depth)
            alive[level] = 100 * possible >= percent * (size + depth - have)
        overlap = shared + upto[self.ends] - upto[self.starts]
        hits = np.flatnonzero(alive & ((100 + percent) * overlap >= percent * (size + self.sizes)))
        return np.array(self.order)[hits]


def new_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between the sets that connect them as all their links would.

    N-grams held by the same sets are one run, and paths begin with the runs that
    most sets hold: near copies share a branch up to their few differences.
    """
    sizes = [len(s) for s in sets]
    grams = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    holders = np.diff(np.append(first, len(grams)))
    # N-grams with the same holders have the same sum of the holders' random numbers.
    token = mixed(np.arange(1, len(sets) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    runs, start, run, weight = np.unique(
        np.add.reduceat(token[owner], first), return_index=True, return_inverse=True, return_counts=True
    )
    order = np.lexsort((runs, -holders[start]))
    place = np.empty(len(runs), np.int64)
    place[order] = np.arange(len(runs))
    weight = weight[order]
    pairs = np.unique(owner * len(runs) + np.repeat(place[run], holders))
    bounds = np.searchsorted(pairs, np.arange(len(sets) + 1) * len(runs))
    paths = [pairs[bounds[i] : bounds[i + 1]] - i * len(runs) for i in range(len(sets))]
    tree = PrefixTree(paths, weight)
    component, links = np.arange(len(sets)), []
    for i, path in enumerate(paths):
        hits = tree.linked(path, percent)
        _, one_of_each = np.unique(component[hits], return_index=True)
        for j in hits[one_of_each].tolist():
            if component[j] != component[i]:
                links.append((i, j))
                component[component == component[j]] = component[i]
    return links


def block_links(members: DataFrame, n: int, percent: int) -> DataFrame:
    """``src, dst`` links inside each room of ``room, id, text`` rows, which arrive sorted by room."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        current, ids, sets = None, [], []
        found: list[tuple] = []
        id_kind = pa.int64()

        def solved() -> None:
            if len(sets) > 1:
                found.extend((ids[i], ids[j]) for i, j in new_links(sets, percent))

        def links() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(side, id_kind) for side in zip(*found, strict=True)], ["src", "dst"])

        for batch in batches:
            id_kind = batch.column(1).type
            for block, key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                if block != current:
                    solved()
                    current, ids, sets = block, [], []
                ids.append(key)
                sets.append(shingle_set(text.as_py(), n, hashes))
            if found:
                yield links()
                found.clear()
        solved()
        if found:
            yield links()

    id_type = members.schema["id"].dataType.simpleString()
    return members.mapInArrow(join, f"src {id_type}, dst {id_type}")


def links_in_rooms(docs: DataFrame, classes: DataFrame, rooms: DataFrame, n: int, percent: int) -> DataFrame:
    """``src, dst`` links between the classes that meet in the rooms (``of, room``).

    Only documents that stand for such a class are shuffled (a Bloom filter of fixed size finds them).
    """
    wanted = checkpointed(classes.join(rooms, F.col("member") == F.col("of")).select(F.col("least").alias("wanted"), "room"))
    ids = repeat_filter(wanted.select(F.col("wanted").alias("digest")), FILTER_BITS, least=1)
    _, candidates = split_by_filter(docs.withColumn("digest", F.col("id")), ids, FILTER_BITS)
    meeting = (
        candidates.join(wanted, F.col("id") == F.col("wanted"))
        .select("room", "id", "text")
        .repartition("room")
        .sortWithinPartitions("room")
    )
    return block_links(meeting, n, percent)


def similar_groups(
    docs: DataFrame,
    n: int = 5,
    percent: int = 80,
    block_sets: int = 2000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Components of documents linked by a similarity of ``percent`` or more.

    Returns ``id, n_shingles, component_id`` (the least id of the component), a
    row for each input row.  A set is the distinct ``n``-word shingles of the
    text, with A-Z in lower case and words between ASCII white space; a text of
    fewer words is one shingle.  Null texts and texts without words have an empty
    set, which links with nothing, not even another empty one.  Rows that repeat
    an id share its component; rows with a null id join components but have no id
    to name them by.  Only the two named columns are read, so other names cannot clash.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    summaries, sketch = set_summaries(docs, n)
    frequency = frequency_classes(sketch)
    homes = checkpointed(blocks_of(prefixes(docs, n, percent, frequency), percent))
    classes = checkpointed(
        summaries.where("size > 0").groupBy("digest", "size").agg(F.min("id").alias("least"), F.first("profile").alias("profile"))
    )
    member = F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("long")
    classes = classes.withColumn("member", member)
    id_type = docs.schema["id"].dataType.simpleString()
    first = docs.sparkSession.createDataFrame([], f"src {id_type}, dst {id_type}")
    groups = docs.sparkSession.createDataFrame([], f"known long, label {id_type}")
    hubs = checkpointed(hub_rooms(homes, block_sets))
    if not hubs.isEmpty():
        first = checkpointed(links_in_rooms(docs, classes, hubs, n, percent))
        joined = connected_components(first)
        groups = checkpointed(classes.join(joined, F.col("least") == F.col("node")).select(F.col("member").alias("known"), "label"))
    rooms = (
        classes.join(in_rooms(homes, block_sets, groups), F.col("member") == F.col("of"))
        .select("room", "block", "parts", "member", "size", "profile", "settled")
        .repartition("room")
        .sortWithinPartitions("room")
    )
    homes = checkpointed(divided_blocks(rooms, percent))
    links = links_in_rooms(docs, classes, in_rooms(homes, block_sets, groups), n, percent)
    labels = connected_components(links.union(first))
    named = checkpointed(
        classes.join(labels, F.col("least") == F.col("node"), "left").select(
            F.col("digest").alias("of"), F.coalesce("label", "least").alias("component_id")
        )
    )
    alone = summaries.where("size = 0").select("id", "size", F.col("id").alias("component_id"))
    linked = summaries.where("size > 0").join(named, F.col("digest") == F.col("of")).select("id", "size", "component_id")
    return linked.unionByName(alone).select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id")


def drop_near_copies(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document (the one with the least id) of each group; see :func:`similar_groups`.

    All columns come back as they are.  Documents without words and rows with a
    null id stay.
    """
    groups = similar_groups(docs, n, percent, id_col=id_col, text_col=text_col)
    dropped = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_dropped")).distinct()
    return docs.join(dropped, F.col(f"`{id_col}`") == F.col("_dropped"), "left_anti")
