from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from modmetrics.llm.similar import drop_near_copies, hub_rooms, in_rooms, possible_groups, profile_of, similar_groups


def sets_of(rows, n):
    out = []
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or ""))
        out.append((r["doc_id"], {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()))
    return out


def brute_force(rows, n, percent):
    """Components by comparing all pairs."""
    sets = sets_of(rows, n)
    label = {key: key for key, _ in sets}

    def top(x):
        while label[x] != x:
            x = label[x]
        return x

    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                a_top, b_top = top(a), top(b)
                label[max(a_top, b_top)] = min(a_top, b_top)
    return sorted((key, len(x), top(key)) for key, x in sets)


def near_copies(spark, seed=5):
    """Made-up texts: chains of copies that drift apart, shared passages and short texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=40))
    rows, key = [], 0
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.choice((3, 10, 60, 150)))
        for _ in range(rng.randint(1, 12)):
            rows.append((key, ("  " if key % 3 else "\n").join(words) + (" " + passage if key % 4 == 0 else "")))
            words = list(words)
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary).upper()
            key += 1
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(4)


def test_components_equal_brute_force(spark, documents):
    for docs, n, percent in ((documents, 4, 85), (near_copies(spark), 4, 85), (near_copies(spark, 6), 5, 80), (near_copies(spark, 7), 2, 50)):
        got = sorted(map(tuple, similar_groups(docs, n, percent).collect()))
        assert got == brute_force(docs.collect(), n, percent)


def test_divided_blocks_lose_no_link(spark):
    docs = near_copies(spark, 8)
    got = sorted(map(tuple, similar_groups(docs, 4, 85, block_sets=3).collect()))
    assert got == brute_force(docs.collect(), 4, 85)


def large_group(spark, copies=3000):
    """Made-up near copies of one text, all different, some of them further away; and unrelated texts that share a passage."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(120)]
    rows = []
    for key in range(copies):
        text = list(words)
        for _ in range(rng.choice((1, 1, 2, 3, 5))):
            text[rng.randrange(len(text))] = f"x{rng.randrange(10**9)}"
        rows.append((key, " ".join(text)))
    rows += [(copies + key, " ".join([*words[:30], *(f"y{rng.randrange(10**9)}" for _ in range(90))])) for key in range(200)]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(4)


def test_large_group_of_different_copies(spark):
    docs = large_group(spark)
    sets = sets_of(docs.collect(), 4)
    common = {gram for _, grams in sets for gram in grams if all(len(word) < 5 for word in gram)}  # others are in one text only
    places = {gram: i for i, gram in enumerate(common)}
    held = np.zeros((len(sets), len(common)), np.float32)
    for i, (_, grams) in enumerate(sets):
        held[i, [places[g] for g in grams if g in places]] = 1
    shared = held @ held.T
    size = np.array([len(grams) for _, grams in sets])
    linked = 100 * shared >= 85 * (size[:, None] + size[None, :] - shared)
    label = np.array([key for key, _ in sets])
    while True:
        least = np.where(linked, label[None, :], label[:, None]).min(1)
        if (least == label).all():
            break
        label = least
    want = sorted((key, len(grams), int(top)) for (key, grams), top in zip(sets, label, strict=True))
    assert len(set(label.tolist())) > 200
    assert sorted(map(tuple, similar_groups(docs, 4, 85, block_sets=100).collect())) == want


def test_copying_grows_with_the_group_not_its_square(spark):
    for count in (1000, 4000):
        members = spark.range(count).select(F.col("id").alias("member"), F.lit(0).cast("long").alias("block"))
        groups = spark.range(20, count).select(F.col("id").alias("known"), F.lit(20).alias("label"))
        assert count <= hub_rooms(members, 100).count() <= 1.7 * count
        rooms = in_rooms(members, 100, groups)
        assert rooms.where("settled").count() == count - 20
        assert rooms.where("not settled").count() == 20 * -(-(count - 20) // 100)
        assert in_rooms(members, 100, groups.union(spark.range(20).selectExpr("id", "20"))).count() == 0


def test_profiles_keep_linked_sets_together():
    rng = np.random.default_rng(3)
    sets = []
    for size in (1, 5, 40, 126, 130, 600, 1030, 9000, 70_000):
        first = rng.integers(0, 1 << 63, size, np.uint64) * np.uint64(2)
        sets.append(np.unique(first))
        for share in (0.0, 0.05, 0.1, 0.15, 0.5):
            changed = np.concatenate([first[int(size * share) :], rng.integers(0, 1 << 63, int(size * share / 2), np.uint64)])
            sets.append(np.unique(changed))
    groups = possible_groups(np.array([len(s) for s in sets]), [profile_of(s) for s in sets], 85)
    home = {i: number for number, group in enumerate(groups) for i in group}
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b)):
                assert home[i] == home[j]
    unrelated = [np.unique(rng.integers(0, 1 << 63, 5000, np.uint64) * np.uint64(2)) for _ in range(20)]
    assert possible_groups(np.array([len(s) for s in unrelated]), [profile_of(s) for s in unrelated], 85) == []


def test_odd_rows(odd_documents):
    rows = {r["doc_id"]: r for r in similar_groups(odd_documents).collect()}
    assert (rows[3]["n_shingles"], rows[3]["component_id"], rows[4]["component_id"]) == (0, 3, 4)
    assert similar_groups(odd_documents).count() == odd_documents.count()
    assert similar_groups(odd_documents.where("false")).count() == 0
    assert drop_near_copies(odd_documents).columns == odd_documents.columns
