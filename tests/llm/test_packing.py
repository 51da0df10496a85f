from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from modmetrics.llm.packing import best_fit_decreasing, bin_completion, pack_documents
from modmetrics.llm.shards import feistel, write_training_order
from modmetrics.llm.tokens import load_tokenizer
from test_tokens import TRICKY

FILE = "word_bpe_49k.json"


def test_bin_completion_loses_nothing_and_never_does_worse():
    rng = random.Random(1)
    better = 0
    for _ in range(200):
        lengths = [rng.randint(1, 100) for _ in range(rng.randint(1, 40))]
        bins = bin_completion(lengths, 100)
        assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
        assert all(sum(lengths[i] for i in b) <= 100 for b in bins)
        first = best_fit_decreasing(lengths, 100)
        assert len(bins) <= len(first)
        better += len(bins) < len(first)
    assert bin_completion([6, 5, 5, 4, 3, 3, 2, 2], 10) and len(bin_completion([44, 24, 24, 22, 21, 17, 8, 8, 6, 6], 61)) == 3
    assert better


def test_bin_completion_tries_all_pieces_of_a_sequence():
    assert len(bin_completion([2096, 1500, 1496, 1098, 1000, 1000, 2], 4096)) == 2
    rng = random.Random(2)
    for _ in range(5):
        # Full sequences, each cut at three places.
        cuts = [sorted(rng.sample(range(1, 4096), 3)) for _ in range(100)]
        lengths = [b - a for c in cuts for a, b in zip([0, *c], [*c, 4096])]
        assert len(bin_completion(lengths, 4096)) <= 101


def check_packing(rows, texts, tokenizer, capacity):
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for group in by_sequence.values():
        at = 0
        for r in sorted(group, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= capacity
    for key, text in texts.items():
        pieces = sorted(by_doc[key], key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r["start"] for r in pieces] == list(range(0, len(ids), capacity))
    total = sum(r["length"] for r in rows)
    return len(by_sequence), -(-total // capacity)


def test_documents_come_back_whole(spark, documents, vocabulary):
    tokenizer = load_tokenizer(vocabulary(FILE))
    docs = documents.limit(300).coalesce(1)
    used, least = check_packing(
        pack_documents(docs, vocabulary(FILE)).collect(), {r["doc_id"]: r["text"] for r in docs.collect()}, tokenizer, 4096
    )
    assert used <= least + 1
    tricky = dict(enumerate([None, "", "UPPER Case ÀÉ", "ends.) (starts", *TRICKY]))
    rows = pack_documents(spark.createDataFrame(list(tricky.items()), "doc_id long, text string"), vocabulary(FILE), 32)
    check_packing(rows.collect(), tricky, tokenizer, 32)


def test_odd_rows_are_packed(odd_documents, vocabulary):
    rows = pack_documents(odd_documents, vocabulary(FILE)).collect()
    assert sum(r["doc_id"] == 2 for r in rows) == 2 and any(r["doc_id"] is None for r in rows)
    assert pack_documents(odd_documents.where("false"), vocabulary(FILE)).count() == 0


def test_feistel_is_a_keyed_permutation():
    for size in (1, 2, 3, 5, 64, 1000, 4097):
        slots = feistel(np.arange(size), size, key=5)
        assert sorted(slots) == list(range(size))
    assert (feistel(np.arange(1000), 1000, 5) != feistel(np.arange(1000), 1000, 6)).any()


def test_shards_hold_every_sequence_at_its_slot(documents, vocabulary, tmp_path):
    docs = documents.limit(200)
    folder = str(tmp_path / "out")
    index = write_training_order(docs, vocabulary(FILE), folder, capacity=512, shard_records=50).collect()
    assert sorted(r["slot"] for r in index) == list(range(len(index)))
    files = {int(p.parent.name.split("=")[1]): p for p in (tmp_path / "out/shards").glob("shard=*/part-*")}
    packed = defaultdict(list)
    for r in sorted(pack_documents(docs, vocabulary(FILE), 512).collect(), key=lambda r: r["offset"]):
        packed[r["sequence_id"]].append(r["ids"])
    want = sorted(b"".join(parts) for parts in packed.values())
    got = []
    for r in index:
        with files[r["shard"]].open("rb") as f:
            f.seek(r["byte_offset"])
            got.append(np.frombuffer(f.read(1024), "<u2")[: r["n_tokens"]].astype("<u4").tobytes())
            assert f.read(1) == b"\n"
    assert sorted(got) == want
