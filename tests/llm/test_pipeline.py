from __future__ import annotations

import corpus_pipeline
from corpus_pipeline import keep_known_languages


def test_texts_in_several_languages_stay(spark):
    english, german, french = "the dog and the cat are going home", "der hund und die katze gehen heim", "le chien et le chat vont chez eux"
    rows = [(i, text, lang) for i, (text, lang) in enumerate([(english, "en"), (german, "de"), (french, "fr")] * 5)]
    rows += [(100, f"{english} {german} {french}", None), (101, "1234 !!", None), (102, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in keep_known_languages(spark, docs, "").collect()} == {*range(15), 100}


def test_without_labels_all_texts_stay(spark):
    docs = spark.createDataFrame([(1, "the dog", None), (2, "12 ½", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in keep_known_languages(spark, docs, "").collect()] == [1]


def test_all_stages_together(spark, tmp_path):
    """Made-up texts: each distinct one ends up whole in the sequences, copies and noise do not."""
    texts = [" ".join(f"word{(7 * i + j) % 997}" for j in range(60)) for i in range(0, 400, 10)]
    rows = [(i, text, "en", "s1") for i, text in enumerate(texts)]
    rows += [(100, texts[0] + " ", "en", "s1"), (101, texts[1] + " more", "en", "s1"), (102, "1234 !!", None, "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    left = {r["doc_id"] for r in packed}
    assert 102 not in left and len({0, 100} & left) == 1 and len({1, 101} & left) == 1
    assert set(range(2, 40)) <= left
    places = {}
    for r in packed:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in places.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 4096
