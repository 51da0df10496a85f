from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from modmetrics.llm.language import WordScores, chains_of, fit, forward_backward, language_columns, learn_languages, word_labels


def test_held_out_accuracy(documents):
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn_languages(documents.where(~held_out), per_language=40)
    rows = language_columns(documents.where(held_out), model).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(0)
    emissions, transitions = rng.normal(size=(5, 2)), rng.normal(size=(2, 2))
    got, _ = forward_backward(emissions, transitions, *chains_of([5]))
    want = np.zeros((5, 2))
    for path in np.ndindex(*[2] * 5):
        p = np.exp(sum(emissions[t, y] for t, y in enumerate(path)) + sum(transitions[a, b] for a, b in zip(path, path[1:])))
        for t, y in enumerate(path):
            want[t, y] += p
    assert np.allclose(got, want / want.sum(axis=1, keepdims=True))


def test_words_of_a_mixed_text_get_their_own_language():
    german, english = "der hund und die katze gehen nach hause", "the dog and the cat are going to the house"
    model = fit([german, english] * 5, ["de", "en"] * 5)
    (labels,) = word_labels([f"{english} {german}"], WordScores(model))
    assert labels[:10, 1].mean() > 0.8 and labels[-8:, 0].mean() > 0.8


def test_runs_without_spaces_count_by_their_length():
    chinese, english = "委员会星期二开会讨论计划。会议很长，许多人发言。", "the committee met to discuss the plan"
    model = fit([chinese, english] * 5, ["zh", "en"] * 5)
    long_run, mixed = word_labels([chinese * 30, f"{english} {chinese * 30}"], WordScores(model))
    assert len(long_run) == -(-len(chinese * 30) // 64)
    assert mixed.mean(axis=0).argmax() == model.languages.index("zh")


def test_odd_rows(odd_documents):
    model = learn_languages(odd_documents)
    rows = language_columns(odd_documents, model, columns=[F.col("doc_id")]).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in rows if r["doc_id"] in (3, 4, 5, 8)} == dict.fromkeys((3, 4, 5, 8), "und")
    assert len(rows) == odd_documents.count()
    nothing = learn_languages(odd_documents.where("false"))
    assert {r["lang_pred"] for r in language_columns(odd_documents, nothing, columns=[F.col("doc_id")]).collect()} == {"und"}


def test_signs_and_numbers_are_no_letters(spark, odd_documents):
    signs = spark.createDataFrame(list(enumerate(["½", "²", "①", "3 % ½", "é"])), "doc_id long, text string")
    rows = language_columns(signs, learn_languages(odd_documents)).orderBy("doc_id").collect()
    assert [r["lang_pred"] == "und" for r in rows] == [True, True, True, True, False]
