from __future__ import annotations

import hashlib
import re

from modmetrics.llm.exact import drop_exact_copies, exact_copies


def expected(rows):
    """The keeper of every text, by looking at all rows."""
    groups = {}
    for r in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", r["text"] or ""), []).append(r)
    out = []
    for text, group in groups.items():
        keep = min(group, key=lambda r: (-len(r["text"] or ""), r["doc_id"] is None, r["doc_id"] or 0))["doc_id"]
        sha = hashlib.sha256(text.encode()).hexdigest()
        out += [(r["doc_id"], keep, len(group), r["doc_id"] == keep, sha) for r in group]
    return sorted(out, key=str)


def test_every_row_names_the_text_that_stays(documents, odd_documents):
    for docs in (documents, odd_documents):
        assert sorted(map(tuple, exact_copies(docs).collect()), key=str) == expected(docs.collect())


def test_a_full_filter_changes_nothing(documents):
    assert sorted(map(tuple, exact_copies(documents, filter_bits=64).collect()), key=str) == expected(documents.collect())


def test_rows_without_copies_are_not_shuffled_to_the_join(documents):
    result = exact_copies(documents)
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" in plan


def test_one_row_per_text_stays_with_its_columns(documents, odd_documents):
    for docs in (documents, odd_documents):
        kept = drop_exact_copies(docs)
        assert kept.columns == docs.columns
        texts = [re.sub(r"[\x20\x09-\x0D]", "", r["text"] or "") for r in kept.collect()]
        assert len(texts) == len(set(texts))
        assert set(texts) == {re.sub(r"[\x20\x09-\x0D]", "", r["text"] or "") for r in docs.collect()}


def test_empty_table(odd_documents):
    assert exact_copies(odd_documents.where("false")).count() == 0
    assert drop_exact_copies(odd_documents.where("false")).count() == 0
