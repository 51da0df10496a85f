from __future__ import annotations

import random

from modmetrics.llm.tokens import UnitCounts, count_tokens, load_tokenizer, token_counts

FILE = "byte_bpe_50k.json"
#: Made-up texts with the cases that split patterns treat specially.
TRICKY = [
    "it's John's, they'll  go\n\n now ", "a <|endoftext|> b<|endoftext|>c", "日本語 text é à ö-ß", "x" * 300, "   ", "\t\n x",
    "don't'd''s 12,345.67 $%& --", "é é   nb   em \x1c sep \x85 nel", "😀😀 smile 👩‍👩‍👧 ", "a  b   c    d", "ÀÉ×÷ø ÿ",
]


def test_counts_equal_the_tokenizer(documents, odd_documents, vocabulary):
    tokenizer = load_tokenizer(vocabulary(FILE))
    for docs in (documents.limit(300), odd_documents):
        texts = docs.collect()
        got = token_counts(docs, vocabulary(FILE)).collect()
        want = sorted(
            ((r["doc_id"], len((r["text"] or "").encode()), len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids)) for r in texts),
            key=str,
        )
        assert sorted(((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in got), key=str) == want
        assert all(r["over_limit"] == (r["n_tokens"] > 1024) for r in got)


def test_spliced_chunks_count_like_the_whole_text(vocabulary):
    tokenizer, counts = load_tokenizer(vocabulary(FILE)), UnitCounts(vocabulary(FILE))
    rng = random.Random(3)
    for _ in range(150):
        text = "".join(rng.choice((*TRICKY, " ", "\n", "word", " the")) for _ in range(rng.randint(1, 12)))
        whole = len(tokenizer.encode(text, add_special_tokens=False).ids)
        for chunk, overlap in ((1 << 18, 1 << 10), (40, 8), (17, 3), (400, 1)):
            assert count_tokens(text, counts, chunk, overlap) == whole, (text, chunk, overlap)


def test_empty_table(odd_documents, vocabulary):
    assert token_counts(odd_documents.where("false"), vocabulary(FILE)).count() == 0
