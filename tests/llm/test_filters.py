"""Filter interactions against a plain loop over all orders, with odd rows."""

from __future__ import annotations

from itertools import permutations

from modmetrics.llm.filters import filter_interactions

PLAIN = " ".join(f"word{i}" for i in range(60))
TEXTS = [PLAIN, PLAIN, "short", "short", None, "", "UPPER CASE", "a # b", "again " * 70, "again " * 70 + "|", PLAIN + " $"]


def failed(text: str, is_copy: bool) -> str:
    words = text.split()
    fails = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": is_copy,
    }
    return "".join(name for name, yes in fails.items() if yes)


def test_every_order_and_step(spark):
    docs = [(i, text, "web" if i % 3 else None) for i, text in enumerate(TEXTS)]
    docs += [(0, PLAIN, "web"), (None, "short", "web")]  # an id twice, and none
    labels = [(0, 1, 0), (1, 1, 1), (3, 0, 1), (7, 1, None), (7, None, 1)]
    got = filter_interactions(
        spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "source as part", "source as failed", "1 as weight"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    ).collect()

    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    want, removed_by = {}, {}
    for order in map("".join, permutations("ABCDE")):
        for part in ("", "web"):
            alive = [(i, failed(text or "", i != first[text or ""])) for i, text, source in docs if (source or "") == part]
            everything = list(alive)
            for step, name in enumerate(order, 1):
                gone = [i for i, f in alive if name in f]
                alive = [(i, f) for i, f in alive if name not in f]
                fails = [f for _, f in everything if name in f]
                removed_by[part, name] = removed_by.get((part, name), 0) + len(gone)
                want[part, order, step] = (
                    len(alive), len(gone), len(fails) - len(gone), fails.count(name), sum(i in good for i in gone), sum(i in toxic for i in gone),
                )
    assert {tuple(r)[:3]: tuple(r)[3:9] for r in got} == want
    assert all(r.shapley == removed_by[r.part, r.filter_order[r.step - 1]] for r in got)


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_interactions(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
