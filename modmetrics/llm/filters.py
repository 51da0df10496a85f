"""How text filters overlap, and what each removes in every order they can run in.

A document is reduced to the set of filters it fails.  Documents with the same set,
group and labels are one cell with a weight, so the table of cells has a fixed size
per group.  Every cell is folded across all orders with higher-order functions, and the
results of a group's cells are added element by element.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The filter that a document fails when its text equals that of a smaller id.
COPY = "E"
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_filters(text: Column) -> dict[str, Column]:
    """For each filter of single texts the condition under which a document fails it."""
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    n_words, capitals = F.size(words), F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": n_words < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * n_words,
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failing_cells(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, group_col: str) -> DataFrame:
    """``part, failed, good, toxic, weight``: how many documents fail just these filters."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    failed = F.concat(*(F.when(fails, name).otherwise("") for name, fails in text_filters(F.col("text")).items()))
    rows = docs.select(
        F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{group_col}`").cast("string"), F.lit("")).alias("part"), text.alias("text")
    ).select("id", "part", failed.alias("failed"), F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"))
    marks = labels.groupBy(F.col(id_col).alias("of")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    known = rows.join(marks, F.col("id") == F.col("of"), "left").select(
        "digest", "id", "part", "failed", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic"))
    )
    # A text's copies are counted before they meet, and only the counts of its smallest id
    # are set apart, so a large group of copies is never brought together.
    cell = F.struct("part", "failed", "good", "toxic")
    same = known.groupBy("digest", "id", cell.alias("cell")).agg(F.count("*").alias("weight"))
    of_id = same.groupBy("digest", "id").agg(F.collect_list(F.struct("cell", "weight")).alias("cells"))
    first = of_id.groupBy("digest").agg(F.min_by("cells", F.struct(F.col("id").isNull(), "id")).alias("cells"))
    first = first.select(F.inline("cells"))
    as_copy = F.concat("cell.failed", F.lit(COPY))
    return (
        same.select("cell.*", as_copy.alias("fails"), "weight")
        .unionByName(first.select("cell.*", as_copy.alias("fails"), (-F.col("weight")).alias("weight")))
        .unionByName(first.select("cell.*", F.col("cell.failed").alias("fails"), "weight"))
        .groupBy("part", F.col("fails").alias("failed"), "good", "toxic")
        .agg(F.sum("weight").alias("weight"))
    )


def cell_in_order(order: Column) -> Column:
    """What happens to a cell at each step of one order: an array of :data:`MEASURES`."""

    def step(state: Column, name: Column) -> Column:
        fails = F.contains(F.col("failed"), name)
        here, before = fails & state["alive"], fails & ~state["alive"]
        counted = (state["alive"] & ~fails, here, before, F.col("failed") == name, here & F.col("good"), here & F.col("toxic"))
        counts = F.struct(*((c.cast("long") * F.col("weight")).alias(m) for m, c in zip(MEASURES, counted, strict=True)))
        return F.struct((state["alive"] & ~fails).alias("alive"), F.concat(state["steps"], F.array(counts)).alias("steps"))

    none = F.expr(f"cast(array() as array<struct<{', '.join(f'{m}:bigint' for m in MEASURES)}>>)")
    return F.aggregate(order, F.struct(F.lit(True).alias("alive"), none.alias("steps")), step, lambda state: state["steps"])


def filter_interactions(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_col: str = "source"
) -> DataFrame:
    """For each group, order of the filters and step: what the filter there keeps and removes.

    Returns ``part, filter_order, step`` and, as numbers of documents, ``kept`` after
    the step, ``removed`` by it, ``redundant`` (failing, but removed before),
    ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost``
    (removed here, by label) and ``shapley`` (what this filter removes, summed over
    all orders).

    A null text is empty and a null group is the empty name.  Of equal texts the
    smallest id is no copy, nor is a row that repeats this id; null ids come last.
    ``labels`` has ``quality`` and ``toxic`` by id; of several labels the larger
    counts.  An empty table gives no rows.  Other columns are not read.
    """
    names = [*text_filters(F.lit("")), COPY]
    orders = F.split(F.lit(" ".join(map("".join, permutations(names)))), " ")
    letters = F.transform(orders, lambda order: F.split(order, ""))
    cells = failing_cells(docs, labels, id_col, text_col, group_col)
    folded = cells.select("part", F.flatten(F.transform(letters, cell_in_order)).alias("counts"))

    def added(total: Column, more: Column) -> Column:
        both = F.zip_with(total, more, lambda a, b: F.struct(*((a[m] + b[m]).alias(m) for m in MEASURES)))
        return F.when(F.size(total) == 0, more).otherwise(both)

    # A group has four cells at most for each set of filters.
    none = F.expr(f"cast(array() as array<struct<{', '.join(f'{m}:bigint' for m in MEASURES)}>>)")
    sums = folded.groupBy("part").agg(F.collect_list("counts").alias("cells")).select(
        "part", F.posexplode(F.aggregate("cells", none, added)).alias("at", "counts")
    )
    steps = len(names)
    order = F.get(orders, F.floor(F.col("at") / steps).cast("int"))
    rows = sums.select("part", order.alias("filter_order"), (F.col("at") % steps + 1).cast("int").alias("step"), "counts.*")
    removes = F.struct("part", F.substr("filter_order", "step", F.lit(1)).alias("name"))
    return rows.withColumn("shapley", F.sum("removed").over(Window.partitionBy(removes)))
