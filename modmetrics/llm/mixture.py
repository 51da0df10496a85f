"""Mix document sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated up to a
fixed number of times.  A document copy gets a virtual time: the words its
source has served by then, divided by the source's weight.  The copies of all
sources are ordered by virtual time and cut where the budget of words is spent,
so at any cut every source has served words in proportion to its weight, and a
source that runs out leaves its share to the others.

Running totals are computed in two steps, inside small ranges of the order and
over the ranges' sums, so no source and no stretch of the mix has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modmetrics.config import checkpointed

#: Ranges that an order is divided into for running totals.
RANGES = 1 << 12


def word_count(text_col: str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """``source, weight``: 1, 2, ... ``cycle``, repeating, by source name, null last."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.pmod(F.row_number().over(order) - 1, F.lit(cycle)) + 1
    return sizes.select("source").distinct().select("source", weight.cast("double").alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeats: int) -> DataFrame:
    """``source, queue, weight, source_size, target``: one row for each source.

    Targets are proportional to the weights and add up to all words.  None is
    above ``max_repeats`` times its source's size; the excess goes to the other
    sources by weight.  A source without a weight gets none of the mix.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = totals.join(
        weights.select(F.col("source").alias("named"), F.col("weight").cast("double")),
        F.col("source").eqNullSafe(F.col("named")),
        "left",
    ).select("source", "source_size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    limit = F.col("source_size") * max_repeats
    by_need = Window.orderBy("fills_at", F.col("source").isNull(), "source")
    whole = Window.partitionBy()
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_need.rowsBetween(0, Window.unboundedFollowing)
    ranked = weighted.withColumn(
        "fills_at", F.when(F.col("weight") > 0, limit / F.col("weight")).otherwise(F.lit(float("inf")))
    ).select(
        "*",
        F.row_number().over(by_need).alias("queue"),
        (
            (F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
            / F.nullif(F.sum("weight").over(onward), F.lit(0.0))
        ).alias("level"),
    )
    # Sources that fill up before this level are served whole, the others in proportion to it.
    first = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("queue", "level"))).over(whole)
    target = F.least(limit.cast("double"), F.coalesce(first["level"] * F.col("weight"), limit.cast("double")))
    return ranked.select(
        "source", "queue", "weight", "source_size", F.when(F.col("weight") > 0, target).otherwise(0.0).alias("target")
    )


def running_total(rows: DataFrame, group: list[str], part: str, order: list[str], value: str, into: str) -> DataFrame:
    """``rows`` with the sum of ``value`` up to and including each row, in order of ``part``, then ``order``."""
    keys = [*group, part]
    sums = rows.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("_inside", F.sum(value).over(inside))
        .join(starts, keys)
        .withColumn(into, F.col("_before") + F.col("_inside"))
        .drop("_before", "_inside")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    max_repeats: int = 3,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``id, size, source_size, target, repeats, taken``, a row for each
    input row: ``size`` in words, ``target`` the words planned for its source,
    ``taken`` the words the mix takes from it (``repeats`` times ``size``).
    ``weights`` has ``source, weight``; without it sources weigh 1, 2, 3,
    repeating, by name.  The budget is the size of all documents.

    A copy counts at the middle of its words, so a source ends within half a
    document of its share.  The shuffle depends on ``seed`` and the id alone:
    reruns agree.  Null sources are one source.  Null and empty texts have size
    0 and are never taken.  Repeated rows are separate documents that tie; they
    are served one after the other.  Only the named columns are read, so other
    names cannot clash.
    """
    sizes = checkpointed(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(text_col).alias("size"),
            F.xxhash64(F.lit(seed), F.col(id_col)).alias("shuffle"),
        )
    )
    targets = checkpointed(source_targets(sizes, weights or cycled_weights(sizes), max_repeats))
    named = targets.withColumnRenamed("source", "named")
    rows = sizes.join(named, F.col("source").eqNullSafe(F.col("named"))).drop("named", "source")
    served = checkpointed(
        running_total(
            rows.withColumn("part", F.shiftrightunsigned("shuffle", 52)),
            ["queue"],
            "part",
            ["shuffle", "id"],
            "size",
            "served",
        ).select("id", "size", "weight", "source_size", "target", "served")
    )

    def virtual_time(epoch: Column) -> Column:
        """When the middle of this copy is served; null for what is never served."""
        words = epoch * F.col("source_size") + F.col("served") - F.col("size") / 2
        return F.when((F.col("size") > 0) & (F.col("weight") > 0), words / F.col("weight"))

    epochs = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    copies = served.select("size", F.explode(F.transform(epochs, virtual_time)).alias("time")).where("time is not null")
    end = budget_end(copies, *budget_of(targets))
    repeats = F.size(F.filter(epochs, lambda epoch: F.coalesce(virtual_time(epoch) <= end, F.lit(False))))
    return served.select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        repeats.alias("repeats"),
        (repeats * F.col("size")).alias("taken"),
    )


def budget_of(targets: DataFrame) -> tuple[int, float]:
    """Words to take in all, and the virtual time at which the targets are met."""
    level = F.max(F.when(F.col("weight") > 0, F.col("target") / F.col("weight")))
    words, time = targets.agg(F.sum("source_size"), level).first()
    return words or 0, time or 0.0


def budget_end(copies: DataFrame, budget: int, level: float) -> float:
    """The virtual time at which the copies, in order of time, have used up the budget.

    The order is divided into ranges of time; only the range that holds the cut
    is sorted.  Ranges are counted around the level of the targets, near which
    the cut lies; all that is far beyond shares the last one.
    """
    if not budget or not level:
        return -1.0
    step = 2 * level / RANGES
    part = F.least(F.floor(F.col("time") / step), F.lit(RANGES)).cast("int")
    ranges = copies.groupBy(part.alias("part")).agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.orderBy("part"))
    cut = ranges.select("part", (upto - F.col("words")).alias("before"), upto.alias("upto"))
    cut = cut.where(F.col("upto") >= budget).orderBy("part").first()
    if cut is None:
        return float("inf")
    spent = F.sum("size").over(Window.orderBy("time")) + cut["before"]
    inside = copies.where(part == cut["part"]).select("time", (spent - F.col("size") / 2).alias("spent"))
    end = inside.where(F.col("spent") <= budget).agg(F.max("time")).first()[0]
    return end if end is not None else cut["part"] * step * (1 - 1e-12)


def mixed_documents(
    docs: DataFrame,
    weights: DataFrame | None = None,
    max_repeats: int = 3,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` with each row as often as the mix takes it; see :func:`mix_sources`.

    All columns come back as they are.  A row without an id is known by its
    text and source instead.
    """
    text, source = F.col(text_col), F.col(source_col)
    # The second part is null beside an id and then does not change the shuffle.
    key = F.struct(F.col(id_col).alias("id"), F.when(F.col(id_col).isNull(), F.xxhash64(text, source)).alias("content"))
    keyed = docs.select(key.alias("key"), text.alias("text"), source.alias("source"))
    mix = mix_sources(keyed, weights, max_repeats, seed, "key", "text", "source")
    taken = mix.where("repeats > 0").groupBy(F.col("key").alias("_id")).agg(F.max("repeats").alias("_repeats"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    rows = docs.select(row, key.alias("_of")).join(taken, F.col("_of") == F.col("_id"))
    return rows.select("_row", F.explode(F.array_repeat(F.lit(0), F.col("_repeats").cast("int")))).select("_row.*")
