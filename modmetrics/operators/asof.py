"""As-of join: each left row takes the nearest right row of its key in time.

Spark has no as-of join for DataFrames, and a theta join (``l.t > r.t`` on the
key) is quadratic inside one busy key.  Here both sides are dealt out by key once and
sorted by time, and a running window hands every left row the last right row before it.

To survive a hot key (one ad can hold a large share of all rows) keys are counted
first.  The window of a crowded key is partitioned by the key **and a time bucket**.  A
left row whose bucket holds no earlier right row takes the last one of the earlier
buckets, found from a summary with one row per key and bucket.  The result is exact for
any bucket width and for any division into crowded and other keys.

Times are compared as microseconds of their ``timestamp_ntz`` wall clock (no
session time zone involved); a forward join runs the same plan on negated
times.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modmetrics.functions.time import wall_micros

_BUCKET = "_asof_bucket"
_SIDE = "_asof_side"
_TIME = "_asof_time"
_LEFT = "_asof_left"
_RIGHT = "_asof_right"
_GROUP = "_asof_group"

KEY_GROUPS = 1 << 18  # keys are counted in so many groups, which keeps the count small
CROWDED_ROWS = 100_000  # a key with more rows is sorted in time buckets


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    right_order: Sequence[str] = (),
    strict: bool = True,
    direction: str = "backward",
    bucket_seconds: int = 3600,
    among: Mapping[str, str] | None = None,
) -> DataFrame:
    """Pair each left row with the nearest right row of the same key in time.

    ``direction="backward"`` takes the latest right row before the left time,
    ``"forward"`` the earliest one after it; ``strict`` excludes a right row at
    exactly the left time.  Among right rows at the same time the greatest by
    ``right_order`` (ascending, NULLs lowest) wins.  Left rows with a NULL key
    or time, or without a match, are dropped.  The result has all left
    columns plus every right column except the key; the two sides must not
    share other column names.

    ``among`` makes several such joins in one pass: it names boolean columns of the
    right side, and for each the result has, instead of the right columns, a struct of
    them with the nearest row for which it is true, NULL if there is none.
    """
    if direction not in ("backward", "forward"):
        raise ValueError("direction must be 'backward' or 'forward'")
    on = list(on)
    right_cols = [c for c in right.columns if c not in on and c not in (among or {}).values()]
    clash = set(right_cols) & set(left.columns)
    if clash:
        raise ValueError(f"columns on both sides: {sorted(clash)}")
    left_cols = list(left.columns)
    sign = 1 if direction == "backward" else -1
    wanted = among or {_RIGHT: None}

    def usable(df: DataFrame, ts: str) -> DataFrame:
        cond = F.col(ts).isNotNull()
        for k in on:
            cond = cond & F.col(k).isNotNull()
        return df.where(cond).withColumns({_TIME: wall_micros(ts) * F.lit(sign), _GROUP: F.pmod(F.hash(*on), F.lit(KEY_GROUPS))})

    left_side, right_side = (0, 1) if strict else (1, 0)
    order_cols = [c for c in right_order if c in right_cols]
    fields = F.struct(*order_cols, *[c for c in right_cols if c not in order_cols])
    whole = F.struct(*[F.col(c) for c in left_cols])
    lefts, rights = usable(left, left_time), usable(right, right_time)
    both = lefts.select(*on, _GROUP, _TIME, F.lit(left_side).alias(_SIDE), whole.alias(_LEFT)).unionByName(
        rights.select(*on, _GROUP, _TIME, F.lit(right_side).alias(_SIDE), fields.alias(_RIGHT), *(c for c in wanted.values() if c)),
        allowMissingColumns=True,
    )
    candidates = {name: F.when(F.col(c), F.col(_RIGHT)) if c else F.col(_RIGHT) for name, c in wanted.items()}

    def running(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Left rows with the last right row so far in their window."""
        so_far = Window.partitionBy(*keys).orderBy(_TIME, _SIDE, _RIGHT).rowsBetween(Window.unboundedPreceding, 0)
        found = {name: F.last(c, ignorenulls=True).over(so_far) for name, c in candidates.items()}
        return rows.select(*keys, _SIDE, _LEFT, *(c.alias(f"_found_{name}") for name, c in found.items())).where(F.col(_SIDE) == left_side)

    sizes = lefts.select(_GROUP).unionByName(rights.select(_GROUP)).groupBy(_GROUP).count()
    crowded = F.broadcast(sizes.where(F.col("count") > CROWDED_ROWS).select(_GROUP))
    whole_keys = running(both.join(crowded, _GROUP, "left_anti"), on)

    # Crowded keys: the last right row of all earlier buckets, for every bucket.
    bucketed = both.join(crowded, _GROUP, "left_semi").withColumn(_BUCKET, F.floor(F.col(_TIME) / F.lit(bucket_seconds * 1_000_000)))
    earlier = Window.partitionBy(*on).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    latest = {name: F.max(F.when(c.isNotNull(), F.struct(_TIME, c.alias(_RIGHT)))) for name, c in candidates.items()}
    carry = bucketed.groupBy(*on, _BUCKET).agg(*(c.alias(name) for name, c in latest.items()))
    carry = carry.select(*on, _BUCKET, *(F.max(name).over(earlier).alias(f"_carry_{name}") for name in wanted))
    in_buckets = running(bucketed, [*on, _BUCKET]).join(carry, [*on, _BUCKET])

    paired = whole_keys.select(_LEFT, *(F.col(f"_found_{name}").alias(name) for name in wanted)).unionByName(
        in_buckets.select(_LEFT, *(F.coalesce(f"_found_{name}", f"_carry_{name}.{_RIGHT}").alias(name) for name in wanted))
    ).where(reduce(lambda a, b: a | b, [F.col(name).isNotNull() for name in wanted]))
    return paired.select(
        *[F.col(f"{_LEFT}.{c}").alias(c) for c in left_cols],
        *(among if among else [F.col(f"{_RIGHT}.{c}").alias(c) for c in right_cols]),
    )


def asof_join_backward(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    right_order: Sequence[str] = (),
    strict: bool = True,
    bucket_seconds: int = 3600,
    among: Mapping[str, str] | None = None,
) -> DataFrame:
    """Latest right row before each left row (see :func:`asof_join`)."""
    return asof_join(left, right, on, left_time, right_time, right_order, strict, "backward", bucket_seconds, among)
