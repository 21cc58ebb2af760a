"""Ranking within groups, bounded per task.

Small top-k per group (`row_number() <= n`) lets Catalyst insert a
`WindowGroupLimit` that keeps at most n rows per group on each map task before
the shuffle, so a hot group costs no more than a cold one.

Full rankings of large groups (a board lane holds a quarter of all requests,
one calendar day may hold a third) and global dense ids use `positions`: one
distributed sort cuts the rows into parts of similar size, the parts' sizes are
counted, a running sum over that small count table gives each part its offset,
and a row's position is that offset plus its place in its part.  No task ever
sorts a whole group, and the number of parts follows the shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from upkeep.session import pinned


# monotonically_increasing_id holds the partition's number above this many bits, the row's place below.
PLACE_BITS = 33


def sorted_parts(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """`df` sorted over all tasks, with each row's part (`_part`, rising along `order`) and place in it (`_place`).

    The result is checkpointed: the cuts between parts come from a sample, so they
    must not be drawn again by a second reader or after the loss of an executor.
    All columns are written; pass only those needed.
    """
    at = F.monotonically_increasing_id()
    return pinned(df.orderBy(*order).withColumn("_at", at).select(
        *df.columns, F.shiftright("_at", PLACE_BITS).alias("_part"),
        F.col("_at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).alias("_place")))


def positions(df: DataFrame, group: Sequence[str], order: Sequence[Column],
              name: str = "position", start: int = 1) -> DataFrame:
    """Add dense positions from `start` within `group` following `order`.

    Group columns must not be NULL.  Rows that tie in `order` get positions in any order.
    """
    parts = sorted_parts(df, [*[F.col(g) for g in group], *order])
    keys = [*group, "_part"]
    counts = parts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_offset"))
    if not group:
        offsets = F.broadcast(offsets)  # one row per shuffle partition
    return (parts.join(offsets, keys, "inner").withColumn(name, F.col("_offset") + F.col("_place") + start)
            .drop("_part", "_place", "_offset"))


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
          name: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group (a WindowGroupLimit plan)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def beside(*frames: DataFrame) -> DataFrame:
    """One row holding the columns of several one-row frames (such as global aggregates).

    The rows are unioned (missing columns NULL) and folded by one global
    aggregate, so no join, and no product of frames, is planned.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    cols = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def last_before(df: DataFrame, group: Sequence[str], order: str, fields: Sequence[str]) -> DataFrame:
    """For each row, the latest earlier value of each field within its group.

    A field `f` is "set" on rows where column `f_set` is true, with value `f`.
    Adds `prev_f`, a struct `<v>` holding the value set by the closest earlier
    row of the group in `order` (`v` may be NULL when NULL was set), or NULL
    when no earlier row set it.

    This is a segmented scan: rows are sorted into parts, scanned inside each
    part, and each part's last set value is carried forward over the small table
    of parts, so no task holds a whole large group.
    """
    b = sorted_parts(df, [*[F.col(g) for g in group], F.col(order)]).drop("_place")
    keys = [*group, "_part"]
    inside = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    tagged = {f: F.when(F.col(f"{f}_set"), F.struct(F.col(order).alias("o"), F.col(f).alias("v")))
              for f in fields}
    for f, t in tagged.items():
        b = b.withColumn(f"_in_{f}", F.last(t, ignorenulls=True).over(inside))
    per_part = b.groupBy(*keys).agg(*[F.max(t).alias(f"_last_{f}") for f, t in tagged.items()])
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_part.select(*keys, *[F.last(f"_last_{f}", ignorenulls=True).over(earlier).alias(f"_carry_{f}")
                                       for f in fields])
    out = b.join(carry, keys, "inner")
    for f in fields:
        prev = F.coalesce(F.col(f"_in_{f}"), F.col(f"_carry_{f}"))
        out = out.withColumn(f"prev_{f}", F.when(prev.isNotNull(), F.struct(prev["v"].alias("v"))))
    return out.drop("_part", *[f"_in_{f}" for f in fields], *[f"_carry_{f}" for f in fields])
