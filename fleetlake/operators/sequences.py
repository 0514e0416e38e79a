"""Predecessors in ordered groups, without sending a whole group to one task.

A window partitioned by a vehicle sends all of that vehicle's rows to one
task. If one vehicle held a third of the feed, so would that task. Here each
group is cut into segments by a column that is monotone in the group's order
(a time bucket of the leading order column): ``lag`` runs within
``(keys, segment)``, and the first row of each segment takes the last row of
the previous non-empty segment from a small per-segment summary (one row per
group and segment). The result is the same as one window over the whole
group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_SECONDS = 86_400
_SEG = "_segment"
_FIRST = "_first_in_segment"


def time_segment(ts: Column, seconds: int = SEGMENT_SECONDS) -> Column:
    """Segment index of a timestamp; a null sorts first, so it gets the lowest index."""
    bucket = F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")
    return F.coalesce(bucket, F.lit(-(2 ** 62)).cast("bigint"))


def with_previous_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                           prefix: str = "prev_") -> DataFrame:
    """As :func:`with_previous`, from one window over each whole group: for groups that stay small, such as a vehicle's day."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.withColumns({prefix + v: F.lag(v).over(w) for v in values})


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                  segment: Column | None = None, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<v>`` for each of ``values``: the value of the row before, in ``order``.

    Rows are ordered ascending with nulls first. ``keys`` must be non-null.
    Rows equal in every order column must be equal in ``values`` (true when
    ``values`` are among the order columns). ``segment`` must be monotone in
    ``order``; by default it is the day of the first order column. With
    ``segment`` a constant this is a plain window over the whole group.
    """
    keys, order, values = list(keys), list(order), list(values)
    if segment is None:
        segment = time_segment(F.col(order[0]))
    ordering = [F.col(c).asc_nulls_first() for c in order]
    staged = df.withColumn(_SEG, segment)
    w = Window.partitionBy(*keys, _SEG).orderBy(*ordering)
    lagged = staged.withColumn(_FIRST, F.lag(F.lit(1)).over(w).isNull())
    for v in values:
        lagged = lagged.withColumn(prefix + v, F.lag(v).over(w))

    # The last row of each segment is the greatest struct of the order
    # columns (struct comparison puts nulls first, like the window). The
    # maximum combines map-side, so only about one row per group, segment
    # and task is shuffled, instead of every row a second time.
    last = F.max(F.struct(*order, *[v for v in values if v not in order]))
    carried = (staged.groupBy(*keys, _SEG).agg(last.alias("_last"))
               .withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy(_SEG)))
               .drop("_last"))
    out = lagged.join(carried, [*keys, _SEG], "left")
    for v in values:
        out = out.withColumn(prefix + v, F.when(F.col(_FIRST), F.col(f"_carry.{v}"))
                             .otherwise(F.col(prefix + v)))
    return out.drop(_SEG, _FIRST, "_carry")
