"""Running values inside groups of any size.

A window over a group sends all its rows through one task.  Here rows are parted by ranges of group and
order instead, so a large group spans several parts.  Each part works out its own rows, and what it passes
on to the later parts of the group is a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART = "_part"
#: Rows of a group that one task works on.
PART_ROWS = 1 << 20


def in_range_parts(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """``rows`` with the column ``_part``, whose numbers follow the order within each group of ``key``.

    Stored at once in the checkpoint folder: ranges are drawn from a sample, and all uses must see the same.
    """
    return rows.repartitionByRange(key, *order).withColumn(PART, F.spark_partition_id()).checkpoint()


def totals_before(
    rows: DataFrame, key: str, order: str, *values: str, prefix: str = "", summed: DataFrame | None = None, part_rows: int = PART_ROWS
) -> DataFrame:
    """``rows`` with the sum of each value over all rows of the group with a smaller ``order``, a whole number.

    The sums are named by ``prefix`` and the value, and replace the values if it is empty; over no rows
    they are 0.  All rows are shuffled once.  Groups of more than ``part_rows`` rows are cut by ``order``,
    and only their parts' sums are worked out beforehand, from ``summed`` if ``rows`` are costly to read again.
    """
    summed = rows if summed is None else summed
    n, width = F.count(F.lit(1)), F.max(order) - F.min(order) + 1
    # At most one row for every ``part_rows`` rows.  Parts are narrow, as rows may crowd in places.
    groups = summed.groupBy(key).agg(n.alias("_n"), F.min(order).alias("_first"), (width / F.ceil(4 * n / part_rows)).alias("_width"))
    large = F.broadcast(groups.where(F.col("_n") > part_rows).drop("_n"))
    part = F.coalesce(F.floor((F.col(order) - F.col("_first")) / F.col("_width")), F.lit(-1))

    before = Window.partitionBy(key).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    parts = summed.join(large, key).groupBy(key, part.alias(PART)).agg(*[F.sum(v).alias(v) for v in values])
    passed = parts.select(key, PART, *[F.sum(v).over(before).alias(f"_{v}") for v in values])
    inside = Window.partitionBy(key, PART).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    dealt = rows.join(large, key, "left").withColumn(PART, part).drop("_first", "_width")
    own = dealt.withColumns({f"_own_{v}": F.sum(v).over(inside) for v in values}).join(F.broadcast(passed), [key, PART], "left")
    totals = {f"{prefix}{v}": F.coalesce(f"_own_{v}", F.lit(0)) + F.coalesce(f"_{v}", F.lit(0)) for v in values}
    return own.withColumns(totals).drop(PART, *[f"{p}{v}" for v in values for p in ("_own_", "_")])


def next_in_group(rows: DataFrame, key: str, value: str, *order: str) -> DataFrame:
    """``key, value, next``: each row's value and that of the row after it in the group; the last has none."""
    parts = in_range_parts(rows.select(key, value, *[o for o in order if o != value]), key, *order)
    inside, across = Window.partitionBy(key, PART).orderBy(*order), Window.partitionBy(key).orderBy(PART)
    firsts = parts.groupBy(key, PART).agg(F.min_by(value, F.struct(*order)).alias("_first"))
    passed = firsts.select(key, PART, F.lead("_first").over(across).alias("_later")).where("_later is not null")
    own = parts.select(key, PART, value, F.lead(value).over(inside).alias("_own"))
    return own.join(passed, [key, PART], "left").select(key, value, F.coalesce("_own", "_later").alias("next"))
