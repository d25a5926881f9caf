"""Filters, aggregates and rankings shared by the rating and review analyses.

Ranking helpers always order by the unrounded metric descending and then by the group keys
ascending (code-point order), so results are deterministic at any parallelism.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.formatting import rating_micros

# A side is broadcast only when a bounded probe proves that it has at most this many rows and bytes.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 << 20
# Parts that the rows of one key are dealt over in ``attach_spread``.
KEY_PARTS = 32


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with a movie and a rating that is neither null nor NaN; no range check, repeats kept."""
    return ratings.where(
        F.col("movie_id").isNotNull() & F.col("rating").isNotNull() & ~F.isnan("rating")
    )


def rating_sums(df: DataFrame, *keys: str, exact: bool = False) -> DataFrame:
    """Partial rating totals ``rating_sum, n_ratings`` per key.

    Totals, unlike means, can be re-aggregated exactly after a join or an explode, so analyses
    aggregate the fact table first at the finest grain they need and join dimensions afterwards.
    Map-side partial aggregation makes a hot key cost one row per task before the shuffle.
    """
    aggs = [F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("n_ratings")]
    if exact:
        # Exact decimal total in millionths, for reports that round the exact mean.
        aggs.append(F.sum(rating_micros("rating")).alias("rating_micros"))
    return df.groupBy(*keys).agg(*aggs)


def rollup_sums(df: DataFrame, *keys: str) -> DataFrame:
    """Re-aggregate ``rating_sum, n_ratings`` (and ``rating_micros`` when present) to coarser keys."""
    aggs = [F.sum("rating_sum").alias("rating_sum"), F.sum("n_ratings").alias("n_ratings")]
    if "rating_micros" in df.columns:
        aggs.append(F.sum("rating_micros").alias("rating_micros"))
    return df.groupBy(*keys).agg(*aggs)


def sums_to_stats(df: DataFrame, *keys: str) -> DataFrame:
    """``keys..., avg_rating, n_ratings`` from totals."""
    return df.select(
        *keys,
        (F.col("rating_sum") / F.col("n_ratings")).alias("avg_rating"),
        F.col("n_ratings").cast("bigint").alias("n_ratings"),
    )


def rating_stats(df: DataFrame, *keys: str) -> DataFrame:
    """Mean and count of ``rating`` per key."""
    return df.groupBy(*keys).agg(
        F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n_ratings")
    )


def count_by(df: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _order(metric: str, ties: Sequence[str]) -> list[Column]:
    return [F.col(metric).desc()] + [F.col(t).asc() for t in ties]


def top_k(df: DataFrame, metric: str, ties: Sequence[str], k: int) -> DataFrame:
    """Global top k; Spark plans this as a bounded per-task heap (TakeOrderedAndProject)."""
    return df.orderBy(*_order(metric, ties)).limit(k)


def arg_max(df: DataFrame, metric: str, ties: Sequence[str]) -> DataFrame:
    """The single best row, or no row for empty input (a global ``max_by`` would emit nulls)."""
    return top_k(df, metric, ties, 1)


def top_k_per_group(
    df: DataFrame, by: Sequence[str] | str, metric: str, ties: Sequence[str], k: int
) -> DataFrame:
    """At most k rows per group, even with ties (``row_number``, not ``rank``).

    Spark inserts a ``WindowGroupLimit`` before the shuffle, so each task forwards at most k
    rows per group and a hot group costs no more than a cold one.
    """
    by = [by] if isinstance(by, str) else list(by)
    w = Window.partitionBy(*by).orderBy(*_order(metric, ties))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast only when the side is measured to be small in rows and in bytes.

    Every partition is measured where it lies and passes on two numbers.  Above a bound the side is
    returned as is and the join falls back to a shuffled join (which AQE may still turn into a
    broadcast at runtime from measured sizes).
    """
    width = F.octet_length(F.concat_ws(",", *[F.col(c).cast("string") for c in df.columns]))
    n_rows, n_bytes = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    return F.broadcast(df) if n_rows <= max_rows and n_bytes <= max_bytes else df


def attach_spread(rows: DataFrame, values: DataFrame, key: str, spread_by: str, parts: int = KEY_PARTS) -> DataFrame:
    """Left-join ``values`` (one row per ``key``) to ``rows`` where a few keys may hold most rows.

    The rows of a key are dealt over ``parts`` by ``spread_by``, and every value is repeated for each
    part, so no task gets all rows of a common key.  The repeated values are never broadcast: Spark would
    judge them by their size before they were repeated, and all copies would pass through the driver.
    """
    part = F.pmod(F.xxhash64(spread_by), F.lit(parts))
    copies = values.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))
    return rows.withColumn("_part", part).join(copies.hint("merge"), [key, "_part"], "left").drop("_part")


def kept_by(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` dealt by ``key`` and kept, so that repeated joins on ``key`` move only the other side.

    The parts are few, twice the session's cores: sums over another key then combine well before they
    move.  The caller unpersists the result.
    """
    return rows.repartition(2 * rows.sparkSession.sparkContext.defaultParallelism, key).persist(StorageLevel.MEMORY_AND_DISK)
