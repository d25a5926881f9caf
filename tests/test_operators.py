"""Operator checks: line numbering, top-k per group, broadcast probe, latest-per-key."""

from __future__ import annotations

from pyspark.sql import functions as F
from ratewise.operators.relational import attach_spread, broadcast_if_small, kept_by, top_k_per_group
from ratewise.plans.ratings import current_user_ratings
from ratewise.sources.schemas import SCHEMAS
from ratewise.sources.dimensions import latest_viewers
from ratewise.sources.schemas import SCHEMAS


def test_top_k_per_group_keeps_at_most_k_even_with_ties(spark):
    rows = [("g", w, 1) for w in "edcba"] + [("h", "x", 3)]
    df = spark.createDataFrame(rows, "grp string, word string, n long")
    got = sorted(tuple(r) for r in top_k_per_group(df, "grp", "n", ["word"], 2).collect())
    assert got == [("g", "a", 1), ("g", "b", 1), ("h", "x", 3)]


def test_broadcast_probe_respects_bound(spark):
    df = spark.range(10)
    hinted = broadcast_if_small(df, 10).join(spark.range(5), "id")
    assert "broadcast" in hinted._jdf.queryExecution().analyzed().toString().lower()
    assert broadcast_if_small(df, 5) is df


def test_latest_non_null_value_per_attribute(spark):
    rows = [
        ("1", "M", 30, "5", "11111", 1),
        ("1", None, 31, None, "22222", 2),
        ("2", None, None, None, "33333", 1),
    ]
    users = latest_viewers(spark.createDataFrame(rows, SCHEMAS["viewers"]))
    got = sorted(tuple(r) for r in users.collect())
    assert got == [("1", "M", 31, "5", "22222"), ("2", None, None, None, "33333")]


def test_values_repeated_for_common_keys_stay_off_the_driver(spark):
    rows = spark.range(100).select((F.col("id") % 3).alias("key"), F.col("id").alias("other"))
    joined = attach_spread(rows, spark.createDataFrame([(0, "a"), (1, "b")], "key bigint, value string"), "key", "other")
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.other, r.value) for r in joined.collect()) == [(i, {0: "a", 1: "b"}.get(i % 3)) for i in range(100)]


def test_kept_rows_are_not_dealt_again_by_a_join(spark):
    kept = kept_by(spark.range(40).select((F.col("id") % 8).alias("key"), "id"), "key")
    joined = kept.join(spark.range(8).withColumnRenamed("id", "key").hint("shuffle_hash"), "key")
    assert joined.count() == 40
    # The plan of the join itself, without that of the kept rows, moves the other side alone.
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and plan.count("ENSURE_REQUIREMENTS") == 1
    kept.unpersist()


def test_latest_ratings_are_moved_once(spark):
    rows = [("u", "m", 2.0, 5, "f"), ("u", "m", 4.0, 7, "f"), ("u", "m", 3.0, 7, "f"), ("u", "n", 1.0, 1, "f")]
    latest = current_user_ratings(spark.createDataFrame(rows, SCHEMAS["movie_ratings"]))
    assert latest._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(tuple(r) for r in latest.collect()) == [("u", "m", 4.0, 7), ("u", "n", 1.0, 1)]
