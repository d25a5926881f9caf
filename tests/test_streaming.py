"""Streaming jobs: files arrive in rounds, the job restarts from its checkpoint each time, and
the final result equals the batch analysis over all rows (late rows included).

All rows are made up for the tests.
"""

from __future__ import annotations

import os
import random

from ratewise import jobs
from ratewise.plans import ratings as batch
from ratewise.sources.schemas import SCHEMAS
from ratewise.streaming import ratings
from ratewise.streaming.ratings import daily_counts_stream, movie_stats_stream, trending_movies_stream

from tests.helpers import rows_of

DAY = 86400
ROUND_ONE = [
    ("1", "10", 4.0, 1577836800, "a"),
    ("2", "10", 3.0, 1577836800 + DAY, "a"),
    ("3", "11", 5.0, 1577836800 + 2 * DAY, "a"),
]
ROUND_TWO = [
    ("4", "10", 2.0, 1577836800 - 300 * DAY, "b"),  # late by 300 days
    ("5", "12", float("nan"), 1577836800, "b"),  # never valid
    ("6", "11", 1.0, None, "b"),  # no event time
]


def _land(spark, folder: str, name: str, rows) -> None:
    spark.createDataFrame(rows, SCHEMAS["movie_ratings"]).coalesce(1).write.parquet(os.path.join(folder, name))


def test_restarted_streams_equal_batch(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    out = str(tmp_path / "out")
    _land(spark, landing, "part1", ROUND_ONE)
    # The first run sees only the first file.
    source = os.path.join(landing, "*")
    movie_stats_stream(spark, source, os.path.join(out, "stats"))
    daily_counts_stream(spark, source, os.path.join(out, "daily"))
    _land(spark, landing, "part2", ROUND_TWO)
    # A second run resumes from the checkpoints and picks up only the new file.
    stats = movie_stats_stream(spark, source, os.path.join(out, "stats"))
    daily = daily_counts_stream(spark, source, os.path.join(out, "daily"))
    everything = spark.createDataFrame(ROUND_ONE + ROUND_TWO, SCHEMAS["movie_ratings"])
    expected_stats = batch.movie_rating_stats(everything, spark.createDataFrame([], SCHEMAS["films"]))
    assert rows_of(stats.collect()) == rows_of(expected_stats.drop("title").collect())
    assert rows_of(daily.collect()) == rows_of(batch.daily_rating_counts(everything).collect())
    # Running again with nothing new changes nothing.
    again = movie_stats_stream(spark, source, os.path.join(out, "stats"))
    assert rows_of(again.collect()) == rows_of(stats.collect())


def _brute_force_trending(rows, k=10):
    """Every valid rating counted in the seven windows whose first UTC day is 0-6 days before it."""
    import datetime
    from collections import Counter

    counts = Counter()
    for _, movie, rating, ts, _ in rows:
        if movie is None or rating is None or rating != rating or ts is None:
            continue
        day = datetime.date(1970, 1, 1) + datetime.timedelta(days=ts // DAY)
        for back in range(7):
            counts[(day - datetime.timedelta(days=back), movie)] += 1
    by_window = {}
    for (start, movie), n in counts.items():
        by_window.setdefault(start, []).append((-n, movie))
    return {
        (start, movie, -neg)
        for start, items in by_window.items()
        for neg, movie in sorted(items)[:k]
    }


def test_trending_windows_are_seven_utc_days(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    _land(spark, landing, "part1", ROUND_ONE)
    _land(spark, landing, "part2", ROUND_TWO)
    got = trending_movies_stream(spark, os.path.join(landing, "*"), str(tmp_path / "out"), k=1)
    rows = {(r.window_start, r.movie_id, r.n_ratings) for r in got.collect()}
    assert rows == _brute_force_trending(ROUND_ONE + ROUND_TWO, k=1)


def test_trending_windows_are_summed_in_bounded_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ratings, "PART_DAYS", 2)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    _land(spark, landing, "part1", ROUND_ONE)
    got = trending_movies_stream(spark, os.path.join(landing, "*"), str(tmp_path / "out"), k=1)
    assert {(r.window_start, r.movie_id, r.n_ratings) for r in got.collect()} == _brute_force_trending(ROUND_ONE, k=1)


def test_trending_windows_are_summed_without_a_table_of_windows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ratings, "PART_DAYS", 20)
    rng = random.Random(3)
    new_year = 1577836800
    # Gaps of all lengths around the turn of two years, repeated rows, and rows that never count.
    rows = [(str(i), rng.choice("abcdefgh"), 3.0, new_year + rng.choice([0, 366]) * DAY + rng.randrange(-12 * DAY, 12 * DAY), "f") for i in range(150)]
    rows += rows[:20] + [("1", None, 3.0, new_year, "f"), ("1", "a", None, new_year, "f"), ("1", "a", 3.0, None, "f"), (None, "a", 3.0, -DAY, "f")]
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    _land(spark, landing, "part1", rows)
    got = trending_movies_stream(spark, os.path.join(landing, "*"), str(tmp_path / "out"), k=3)
    found = [(r.window_start, r.movie_id, r.n_ratings) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == _brute_force_trending(rows, k=3)
    assert "Aggregate" not in got._jdf.queryExecution().executedPlan().toString()


def test_tables_stored_as_folders_are_streamed_whole(spark, tmp_path):
    everything = spark.createDataFrame(ROUND_ONE + ROUND_TWO, SCHEMAS["movie_ratings"])
    everything.repartition(3).write.parquet(str(tmp_path / "movie_ratings.parquet"))
    got = jobs.streaming_movie_stats(spark, str(tmp_path))
    expected = batch.movie_rating_stats(everything, spark.createDataFrame([], SCHEMAS["films"]))
    assert rows_of(got.collect()) == rows_of(expected.drop("title").collect())
