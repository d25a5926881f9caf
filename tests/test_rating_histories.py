"""Analyses of rating histories against plain loops; all rows are made up for the tests."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import duckdb
import numpy as np
import pytest

from ratewise.operators.running import PART, in_range_parts, next_in_group, totals_before
from ratewise.plans import history, journeys, reach, taste_sets
from ratewise.sources.schemas import SCHEMAS

from tests.helpers import rows_of

DAY = 86400


def _ratings(spark, rows: list[tuple]):
    return spark.createDataFrame([(*row, "file") for row in rows], SCHEMAS["movie_ratings"])


def _films(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "movie_id string, title string, genres string, line_no bigint")


def test_a_group_over_many_parts_passes_its_totals_on(spark):
    rng = random.Random(1)
    rows = [("hot" if rng.random() < 0.8 else rng.choice("abc"), rng.randrange(3000), rng.randrange(9)) for _ in range(5000)]
    table = spark.createDataFrame(rows, "key string, at int, value long")
    # Else Spark merges partitions as small as these.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    parts = in_range_parts(table, "key", "at")
    assert parts.where("key = 'hot'").select(PART).distinct().count() > 3
    sums = defaultdict(Counter)
    for key, at, value in rows:
        sums[key][at] += value
    expected = {(k, at): sum(v for a, v in sums[k].items() if a < at) for k in sums for at in sums[k]}
    assert {(r.key, r["at"]): r.value for r in totals_before(table, "key", "at", "value").collect()} == expected
    unique = sorted({(key, at) for key, at, _ in rows})
    after = {a: b[1] if a[0] == b[0] else None for a, b in zip(unique, [*unique[1:], ("", None)])}
    found = next_in_group(table.select("key", "at").distinct(), "key", "at", "at").collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {(r.key, r["at"]): r.next for r in found} == after


def test_a_large_group_is_cut_by_order(spark):
    rng = random.Random(2)
    rows = [(rng.choice("aab"), rng.randrange(400), rng.randrange(9)) for _ in range(3000)]
    table = spark.createDataFrame(rows, "key string, at int, value long")
    found = totals_before(table, "key", "at", "value", prefix="past_", part_rows=100).collect()
    expected = [(k, at, v, sum(w for key, a, w in rows if key == k and a < at)) for k, at, v in rows]
    assert sorted(map(tuple, (r.asDict().values() for r in found))) == sorted(expected)


def test_steps_stay_in_place_while_scores_move(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(journeys, "kept_by", lambda steps, key: kept.append(key) or steps.cache())
    steps = spark.createDataFrame([("1", "2", 1.0), ("2", "1", 1.0)], "movie_id string, next string, share double")
    assert [round(r.score, 6) for r in journeys.movie_scores(steps).collect()] == [0.5, 0.5] and kept == ["movie_id"]


def _least_cost(series: list[list[int]], penalty: float) -> tuple[float, list[int]]:
    """Try every way of cutting; ``series`` holds the ratings of each month."""
    best = None
    for n_cuts in range(len(series)):
        for cuts in itertools.combinations(range(1, len(series)), n_cuts):
            cost = 0.0
            for a, b in zip((0, *cuts), (*cuts, len(series))):
                own = [x for month in series[a:b] for x in month]
                cost += penalty + sum((x - sum(own) / len(own)) ** 2 for x in own)
            if best is None or cost < best[0] - 1e-9:
                best = cost, list(cuts)
    return best


def test_steady_periods_equal_every_way_of_cutting():
    rng = random.Random(2)
    for trial in range(150):
        series = [[rng.randrange(1, 11) / 2 for _ in range(rng.randrange(1, 5))] for _ in range(rng.randrange(1, 9))]
        if trial % 3 == 0:
            series = [[rng.choice([1.0, 4.0])] * 3 for _ in series]
        sums = [np.array([sum(int(2 * x) ** p for x in month) for month in series]) for p in range(3)]
        penalty = rng.choice([0.5, 2.0, 8.0])
        found = history.steady_periods(*sums, penalty)
        assert [a for a, _ in found[1:]] == _least_cost(series, penalty)[1], series


def test_planted_shifts_are_found_and_constant_series_stay_whole(spark):
    first = (date(2020, 1, 1) - date(1970, 1, 1)).days
    rows = [(str(i), "shifts", 2.0 if month < 7 else 4.5, (first + 31 * month) * DAY) for month in range(12) for i in range(9)]
    rows += [(str(i), "same", 3.0, (first + 40 * i) * DAY) for i in range(50)] + [("1", "same", 3.3, 0), ("1", None, 3.0, 0), ("1", "same", 3.0, None)]
    found = history.rating_level_periods(_ratings(spark, rows)).orderBy("movie_id", "first_month").collect()
    assert [(r.movie_id, r.n_ratings, r.avg_rating) for r in found] == [("same", 50, 3.0), ("shifts", 63, 2.0), ("shifts", 45, 4.5)]
    assert found[1].first_month == date(2020, 1, 1) and found[2].first_month == date(2020, 8, 1)


def test_reach_is_answered_from_summaries(spark, tmp_path):
    rng, last = random.Random(4), date(2024, 3, 1)
    base = (last - date(1970, 1, 1)).days
    rows = [(str(rng.randrange(5000)), rng.choice(["1", "1", "1", "2"]), 3.0, (base - rng.randrange(40)) * DAY + rng.randrange(DAY)) for _ in range(20_000)]
    rows += [(str(i % 60), "small", 1.0, (base - i % 5) * DAY) for i in range(500)]
    reach.write_daily_raters(_ratings(spark, rows), str(tmp_path / "days"))
    got = {(r.movie_id, r.days): r.n_users for r in reach.movie_reach(spark.read.parquet(str(tmp_path / "days")), last - timedelta(2), (1, 3, 20)).collect()}
    for movie, days in itertools.product(("1", "2", "small"), (1, 3, 20)):
        exact = len({u for u, m, _, ts in rows if m == movie and base - 2 - days < ts // DAY <= base - 2})
        assert abs(got[movie, days] - exact) <= (0.05 * exact if exact > 100 else 0), (movie, days)


def test_movie_scores_solve_the_equations(spark):
    rng = random.Random(5)
    rows = [(str(rng.randrange(80)), str(rng.randrange(30)), 3.0, rng.randrange(50)) for _ in range(600)] + [("x", "last", 1.0, 99), ("x", "1", 1.0, 9)]
    paths = defaultdict(dict)
    for user, movie, _, ts in rows:
        paths[user][movie] = min(ts, paths[user].get(movie, ts))
    movies = sorted({m for _, m, _, _ in rows})
    weights = np.zeros((len(movies), len(movies)))
    for own in paths.values():
        path = sorted(own, key=lambda m: (own[m], m))
        for a, b in zip(path, path[1:]):
            weights[movies.index(a), movies.index(b)] += 1
    total = weights.sum(axis=1, keepdims=True)
    moves = np.where(total > 0, weights / np.maximum(total, 1), 1 / len(movies))
    exact = np.linalg.solve(np.eye(len(movies)) - 0.85 * moves.T, np.full(len(movies), 0.15 / len(movies)))
    got = {r.movie_id: r.score for r in journeys.next_movie_ranking(_ratings(spark, rows), _films(spark, [("1", "One", None, 1)])).collect()}
    assert sorted(got) == movies and math.isclose(sum(got.values()), 1)
    assert all(abs(got[m] / s - 1) < 1e-3 for m, s in zip(movies, exact))
    assert journeys.movie_scores(journeys.movie_steps(_ratings(spark, []))).count() == 0


@pytest.mark.parametrize("one_in", [20, 4])
def test_liked_genre_sets_equal_counting_all_sets(spark, data_root, one_in):
    folder = os.path.join(data_root, "sf0.001")
    ratings, films = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("movie_ratings", "films"))
    liked = defaultdict(set)
    con = duckdb.connect()
    for user, genre in con.execute(
        "WITH g AS (SELECT movie_id, arg_max(genres, line_no) FILTER (WHERE genres IS NOT NULL) AS genres "
        f"FROM '{folder}/films.parquet' GROUP BY 1), labels AS (SELECT DISTINCT movie_id, trim(unnest(string_split(genres, '|'))) AS genre FROM g), "
        f"valid AS (SELECT * FROM '{folder}/movie_ratings.parquet' WHERE movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2)), "
        "own AS (SELECT user_id, avg(rating) AS mean FROM valid GROUP BY 1) "
        "SELECT user_id, genre FROM valid JOIN labels USING (movie_id) JOIN own USING (user_id) WHERE genre <> '' "
        "GROUP BY user_id, genre, mean HAVING count(*) >= 5 AND avg(rating) > mean"
    ).fetchall():
        liked[user].add(genre)
    counts = Counter(frozenset(s) for own in liked.values() for n in range(1, len(own) + 1) for s in itertools.combinations(sorted(own), n))
    n = len(liked)
    expected = [
        ("|".join(sorted(s)), c, c / n, c / n / math.prod(counts[frozenset([g])] / n for g in s))
        for s, c in counts.items() if len(s) > 1 and c * one_in >= n
    ]
    assert rows_of(taste_sets.liked_genre_sets(ratings, films, one_in=one_in).collect()) == rows_of(expected) and expected
    assert taste_sets.liked_genre_sets(ratings.limit(0), films).count() == 0


def test_liked_genres_of_repeated_and_odd_rows_without_sums_by_movie(spark):
    # The unlisted movie lowers the mean of u.  v has too few ratings of drama; w and v rate crime at their own mean.
    rows = [("u", "1", 4.0, 1)] * 5 + [("u", "2", 3.0, 1)] * 5 + [("u", "unlisted", 1.0, 1)] * 5 + [("u", None, 5.0, 1), ("u", "2", 4.7, 1), ("u", "2", None, 1), ("u", "3", 5.0, 1)]
    rows += [(None, "1", 5.0, 1)] * 5 + [(None, "2", 1.0, 1)] * 5 + [("v", "1", 5.0, 1)] * 4 + [("v", "2", 1.0, 1)] * 9 + [("w", "1", 3.0, 1)] * 6
    films = _films(spark, [("1", "One", "War", 1), ("1", "One", "Drama| Drama ||Crime", 2), ("1", "One", None, 3), ("2", "Two", "Crime", 4), ("3", "Three", None, 5)])
    liked = taste_sets.liked_genres(_ratings(spark, rows), films)
    assert sorted(map(tuple, liked.collect())) == [("u", "Crime"), ("u", "Drama")]
    plan = liked._jdf.queryExecution().executedPlan().toString()
    # Ratings meet their movies without being summed first, and those of one movie in many tasks.
    assert not re.search(r"hashpartitioning\(user_id#\d+, movie_id", plan) and re.search(r"hashpartitioning\(movie_id#\d+, _part", plan)
