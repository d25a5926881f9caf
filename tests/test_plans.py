"""Physical-plan checks: no Python evaluation, pushed-down filters, no Cartesian products."""

from __future__ import annotations

import re

import pytest

from ratewise import jobs
from ratewise.plans import ratings, reviews
from ratewise.sources.tables import load_table

PLAN_CHECKED = [
    "top_movies",
    "movie_rating_stats",
    "genre_rating_stats",
    "movie_gender_pivot",
    "top_occupations",
    "review_tokens",
    "category_keywords",
    "top_positive_words",
    "user_rating_profiles",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_CHECKED)
def test_no_python_and_no_cartesian(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "EvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_rating_filters_reach_the_scan(spark, small_dir):
    plan = _plan(jobs.movie_rating_stats(spark, small_dir))
    assert "PushedFilters: [IsNotNull(movie_id), IsNotNull(rating)" in plan
    # Only the columns the analysis needs are read.
    assert "ReadSchema: struct<movie_id:string,rating:double>" in plan


def test_top_k_is_a_bounded_heap(spark, small_dir):
    tables = (load_table(spark, small_dir, name) for name in ("movie_ratings", "films"))
    assert "TakeOrderedAndProject" in _plan(ratings.top_movies(*tables))


def test_word_frequencies_do_not_group_by_word_and_review(spark, small_dir):
    texts, stops = (load_table(spark, small_dir, name) for name in ("hotel_reviews", "stop_terms"))
    plan = _plan(reviews.word_document_frequency(texts, stops))
    assert not re.search(r"keys=\[(word#\d+, id#|id#\d+, word#)", plan)
