"""Hand-built inputs with the edge cases the analyses must get right.

All rows below are made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ratewise.plans import demographics, genres, ratings, reports, reviews
from ratewise.operators.tfidf import tf_idf
from ratewise.sources.dimensions import normalized_stopwords
from ratewise.sources.rating_feed import parse_rating_lines, reject_counts
from ratewise.sources.review_feed import parse_review_lines
from ratewise.sources.schemas import SCHEMAS

RATING_ROWS = [
    ("1", "10", 4.0, 1577836799, "a"),  # last second of 2019 UTC
    ("2", "10", 4.5, 1577836800, "a"),
    ("3", "10", 4.0, 1577836800, "a"),
    ("1", "9", 4.0, 1577836800, "a"),
    ("2", "9", 4.5, 1577836800, "a"),
    ("3", "10", 4.0, 1577836800, "b"),  # the same user rates the same movie again
    ("4", "9", 4.0, 1577836800, "b"),
    ("99", "9", 4.0, 1577836800, "b"),  # user missing from the catalog
    ("4", "77", 2.0, None, "b"),  # movie missing from the catalog, no timestamp
    ("5", "9", float("nan"), 1577836800, "b"),  # NaN rating: never valid
    ("5", None, 3.0, 1577836800, "b"),  # no movie
    ("6", "9", None, 1577836800, "b"),  # no rating
]
FILM_ROWS = [
    ("9", "Working Title (2000)", "Horror", 1),
    ("9", "Paper Harbor (2001)", "Drama|Comedy", 2),  # a later line corrects movie 9
    ("10", "Night Orchard (1999)", "Drama|", 3),  # trailing pipe
    ("11", "Unseen Valley (2010)", "War", 4),  # never rated
]
VIEWER_ROWS = [
    ("1", "M", 18, "1", "01234", 1),
    ("2", "f", 35, "2", "20000", 2),
    ("3", "M", 50, "2", "30000", 3),
    ("4", "X", 55, "3", "40000", 4),
]
PROFESSION_ROWS = [("1", "Baker"), ("2", "Pilot")]


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "ratings": spark.createDataFrame(RATING_ROWS, SCHEMAS["movie_ratings"]),
        "films": spark.createDataFrame(FILM_ROWS, SCHEMAS["films"]),
        "viewers": spark.createDataFrame(VIEWER_ROWS, SCHEMAS["viewers"]),
        "professions": spark.createDataFrame(PROFESSION_ROWS, SCHEMAS["professions"]),
    }


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_movie_stats_keep_unknown_movies_under_fallback_title(tables):
    got = _rows(ratings.movie_rating_stats(tables["ratings"], tables["films"]))
    assert got == [
        ("10", "Night Orchard (1999)", 4.125, 4),
        ("77", "MovieID_77", 2.0, 1),
        ("9", "Paper Harbor (2001)", 4.125, 4),
    ]


def test_best_movie_needs_min_count_and_breaks_ties_by_string_id(tables):
    assert ratings.best_movie(tables["ratings"], tables["films"]).count() == 0
    best = ratings.best_movie(tables["ratings"], tables["films"], min_count=4).collect()
    assert [r.movie_id for r in best] == ["10"]


def test_top_movies_drop_unknown_movies(tables):
    got = ratings.top_movies(tables["ratings"], tables["films"], min_count=1).collect()
    assert [r.movie_id for r in got] == ["10", "9"]


def test_genre_means_weight_by_rating(tables):
    got = _rows(genres.genre_rating_stats(tables["ratings"], tables["films"]))
    assert got == [("Comedy", 4.125, 4), ("Drama", 4.125, 8)]


def test_gender_pivot_keeps_movies_without_m_or_f(tables):
    got = _rows(demographics.movie_gender_pivot(tables["ratings"], tables["viewers"], tables["films"]))
    assert got == [
        ("10", "Night Orchard (1999)", 4.0, 4.5),
        ("77", "MovieID_77", None, None),
        ("9", "Paper Harbor (2001)", 4.0, 4.5),
    ]


def test_age_pivot_band_edges(tables):
    got = _rows(demographics.movie_age_pivot(tables["ratings"], tables["viewers"], tables["films"]))
    assert got == [
        ("10", "Night Orchard (1999)", 4.0, 4.5, 4.0, None),
        ("77", "MovieID_77", None, None, None, 2.0),
        ("9", "Paper Harbor (2001)", 4.0, 4.5, None, 4.0),
    ]


def test_top_occupations_drop_unknown_professions(tables):
    got = [tuple(r) for r in demographics.top_occupations(
        tables["ratings"], tables["viewers"], tables["professions"]).collect()]
    assert got == [("2", "Pilot", 4.25, 4), ("1", "Baker", 4.0, 2)]


def test_years_are_utc_whatever_the_session_zone(tables):
    got = [tuple(r) for r in ratings.yearly_rating_stats(tables["ratings"]).collect()]
    assert got[0] == (2019, 4.0, 1)
    assert got[1][0] == 2020 and math.isclose(got[1][1], 29 / 7) and got[1][2] == 7


def test_report_lines_round_exact_mean_half_up(spark, tables):
    lines = [r.line for r in reports.movie_ratings_report(
        tables["ratings"], tables["films"], min_count=4).orderBy("line_no").collect()]
    assert lines[0] == "Night Orchard (1999)\tAverageRating: 4.13 (TotalRatings: 4)"
    assert lines[1] == "MovieID_77\tAverageRating: 2.00 (TotalRatings: 1)"
    assert lines[-2] == ""
    assert lines[-1].startswith("[TOP RATED]\tNight Orchard (1999) is the highest rated movie")
    # 2.115 exactly, whose double sum is 2.1149999999999998 (one rating of 3.7 among 80)
    # An exact mean of 2.115 (169.2 over 80 ratings) whose double mean is 2.1149999999999998.
    values = [0.5] * 4 + [1.0] * 4 + [1.5] * 19 + [2.0] * 21 + [2.5] * 18 + [3.0] * 6 + [3.5] * 4
    values += [3.7] + [4.0] * 3
    assert len(values) == 80 and sum(values) / 80 < 2.115
    rows = [("u", "m", v, 1, "f") for v in values]
    df = spark.createDataFrame(rows, SCHEMAS["movie_ratings"])
    line = reports.movie_ratings_report(df, tables["films"]).orderBy("line_no").first().line
    assert line.endswith("AverageRating: 2.12 (TotalRatings: 80)")


# ---------------------------------------------------------------- feeds

RATING_LINES = [
    "1, 10, 4.0, 1577836799\r",
    "",
    "1, 10, abc, 1577836800\r",
    "1, 10\r",
    "3,10,4.0,1577836800",
    "4,9,4,1700000000.0",
    "5,9,NaN,1",
    "6,9,-inf,1",
    "7,9,4,5",
    " 8 ,\t9 ,  3.50, 17 ",
    "UserID,MovieID,Rating,Timestamp",
    "9,,4.0,1",
    "10,9,4d,1",
    "11,9,4.0,1,web",
    "\r",
]


@pytest.fixture(scope="module")
def rating_lines(spark):
    rows = [("feed_a.txt", i + 1, line) for i, line in enumerate(RATING_LINES)]
    return spark.createDataFrame(rows, SCHEMAS["rating_lines"])


def test_rating_lines_parse_both_dialects(rating_lines):
    got = [tuple(r)[1:] for r in parse_rating_lines(rating_lines).orderBy("line_no").collect()]
    assert got == [
        (1, "1", "10", 4.0, 1577836799),
        (5, "3", "10", 4.0, 1577836800),
        (6, "4", "9", 4.0, 1700000000),
        (9, "7", "9", 4.0, 5),
        (10, "8", "9", 3.5, 17),
        (14, "11", "9", 4.0, 1),
    ]


def test_rating_rejects_get_first_reason(rating_lines):
    got = {(r.reason, r.n_lines) for r in reject_counts(rating_lines).collect()}
    assert got == {("blank", 2), ("bad_rating", 3), ("too_few_fields", 2), ("non_finite", 2)}


# Review feed lines, made up for the test; the text holds semicolons.
REVIEW_LINES = [
    "id;review;aspect;category;sentiment",
    "1;Phòng sạch, phòng RẤT đẹp!;CLEANLINESS;ROOMS;Positive",
    "2;phòng ồn; wi-fi yếu;COMFORT;ROOMS;negative",
    "2;phòng ồn; wi-fi yếu;QUALITY;FACILITIES;negative\r",
    "3;hôm nay phòng đẹp;GENERAL;HOTEL;positive",
    "4;rất !!!;GENERAL;SERVICE;neutral",
    "5;thiếu nhãn;GENERAL;;positive",
    "6;dư dấu;GENERAL;HOTEL;positive;",
]
STOP_ROWS = [(" RẤT",), ("rất",), ("hôm nay",)]


@pytest.fixture(scope="module")
def review_tables(spark):
    lines = spark.createDataFrame(
        [("reviews_a.csv", i + 1, l) for i, l in enumerate(REVIEW_LINES)], SCHEMAS["review_lines"]
    )
    parsed = parse_review_lines(lines).drop("file", "line_no")
    stops = spark.createDataFrame(STOP_ROWS, SCHEMAS["stop_terms"])
    return parsed, stops


def test_review_lines_keep_semicolons_in_text(review_tables):
    parsed, stops = review_tables
    got = [tuple(r) for r in parsed.collect()]
    assert len(got) == 5
    assert ("2", "phòng ồn; wi-fi yếu", "QUALITY", "FACILITIES", "negative") in got
    assert normalized_stopwords(stops).count() == 2


def test_tokens_counts_and_polarity(review_tables):
    parsed, stops = review_tables
    tokens = reviews.review_tokens(parsed, stops)
    assert tokens.count() == 18
    assert [tuple(r) for r in reviews.top_words(tokens).collect()] == [
        ("phòng", 5), ("fi", 2), ("wi", 2), ("yếu", 2), ("đẹp", 2)
    ]
    assert [tuple(r) for r in reviews.category_counts(parsed).collect()] == [
        ("ROOMS", 2), ("FACILITIES", 1), ("HOTEL", 1), ("SERVICE", 1)
    ]
    assert [tuple(r) for r in reviews.most_negative(parsed).collect()] == [("FACILITIES", 1)]
    assert [tuple(r) for r in reviews.most_positive(parsed).collect()] == [("HOTEL", 1)]


def test_tf_idf_counts_only_groups_with_tokens(review_tables):
    parsed, stops = review_tables
    scored = tf_idf(reviews.review_tokens(parsed, stops), "category").where(F.col("category") == "HOTEL")
    got = {r.word: round(r.score, 6) for r in scored.collect()}
    assert got == {"hôm": 1.098612, "nay": 1.098612, "đẹp": 0.405465, "phòng": 0.0}


def test_tokens_split_on_spaces_only(spark):
    # An inner tab stays inside its token; a combining accent splits its word.
    rows = [("1", "ab\tcd éf", "A", "C", "positive")]
    df = spark.createDataFrame(rows, SCHEMAS["hotel_reviews"])
    empty = spark.createDataFrame([], SCHEMAS["stop_terms"])
    got = sorted(r.word for r in reviews.review_tokens(df, empty).collect())
    assert got == ["ab\tcd", "e", "f"]


def test_empty_inputs_give_empty_results(spark, tables):
    empty = spark.createDataFrame([], SCHEMAS["movie_ratings"])
    assert ratings.best_movie(empty, tables["films"]).count() == 0
    assert ratings.movie_rating_stats(empty, tables["films"]).count() == 0
