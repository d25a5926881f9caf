"""Appending feed batches is idempotent: reruns never add a line twice."""

from __future__ import annotations

import os

from ratewise import jobs
from ratewise.plans import exports, ingest
from ratewise.sources.schemas import SCHEMAS
from ratewise.sources.tables import load_table


def test_rerunning_an_append_changes_nothing(spark, small_dir, tmp_path):
    history = load_table(spark, small_dir, "movie_ratings")
    lines = load_table(spark, small_dir, "rating_lines")
    target = str(tmp_path / "feed")
    first = ingest.append_rating_batch(history, lines, target).count()
    second = ingest.append_rating_batch(history, lines, target).count()
    kept = ingest.parse_rating_lines(lines).count()
    assert first == second == history.count() + kept


def test_review_append_is_idempotent(spark, small_dir, tmp_path):
    reviews = load_table(spark, small_dir, "hotel_reviews")
    lines = load_table(spark, small_dir, "review_lines")
    target = str(tmp_path / "reviews")
    counts = {ingest.append_review_batch(reviews, lines, target).count() for _ in range(2)}
    assert len(counts) == 1


def test_quarantine_and_clean_rows_partition_the_history(spark, small_dir, tmp_path):
    history = load_table(spark, small_dir, "movie_ratings")
    bad = ingest.write_quarantine(history, str(tmp_path / "clean"), str(tmp_path / "bad"))
    clean = spark.read.parquet(str(tmp_path / "clean"))
    assert bad.count() + clean.count() == history.count()
    assert os.path.isdir(str(tmp_path / "bad"))


RATING_LINES = "file string, line_no bigint, line string"


def test_a_file_may_arrive_in_two_batches(spark, tmp_path):
    # Made-up feed lines; the second batch repeats the first line.
    history = spark.createDataFrame([], SCHEMAS["movie_ratings"])
    first, second = ("007", 1, "1,10,4.0,1577836800"), ("007", 2, "2,10,3.0,1577836800")
    target = str(tmp_path / "feed")
    ingest.append_rating_batch(history, spark.createDataFrame([first], RATING_LINES), target)
    rows = ingest.append_rating_batch(history, spark.createDataFrame([first, second], RATING_LINES), target).collect()
    assert sorted((r.user_id, r.rating, r.src_file) for r in rows) == [("1", 4.0, "007"), ("2", 3.0, "007")]


def test_ingest_replaces_withdrawn_files_and_may_reject_all(spark, tmp_path):
    good, bad = ("a", 1, "1,10,4.0,1577836800"), ("007", 1, "no rating")
    targets = str(tmp_path / "typed"), str(tmp_path / "bad")
    assert ingest.ingest_rating_feed(spark.createDataFrame([good], RATING_LINES), *targets).count() == 1
    assert ingest.ingest_rating_feed(spark.createDataFrame([bad], RATING_LINES), *targets).count() == 0
    assert [r.file for r in spark.read.parquet(targets[1]).collect()] == ["007"]


def test_outputs_of_two_inputs_stay_apart(spark, tmp_path):
    frames = []
    for name in ("one", "two"):
        films = spark.createDataFrame([(name,) + (None,) * (len(SCHEMAS["films"].fields) - 1)], SCHEMAS["films"])
        films.write.parquet(str(tmp_path / name / "films.parquet"))
        frames.append(jobs.load_films(spark, str(tmp_path / name)))
    assert [frame.first()[0] for frame in frames] == ["one", "two"]


def test_exports_keep_one_row_per_token(spark, tmp_path):
    tokens = spark.createDataFrame([("1", "a\nb", "x", "c;d", "positive")], "id string, word string, aspect string, category string, sentiment string")
    assert [r.line for r in exports.review_token_export(tokens, str(tmp_path / "t")).collect()] == ["1;a\nb;x;c;d;positive"]
    assert exports.category_keywords_export(tokens, str(tmp_path / "k")).first().category == "c;d"
