"""Reading raw text feeds: exact per-file line numbers whatever the split size.

The feed lines are made up for the test.
"""

from __future__ import annotations

import os

from ratewise.plans import from_files
from ratewise.sources.rating_feed import parse_rating_lines
from ratewise.sources.tables import read_numbered_lines


def test_line_numbers_survive_small_splits(spark, tmp_path):
    folder = tmp_path / "feed"
    folder.mkdir()
    expected = []
    for f in range(3):
        name = f"ratings_{f}.txt"
        lines = [f"{u}, {f}{u % 7}, {1 + u % 9 / 2}, {1577836800 + u}" for u in range(2000)]
        lines[5] = ""
        # CRLF in one file, LF in the others.
        sep = "\r\n" if f == 1 else "\n"
        with open(folder / name, "w", encoding="utf-8", newline="") as fh:
            fh.write(sep.join(lines) + sep)
        expected += [(name, i + 1, line + ("\r" if f == 1 else "")) for i, line in enumerate(lines)]
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_numbered_lines(spark, str(folder))
        rows = sorted(tuple(r) for r in got.collect())
        assert got.rdd.getNumPartitions() > 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert rows == sorted(expected)
    kept = parse_rating_lines(spark.createDataFrame(rows, "file string, line_no bigint, line string"))
    assert kept.count() == 3 * 1999
    assert os.path.isdir(folder)


def _write(path, text: str) -> str:
    path.write_bytes(text.encode())
    return str(path)


def test_raw_files_become_one_rating_table(spark, tmp_path):
    ratings = _write(tmp_path / "007", "1, 10, 4.5, 1577836800\r\n2,11,3\r\n\r\n1,99,bad\r\n3, 10, 5.0\r\n")
    films = _write(tmp_path / "films", "10, Old, Drama\n10, New, and longer, Comedy|Drama\n11,Plain,\n")
    viewers = _write(tmp_path / "viewers", "1, f, 30, 4, 12345\n1,m,,5,\n2, M, 41, 77, 1\n")
    professions = _write(tmp_path / "jobs", "4, writer\n5, doctor, vet \n")
    got = from_files.rating_table(spark, ratings, films, viewers, professions, str(tmp_path / "out"))
    assert sorted(map(tuple, got.collect())) == [
        ("007", "1", "10", 4.5, 1577836800, "New", "and longer, Comedy|Drama", "M", 30, "doctor, vet"),
        ("007", "2", "11", 3.0, None, "Plain", "", "M", 41, None),
        ("007", "3", "10", 5.0, None, "New", "and longer, Comedy|Drama", None, None, None),
    ]
    assert sorted(r.reason for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()) == ["bad_rating", "blank"]


def test_labels_may_stand_in_either_order(spark, tmp_path):
    lines = "id;review;aspect;category;sentiment\n1;good; good the bed;ROOM;COMFORT;Positive\n2;bad bed;ROOM;STYLE;negative\n3;fine;STAFF;STYLE;neutral\n"
    reviews, stops = _write(tmp_path / "reviews", lines), _write(tmp_path / "stops", " The \n")
    got = from_files.sentiment_words(spark, reviews, stops, str(tmp_path / "out"), ("category", "aspect"), k=1)
    assert sorted(map(tuple, got.collect())) == [("ROOM", "negative", "bad", 1), ("ROOM", "positive", "good", 2)]
    assert [r.value for r in spark.read.text(str(tmp_path / "out" / "positive")).collect()] == ["ROOM;good;2"]
