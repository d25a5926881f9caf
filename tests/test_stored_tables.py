"""Tables and text on storage: what an update rewrites, and what text files give back.  All rows are made up."""

from __future__ import annotations

import os
from pathlib import Path

from ratewise.plans import ingest, reports
from ratewise.plans.ratings import current_user_ratings
from ratewise.sinks.text import write_archive, write_delimited, write_report_lines
from ratewise.sources.archive import read_archive
from ratewise.sources.schemas import SCHEMAS
from ratewise.streaming.bursts import rating_bursts, rating_bursts_stream, user_days

from tests.helpers import rows_of

DAY = 86400


def _files(folder: Path) -> dict[str, float]:
    return {str(p.relative_to(folder)): p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_a_small_batch_leaves_other_buckets_alone(spark, tmp_path):
    table = tmp_path / "current"
    first = [(f"u{u}", f"m{m}", float(1 + (u + m) % 5), 100 + m, "a") for u in range(60) for m in range(4)]
    second = [("u7", "m1", 5.0, 999, "b"), ("u7", "m2", 0.5, 1, "b"), ("u7", "new", 2.0, 5, "b"), ("u7", None, 2.0, 5, "b")]
    history, batch = (spark.createDataFrame(rows, SCHEMAS["movie_ratings"]) for rows in (first, second))
    ingest.update_current_ratings(history, str(table))
    before = _files(table)
    expected = rows_of(current_user_ratings(history.union(batch)).collect())
    assert rows_of(ingest.update_current_ratings(batch, str(table)).collect()) == expected
    after = _files(table)
    buckets = lambda files: {name.split("/")[0] for name in files}
    changed = buckets(dict(before.items() ^ after.items()))
    assert len(buckets(before)) > 10 and len(changed) == 1
    # A late repeat changes nothing.
    assert rows_of(ingest.update_current_ratings(history, str(table)).collect()) == expected


def test_feed_lines_count_once_in_movie_stats(spark, tmp_path):
    history = spark.createDataFrame([(f"u{i}", f"m{i % 30}", 4.0, 1, "a") for i in range(90)], SCHEMAS["movie_ratings"])
    films = spark.createDataFrame([("m1", "One", None, 1)], SCHEMAS["films"])
    lines = [("f", 1, "u1,m1,1.0,5"), ("f", 2, "u1,m1,1.0,5"), ("f", 3, "broken"), ("g", 1, "u2,new,3,7")]
    run = lambda rows: rows_of(ingest.refresh_movie_stats(
        history, spark.createDataFrame(rows, SCHEMAS["rating_lines"]), films, *[str(tmp_path / name) for name in ("stats", "lines", "bad")]
    ).collect())
    first = run(lines[:1])
    assert first == [("m1", "One", 3, 4.0, 4, 3.25)]
    before = _files(tmp_path / "stats")
    assert run(lines[:1]) == first and _files(tmp_path / "stats") == before
    everything = run(lines)
    assert everything == run(lines) == [("m1", "One", 3, 4.0, 5, 2.8), ("new", "MovieID_new", 0, None, 1, 3.0)]


def test_archives_give_back_every_character(spark, tmp_path):
    odd = ["", None, "\\", "\\N", "\\\\n", "a;b", ";", "\n", "\r\n", " x\t", '"q"', "\\s;\\", "\\;\n\\r", "é e\u0301 🙂", "\\\n", "plain, text."]
    rows = [(str(i), text, odd[i - 1], "HOTEL", text) for i, text in enumerate(odd)] * 2
    table = spark.createDataFrame(rows, SCHEMAS["hotel_reviews"])
    write_archive(table, str(tmp_path / "one"))
    loaded = read_archive(spark, str(tmp_path / "one"), table.schema)
    assert sorted(map(tuple, loaded.collect()), key=repr) == sorted(rows, key=repr)
    write_archive(loaded, str(tmp_path / "two"))
    lines = [sorted(line for p in (tmp_path / name).glob("part-*") for line in p.read_bytes().split(b"\n")[:-1]) for name in ("one", "two")]
    assert lines[0] == lines[1] and len(lines[0]) == len(rows)
    assert b"15;plain, text.;\\\\\\n;HOTEL;plain, text." in lines[0]


def test_line_breaks_in_fields_do_not_split_records(spark, tmp_path):
    table = spark.createDataFrame([("1", "a\nb\r\nc", None), ("2", "d", "e;f")], "id string, word string, label string")
    write_delimited(table, str(tmp_path / "out"), order=[table["id"]])
    text = "".join(p.read_text() for p in sorted((tmp_path / "out").glob("part-*")))
    assert text == "1;a\\nb\\r\\nc;\n2;d;e;f\n"


def test_written_reports_read_in_order(spark, data_root, tmp_path):
    load = lambda name: spark.read.schema(SCHEMAS[name]).parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
    ratings, films, viewers = map(load, ("movie_ratings", "films", "viewers"))
    for name, lines in {
        "movies": reports.movie_ratings_report(ratings, films), "genres": reports.genre_ratings_report(ratings, films),
        "genders": reports.gender_ratings_report(ratings, viewers, films), "ages": reports.age_band_ratings_report(ratings, viewers, films),
    }.items():
        write_report_lines(lines, str(tmp_path / name))
        written = "".join(p.read_text() for p in sorted((tmp_path / name).glob("part-*"))).splitlines()
        assert written == [r.line for r in lines.orderBy("line_no").collect()] and written


def test_bursts_are_the_same_whatever_the_order_of_arrival(spark, tmp_path):
    steady = [("s", "m", 3.0, day * DAY, "f") for day in range(40)]
    burst = [(f"u{i}", "m", 5.0, (30 + i % 2) * DAY + i, "f") for i in range(20)]
    alone = [("one", "other", 1.0, 50 * DAY + i, "f") for i in range(99)] + [("x", "m", float("nan"), 9, "f"), ("x", "m", 1.0, None, "f")]
    expected = [("m", "1970-01-31", "1970-02-01", 22, 104 / 22 + 2 / 22)]
    source, out = tmp_path / "in", str(tmp_path / "out")
    source.mkdir()
    for i, rows in enumerate((burst[::2] + alone, steady, burst[1::2])):
        spark.createDataFrame(rows, SCHEMAS["movie_ratings"]).repartition(3).write.parquet(str(source / f"part{i}"))
        # Each run goes on where the last one stopped.
        found = rating_bursts_stream(spark, str(source / "*"), out, files_per_batch=2)
    everything = spark.createDataFrame(steady + burst + alone, SCHEMAS["movie_ratings"])
    assert rows_of(found.collect()) == rows_of(rating_bursts(user_days(everything)).collect())
    assert [r[:4] for r in rows_of(found.collect())] == [r[:4] for r in expected]


def test_users_of_a_day_are_told_apart_in_one_shuffle(spark):
    # The batches share users, and some rows have no user; those count as one.
    users = ["a", "b", None, "c"], ["b", None, "a"]
    batches = [spark.createDataFrame([(u, "m", 4.0, 9 * DAY, "f") for u in batch] + [("a", "n", 1.0, 9 * DAY, "f")], SCHEMAS["movie_ratings"]) for batch in users]
    stored = user_days(batches[0]).unionByName(user_days(batches[1])).persist()
    found = {n: rating_bursts(stored, min_users=n) for n in (1, 4, 5)}
    assert {n: sorted((r.movie_id, r.n_ratings, r.avg_rating) for r in rows.collect()) for n, rows in found.items()} == {1: [("m", 7, 4.0), ("n", 2, 1.0)], 4: [("m", 7, 4.0)], 5: []}
    # One shuffle for the users of each day, and one for the days of each movie.
    plan = rating_bursts(spark.createDataFrame(stored.collect(), stored.schema))._jdf.queryExecution().executedPlan().toString()
    stored.unpersist()
    assert plan.count("Exchange hashpartitioning") == 2
