"""Packaged web archives written with Python's own ZIP writer, with pages made up for the test."""

from __future__ import annotations

import gzip
import json
import zipfile

import pytest
from pyarrow import fs

from ratewise.llm import web_archives

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"


def _record(name: str, kind: str, block: bytes, refers_to: str | None = None) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", f"Content-Length: {len(block)}"]
    lines += ["Content-Type: application/http; msgtype=response"] if block.startswith(HTTP) else []
    lines += [f"WARC-Refers-To: <{refers_to}>"] if refers_to else []
    return ("\r\n".join(lines) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def _package(path, archives: dict[str, list[bytes]], wide=False, index="index.cdxj", comment=b"") -> None:
    places = []
    with zipfile.ZipFile(path, "w") as package:
        for name, records in archives.items():
            with package.open(zipfile.ZipInfo(f"archive/{name}"), "w", force_zip64=wide) as out:
                at = 0
                for record in records:
                    out.write(record)
                    places.append({"filename": name, "offset": str(at), "length": len(record)})
                    at += len(record)
        lines = "".join(f"com,example)/ 2025 {json.dumps(p)}\n" for p in places).encode()
        # Two gzip streams in one file, as indexes are often written.
        cut = len(lines) // 2
        package.writestr(f"indexes/{index}", gzip.compress(lines[:cut]) + gzip.compress(lines[cut:]) if index.endswith(".gz") else lines)
        package.writestr("pages/pages.jsonl", "{}", zipfile.ZIP_DEFLATED)
        package.comment = comment


def _all(spark, folder) -> dict:
    rows = web_archives.read_records(web_archives.find_records(spark, str(folder))).collect()
    return {r.record_id: (r.type, r.refers_to, bytes(r.payload)) for r in rows}


def test_records_are_found_in_all_packages(spark, tmp_path):
    long = bytes(range(256)) * 40_000
    first = [_record("a", "response", HTTP + b"<p>one</p>"), _record("b", "revisit", HTTP, "a"), _record("c", "response", HTTP + long)]
    second = [gzip.compress(_record("d", "resource", b"plain\r\n\r\nPK\x05\x06")), gzip.compress(_record("e", "response", HTTP))]
    _package(tmp_path / "one.zip", {"x.warc": first}, wide=True, comment=b"PK\x05\x06 isn't the end" * 9)
    _package(tmp_path / "two.zip", {"y.warc.gz": second, "empty.warc": []}, index="index.cdx.gz")
    (tmp_path / "nothing.zip").touch()
    assert _all(spark, tmp_path) == {
        "<a>": ("response", None, b"<p>one</p>"), "<b>": ("revisit", "<a>", b""), "<c>": ("response", None, long),
        "<d>": ("resource", None, b"plain\r\n\r\nPK\x05\x06"), "<e>": ("response", None, b""),
    }


def test_directories_of_more_members_than_the_plain_format_counts(tmp_path):
    with zipfile.ZipFile(tmp_path / "many.zip", "w") as package:
        for i in range(66_000):
            package.writestr(f"{i}", str(i))
    with fs.LocalFileSystem().open_input_file(str(tmp_path / "many.zip")) as file:
        members = list(web_archives.list_members(file))
        assert len(members) == 66_000
        assert all(file.read_at(m.size, m.offset) == m.name.encode() for m in members[::997])


def test_packages_whose_records_would_be_missed_fail(spark, tmp_path):
    for name, options, reason in (("packed", {}, "compressed"), ("unlisted", {"index": "other.txt"}, "No index")):
        (tmp_path / name).mkdir()
        _package(tmp_path / name / "one.zip", {"x.warc": [_record("a", "response", HTTP)]}, **options)
        if name == "packed":
            with zipfile.ZipFile(tmp_path / name / "one.zip") as old, zipfile.ZipFile(tmp_path / name / "new.zip", "w") as new:
                for member in old.namelist():
                    new.writestr(member, old.read(member), zipfile.ZIP_DEFLATED if member.startswith("archive") else zipfile.ZIP_STORED)
        with pytest.raises(Exception, match=reason):
            _all(spark, tmp_path / name)


def test_revisits_take_the_values_of_their_originals(spark):
    rows = [("a", "response", None, 5), ("b", "revisit", "a", 0), ("c", "revisit", "gone", 0), ("d", "revisit", None, 1), ("e", None, "a", 2)]
    table = spark.createDataFrame(rows, "record_id string, type string, refers_to string, size long")
    found = {r.record_id: r["size"] for r in web_archives.resolve_revisits(table, "size").collect()}
    assert found == {"a": 5, "b": 5, "c": None, "d": 1, "e": 2}
