"""Reading web archives that are packed in ZIP files, record by record and without unpacking.

A package holds WARC files under ``archive/``, stored without further compression, and indexes under
``indexes/`` that say where each record lies.  The ZIP directory, read from the end of the file, tells where
the members begin.  With that, every record is a byte range of the package.  Ranges are dealt over the
cluster in parts of bounded size, so a large package is read by many tasks.

Packages lie in a folder that all executors reach, local or in any store that ``pyarrow.fs`` opens.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.shared import stored

#: Bytes of a package whose records one task reads together.
PART_BYTES = 32 << 20
#: Neighbouring records are fetched together up to so many bytes, and results passed on at as many.
READ_BYTES = 4 << 20

_RANGES = "path string, offset long, length long"
_RECORDS = "record_id string, type string, target_uri string, refers_to string, payload binary"
_NAMES = [field.split()[0] for field in _RECORDS.split(", ")]


@dataclass
class Member:
    """A file in a package: ``size`` bytes at ``offset``, as they are unless ``packed``."""

    name: str
    offset: int
    size: int
    packed: bool


def _opened(path: str) -> pa.NativeFile:
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem().open_input_file("/" + path.removeprefix("file:").lstrip("/"))
    store, inside = fs.FileSystem.from_uri(path)
    return store.open_input_file(inside)


def _directory(file: pa.NativeFile) -> tuple[int, int]:
    """Where the central directory begins, and its size."""
    size = file.size()
    start = max(size - (1 << 16) - 22, 0)
    tail = file.read_at(size - start, start)
    at = len(tail)
    while (at := tail.rfind(b"PK\x05\x06", 0, at)) >= 0:
        if at + 22 <= len(tail) and at + 22 + struct.unpack_from("<H", tail, at + 20)[0] == len(tail):
            break
    else:
        raise ValueError("No ZIP directory at the end of the file")
    length, begin = struct.unpack_from("<2I", tail, at + 12)
    locator = file.read_at(20, start + at - 20) if start + at >= 20 else b""
    if locator.startswith(b"PK\x06\x07"):
        record = file.read_at(56, struct.unpack_from("<Q", locator, 8)[0])
        length, begin = struct.unpack_from("<2Q", record, 40)
    return begin, length


def list_members(file: pa.NativeFile) -> Iterator[Member]:
    """All files of a package, from its central directory, whose large numbers stand in ZIP64 fields."""
    begin, length = _directory(file)
    entries, at = file.read_at(length, begin), 0
    while at < len(entries):
        flags, method = struct.unpack_from("<2H", entries, at + 8)
        packed_size, size, n_name, n_extra, n_comment = struct.unpack_from("<2I3H", entries, at + 20)
        (header,) = struct.unpack_from("<I", entries, at + 42)
        name = entries[at + 46 : at + 46 + n_name].decode("utf-8", "replace")
        extra = entries[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<2H", extra)
            if kind == 1:
                # Only those numbers are given that have no room in the entry, in this order.
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                size, packed_size, header = (next(wide) if x == 0xFFFFFFFF else x for x in (size, packed_size, header))
            extra = extra[4 + n :]
        at += 46 + n_name + n_extra + n_comment
        # The name and the extra fields are repeated before the data, at lengths of their own.
        before = 30 + sum(struct.unpack("<2H", file.read_at(4, header + 26)))
        yield Member(name, header + before, packed_size, method != 0 or flags & 1 == 1)


def _lines(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Lines of an index, which may be a gzip file."""
    unzip, rest = zlib.decompressobj(31) if member.name.endswith(".gz") else None, b""
    for at in range(0, member.size, READ_BYTES):
        data = file.read_at(min(READ_BYTES, member.size - at), member.offset + at)
        while data:
            more = unzip.decompress(data) if unzip else data
            *lines, rest = (rest + more).split(b"\n")
            yield from lines
            data = unzip.unused_data if unzip and unzip.eof else b""
            unzip = zlib.decompressobj(31) if data else unzip
    if rest:
        yield rest


def _indexed(file: pa.NativeFile) -> Iterator[tuple[int, int]]:
    """Place and length of every record of a package."""
    members = list(list_members(file))
    archives = {m.name.removeprefix("archive/"): m for m in members if re.fullmatch(r"archive/.*\.warc(\.gz)?", m.name)}
    missing = {name for name, member in archives.items() if member.size}
    for index in members:
        if not re.fullmatch(r"indexes/.*\.cdxj?(\.gz)?", index.name):
            continue
        if index.packed:
            raise ValueError(f"{index.name} is compressed by the package and can't be read in parts")
        for line in _lines(file, index):
            if b"{" not in line or line.startswith(b"!"):
                continue
            place = json.loads(line[line.index(b"{") :])
            archive = archives[place["filename"]]
            if archive.packed:
                raise ValueError(f"{archive.name} is compressed by the package and can't be read in parts")
            missing.discard(place["filename"])
            yield archive.offset + int(place["offset"]), int(place["length"])
    if missing:
        raise ValueError(f"No index lists the records of {', '.join(sorted(missing))}")


def find_records(spark: SparkSession, folder: str) -> DataFrame:
    """``path, offset, length`` of every record in the packages of a folder.

    Empty files hold none.  A package that isn't a ZIP file, lacks an index, or has compressed its
    archives fails, as its records would be missing without notice.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with _opened(path) as file:
                    places = list(_indexed(file)) if file.size() else []
                for at in range(0, len(places), 1 << 16):
                    offsets, lengths = zip(*places[at : at + (1 << 16)])
                    columns = [pa.array([path] * len(offsets)), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["path", "offset", "length"])

    # Spark lists the files; it doesn't read a column that isn't asked for.
    return spark.read.format("binaryFile").load(folder).select("path").mapInArrow(find, _RANGES)


def parse_record(data: bytes) -> dict[str, object]:
    """A WARC record's identifiers and its payload, which is what follows the HTTP header if there is one."""
    if data.startswith(b"\x1f\x8b"):
        data = zlib.decompress(data, 31)
    head, _, block = data.partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    named = {name.strip().lower(): value.strip() for name, _, value in fields}
    block = block[: int(named.get("content-length", 0))]
    if named.get("content-type", "").startswith("application/http"):
        block = block.partition(b"\r\n\r\n")[2]
    values = (named.get(name) for name in ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to"))
    return dict(zip(_NAMES, (*values, block)))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of ranges that arrive in order of path and offset."""
    path, file, found, n_bytes = None, None, [], 0
    for batch in batches:
        ranges = list(zip(*(column.to_pylist() for column in batch.columns[:3])))
        first = 0
        while first < len(ranges):
            begin, last = ranges[first][1], first + 1
            while last < len(ranges) and ranges[last][0] == ranges[first][0] and sum(ranges[last][1:]) - begin <= READ_BYTES:
                last += 1
            if ranges[first][0] != path:
                if file:
                    file.close()
                path = ranges[first][0]
                file = _opened(path)
            data = file.read_at(max(a + n for _, a, n in ranges[first:last]) - begin, begin)
            for _, at, length in ranges[first:last]:
                found.append(parse_record(data[at - begin : at - begin + length]))
                n_bytes += len(found[-1]["payload"])
                if n_bytes >= READ_BYTES:
                    yield pa.RecordBatch.from_pylist(found, _RECORDS_SCHEMA)
                    found, n_bytes = [], 0
            first = last
    if file:
        file.close()
    if found:
        yield pa.RecordBatch.from_pylist(found, _RECORDS_SCHEMA)


_RECORDS_SCHEMA = pa.schema([*((name, pa.string()) for name in _NAMES[:-1]), ("payload", pa.binary())])


def read_records(ranges: DataFrame) -> DataFrame:
    """The records of ``find_records``: ``record_id, type, target_uri, refers_to, payload``."""
    part = F.floor(F.col("offset") / PART_BYTES).alias("part")
    ranges = stored(ranges.select("path", "offset", "length", part))
    # A range is a short row that stands for many bytes, so the number of tasks can't follow from the rows' size.
    n_parts = 1 + (ranges.agg(F.sum("length")).first()[0] or 0) // PART_BYTES
    dealt = ranges.repartition(n_parts, "path", "part")
    return dealt.sortWithinPartitions("path", "offset").drop("part").mapInArrow(_read, _RECORDS)


def resolve_revisits(records: DataFrame, *values: str) -> DataFrame:
    """``records`` where revisits have the ``values`` of the record that they refer to, null if it is missing."""
    revisits = records.where("type = 'revisit' and refers_to is not null").drop(*values)
    originals = records.where("type != 'revisit'").select(F.col("record_id").alias("_original"), *values)
    found = revisits.join(originals, F.col("refers_to") == F.col("_original"), "left").select(*records.columns)
    return records.where("type != 'revisit' or type is null or refers_to is null").union(found)
