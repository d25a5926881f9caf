"""Removing long byte strings that occur more than once in a corpus.

A blockwise suffix array over all texts would hold every position.  Only few matter, so the texts are
cut into passages first: every window of the width looked for is assigned to the smallest hash of the
anchors in it, strings of a quarter of its length, and neighbouring windows with the same anchor form one passage.  Equal windows
have equal anchors wherever they stand.  That makes an anchor's passages a bucket of suffixes that can
be sorted on its own:

- a passage found twice is repeated as a whole, whatever its bucket holds;
- where the passages of an anchor differ, they are gathered, and the suffixes of that bucket sorted
  with a difference cover (``ratewise.llm.suffixes``), to find the windows that they share.

Memory is bounded by the largest bucket.  A common anchor's windows are dealt out by the bytes beside it, on
the side where the window reaches further, and very many also by the anchor's place, since equal windows
agree in both.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.blocks import IS_SPACE, SpanHashes, mix, text_blocks
from ratewise.llm.shared import stored
from ratewise.llm.suffixes import repeated_windows

#: Bytes of the strings that are looked for unless another width is asked for.
WIDTH = 400
#: Different passages of an anchor from which on they are dealt out by the bytes beside it.
SPLIT_PASSAGES = 128
#: Different passages of an anchor for each part into which its places are dealt.
BUCKET_PASSAGES = 4096
#: Texts beyond this length are cut up in pieces that overlap by a window.
PIECE_BYTES = 1 << 23
#: Buckets are sorted in blocks of about so many bytes.
SORT_BYTES = 1 << 20

_LOW = np.uint64((1 << 24) - 1)
_TEXT_KEYS = ("key_1", "key_2")

_PASSAGES = "key_1 long, key_2 long, start long, n_windows int, lead int, anchor long, content long"
_PIECES = "bucket long, anchor long, content long, shift int, n_windows int, bytes binary"
_RUNS = "anchor long, content long, shift int, n_windows int"
_NAMES = {schema: [field.split()[0] for field in schema.split(", ")] for schema in (_PASSAGES, _PIECES, _RUNS)}
CUT = "n_bytes long, n_removed long, n_spans long, kept binary"


@dataclass(frozen=True)
class Window:
    """``width`` bytes, from 32 to 1,024, with an anchor of ``anchor`` bytes at one of ``places``."""

    width: int

    def __post_init__(self) -> None:
        if not 32 <= self.width <= 1024:
            raise ValueError("Repeated strings are looked for from 32 to 1,024 bytes")

    @property
    def anchor(self) -> int:
        return self.width // 4

    @property
    def places(self) -> int:
        return self.width - self.anchor + 1


def _keyed(docs: DataFrame, text: str) -> DataFrame:
    """Add two independent hashes that stand for the text."""
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return docs.withColumns({"key_1": F.xxhash64(whole), "key_2": F.xxhash64(F.lit("second"), whole)})


def repeated_spans(docs: DataFrame, text: str = "text", width: int = WIDTH) -> DataFrame:
    """``key_1, key_2, spans`` for each different text that has repeated windows.

    ``spans`` is an array of byte ranges ``start, end`` that may overlap; together they are the bytes
    covered by strings of ``width`` bytes that also start anywhere else in the column.
    """
    window = Window(width)
    texts = _keyed(docs.select(F.col(text).cast("string").alias("text")), "text")
    passages = stored(texts.select(*_TEXT_KEYS, "text").mapInArrow(partial(_find_passages, window), _PASSAGES))
    # One row for each different passage, with one text that has it.
    first = [F.first(name).alias(name) for name in (*_TEXT_KEYS, "place")]
    place = F.shiftleft(F.col("start"), 20) + F.col("n_windows") * 1024 + F.col("lead")
    contents = (
        passages.select("anchor", "content", *_TEXT_KEYS, place.alias("place"))
        .groupBy("anchor", "content")
        .agg(F.count(F.lit(1)).alias("n"), *first)
    )
    contents = stored(contents)
    anchors = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("n_contents")).where("n_contents > 1")
    mixed = contents.join(anchors, "anchor")
    wanted = mixed.groupBy(*_TEXT_KEYS).agg(
        F.collect_list(F.struct("anchor", "content", "place", "n_contents")).alias("wanted")
    )
    pieces = texts.join(stored(wanted), list(_TEXT_KEYS)).select(*_TEXT_KEYS, "text", "wanted").mapInArrow(
        partial(_cut_pieces, window), _PIECES
    )
    shared = pieces.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(partial(_sort_buckets, window), _RUNS)
    whole = contents.where("n > 1").select(
        "anchor", "content", F.lit(0).alias("shift"), (F.shiftright("place", 10) % 1024).cast("int").alias("n_windows")
    )
    runs = stored(whole.union(shared)).withColumnRenamed("n_windows", "n_repeated")
    start = F.col("start") + F.col("shift")
    spans = passages.join(runs, ["anchor", "content"]).select(
        *_TEXT_KEYS, F.struct(start.alias("start"), (start + F.col("n_repeated") + (width - 1)).alias("end")).alias("span")
    )
    return spans.groupBy(*_TEXT_KEYS).agg(F.collect_set("span").alias("spans"))


def with_spans(docs: DataFrame, text: str = "text", spans: str = "spans", width: int = WIDTH) -> DataFrame:
    """All rows and columns of ``docs`` and an array column of their repeated spans, null if there are none.

    Rows with equal texts have the same spans, which cover them whole if they are ``width`` bytes long.
    """
    found = stored(repeated_spans(docs, text, width)).withColumnsRenamed({"spans": "_spans", "key_1": "_key_1", "key_2": "_key_2"})
    keyed = _keyed(docs.select(F.struct("*").alias("_row"), F.col(text).alias("_text")), "_text").drop("_text")
    same = (F.col("key_1") == F.col("_key_1")) & (F.col("key_2") == F.col("_key_2"))
    return keyed.join(found, same, "left").select("_row.*", F.col("_spans").alias(spans))


def without_repeats(docs: DataFrame, text: str = "text", width: int = WIDTH, more_words: int = 0) -> DataFrame:
    """``docs`` with repeated spans cut out of the text column; all rows and other columns stay.

    Only runs that hold more than ``more_words`` whole words are cut, or all at 0.  Characters of which a
    span covers only some bytes stay too.  A null text stays null.
    """
    rows = with_spans(docs.select(F.struct("*").alias("row"), F.col(text).cast("string").alias("text")), width=width)
    left = cut_spans(F.col("text"), F.col("spans"), whole_characters=True, more_words=more_words)["kept"].cast("string")
    columns = [F.col("left").alias(name) if name == text else F.col(f"row.`{name}`") for name in docs.columns]
    return rows.select("row", F.when(F.col("text").isNotNull(), left).alias("left")).select(*columns)


def cut_spans(text: Column, spans: Column, whole_characters: bool = False, more_words: int = 0) -> Column:
    """A struct of type ``CUT``: what is left of a text without the spans, as UTF-8 bytes.

    ``n_spans`` counts the removed runs; touching spans are one run.  A null text counts as empty.  With
    ``whole_characters``, a character goes only if all its bytes do; with ``more_words``, a run only if it
    holds more than so many whole words.
    """

    @F.arrow_udf(CUT)
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        rows = zip(texts.cast(pa.large_binary()), lists)
        return pa.array([_cut(t.as_py() or b"", s, whole_characters, more_words) for t, s in rows], _CUT_TYPE)

    return cut.asNondeterministic()(text, spans)


_CUT_TYPE = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def _cut(text: bytes, spans: pa.ListScalar, whole_characters: bool, more_words: int) -> dict:
    if not spans.is_valid or not len(spans.values):
        return {"n_bytes": len(text), "n_removed": 0, "n_spans": 0, "kept": text}
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, spans.values.field("start").to_numpy(), 1)
    np.add.at(edges, spans.values.field("end").to_numpy(), -1)
    gone = np.cumsum(edges[:-1]) > 0
    data = np.frombuffer(text, np.uint8)
    if more_words:
        gone = _wordy_runs(gone, data, more_words)
    if whole_characters:
        first = np.flatnonzero((data & 0xC0) != 0x80)
        gone = np.repeat(np.logical_and.reduceat(gone, first), np.diff(np.append(first, len(text))))
    runs = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[0])
    return {"n_bytes": len(text), "n_removed": int(gone.sum()), "n_spans": runs, "kept": data[~gone].tobytes()}


def _wordy_runs(gone: np.ndarray, data: np.ndarray, more_words: int) -> np.ndarray:
    """The whole words of those runs of ``gone`` that hold more than so many, with the white space after each."""
    word = np.concatenate(([False], ~IS_SPACE[data], [False]))
    starts, ends = np.flatnonzero(word[1:] & ~word[:-1]), np.flatnonzero(word[:-1] & ~word[1:])
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    # Words that begin within a run, and those that end before its end.
    first, last = np.searchsorted(starts, edges[::2]), np.searchsorted(ends, edges[1::2], "right")
    long = last - first > more_words
    marks = np.zeros(len(data) + 1, np.int8)
    marks[starts[first[long]]] = 1
    marks[np.minimum(np.append(starts, len(data))[last[long]], edges[1::2][long])] -= 1
    return np.cumsum(marks[:-1], dtype=np.int8) > 0


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row, from running minima within chunks of that width."""
    n = len(values)
    chunks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    chunks[:n] = values
    chunks = chunks.reshape(-1, width)
    up = np.minimum.accumulate(chunks, axis=1).ravel()
    down = np.minimum.accumulate(chunks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(down[: n - width + 1], up[width - 1 : n])


def _find_passages(window: Window, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [batch.column(i).to_numpy() for i in range(2)]
        for block in text_blocks(batch.column(2)):
            for at in range(0, max(len(block.data) - window.width + 1, 0), PIECE_BYTES):
                piece = block.data[at : at + PIECE_BYTES + window.width - 1]
                start, n_windows, lead, anchor, content = _passages(window, piece, block.offsets - at)
                row = np.searchsorted(block.offsets, start + at, "right") - 1
                columns = [*(key[block.first_row + row] for key in keys), start + at - block.offsets[row]]
                columns += [n_windows.astype(np.int32), lead.astype(np.int32), anchor.view(np.int64), content.view(np.int64)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), _NAMES[_PASSAGES])


def _passages(window: Window, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, number of windows, anchor's place in the first one, and hashes of anchor and bytes."""
    hashes = SpanHashes(data)
    anchors = hashes.windows(window.anchor)
    # The leftmost of the smallest hashes: their low bits give way to the position.
    least = _least_in_window((anchors & ~_LOW) | np.arange(len(anchors), dtype=np.uint64), window.places)
    inside = np.ones(len(least) + 1, np.int64)
    for border in borders[(borders > 0) & (borders < len(data))]:
        inside[max(border - window.width + 1, 0) : border] = 0
    inside[-1] = 0
    begins = inside[:-1] > 0
    begins[1:] &= (least[1:] != least[:-1]) | (inside[:-2] == 0)
    ends = inside[:-1] > 0
    ends[:-1] &= (least[1:] != least[:-1]) | (inside[1:-1] == 0)
    start, last = np.flatnonzero(begins), np.flatnonzero(ends)
    place = (least[start] & _LOW).astype(np.int64)
    lead = place - start
    # The anchor's place counts too: equal bytes in another alignment are another passage.
    content = mix(hashes.of(start, last + window.width) + lead.astype(np.uint64))
    return start, last - start + 1, lead, anchors[place], content


def _cut_pieces(window: Window, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted passages, once for each text; large buckets are dealt out."""
    last = None
    # A window reaches at least so far beyond the anchor on one side.
    reach = (window.width - window.anchor) // 2
    for batch in batches:
        columns = [[] for _ in range(6)]
        for row in range(batch.num_rows):
            key = (batch.column(0)[row].as_py(), batch.column(1)[row].as_py())
            if key == last:
                continue
            last, text = key, batch.column(2)[row].as_buffer().to_pybytes()
            wanted = batch.column(3)[row].values
            for anchor, content, place, n in zip(*(wanted.field(i).to_numpy().tolist() for i in range(4))):
                start, n_windows, lead = place >> 20, place >> 10 & 1023, place & 1023
                n_parts = min(-(-n // BUCKET_PASSAGES), window.places)
                # Window i has the anchor at ``lead - i``.
                places = lead - np.arange(n_windows)
                parts = 2 * (places * n_parts // window.places)
                sides = (0, 0)
                if n > SPLIT_PASSAGES:
                    parts += places >= reach
                    after = start + lead + window.anchor
                    sides = (zlib.crc32(text[after : after + reach]), zlib.crc32(text[max(start + lead - reach, 0) : start + lead]))
                for part in np.unique(parts).tolist():
                    own = np.flatnonzero(parts == part)
                    a, b = start + int(own[0]), start + int(own[-1]) + window.width
                    values = (hash((anchor, part, sides[part % 2])), anchor, content, int(own[0]), len(own), text[a:b])
                    for column, value in zip(columns, values):
                        column.append(value)
        kinds = [pa.int64()] * 3 + [pa.int32()] * 2 + [pa.binary()]
        arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
        yield pa.RecordBatch.from_arrays(arrays, _NAMES[_PIECES])


def _sort_buckets(window: Window, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort whole buckets, some at a time; rows arrive in order of their buckets."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.column(5).nbytes for b in waiting) >= SORT_BYTES:
            rows = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
            buckets = rows.column(0).to_numpy()
            done = int(np.searchsorted(buckets, buckets[-1]))
            yield from _sort_rows(window.width, rows.slice(0, done))
            waiting = [rows.slice(done)]
    if waiting and (rows := pa.Table.from_batches(waiting).combine_chunks()).num_rows:
        yield from _sort_rows(window.width, rows.to_batches()[0])


def _sort_rows(width: int, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of windows that other passages share; a passage that came twice counts once."""
    bucket, anchor, content, shift, n_windows = (rows.column(i).to_numpy() for i in range(5))
    ids = np.stack((bucket, anchor, content, shift.astype(np.int64)), axis=1)
    once = np.sort(np.unique(ids, axis=0, return_index=True)[1]) if len(ids) else np.zeros(0, np.int64)
    sizes = n_windows[once] + width - 1
    ends = np.cumsum(sizes)
    # Buckets of this size are sorted together as long as a block has room.
    cuts = np.flatnonzero(np.diff(bucket[once], prepend=bucket[once[0]] - 1 if len(once) else 0))
    first = 0
    while first < len(once):
        limit = (ends[first - 1] if first else 0) + SORT_BYTES
        later = cuts[cuts > first]
        fits = later[ends[later - 1] <= limit]
        last = int(fits[-1]) if len(fits) and ends[-1] > limit else int(later[0]) if len(later) and ends[-1] > limit else len(once)
        yield _shared_runs(width, rows.column(5), anchor, content, shift, n_windows, once[first:last])
        first = last


def _shared_runs(
    width: int, texts: pa.Array, anchor: np.ndarray, content: np.ndarray, shift: np.ndarray, n_windows: np.ndarray, some: np.ndarray
) -> pa.RecordBatch:
    data = np.concatenate([np.frombuffer(texts[i].as_buffer(), np.uint8) for i in some.tolist()])
    counts = n_windows[some].astype(np.int64)
    begins = np.cumsum(counts + width - 1) - (counts + width - 1)
    owner = np.repeat(np.arange(len(some)), counts)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    found = repeated_windows(data, begins[owner] + inner, width)
    edge = np.concatenate(([True], owner[1:] != owner[:-1], [True]))
    starts = np.flatnonzero(found & (edge[:-1] | ~np.concatenate(([False], found[:-1]))))
    ends = np.flatnonzero(found & (edge[1:] | ~np.concatenate((found[1:], [False]))))
    own = some[owner[starts]]
    columns = [anchor[own], content[own], (shift[own] + inner[starts]).astype(np.int32), (ends - starts + 1).astype(np.int32)]
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), _NAMES[_RUNS])
