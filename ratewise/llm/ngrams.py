"""Language-model scores from a Bloom filter that holds quantised n-gram counts.

A count n is kept as its binary order of magnitude: the n-gram is put into the filter once for each level
up to that.  To read a count, levels are probed until one is missing.  Probabilities of words and of pairs
are mixed from the counts read.  The plain unigram score beside it uses exact counts of words.

The model holds every n-gram and grows with the corpus, so it is cut into parts of bounded size, by a hash
of the n-gram.  A small model is broadcast whole.  Of a larger one, no worker could hold all parts: there the
different n-grams of each block of texts are sent to the parts, probed where those lie, and the levels read
go back to the texts.  That takes the same few shuffles at any size, and both ways give the same scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from ratewise.llm.blocks import TextBlock, mix, text_blocks
from ratewise.llm.shared import stored

#: Bytes of text for each part of the model.
PART_TEXT_BYTES = 8 << 20
#: Size up to which a whole model is sent to every worker.
BROADCAST_BYTES = 16 << 20
#: The filter's bits for each entry, and those probed.
BITS_PER_ENTRY = 12
PROBES = 4
#: The share of the pair estimate in a probability.
PAIR_WEIGHT = 0.2
#: Bytes of text whose n-grams are looked up together.
ASKED_TEXT_BYTES = 4 << 20
#: N-grams that a worker counts before it passes them on.
COUNTED_AT_ONCE = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_START, _END = np.uint64(1), np.uint64(2)
#: Within a part, so many upper bytes of their hashes tell words apart, and pairs far better than the filter does.
_WORD_BYTES, _PAIR_BYTES = 6, 4


def _tokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text's words and one end, and of the pairs with the token before.

    Also where each text's tokens begin.  ASCII letters are lower-cased.
    """
    lower = TextBlock(block.first_row, _LOWER[block.data], block.offsets)
    words = lower.hashes.of_words(*lower.words)
    bounds = lower.word_bounds + np.arange(block.n_texts + 1)
    tokens = np.full(len(words) + block.n_texts, _END, np.uint64)
    tokens[np.arange(len(words)) + lower.word_texts] = words
    before = np.concatenate(([_START], tokens[:-1]))
    before[bounds[:-1]] = _START
    return tokens, mix(before * np.uint64(3) + tokens), bounds


# N-grams on their way to the parts of the model


@dataclass
class Dealt:
    """Shortened hashes of words and pairs in the order of their parts; ``word_ends`` and ``pair_ends`` end each part's."""

    parts: np.ndarray
    words: np.ndarray
    word_order: np.ndarray
    word_ends: np.ndarray
    pairs: np.ndarray
    pair_order: np.ndarray
    pair_ends: np.ndarray


def _deal(words: np.ndarray, pairs: np.ndarray, n_parts: int) -> Dealt:
    word_part, pair_part = words % np.uint64(n_parts), pairs % np.uint64(n_parts)
    by_word, by_pair = np.argsort(word_part, kind="stable"), np.argsort(pair_part, kind="stable")
    parts = np.union1d(word_part, pair_part)
    return Dealt(
        parts.astype(np.int32),
        words[by_word] >> np.uint64(64 - 8 * _WORD_BYTES), by_word, np.searchsorted(word_part[by_word], parts, "right"),
        pairs[by_pair] >> np.uint64(64 - 8 * _PAIR_BYTES), by_pair, np.searchsorted(pair_part[by_pair], parts, "right"),
    )


def _pieces(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value for the bytes of ``values`` up to each end."""
    width = values.itemsize if values.ndim == 1 else values.shape[1]
    offsets = (np.concatenate(([0], ends)) * width).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


def _joined(column: pa.Array, kind: type = np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """The values of neighbouring rows as one array, and where each row's end in it."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    if offsets[0] == offsets[-1]:
        return np.zeros(0, kind), np.zeros(len(column), np.int64)
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    return values.view(kind), (offsets[1:] - offsets[0]) // np.dtype(kind).itemsize


def _narrow(keys: np.ndarray, width: int) -> np.ndarray:
    """The lower bytes of keys that need no more."""
    return keys.view(np.uint8).reshape(-1, 8)[:, :width]


def _wide(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of neighbouring rows as one array, and where each row's end in it."""
    data, ends = _joined(column)
    keys = np.zeros((len(data) // width, 8), np.uint8)
    keys[:, :width] = data.reshape(-1, width)
    return keys.view(np.uint64).ravel(), ends // width


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Rows that agree in the first column, by which they arrive sorted, in one or more pieces."""

    def pieces() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
            yield from ((int(keys[a]), batch.slice(a, b - a)) for a, b in zip(edges, edges[1:]) if b > a)

    for key, found in groupby(pieces(), itemgetter(0)):
        yield key, map(itemgetter(1), found)


# The model


class _Tally:
    """Counts of keys, added up whenever many wait."""

    def __init__(self) -> None:
        self.keys, self.n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, n: np.ndarray) -> None:
        self._waiting.append((keys, n))
        self.size += len(keys)
        if self.size > 2 * len(self.keys) + COUNTED_AT_ONCE:
            self.merge()

    def merge(self) -> None:
        parts = [(self.keys, self.n), *self._waiting]
        self.keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        self.n = np.bincount(place, np.concatenate([n for _, n in parts]), len(self.keys)).astype(np.int64)
        self._waiting, self.size = [], len(self.keys)


@dataclass
class ModelPart:
    """A filter with the levels of some words and pairs, and the exact counts of those words, which are sorted."""

    bits: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    def exact(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.counts[at], 0)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The highest level of each key up to which none is missing; 0 for unknown keys."""
        levels = np.zeros(len(keys), np.uint8)
        alive, level = np.arange(len(keys) if len(self.bits) else 0), 1
        while len(alive):
            found = np.ones(len(alive), bool)
            for at in _places(keys[alive], level, 8 * len(self.bits)):
                found &= (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
            alive = alive[found]
            levels[alive] = level
            level += 1
        return levels


def _model_part(row: pa.RecordBatch) -> ModelPart:
    return ModelPart(_joined(row["bits"])[0].copy(), _wide(row["words"], _WORD_BYTES)[0], _joined(row["counts"], np.int64)[0].copy())


_NO_PART = ModelPart(np.zeros(0, np.uint8), np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _places(keys: np.ndarray, level: int | np.ndarray, n_bits: int) -> Iterator[np.ndarray]:
    """The bits of each key's entry at a level."""
    mixed = mix(keys + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level, np.uint64))
    first, step = mixed & np.uint64(0xFFFFFFFF), mixed >> np.uint64(32) | np.uint64(1)
    for i in range(PROBES):
        yield ((first + np.uint64(i) * step) % np.uint64(n_bits)).astype(np.int64)


def _filled(keys: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The bytes of a filter with each key at every level up to that of its count."""
    levels = np.frexp(n.astype(np.float64))[1].astype(np.int64)
    entries = np.repeat(keys, levels)
    level = np.arange(len(entries)) - np.repeat(np.cumsum(levels) - levels, levels) + 1
    bits = np.zeros(-(-len(entries) * BITS_PER_ENTRY // 8) * 8, bool)
    for at in _places(entries, level, len(bits)):
        bits[at] = True
    return np.packbits(bits, bitorder="little")


@dataclass
class NgramModel:
    """``parts`` has one row for each part that isn't empty; ``size`` is the bytes of all."""

    parts: DataFrame
    n_parts: int
    size: int
    n_tokens: int
    n_words: int
    n_texts: int


def learn_ngrams(texts: DataFrame, text: str = "text") -> NgramModel:
    """Count the words and pairs of all texts and keep them in the parts of a model.

    A null text counts as empty and has one token, its end; repeated rows count each time.
    """
    texts = texts.select(F.col(text).cast("string").alias("text"))
    given = texts.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("size")).first()
    n_parts = max(-(-(given.size or 0) // PART_TEXT_BYTES), 1)

    def passed_on(words: _Tally, pairs: _Tally) -> pa.RecordBatch:
        words.merge()
        pairs.merge()
        dealt = _deal(words.keys, pairs.keys, n_parts)
        return pa.RecordBatch.from_pydict({
            "part": dealt.parts,
            "words": _pieces(_narrow(dealt.words, _WORD_BYTES), dealt.word_ends), "word_n": _pieces(words.n[dealt.word_order], dealt.word_ends),
            "pairs": _pieces(_narrow(dealt.pairs, _PAIR_BYTES), dealt.pair_ends), "pair_n": _pieces(pairs.n[dealt.pair_order], dealt.pair_ends),
        })

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs = _Tally(), _Tally()
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                tokens, both, _ = _tokens(block)
                words.add(*np.unique(tokens, return_counts=True))
                pairs.add(*np.unique(both, return_counts=True))
                if words.size + pairs.size > COUNTED_AT_ONCE:
                    yield passed_on(words, pairs)
                    words, pairs = _Tally(), _Tally()
        if words.size:
            yield passed_on(words, pairs)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, pieces in _runs(batches):
            words, pairs = _Tally(), _Tally()
            for piece in pieces:
                words.add(_wide(piece["words"], _WORD_BYTES)[0], _joined(piece["word_n"], np.int64)[0])
                pairs.add(_wide(piece["pairs"], _PAIR_BYTES)[0], _joined(piece["pair_n"], np.int64)[0])
            words.merge()
            pairs.merge()
            bits = _filled(np.concatenate((words.keys, pairs.keys)), np.concatenate((words.n, pairs.n)))
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "bits": [bits.tobytes()],
                "words": [_narrow(words.keys, _WORD_BYTES).tobytes()], "counts": [words.n.tobytes()],
                "n_words": [len(words.keys)], "n_tokens": [int(words.n.sum())],
            })

    counted = texts.mapInArrow(count, "part int, words binary, word_n binary, pairs binary, pair_n binary")
    parts = stored(counted.repartition("part").sortWithinPartitions("part").mapInArrow(
        fill, "part int, bits binary, words binary, counts binary, n_words long, n_tokens long"
    ))
    size = F.octet_length("bits") + F.octet_length("words") + F.octet_length("counts")
    found = parts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in (size, "n_tokens", "n_words"))).first()
    return NgramModel(parts, n_parts, *map(int, found), given.n)


# Scores


def _block_keys(block: TextBlock, n_parts: int) -> tuple[Dealt, np.ndarray, np.ndarray, np.ndarray]:
    """A block's different n-grams, each token's word and pair among them, and where each text's tokens begin."""
    tokens, both, bounds = _tokens(block)
    (words, word), (pairs, pair) = (np.unique(keys, return_inverse=True) for keys in (tokens, both))
    dealt = _deal(words, pairs, n_parts)
    return dealt, np.argsort(dealt.word_order)[word], np.argsort(dealt.pair_order)[pair], bounds


def _count(levels: np.ndarray) -> np.ndarray:
    """The middle of the counts that have this order of magnitude."""
    return np.where(levels > 0, 1.5 * np.exp2(levels - 1.0) - 0.5, 0.0)


def score_texts(docs: DataFrame, model: NgramModel, text: str = "text") -> DataFrame:
    """``docs`` without the text, with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the whole text, its end included; ``base_score`` that of
    add-one smoothed exact word counts, and ``n_known`` the tokens that the model has seen.  A null text
    counts as empty and has one token, its end.
    """
    n_parts, n_texts, total = model.n_parts, model.n_texts, model.n_tokens + model.n_words + 1
    others = [F.col(f"`{name}`") for name in docs.columns if name != text]
    rows = docs.select(F.struct(*others).alias("doc"), F.col(text).cast("string").alias("text"))
    scored = StructType().add("doc", rows.schema["doc"].dataType)
    scored = scored.add("n_tokens", LongType()).add("n_known", LongType()).add("base_score", DoubleType()).add("score", DoubleType())

    def scores(doc: pa.Array, keys: tuple, n: np.ndarray, word_levels: np.ndarray, pair_levels: np.ndarray) -> pa.RecordBatch:
        _, word, pair, bounds = keys
        n, read, both = n[word], _count(word_levels)[word], _count(pair_levels)[pair]
        before = np.concatenate(([0.0], read[:-1]))
        before[bounds[:-1]] = n_texts
        follows = np.where(before > 0, both / np.maximum(np.maximum(before, both), 1), 0)
        chance = np.log10(PAIR_WEIGHT * follows + (1 - PAIR_WEIGHT) * (read + 1) / total)
        known, base, score = (np.add.reduceat(x, bounds[:-1]) for x in ((n > 0).astype(np.int64), np.log10((n + 1) / total), chance))
        columns = {"doc": doc, "n_tokens": np.diff(bounds), "n_known": known, "base_score": base, "score": score}
        return pa.RecordBatch.from_pydict(columns)

    if model.size <= BROADCAST_BYTES:
        held = {}
        for batch in model.parts.toArrow().to_batches():
            held.update((batch["part"][i].as_py(), _model_part(batch.slice(i, 1))) for i in range(batch.num_rows))

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in text_blocks(batch["text"]):
                    keys = _block_keys(block, n_parts)
                    dealt, read = keys[0], []
                    words, pairs = np.split(dealt.words, dealt.word_ends), np.split(dealt.pairs, dealt.pair_ends)
                    for number, own, both in zip(dealt.parts.tolist(), words, pairs):
                        part = held.get(number, _NO_PART)
                        read.append((part.exact(own), part.levels(own), part.levels(both)))
                    yield scores(batch["doc"].slice(block.first_row, block.n_texts), keys, *map(np.concatenate, zip(*read)))

        found = rows.mapInArrow(probe, scored)
    else:
        found = _sent_to_parts(rows, model).mapInArrow(lambda batches: _with_answers(batches, n_parts, scores), scored)
    return found.select("doc.*", "n_tokens", "n_known", "base_score", "score")


def _sent_to_parts(rows: DataFrame, model: NgramModel) -> DataFrame:
    """Blocks of texts, each followed by what the parts of the model say of its n-grams, in the order of the parts."""
    n_parts = model.n_parts

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for block in text_blocks(batch["text"], ASKED_TEXT_BYTES):
                docs = _compressed(batch.slice(block.first_row, block.n_texts))
                yield pa.RecordBatch.from_pydict({"block": [number], "docs": pa.array([docs], pa.binary())})
                number += 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, docs in zip(batch["block"], batch["docs"]):
                dealt = _block_keys(_as_block(_read(docs)["text"]), n_parts)[0]
                yield pa.RecordBatch.from_pydict({
                    "part": dealt.parts, "block": np.full(len(dealt.parts), number.as_py()),
                    "words": _pieces(_narrow(dealt.words, _WORD_BYTES), dealt.word_ends), "pairs": _pieces(_narrow(dealt.pairs, _PAIR_BYTES), dealt.pair_ends),
                })

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, pieces in _runs(batches):
            part = _NO_PART
            for piece in pieces:
                if not piece["block"][0].is_valid:
                    part, piece = _model_part(piece.slice(0, 1)), piece.slice(1)
                if not piece.num_rows:
                    continue
                (words, word_ends), (pairs, pair_ends) = _wide(piece["words"], _WORD_BYTES), _wide(piece["pairs"], _PAIR_BYTES)
                yield pa.RecordBatch.from_pydict({
                    "block": piece["block"], "part": np.full(piece.num_rows, number, np.int32),
                    "n": _pieces(part.exact(words), word_ends),
                    "word_levels": _pieces(part.levels(words), word_ends), "pair_levels": _pieces(part.levels(pairs), pair_ends),
                })

    packed = stored(rows.mapInArrow(pack, "block long, docs binary"))
    asked = packed.mapInArrow(ask, "part int, block long, words binary, pairs binary")
    held = model.parts.select("part", F.lit(None).cast("long").alias("block"), "words", "bits", "counts")
    met = asked.unionByName(held, allowMissingColumns=True).repartition("part").sortWithinPartitions("part", F.asc_nulls_first("block"))
    answers = met.mapInArrow(answer, "block long, part int, n binary, word_levels binary, pair_levels binary")
    texts = packed.select("block", F.lit(-1).alias("part"), "docs")
    return texts.unionByName(answers, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", "part")


def _compressed(rows: pa.RecordBatch) -> bytes:
    """Rows as one value; texts take a third less room in a shuffle than Spark's own compression leaves them."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _read(packed: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed.as_buffer()).read_next_batch()


def _as_block(texts: pa.Array) -> TextBlock:
    return next(text_blocks(texts, block_bytes=1 << 40))


def _with_answers(batches: Iterator[pa.RecordBatch], n_parts: int, scores) -> Iterator[pa.RecordBatch]:
    """Score each block of texts from the rows that follow it."""
    for _, pieces in _runs(batches):
        pieces = list(pieces)
        docs = _read(pieces[0]["docs"][0])
        read = [[_joined(piece[c], k)[0] for piece in pieces] for c, k in (("n", np.int64), ("word_levels", np.uint8), ("pair_levels", np.uint8))]
        yield scores(docs["doc"], _block_keys(_as_block(docs["text"]), n_parts), *map(np.concatenate, read))
