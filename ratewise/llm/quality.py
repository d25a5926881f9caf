"""Quality rules: does a text read like trusted text or like the average of the raw corpus?

Two multinomials over hashed byte 4-grams are counted: one over trusted texts, one over the whole
corpus.  A text's score is the mean log ratio of the two over its 4-grams, so length does not matter.
Every text whose score lies under a fixed threshold is rejected; nothing is drawn at random.  A few
plain rules on words and repeats go first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.blocks import IS_SPACE, TextBlock, mix, repeats, text_blocks

GRAM_BYTES = 4
BUCKETS = 1 << 16
#: Occurrences that every bucket has beforehand.
PRIOR = 4.0
#: Mean log ratio (in nats) under which a text is rejected.
MIN_SCORE = -0.35
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

VERDICT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, score double, kept boolean"
)

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True


def _gram_buckets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the 4-gram at every byte, and whether that 4-gram lies within one text."""
    n = len(block.data) - GRAM_BYTES + 1
    if n <= 0:
        return np.zeros(0, np.uint32), np.zeros(0, bool)
    grams = np.ndarray(n, np.uint32, np.ascontiguousarray(block.data), 0, (1,))
    whole = np.ones(n + GRAM_BYTES, bool)
    for back in range(1, GRAM_BYTES):
        whole[np.maximum(block.offsets - back, 0)] = False
    whole[block.offsets[:-1][np.diff(block.offsets) >= GRAM_BYTES]] = True
    return (grams * np.uint32(0x9E3779B1)) >> np.uint32(16), whole[:n]


def learn_log_ratios(docs: DataFrame, text: str = "text", trusted: str = "trusted") -> np.ndarray:
    """Log ratios of the trusted to the raw multinomial, one for each of ``BUCKETS`` buckets.

    ``docs`` is the whole raw corpus; the boolean column ``trusted`` marks the target texts in it
    (null: not trusted).  Each task adds up its texts and sends one row per bucket, so what reaches
    the driver has a fixed size.  Every bucket starts with ``PRIOR`` occurrences on both sides, on the
    target's scale: buckets seen seldom say little, and an empty corpus or target gives ratios of 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            marks = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(0)):
                buckets, whole = _gram_buckets(block)
                raw += np.bincount(buckets[whole], minlength=BUCKETS)
                own = marks[block.first_row : block.first_row + block.n_texts]
                whole &= np.repeat(own, np.diff(block.offsets))[: len(whole)]
                target += np.bincount(buckets[whole], minlength=BUCKETS)
        some = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays(
            [pa.array(some), pa.array(raw[some]), pa.array(target[some])], ["bucket", "raw", "target"]
        )

    rows = (
        docs.select(F.col(text).cast("string"), F.col(trusted).cast("boolean"))
        .mapInArrow(count, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toPandas()
    )
    raw, target = np.zeros((2, BUCKETS))
    raw[rows["bucket"]], target[rows["bucket"]] = rows["raw"], rows["target"]
    expected = raw * (target.sum() / max(raw.sum(), 1.0))
    return np.log((target + PRIOR) / (expected + PRIOR))


def quality_verdict(text: Column, log_ratios: np.ndarray, min_score: float = MIN_SCORE) -> Column:
    """A struct of type ``VERDICT`` for every text.

    Words are runs of characters other than ASCII white space.  ``base_failed`` is true for texts of
    under ten words and for those where over a fifth of the words lie in five-word windows that
    occur twice or more.  ``kept`` is false for these and for scores under ``min_score``.  A null
    text counts as an empty one, which fails for want of words; one under four bytes scores 0.
    """
    ratios = log_ratios.astype(np.float64)

    @F.arrow_udf(VERDICT)
    def judge(texts: pa.Array) -> pa.Array:
        parts = [_judge_block(block, ratios, min_score) for block in text_blocks(texts)]
        names = [field.split()[0] for field in VERDICT.split(", ")]
        return pa.StructArray.from_arrays([np.concatenate(column) for column in zip(*parts)], names)

    return judge.asNondeterministic()(text)


def _judge_block(block: TextBlock, ratios: np.ndarray, min_score: float) -> list[np.ndarray]:
    buckets, whole = _gram_buckets(block)
    gains = np.zeros(len(block.data))
    gains[: len(buckets)] = np.where(whole, ratios[buckets], 0.0)
    grams = np.maximum(np.diff(block.offsets) - GRAM_BYTES + 1, 0)
    score = block.sums(gains) / np.maximum(grams, 1)

    n_words = np.diff(block.word_bounds)
    characters = (block.data & 0xC0) != 0x80
    n_repeat = _repeated_words(block)
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)
    return [
        n_words,
        block.sums(characters & ~IS_SPACE[block.data]),
        block.sums(_IS_SYMBOL[block.data]),
        _repeated_lines(block),
        n_repeat,
        failed,
        score,
        ~failed & (score >= min_score),
    ]


def _repeated_words(block: TextBlock) -> np.ndarray:
    """For each text, its words that lie in a five-word window found twice or more in that text."""
    words = block.hashes.of_words(*block.words)
    n = len(words) - REPEAT_WINDOW + 1
    if n <= 0:
        return np.zeros(block.n_texts, np.int64)
    texts = block.word_texts
    keys = texts[:n].astype(np.uint64)
    for k in range(REPEAT_WINDOW):
        keys = mix(keys + words[k : k + n])
    within = np.flatnonzero(texts[:n] == texts[REPEAT_WINDOW - 1 :])
    found = within[repeats(keys[within])]
    edges = np.zeros(len(words) + 1, np.int64)
    edges[found] += 1
    edges[found + REPEAT_WINDOW] -= 1
    return block.word_sums(np.cumsum(edges[:-1]) > 0)


def _repeated_lines(block: TextBlock) -> np.ndarray:
    """For each text, its lines that hold a word and equal an earlier line of that text."""
    begins = block.text_starts.copy()
    begins[1:] |= block.data[:-1] == ord("\n")
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(block.data))[: len(starts)]
    ends = ends - (block.data[ends - 1] == ord("\n"))
    first = np.searchsorted(block.words[0], starts)
    some = np.searchsorted(block.words[0], ends) > first
    starts, ends = starts[some], ends[some]
    texts = np.searchsorted(block.offsets, starts, "right") - 1
    keys = mix(block.hashes.of_words(starts, ends) + texts.astype(np.uint64))
    order = np.argsort(keys)
    again = order[1:][keys[order][1:] == keys[order][:-1]]
    return np.bincount(texts[again], minlength=block.n_texts)
