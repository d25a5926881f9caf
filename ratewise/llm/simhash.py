"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits, each the majority vote of its word shingles' hashes.  Documents
are linked when few bits differ.  To find such pairs without comparing all, fingerprints are cut into
blocks: if at most k bits differ, at least ``n_blocks - k`` blocks are equal, so the pair meets in one
of the groups keyed by a choice of that many blocks.  There the exact distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.components import connected_components
from ratewise.llm.shared import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
N_BLOCKS = 6
#: Fingerprints compared with each other in one piece; larger groups are cut into such parts.
GROUP_PART = 512

_SEED = 42
_VOTES_AT_ONCE = 1 << 17


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of every text as a long.

    ASCII letters are lower-cased and words split at ASCII white space.  All shingles count, repeats
    included; a text with fewer words than a shingle is one shingle, and one without words (or null)
    gets 0.
    """

    @F.arrow_udf("long")
    def sketch(texts: pa.Array) -> pa.Array:
        blobs = texts.cast(pa.large_binary())
        found = [_simhash(blob.as_py() or b"", shingle_words) for blob in blobs]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return sketch.asNondeterministic()(text)


def _simhash(text: bytes, size: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(len(words) - size + 1, 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in spans], np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, _VOTES_AT_ONCE):
        bits = np.unpackbits(hashes[at : at + _VOTES_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.uint64)[0])


def near_duplicates(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    n_blocks: int = N_BLOCKS,
) -> DataFrame:
    """``doc_id, text_key, fingerprint, component, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links of at most ``max_bits``
    differing bits (null where no row of the component has an id).  ``text_key`` is a hash of the
    text, which tells rows with the same or no id apart, and ``component`` one of the component's
    fingerprints.  More ``n_blocks`` make candidate groups
    smaller and their number larger; results stay the same.
    """
    prints = stored(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.xxhash64(text).alias("text_key"),
            fingerprint(F.col(text), shingle_words).alias("fingerprint"),
        )
    )
    firsts = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(_links(firsts.select("fingerprint"), max_bits, n_blocks))
    linked = groups.withColumnRenamed("node", "fingerprint")
    # A fingerprint without links is a component of its own.
    members = stored(
        firsts.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    )
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = stored(members.drop("first_id").join(smallest, "component"))
    return prints.join(ids, "fingerprint").select("doc_id", "text_key", "fingerprint", "component", "component_id")


def one_of_each_group(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", **options: int) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each component, the one with the smallest id.

    Rows without an id stay only where none of the component has one.  Among rows with the same id the
    one with the smallest hash of text, then of the other columns, stays.
    """
    found = near_duplicates(docs, text, doc_id, **options)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    chosen = stored(found.groupBy("component").agg(F.min(rank).alias("first")).select("first.doc_id", "first.text_key"))
    plain = [F.col(f"_row.`{name}`") for name, kind in docs.dtypes if name != text and "map" not in kind]
    rows = docs.select(F.struct("*").alias("_row"), F.col(doc_id).alias("_id"), F.xxhash64(text).alias("_key"))
    rows = rows.join(chosen, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_key") == F.col("text_key")), "left_semi")
    same = Window.partitionBy("_id", "_key").orderBy(F.xxhash64(*plain))
    return rows.withColumn("_place", F.row_number().over(same)).where("_place = 1").select("_row.*")


def _links(prints: DataFrame, max_bits: int, n_blocks: int) -> DataFrame:
    """Links ``a, b`` that join all fingerprints with at most ``max_bits`` differing bits.

    Not every close pair becomes a row: within a group, each fingerprint is linked to the smallest
    one it hangs together with.  A group beyond ``GROUP_PART`` is dealt into parts, and each pair of
    parts is compared on its own, so that no task has to hold a large group.
    """
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask))) for i, mask in enumerate(_masks(max_bits, n_blocks))))
    keyed = prints.select("fingerprint", F.explode(keys).alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / GROUP_PART)
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    dealt = (
        keyed.join(shared, "key")
        .select("key", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"))
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("part"), "fingerprint")
    )
    return dealt.repartition("part").sortWithinPartitions("part").mapInArrow(
        lambda batches: _compare(batches, max_bits), "a long, b long"
    )


def _masks(max_bits: int, n_blocks: int) -> list[int]:
    """One mask for each choice of ``n_blocks - max_bits`` blocks of the 64 bits, as signed longs."""
    edges = [64 * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, n_blocks - max_bits)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _compare(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints of each part; rows arrive sorted by part."""
    parts, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        parts = np.concatenate((parts, batch.column(0).to_numpy()))
        prints = np.concatenate((prints, batch.column(1).to_numpy()))
        # The last part may go on in the next batch.
        done = np.searchsorted(parts, parts[-1]) if len(parts) else 0
        yield _local_links(parts[:done], prints[:done], max_bits)
        parts, prints = parts[done:], prints[done:]
    yield _local_links(parts, prints, max_bits)


def _local_links(parts: np.ndarray, prints: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Link each fingerprint to the smallest of its component within a part."""
    order = np.lexsort((prints, parts))
    parts, prints = parts[order], prints[order]
    lefts, rights = [], []
    at, step = np.arange(len(parts)), 1
    while len(at := at[at + step < len(parts)]) and len(at := at[parts[at] == parts[at + step]]):
        near = at[np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= max_bits]
        lefts.append(near)
        rights.append(near + step)
        step += 1
    label = np.arange(len(parts))
    if lefts:
        left, right = np.concatenate(lefts), np.concatenate(rights)
        while (label[left] != label[right]).any():
            least = np.minimum(label[left], label[right])
            np.minimum.at(label, left, least)
            np.minimum.at(label, right, least)
            label = label[label]
    moved = np.flatnonzero(prints[label] != prints)
    return pa.RecordBatch.from_arrays([pa.array(prints[moved]), pa.array(prints[label[moved]])], ["a", "b"])
