"""Vectorised views of text columns inside Spark's Python workers.

Arrow hands a worker the UTF-8 bytes of many texts in one buffer.  The helpers here cut that buffer
into blocks of whole texts of a few megabytes, so that array work stays in cache and memory stays
bounded, and find words and hashes for a whole block at once instead of text by text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from hashlib import blake2b

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
#: Different words of this length on can be made up so that their sums agree, whatever the base.
LONG_WORD = 512

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
#: One random 64-bit value for each byte; the fixed seed makes hashes agree on all workers.
_BYTE_CODES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.int64).astype(_U64)
#: ASCII white space: blank and the control characters 0x09 to 0x0D.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: ASCII control characters, white space and punctuation.
IS_MARK = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    return values ^ (values >> _U64(32))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2^64, grown to the longest block seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, _U64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(n, _U64(base))
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=_U64))


_POWERS = _Powers()


class SpanHashes:
    """Hashes of arbitrary spans of one byte array, in constant time per span.

    Equal spans have equal hashes wherever they start.
    """

    def __init__(self, data: np.ndarray) -> None:
        n = len(data)
        _POWERS.reach(n + 1)
        self._data = data
        self._sums = np.zeros(n + 1, _U64)
        np.cumsum(_BYTE_CODES[data] * _POWERS.up[:n], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * _POWERS.down[starts])

    def of_words(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Like ``of``, for spans that few are long of; those get a hash that no known words share."""
        found = self.of(starts, ends)
        for i in np.flatnonzero(ends - starts >= LONG_WORD).tolist():
            found[i] = int.from_bytes(blake2b(self._data[starts[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
        return found

    def windows(self, width: int) -> np.ndarray:
        """The hash of the ``width`` bytes from every position that has so many."""
        n = len(self._sums) - width
        if n <= 0:
            return np.zeros(0, _U64)
        return mix((self._sums[width:] - self._sums[:-width]) * _POWERS.down[:n])


@dataclass
class TextBlock:
    """Whole texts that follow each other: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray
    #: True for the bytes that separate words.
    between: np.ndarray = field(default_factory=lambda: IS_SPACE)

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def hashes(self) -> SpanHashes:
        return SpanHashes(self.data)

    @cached_property
    def text_starts(self) -> np.ndarray:
        """True where a text begins."""
        flags = np.zeros(len(self.data) + 1, bool)
        flags[self.offsets] = True
        return flags[:-1]

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every run of bytes other than separators; no word crosses texts."""
        inside = ~self.between[self.data]
        begins, ends = inside.copy(), inside.copy()
        border = ~inside[:-1] | self.text_starts[1:]
        begins[1:] &= border
        border = ~inside[1:] | self.text_starts[1:]
        ends[:-1] &= border
        return np.flatnonzero(begins), np.flatnonzero(ends) + 1

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Words of text i have the numbers ``word_bounds[i]`` to ``word_bounds[i + 1]``."""
        return np.searchsorted(self.words[0], self.offsets)

    @cached_property
    def word_texts(self) -> np.ndarray:
        """The text of every word, as a number within the block."""
        return np.repeat(np.arange(self.n_texts), np.diff(self.word_bounds))

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """The sum of a value per byte over each text."""
        return _sums_between(flags, self.offsets)

    def word_sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of a value per word over each text."""
        return _sums_between(values, self.word_bounds)


def _sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    total = np.zeros(len(values) + 1, kind)
    np.cumsum(values, dtype=kind, out=total[1:])
    return np.diff(total[bounds])


def text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES, between: np.ndarray = IS_SPACE
) -> Iterator[TextBlock]:
    """Cut a string column into blocks of whole texts; a null counts as an empty text.

    A text longer than ``block_bytes`` gets a block of its own.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextBlock(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], between)
        first = last


def repeats(keys: np.ndarray) -> np.ndarray:
    """True for every element whose value occurs at least twice."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found
