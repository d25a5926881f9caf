"""Byte-pair encoding by backtracking over token matches, and decoding by an offset table.

Replaying merges costs more than linear time on long words.  Here an Aho-Corasick automaton finds the
vocabulary's tokens in a word.  Two tokens are compatible if the merge rules, applied to their joined
bytes, yield just these two; a sequence of pairwise compatible tokens is what merging gives.  Mostly
the longest matches from left to right are such a sequence.  Where they are not, the encoder finds the
last token of every prefix, the longest match that is compatible with the last token of the prefix
before it, and reads the tokens off backwards.
"""

from __future__ import annotations

import hashlib
import json
import pickle
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from ratewise.llm.blocks import TextBlock, text_blocks

#: How byte-level vocabularies split texts into words: contractions, letters, digits, signs, blanks.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Distinct words whose tokens a worker remembers, and pairs of tokens that it knows to fit or not.
REMEMBERED_WORDS = 150_000
REMEMBERED_PAIRS = 500_000

#: Texts are encoded in blocks of about so many bytes.
WORK_BYTES = 1 << 20

_NEVER = 1 << 62


class Vocabulary:
    """Tokens, merge ranks and special tokens of a byte-level BPE file; small enough to ship to workers."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids = content["model"]["vocab"]
        byte_of = _printable_bytes()
        self.special = {x["content"]: x["id"] for x in content["added_tokens"]}
        self.tokens = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, number in ids.items():
            self.tokens[number] = bytes(byte_of[c] for c in token)
        for token, number in self.special.items():
            self.tokens[number] = token.encode()
        merges = (m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"])
        self.merges = [(ids[a], ids[b], ids[a + b]) for a, b in merges]
        self.digest = hashlib.sha256(pickle.dumps((self.tokens, self.merges))).hexdigest()


def _printable_bytes() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character: itself, or one from 256 on."""
    kept = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in kept]
    return {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """Encodes blocks of texts; every distinct word is worked out once and then remembered."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._pairs = {(a, b): rank for rank, (a, b, _) in enumerate(vocabulary.merges)}
        self._parts = {whole: (rank, a, b) for rank, (a, b, whole) in enumerate(vocabulary.merges)}
        self._edges: tuple[dict, dict] = ({}, {})
        self._compatible: dict[tuple[int, int], bool] = {}
        self._matches = ahocorasick.Automaton()
        self._special = {vocabulary.tokens[i]: i for i in vocabulary.special.values()}
        for number, token in enumerate(vocabulary.tokens):
            if token and token not in self._special and self._can_arise(number):
                self._matches.add_word(token.decode("latin-1"), (len(token), number))
        self._matches.make_automaton()
        self.forget()

    def forget(self) -> None:
        self._known: dict[int, int] = {}
        self._ids, self._ends = array("i"), array("q", [0])

    def encode_block(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids up to each text's start and end."""
        if len(self._known) > REMEMBERED_WORDS:
            self.forget()
        starts = word_starts(block, list(self._special))
        ends = np.append(starts[1:], len(block.data))[: len(starts)]
        hashes, first, which = np.unique(block.hashes.of_words(starts, ends), return_index=True, return_inverse=True)
        data, known = block.data.tobytes(), self._known
        numbers = list(map(known.get, hashes.tolist()))
        for i, number in enumerate(numbers):
            if number is None:
                word = data[starts[first[i]] : ends[first[i]]]
                self._ids.extend([self._special[word]] if word in self._special else self.encode_word(word))
                self._ends.append(len(self._ids))
                numbers[i] = known[int(hashes[i])] = len(self._ends) - 2
        words = np.array(numbers, np.int64)[which]
        flat, lengths = gather(np.array(self._ids, np.int32), np.array(self._ends), words)
        return flat, np.concatenate(([0], np.cumsum(lengths)))[np.searchsorted(starts, block.offsets)]

    def encode_word(self, word: bytes) -> list[int]:
        """The tokens of one word."""
        word = word.decode("latin-1")
        longest = [token for _, (_, token) in self._matches.iter_long(word)]
        compatible = self._compatible
        for pair in zip(longest, longest[1:]):
            fits = compatible.get(pair)
            if not (self._fit(*pair) if fits is None else fits):
                return self._backtrack(word)
        return longest

    def _backtrack(self, word: str) -> list[int]:
        # For every prefix: its last token and that token's length.
        token_at, length_at = [0] * (len(word) + 1), [0] * (len(word) + 1)
        compatible, settled = self._compatible, -1
        # For each end the longest match comes first; the first that fits is the prefix's last token.
        for end, (length, token) in self._matches.iter(word):
            if end == settled:
                continue
            if begin := end + 1 - length:
                fits = compatible.get((token_at[begin], token))
                if fits is None:
                    fits = self._fit(token_at[begin], token)
                if not fits:
                    continue
            token_at[end + 1], length_at[end + 1] = token, length
            settled = end
        path, at = [], len(word)
        while at:
            path.append(token_at[at])
            at -= length_at[at]
        return path[::-1]

    def _fit(self, left: int, right: int) -> bool:
        if len(self._compatible) > REMEMBERED_PAIRS:
            self._compatible.clear()
        fits = self._compatible[left, right] = self._first_merge_across(left, right) is None
        return fits

    def _can_arise(self, token: int) -> bool:
        """Whether merging the token's own bytes ends in that token."""
        if token not in self._parts:
            return True
        rank, left, right = self._parts[token]
        return self._first_merge_across(left, right) == rank

    def _first_merge_across(self, left: int, right: int) -> int | None:
        """The rank of the first merge that joins bytes of ``left`` with bytes of ``right``.

        While ``left`` is being built, its right edge is a chain of ever longer parts; each lives from
        its own merge to that of the next.  The same holds for the left edge of ``right``.  A merge
        across happens if both its parts live when its turn comes.  Of equal merges the leftmost goes
        first: one that ends the life of the left part comes before, one of the right part after.
        """
        first = None
        for a, a_born, a_gone in self._edge(left, 2):
            for b, b_born, b_gone in self._edge(right, 1):
                rank = self._pairs.get((a, b))
                if rank is not None and a_born < rank < a_gone and b_born < rank <= b_gone:
                    first = rank if first is None else min(first, rank)
        return first

    def _edge(self, token: int, side: int) -> list[tuple[int, int, int]]:
        """The parts at the left (1) or right (2) edge of a token, each with the merges it lives between."""
        known = self._edges[side - 1]
        if token not in known:
            chain, part, gone = [], token, _NEVER
            while part in self._parts:
                born = self._parts[part][0]
                chain.append((part, born, gone))
                part, gone = self._parts[part][side], born
            known[token] = [*chain, (part, -1, gone)]
        return known[token]


_LETTER, _NUMBER, _SIGN, _BLANK = 0, 1, 2, 3
#: The class of every byte in texts of ASCII and the letters U+00C0 to U+027F; 9: look at the character.
_CLASSES = np.full(256, _SIGN, np.uint8)
_CLASSES[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0xC0), *range(0xC3, 0xCA)]] = _LETTER
_CLASSES[[*range(ord("0"), ord("9") + 1)]] = _NUMBER
_CLASSES[[0x20, *range(0x09, 0x0E)]] = _BLANK
_CLASSES[[0xC2, *range(0xCA, 0x100)]] = 9


def word_starts(block: TextBlock, special: list[bytes]) -> np.ndarray:
    """Where the words of ``WORD_PATTERN`` start; each goes on to the next one's start.

    Most texts are cut by comparing the classes of neighbouring bytes, all texts of a block at once.
    Texts with characters beyond the table, or with a special token, are cut by the pattern itself.
    """
    data, first = block.data, block.text_starts
    if not len(data):
        return np.zeros(0, np.int64)
    kinds = _CLASSES[data]
    change = first.copy()
    change[1:] |= kinds[1:] != kinds[:-1]
    blank = kinds == _BLANK
    begins = change.copy()
    # The last blank before a word stands alone, or begins the word if it is a plain space.
    before = ~first[1:] & blank[:-1] & ~blank[1:]
    begins[:-1] |= before
    begins[1:] &= ~(before & (data[:-1] == 0x20))
    _cut_contractions(data, kinds, first, begins)

    odd = kinds == 9
    odd[:-1] |= (data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))  # the signs for times and divided by
    slow = block.sums(odd) > 0
    whole = data.tobytes()
    for token in special:
        at = whole.find(token)
        while at >= 0:
            slow[np.searchsorted(block.offsets, at, "right") - 1] = True
            at = whole.find(token, at + 1)
    for i in np.flatnonzero(slow):
        a, b = block.offsets[i : i + 2]
        begins[a:b] = False
        lengths = [len(word) for word in _cut_by_pattern(whole[a:b].decode("utf-8", "replace"), special)]
        begins[a + np.cumsum([0, *lengths[:-1]])] = True
    return np.flatnonzero(begins)


def _cut_contractions(data: np.ndarray, kinds: np.ndarray, first: np.ndarray, begins: np.ndarray) -> None:
    """An apostrophe that begins a word takes s, t, m, d, re, ve or ll after it, and the word ends there."""
    marks = np.flatnonzero((data == ord("'")) & begins)
    padded = np.concatenate((data, np.zeros(3, np.uint8)))
    fresh = np.concatenate((first, np.ones(3, bool)))
    one, two = padded[marks + 1], padded[marks + 2]
    short = np.isin(one, list(b"stmd")) & ~fresh[marks + 1]
    long = ((two == ord("e")) & np.isin(one, list(b"rv"))) | ((one == ord("l")) & (two == ord("l")))
    long &= ~fresh[marks + 1] & ~fresh[marks + 2]
    begins[marks[short | long] + 1] = False
    for cut in (marks[short] + 2, marks[long] + 3):
        cut = cut[cut < len(data)]
        begins[cut[kinds[cut] == _LETTER]] = True


_WORDS = regex.compile(WORD_PATTERN)


def _cut_by_pattern(text: str, special: list[bytes]) -> list[bytes]:
    names = [token.decode() for token in special]
    pieces = regex.split("(" + "|".join(map(regex.escape, names)) + ")", text) if names else [text]
    words = (([piece] if piece in names else _WORDS.findall(piece)) for piece in pieces)
    return [word.encode() for some in words for word in some]


def gather(values: np.ndarray, ends: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the runs ``values[ends[n]:ends[n + 1]]`` of all ``numbers``; also the runs' lengths."""
    starts = ends[numbers]
    lengths = ends[numbers + 1] - starts
    shifts = starts - np.concatenate(([0], np.cumsum(lengths)[:-1])) if len(numbers) else starts
    return values[np.repeat(shifts, lengths) + np.arange(lengths.sum())], lengths


_ENCODERS: dict[str, Encoder] = {}


def _encoder(vocabulary: Vocabulary) -> Encoder:
    """One encoder for each vocabulary and worker process."""
    if vocabulary.digest not in _ENCODERS:
        _ENCODERS[vocabulary.digest] = Encoder(vocabulary)
    return _ENCODERS[vocabulary.digest]


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """The token ids of every whole text as an array of int; none for an empty or null text."""

    @F.arrow_udf("array<int>")
    def tokens(texts: pa.Array) -> pa.Array:
        encoder, parts = _encoder(vocabulary), []
        for block in text_blocks(texts, WORK_BYTES):
            ids, bounds = encoder.encode_block(block)
            parts.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return tokens.asNondeterministic()(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of every array of token ids; bytes that aren't UTF-8 become U+FFFD.

    All tokens' bytes lie in one array, and an offset table says where each begins.
    """
    ends = np.concatenate(([0], np.cumsum([len(t) for t in vocabulary.tokens])))
    data = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        found = []
        for one in lists:
            numbers = one.values.to_numpy(zero_copy_only=False) if one.is_valid else np.zeros(0, np.int64)
            found.append(gather(data, ends, numbers)[0].tobytes().decode("utf-8", "replace"))
        return pa.array(found, pa.string())

    return texts.asNondeterministic()(ids)
