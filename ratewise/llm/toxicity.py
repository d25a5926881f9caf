"""Toxicity by a factorization machine over hashed terms.

Besides a weight for each term the model has a short vector for each, and the products of two terms'
vectors score the pair.  So an insult can count for more beside a mention of a group, which a sum of
single weights can't express.  A term enters with its strength: how far its share of toxic texts is
from the average, shrunk towards zero for rare terms.  Terms without any enter with a small input of their
own, as they may still matter in pairs.  It is less in texts of many terms, so that these don't gather noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.blocks import IS_MARK, TextBlock, text_blocks
from ratewise.llm.shared import stored

TERM_BITS = 19
FACTORS = 4
#: Occurrences at the average rate that every term has beforehand.
PRIOR = 8.0
#: So many standard errors of a log ratio are taken off it as chance.
ERRORS = 1.5
#: The least input of a term in a text of ``USUAL_TERMS``; it falls with the square root of their number.
LEAST_INPUT = 0.2
USUAL_TERMS = 25
#: Different terms of labelled texts, counted once for each text, that the fit holds.  Beyond, a part of the texts is picked.
FITTED_TERMS = 3_000_000
#: Steps of the fit, and the texts that each step looks at.
STEPS = 150
TEXTS_PER_STEP = 1024


@dataclass
class ToxicityModel:
    """``strengths`` of all hashed terms; ``weights`` and ``factors`` for those seen in labelled texts, at ``places``."""

    strengths: np.ndarray
    places: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def inputs(self, rows: np.ndarray, terms: np.ndarray, n: int) -> np.ndarray:
        """How much each term counts in its text."""
        least = LEAST_INPUT * np.sqrt(USUAL_TERMS / np.maximum(np.bincount(rows, minlength=n), 1))
        strengths = self.strengths[terms]
        return np.copysign(np.maximum(np.abs(strengths), least.astype(np.float32)[rows]), strengths)

    def score(self, rows: np.ndarray, terms: np.ndarray, n: int) -> np.ndarray:
        """The probability for each of ``n`` texts; ``rows`` and ``terms`` list their different terms."""
        x, known = self.inputs(rows, terms, n), self.places[terms] >= 0
        rows, x, place = rows[known], x[known], self.places[terms[known]]
        total = self.bias + np.bincount(rows, self.weights[place] * x, n)
        for factor in self.factors.T:
            part = factor[place] * x
            total += 0.5 * (np.bincount(rows, part, n) ** 2 - np.bincount(rows, part**2, n))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _terms(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The different hashed terms of each text, as pairs of text and term."""
    hashed = block.hashes.of(*block.words) >> np.uint64(64 - TERM_BITS)
    pairs = np.unique((block.word_texts.astype(np.int64) << TERM_BITS) | hashed.astype(np.int64))
    return pairs >> TERM_BITS, pairs & ((1 << TERM_BITS) - 1)


def _blocks(texts: pa.Array) -> Iterator[TextBlock]:
    """Lower-cased texts; words are parted by white space and ASCII punctuation."""
    return text_blocks(pc.utf8_lower(texts.cast(pa.large_string())), between=IS_MARK)


def learn_toxicity(sample: DataFrame, text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Fit the model to a bounded sample of labelled texts (``toxic``: 1 or 0, rows without it are left out).

    Workers send the hashed terms of each text, not the texts, and no more than ``FITTED_TERMS`` in all.
    Without any texts, or with one label only, the model gives every text about that label's share.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for block in _blocks(batch.column(0)):
                rows, terms = _terms(block)
                bounds = np.searchsorted(rows, np.arange(block.n_texts + 1))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(terms.astype(np.int32)))
                own = labels[block.first_row : block.first_row + block.n_texts]
                yield pa.RecordBatch.from_arrays([pa.array(own), lists], ["toxic", "terms"])

    rows = sample.select(F.col(text).cast("string"), F.col(toxic).cast("int")).where(F.col(toxic).isNotNull())
    found = stored(rows.mapInArrow(collect, "toxic int, terms array<int>"))
    n_terms = found.agg(F.sum(F.size("terms"))).first()[0] or 0
    if n_terms > FITTED_TERMS:
        found = found.where(F.pmod(F.xxhash64("terms"), F.lit(n_terms)) < FITTED_TERMS)
    found = found.toArrow().combine_chunks()
    if not found.num_rows:
        return _fit(np.zeros(0), np.zeros(0, np.int32), np.zeros(0, np.int32))
    lists = found.column("terms").chunk(0)
    owners = np.repeat(np.arange(len(lists), dtype=np.int32), lists.value_lengths().to_numpy())
    return _fit(found.column("toxic").to_numpy().astype(np.float64), owners, lists.flatten().to_numpy())


def _fit(labels: np.ndarray, owners: np.ndarray, terms: np.ndarray) -> ToxicityModel:
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    seen = np.bincount(terms, minlength=1 << TERM_BITS)
    toxic = np.bincount(terms, labels[owners], minlength=1 << TERM_BITS)
    expected = (seen + PRIOR) * share
    ratio = np.log((toxic + PRIOR * share) / expected)
    strengths = (np.sign(ratio) * np.maximum(np.abs(ratio) - ERRORS / np.sqrt(expected), 0)).astype(np.float32)
    known = np.flatnonzero(seen)
    places = np.full(1 << TERM_BITS, -1, np.int32)
    places[known] = np.arange(len(known))
    start = np.random.default_rng(5).normal(0, 0.1, (len(known), FACTORS))
    weights = (strengths[known] != 0).astype(np.float64)
    model = ToxicityModel(strengths, places, float(np.log(share / (1 - share))), weights, start)
    if len(known):
        _descend(model, labels, owners, places[terms], model.inputs(owners, terms, len(labels)))
    return model


def _descend(model: ToxicityModel, labels: np.ndarray, owners: np.ndarray, place: np.ndarray, x: np.ndarray) -> None:
    """Minimise the log loss with a small penalty on all parameters, by Adam on a part of the sample at a time."""
    k = len(model.weights)
    edges = np.append(np.arange(0, len(labels), TEXTS_PER_STEP), len(labels))
    bounds = np.searchsorted(owners, edges)
    every = labels, owners, place, x
    values = np.concatenate(([model.bias], model.weights, model.factors.T.ravel())).astype(np.float32)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        part = step % (len(edges) - 1)
        own = slice(bounds[part], bounds[part + 1])
        labels = every[0][edges[part] : edges[part + 1]]
        owners, place, x = every[1][own] - edges[part], every[2][own], every[3][own]
        n = len(labels)
        weights, factors = values[1 : k + 1], values[k + 1 :].reshape(FACTORS, k)
        total = values[0] + np.bincount(owners, weights[place] * x, n)
        parts = factors[:, place] * x
        sums = np.stack([np.bincount(owners, part, n) for part in parts])
        total += 0.5 * (sums**2 - np.stack([np.bincount(owners, part**2, n) for part in parts])).sum(axis=0)
        error = 1 / (1 + np.exp(-np.clip(total, -500, 500))) - labels
        slope = [np.array([error.sum()]), np.bincount(place, error[owners] * x, k)]
        slope += [np.bincount(place, error[owners] * x * (s[owners] - p), k) for s, p in zip(sums, parts)]
        slope = np.concatenate(slope, dtype=np.float32, casting="same_kind") / n + 1e-4 * values
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        values = values - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model.bias, model.weights = float(values[0]), values[1 : k + 1]
    model.factors = values[k + 1 :].reshape(FACTORS, k).T


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic; a null or empty text has that of a text without terms."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [model.score(*_terms(block), block.n_texts) for block in _blocks(texts)]
        return pa.array(np.concatenate([*scores, np.zeros(0)]))

    return score.asNondeterministic()(text)
