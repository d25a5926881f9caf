"""Language identification by compression.

For each language a dictionary of sample text is kept.  A text compresses best with the dictionary that
shares most with it, so the language with the smallest output wins.  If the runner-up is hardly larger,
the answer is marked as not accepted.  Only lower-cased letters are compressed: signs, digits and capitals
say little about the language and cost bytes.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents of each language that dictionaries are made of, at most.
SAMPLE_TEXTS = 300
LANGUAGE_PARTS = 16
DICTIONARY_BYTES = 110_000
#: Longer lines are cut, so that a text without line breaks can fill a dictionary too.
LINE_CHARACTERS = 4000
LEVEL = 6
#: By how much of the smallest size the runner-up must be larger.
MIN_MARGIN = 0.01
UNKNOWN = "und"
_NO_LETTERS = re.compile(r"[\W\d_]+")
RESULT = "lang string, score double, accepted boolean"


def learn_dictionaries(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id") -> dict[str, bytes]:
    """A dictionary for each language of ``docs``, from ``SAMPLE_TEXTS`` documents picked by a hash.

    Lines are taken from all over the picked texts until the dictionary is full.  Rows without a
    language or text are left out.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = rows.where("lang is not null and text is not null")
    chosen = rows.select("doc_id", "lang", F.xxhash64("doc_id").alias("hash")).distinct()
    # First in parts of each language, so that no task gets all documents of a common one.
    for group in (["lang", F.pmod("hash", F.lit(LANGUAGE_PARTS))], ["lang"]):
        order = Window.partitionBy(*group).orderBy("hash", "doc_id")
        chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_TEXTS).drop("place")
    chosen = F.broadcast(chosen.drop("hash"))
    # Long lines are cut, so that each language has pieces that fit its dictionary.
    pieces = F.regexp_extract_all("text", F.lit(rf"[^\n]{{1,{LINE_CHARACTERS}}}"), F.lit(0))
    filled = rows.join(chosen, ["doc_id", "lang"]).select("lang", F.explode(pieces).alias("line")).distinct()
    # What fits the dictionary also fits it within its part, so few lines of a common language meet in one task.
    for group in (["lang", F.pmod(F.xxhash64("line"), F.lit(LANGUAGE_PARTS))], ["lang"]):
        spread = Window.partitionBy(*group).orderBy(F.xxhash64("line"), "line")
        filled = filled.withColumn("bytes", F.sum(F.octet_length("line") + 1).over(spread)).where(F.col("bytes") <= DICTIONARY_BYTES)
    found: dict[str, list[str]] = {}
    for row in filled.orderBy("lang", "bytes").collect():
        found.setdefault(row.lang, []).append(row.line)
    return {name: _letters("\n".join(some)) for name, some in found.items()}


def _letters(text: str) -> bytes:
    return _NO_LETTERS.sub(" ", text.lower()).encode()


@cache
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False)


def language(text: Column, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> Column:
    """A struct of type ``RESULT`` for every whole text.

    ``lang`` is the best language, also where ``accepted`` is false because the margin is narrow; equal
    sizes go to the first name.  ``score`` is its share if each bit saved halves the odds of the others.
    A text that is null or has no letter gives ``und`` with score 0, and so does any text if there are no
    dictionaries.
    """
    names = sorted(dictionaries)

    @F.arrow_udf(RESULT)
    def identify(texts: pa.Array) -> pa.Array:
        compressors = [_compressor(dictionaries[name]) for name in names]
        found = [_identify(text.as_py(), names, compressors, min_margin) for text in texts]
        return pa.array(found, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())]))

    return identify.asNondeterministic()(text)


def _identify(text: str | None, names: list[str], compressors: list, min_margin: float) -> dict:
    if not names or text is None or next(filter(str.isalpha, text), None) is None:
        return {"lang": UNKNOWN, "score": 0.0, "accepted": False}
    data = _letters(text)
    sizes = np.array([len(compressor.compress(data)) for compressor in compressors])
    best = int(sizes.argmin())
    others = np.delete(sizes, best)
    score = 1 / (1 + np.exp2(-8.0 * (others - sizes[best])).sum())
    clear = not len(others) or others.min() - sizes[best] >= min_margin * sizes[best]
    return {"lang": names[best], "score": float(score), "accepted": bool(clear)}
