"""Text normalisation for labels and review bodies.

All helpers but ``composed`` are regular-expression or case-mapping expressions evaluated inside the
JVM, so they stay in whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters up to U+0020 count as blank, as with Java's String.trim.
CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+$"
# A review keeps Unicode letters, Unicode numbers and the six ASCII white-space characters
# (space, tab, LF, VT, FF, CR); everything else becomes one space.
NON_WORD = r"[^\p{L}\p{N} \t\n\x0B\f\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_control(c: Column | str) -> Column:
    """Trim characters up to U+0020 from both ends (Spark's ``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), CONTROL_EDGES, "")


def strip_trailing_cr(c: Column | str) -> Column:
    """Drop one trailing carriage return, so CRLF and LF files read alike."""
    return F.regexp_replace(_col(c), "\r$", "")


def lower_label(c: Column | str) -> Column:
    """Lower-case a label without trimming it (``' positive'`` stays apart from ``positive``)."""
    return F.lower(_col(c))


def clean_review_text(c: Column | str) -> Column:
    """Lower-case, replace every non-word character by a space, then trim the edges."""
    return strip_control(F.regexp_replace(F.lower(_col(c)), NON_WORD, " "))


def review_token_array(c: Column | str) -> Column:
    """Split cleaned review text on single spaces; an inner tab stays inside its token.

    Pieces made only of characters up to U+0020 are not tokens: filter exploded pieces with
    ``is_token`` (a code-generated row filter, unlike a lambda over the array).
    """
    return F.split(clean_review_text(c), " ")


def is_token(c: Column | str) -> Column:
    """True for a piece holding at least one character above U+0020."""
    return _col(c).rlike(r"[^\x00-\x20]")


@F.arrow_udf(StringType())
def composed(texts: pa.Array) -> pa.Array:
    """Texts in Unicode's composed form (NFC), for which Spark has no function."""
    return pa.array([text and normalize("NFC", text) for text in texts.to_pylist()], pa.string())
