"""Age bands used by the demographic analyses.

Two schemes exist and they disagree at the edges, so both are kept:

* coarse: upper bounds inclusive, labels overlap (18 is ``0-18``, 35 is ``18-35``, 50 is ``35-50``)
* fine:   ``Under18`` is strictly below 18, so 18 is ``18-24``
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (inclusive upper bound, label) pairs, then the label for everything older.
COARSE_BANDS = [(18, "0-18"), (35, "18-35"), (50, "35-50")]
COARSE_OLDEST = "50+"
FINE_BANDS = [(17, "Under18"), (24, "18-24"), (34, "25-34"), (44, "35-44"), (54, "45-54")]
FINE_OLDEST = "55+"

COARSE_LABELS = [label for _, label in COARSE_BANDS] + [COARSE_OLDEST]
FINE_LABELS = [label for _, label in FINE_BANDS] + [FINE_OLDEST]


def _banded(age: Column, bands: list[tuple[int, str]], oldest: str) -> Column:
    expr = None
    for upper, label in bands:
        cond = age <= F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    # A null age must stay null instead of falling into the oldest band.
    return F.when(age.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(oldest)))


def coarse_age_band(age: Column | str) -> Column:
    a = F.col(age) if isinstance(age, str) else age
    return _banded(a, COARSE_BANDS, COARSE_OLDEST)


def fine_age_band(age: Column | str) -> Column:
    a = F.col(age) if isinstance(age, str) else age
    return _banded(a, FINE_BANDS, FINE_OLDEST)
