"""Report formatting: two decimals rounded half-up, ``N/A`` for empty cells, right padding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed2_half_up(c: Column | str) -> Column:
    """Two decimals, half-up, as Java's ``%.2f`` prints a double (``4.125`` gives ``4.13``)."""
    x = F.col(c) if isinstance(c, str) else c
    return F.format_string("%.2f", x)


def fixed2_or_na(c: Column | str) -> Column:
    """``N/A`` for a null mean; ``format_string`` alone would print ``nu``."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x.isNull(), F.lit("N/A")).otherwise(fixed2_half_up(x))


def pad_right(c: Column | str, width: int) -> Column:
    """Pad on the right to ``width`` characters, never cutting a longer value."""
    x = F.col(c) if isinstance(c, str) else c
    return F.format_string(f"%-{width}s", x)


MICROS = 1_000_000


def rating_micros(c: Column | str) -> Column:
    """A rating in exact millionths, as a decimal integer, so sums of ratings are exact."""
    x = F.col(c) if isinstance(c, str) else c
    return F.round(x * F.lit(MICROS)).cast("decimal(38,0)")


def exact_mean_fixed2(micros_sum: Column | str, count: Column | str) -> Column:
    """Two decimals of ``sum / count`` rounded half-up (away from zero) from the exact sum.

    ``micros_sum`` is the exact sum in millionths.  Rounding a double mean instead would print
    ``2.11`` for an exact mean of 2.115 whose double sum came out as 2.1149999999999998.
    The arithmetic stays integral: ``num - num % den`` is a multiple of ``den``, so the quotient
    is exact and no intermediate rounding can creep in.
    """
    s = F.col(micros_sum) if isinstance(micros_sum, str) else micros_sum
    n = (F.col(count) if isinstance(count, str) else count).cast("decimal(38,0)")
    num = (F.abs(s) * F.lit(2) + n * F.lit(MICROS // 100)).cast("decimal(38,0)")
    den = (n * F.lit(2 * MICROS // 100)).cast("decimal(38,0)")
    hundredths = ((num - num % den) / den).cast("decimal(38,0)")
    frac = (hundredths % F.lit(100)).cast("decimal(38,0)")
    whole = ((hundredths - frac) / F.lit(100)).cast("decimal(38,0)")
    sign = F.when(s < 0, F.lit("-")).otherwise(F.lit(""))
    text = F.concat(sign, whole.cast("string"), F.lit("."), F.lpad(frac.cast("string"), 2, "0"))
    return F.when(n.isNull() | (n == 0), F.lit(None).cast("string")).otherwise(text)


def exact_mean_fixed2_or_na(micros_sum: Column | str, count: Column | str) -> Column:
    return F.coalesce(exact_mean_fixed2(micros_sum, count), F.lit("N/A"))
