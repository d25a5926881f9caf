"""Column expressions built only from ``pyspark.sql.functions`` (JVM-side, code-generated)."""

from ratewise.functions.text import (
    clean_review_text,
    lower_label,
    strip_control,
    strip_trailing_cr,
    review_token_array,
)
from ratewise.functions.bands import coarse_age_band, fine_age_band
from ratewise.functions.calendar import utc_day, utc_month_start, utc_year
from ratewise.functions.formatting import fixed2_or_na, fixed2_half_up, pad_right

__all__ = [
    "clean_review_text",
    "lower_label",
    "strip_control",
    "strip_trailing_cr",
    "review_token_array",
    "coarse_age_band",
    "fine_age_band",
    "utc_day",
    "utc_month_start",
    "utc_year",
    "fixed2_or_na",
    "fixed2_half_up",
    "pad_right",
]
