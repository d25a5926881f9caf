"""Typed inputs: table loading with declared schemas, feed-line parsers and dimension builders."""

from ratewise.sources.schemas import SCHEMAS
from ratewise.sources.tables import load_table, read_lines, read_numbered_lines
from ratewise.sources.rating_feed import parse_rating_lines, rating_line_fields
from ratewise.sources.review_feed import parse_review_lines
from ratewise.sources.dimensions import latest_films, latest_viewers, normalized_stopwords

__all__ = [
    "SCHEMAS",
    "load_table",
    "read_lines",
    "read_numbered_lines",
    "parse_rating_lines",
    "rating_line_fields",
    "parse_review_lines",
    "latest_films",
    "latest_viewers",
    "normalized_stopwords",
]
