"""Relational building blocks shared by the analyses."""

from ratewise.operators.relational import (
    arg_max,
    broadcast_if_small,
    count_by,
    rating_stats,
    top_k,
    top_k_per_group,
    valid_ratings,
)
from ratewise.operators.genres import explode_genre_labels, movie_genres

__all__ = [
    "arg_max",
    "broadcast_if_small",
    "count_by",
    "rating_stats",
    "top_k",
    "top_k_per_group",
    "valid_ratings",
    "explode_genre_labels",
    "movie_genres",
]
