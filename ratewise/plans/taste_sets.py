"""Sets of genres that many users like together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.genres import movie_genres
from ratewise.operators.relational import attach_spread
from ratewise.plans.ratings import RATING_SCALE
from ratewise.sources.dimensions import latest_films


def liked_genres(ratings: DataFrame, films: DataFrame, min_count: int = 5) -> DataFrame:
    """``user_id, genre`` for genres that a user rates above their own mean, from at least ``min_count`` ratings.

    Means are compared by whole numbers of half stars, so equal ones are equal.
    """
    valid = ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isin(RATING_SCALE))
    n, halves = F.count(F.lit(1)), F.sum((F.col("rating") * 2).cast("bigint"))
    own = valid.groupBy("user_id").agg(n.alias("all_n"), halves.alias("all_halves"))
    genres = movie_genres(latest_films(films)).groupBy("movie_id").agg(F.collect_list("genre").alias("genres"))
    # A movie may hold a large share of the ratings, so its users are dealt over many tasks.
    rated = attach_spread(valid.select("user_id", "movie_id", "rating"), genres, "movie_id", "user_id")
    by_genre = rated.withColumn("genre", F.explode("genres")).groupBy("user_id", "genre").agg(n.alias("n"), halves.alias("halves"))
    above = F.col("halves") * F.col("all_n") > F.col("all_halves") * F.col("n")
    return by_genre.where(F.col("n") >= min_count).join(own, "user_id").where(above).select("user_id", "genre")


def liked_genre_sets(ratings: DataFrame, films: DataFrame, min_count: int = 5, one_in: int = 20) -> DataFrame:
    """Sets of two or more genres that at least one in ``one_in`` users with any liked genre like in full.

    ``lift`` compares their share with what it would be if the genres were liked independently.  Sets are
    grown from a prefix tree of the users' genres, so none is tried that no user has.  The session needs a
    checkpoint folder.
    """
    baskets = liked_genres(ratings, films, min_count).groupBy("user_id").agg(F.collect_list("genre").alias("items")).checkpoint()
    n = baskets.count()
    if not n:
        return baskets.select(F.lit("").alias("genres"), F.lit(0).cast("bigint").alias("n_users"), F.lit(0.0).alias("share"), F.lit(0.0).alias("lift"))
    # A little lower, since the bound is held as a fraction; whole numbers decide below.
    sets = FPGrowth(itemsCol="items", minSupport=(1 - 1e-9) / one_in).fit(baskets.select("items")).freqItemsets
    sets = sets.where(F.col("freq") * one_in >= n).withColumn("items", F.array_sort("items")).checkpoint()
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("genre"), F.log(F.col("freq") / n).alias("log_share"))
    larger = sets.where(F.size("items") > 1).select(F.array_join("items", "|").alias("genres"), F.col("freq").alias("n_users"), F.explode("items").alias("genre"))
    expected = larger.join(single, "genre").groupBy("genres", "n_users").agg(F.exp(F.sum("log_share")).alias("expected"))
    share = F.col("n_users") / n
    return expected.select("genres", "n_users", share.alias("share"), (share / F.col("expected")).alias("lift"))
