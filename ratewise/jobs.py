"""Runnable jobs: each takes ``(spark, data_dir)``, loads the input tables it needs from
``<data_dir>/<table>.parquet`` and returns the result DataFrame.

Jobs that must leave something on storage (a report, an export, a typed table, a quarantine,
a fitted model) write it under the shared folder named by ``spark.checkpoint.dir``
(see ``ratewise.workspace``) before returning.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators.relational import arg_max
from ratewise.plans import (
    demographics, exports, fair_scores, genres, history, ingest, journeys, ratings, reach, reports, reviews, similarity, spelling, taste_sets,
)
from ratewise.sinks.text import write_archive, write_delimited, write_report_lines
from ratewise.sources.archive import read_archive
from ratewise.sources.dimensions import latest_films, latest_viewers, normalized_stopwords
from ratewise.sources.rating_feed import reject_counts
from ratewise.sources.tables import load_table, stream_source
from ratewise.workspace import ensure_checkpoint_dir, input_scope, output_path


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, data_dir, n) for n in names]


def _out(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Where a job over ``data_dir`` puts its output."""
    return output_path(spark, input_scope(spark, data_dir), *parts)


def _ranking(spark: SparkSession, data_dir: str, name: str, result: DataFrame, order: list[tuple[str, bool]]) -> DataFrame:
    """Store a ranking once as a typed table and write its text from that; ``order``: column, descending."""
    stored = ingest.write_table(result, _out(spark, data_dir, "tables", name))
    columns = [stored[c].desc() if down else stored[c].asc() for c, down in order]
    write_delimited(stored, _out(spark, data_dir, "rankings", name), sep="\t", order=columns)
    return stored


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    revs, stops = _t(spark, data_dir, "hotel_reviews", "stop_terms")
    return reviews.review_tokens(revs, stops)


# ---------------------------------------------------------------- ingest and dimensions


def ingest_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    (lines,) = _t(spark, data_dir, "rating_lines")
    return ingest.ingest_rating_feed(
        lines,
        _out(spark, data_dir, "tables", "ratings_typed"),
        _out(spark, data_dir, "quarantine", "rating_lines"),
    )


def rating_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    (lines,) = _t(spark, data_dir, "rating_lines")
    return reject_counts(lines)


def append_rating_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    history, lines = _t(spark, data_dir, "movie_ratings", "rating_lines")
    return ingest.append_rating_batch(history, lines, _out(spark, data_dir, "tables", "rating_feed_batches"))


def quarantine_bad_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    (history,) = _t(spark, data_dir, "movie_ratings")
    return ingest.write_quarantine(
        history, _out(spark, data_dir, "tables", "ratings_clean"), _out(spark, data_dir, "quarantine", "ratings")
    )


def current_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    (history,) = _t(spark, data_dir, "movie_ratings")
    return ingest.update_current_ratings(history, _out(spark, data_dir, "tables", "current_ratings"))


def refresh_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return ingest.refresh_movie_stats(
        *_t(spark, data_dir, "movie_ratings", "rating_lines", "films"),
        _out(spark, data_dir, "tables", "movie_stats"),
        _out(spark, data_dir, "tables", "counted_lines"),
        _out(spark, data_dir, "quarantine", "movie_stats_lines"),
    )


def ingest_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    (lines,) = _t(spark, data_dir, "review_lines")
    return ingest.ingest_review_feed(
        lines,
        _out(spark, data_dir, "tables", "reviews_typed"),
        _out(spark, data_dir, "quarantine", "review_lines"),
    )


def append_review_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    revs, lines = _t(spark, data_dir, "hotel_reviews", "review_lines")
    return ingest.append_review_batch(revs, lines, _out(spark, data_dir, "tables", "review_feed_batches"))


def load_stop_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    (stops,) = _t(spark, data_dir, "stop_terms")
    return normalized_stopwords(stops)


def load_films(spark: SparkSession, data_dir: str) -> DataFrame:
    (films,) = _t(spark, data_dir, "films")
    return ingest.write_table(latest_films(films), _out(spark, data_dir, "tables", "movies"))


def load_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    (viewers,) = _t(spark, data_dir, "viewers")
    return ingest.write_table(latest_viewers(viewers), _out(spark, data_dir, "tables", "users"))


def distinct_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    (history,) = _t(spark, data_dir, "movie_ratings")
    return ratings.distinct_rating_rows(history)


def movie_genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    (films,) = _t(spark, data_dir, "films")
    return genres.movie_genre_pairs(films)


def viewer_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    (viewers,) = _t(spark, data_dir, "viewers")
    return demographics.viewer_age_bands(viewers)


# ---------------------------------------------------------------- rating analyses


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.movie_rating_stats(*_t(spark, data_dir, "movie_ratings", "films"))


def best_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.best_movie(*_t(spark, data_dir, "movie_ratings", "films"))


def top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    result = ratings.top_movies(*_t(spark, data_dir, "movie_ratings", "films"))
    ranking = _ranking(spark, data_dir, "top_movies", result, [("avg_rating", True), ("movie_id", False)])
    best = arg_max(ranking, "avg_rating", ["movie_id"])
    write_delimited(best, _out(spark, data_dir, "rankings", "top_movies_best"), sep="\t")
    return ranking


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.genre_rating_stats(*_t(spark, data_dir, "movie_ratings", "films"))


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    result = genres.top_genres(*_t(spark, data_dir, "movie_ratings", "films"))
    return _ranking(spark, data_dir, "top_genres", result, [("avg_rating", True), ("genre", False)])


def movie_gender_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographics.movie_gender_pivot(*_t(spark, data_dir, "movie_ratings", "viewers", "films"))


def top_movie_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    result = demographics.top_movie_gender(*_t(spark, data_dir, "movie_ratings", "viewers", "films"))
    return _ranking(spark, data_dir, "top_movie_gender", result, [("avg_rating", True), ("movie_id", False), ("gender", False)])


def movie_age_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographics.movie_age_pivot(*_t(spark, data_dir, "movie_ratings", "viewers", "films"))


def top_movie_age(spark: SparkSession, data_dir: str) -> DataFrame:
    result = demographics.top_movie_age(*_t(spark, data_dir, "movie_ratings", "viewers", "films"))
    return _ranking(spark, data_dir, "top_movie_age", result, [("avg_rating", True), ("movie_id", False), ("age_group", False)])


def top_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    result = demographics.top_occupations(*_t(spark, data_dir, "movie_ratings", "viewers", "professions"))
    return _ranking(spark, data_dir, "top_occupations", result, [("avg_rating", True), ("occupation_id", False)])


def yearly_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    result = ratings.yearly_rating_stats(*_t(spark, data_dir, "movie_ratings"))
    return _ranking(spark, data_dir, "yearly_rating_stats", result, [("year", False)])


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.top_movies_per_genre(*_t(spark, data_dir, "movie_ratings", "films"))


def genre_gender_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographics.genre_gender_stats(*_t(spark, data_dir, "movie_ratings", "films", "viewers"))


def genre_age_band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographics.genre_age_band_stats(*_t(spark, data_dir, "movie_ratings", "films", "viewers"))


def occupation_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographics.occupation_genre_stats(
        *_t(spark, data_dir, "movie_ratings", "films", "viewers", "professions")
    )


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.monthly_rating_trend(*_t(spark, data_dir, "movie_ratings"))


def genre_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.genre_yearly_trend(*_t(spark, data_dir, "movie_ratings", "films"))


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.user_rating_profiles(*_t(spark, data_dir, "movie_ratings"))


def movie_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.movie_rating_histogram(*_t(spark, data_dir, "movie_ratings"))


def rating_share_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.rating_share_by_genre(*_t(spark, data_dir, "movie_ratings", "films"))


def unknown_reference_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.unknown_reference_counts(*_t(spark, data_dir, "movie_ratings", "films", "viewers"))


def rater_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.rater_retention(*_t(spark, data_dir, "movie_ratings"))


def fair_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return fair_scores.fair_movie_scores(*_t(spark, data_dir, "movie_ratings", "films"))


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return similarity.similar_movies(*_t(spark, data_dir, "movie_ratings", "films"))


def ratings_with_prior_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.ratings_with_prior_means(*_t(spark, data_dir, "movie_ratings"))


def rating_level_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.rating_level_periods(*_t(spark, data_dir, "movie_ratings"))


#: The day up to which movies' reach is reported: the last one of the rating history.
REACH_DAY = date(2025, 12, 31)


def movie_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summaries of all days are stored first; the answer comes from them alone."""
    path = _out(spark, data_dir, "tables", "daily_raters")
    reach.write_daily_raters(*_t(spark, data_dir, "movie_ratings"), path)
    return reach.movie_reach(spark.read.parquet(path), REACH_DAY)


def next_movie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return journeys.next_movie_ranking(*_t(spark, data_dir, "movie_ratings", "films"))


def liked_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return taste_sets.liked_genre_sets(*_t(spark, data_dir, "movie_ratings", "films"))


def release_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.release_year_stats(*_t(spark, data_dir, "movie_ratings", "films"))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.approx_rating_quantiles(*_t(spark, data_dir, "movie_ratings", "films"))


# ---------------------------------------------------------------- reports


def _report(spark: SparkSession, data_dir: str, name: str, lines: DataFrame) -> DataFrame:
    write_report_lines(lines, _out(spark, data_dir, "reports", name))
    return lines


def movie_ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return _report(spark, data_dir, "movie_ratings", reports.movie_ratings_report(*_t(spark, data_dir, "movie_ratings", "films")))


def genre_ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return _report(spark, data_dir, "genre_ratings", reports.genre_ratings_report(*_t(spark, data_dir, "movie_ratings", "films")))


def gender_ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return _report(
        spark, data_dir, "gender_ratings", reports.gender_ratings_report(*_t(spark, data_dir, "movie_ratings", "viewers", "films"))
    )


def age_band_ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return _report(
        spark, data_dir, "age_band_ratings", reports.age_band_ratings_report(*_t(spark, data_dir, "movie_ratings", "viewers", "films"))
    )


# ---------------------------------------------------------------- review analyses


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.write_table(_tokens(spark, data_dir), _out(spark, data_dir, "tables", "review_tokens"))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.top_words(_tokens(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.category_counts(*_t(spark, data_dir, "hotel_reviews"))


def aspect_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.aspect_counts(*_t(spark, data_dir, "hotel_reviews"))


def most_negative_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.most_negative(*_t(spark, data_dir, "hotel_reviews"), by="category")


def most_positive_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.most_positive(*_t(spark, data_dir, "hotel_reviews"), by="category")


def most_negative_aspect(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.most_negative(*_t(spark, data_dir, "hotel_reviews"), by="aspect")


def most_positive_aspect(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.most_positive(*_t(spark, data_dir, "hotel_reviews"), by="aspect")


def top_positive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.top_positive_words(_tokens(spark, data_dir))


def top_negative_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.top_negative_words(_tokens(spark, data_dir))


def category_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.group_keywords(_tokens(spark, data_dir), "category")


def aspect_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.group_keywords(_tokens(spark, data_dir), "aspect")


def frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.frequent_words(_tokens(spark, data_dir))


def category_aspect_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.category_aspect_counts(*_t(spark, data_dir, "hotel_reviews"))


def category_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.category_sentiment_counts(*_t(spark, data_dir, "hotel_reviews"))


def sentiment_share_by_aspect(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.sentiment_share_by_aspect(*_t(spark, data_dir, "hotel_reviews"))


def review_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.review_length_stats(*_t(spark, data_dir, "hotel_reviews", "stop_terms"))


def distinct_words_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.distinct_words_by_category(_tokens(spark, data_dir))


def word_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.word_document_frequency(*_t(spark, data_dir, "hotel_reviews", "stop_terms"))


def category_polarity_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.category_polarity_words(_tokens(spark, data_dir))


def compound_words(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return reviews.compound_words(*_t(spark, data_dir, "hotel_reviews", "stop_terms"))


def misspelt_words(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spelling.misspelt_words(*_t(spark, data_dir, "hotel_reviews"))


def review_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.review_clean_text(*_t(spark, data_dir, "hotel_reviews"))


def stopword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.stopword_hits(*_t(spark, data_dir, "hotel_reviews", "stop_terms"))


# ---------------------------------------------------------------- exports


def review_token_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.review_token_export(_tokens(spark, data_dir), _out(spark, data_dir, "exports", "review_tokens"))


def review_count_export(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    (revs,) = _t(spark, data_dir, "hotel_reviews")
    return exports.review_count_export(_tokens(spark, data_dir), revs, _out(spark, data_dir, "exports", "review_counts"))


def review_polarity_export(spark: SparkSession, data_dir: str) -> DataFrame:
    (revs,) = _t(spark, data_dir, "hotel_reviews")
    return exports.review_polarity_export(revs, _out(spark, data_dir, "exports", "review_polarity"))


def sentiment_words_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.sentiment_words_export(_tokens(spark, data_dir), _out(spark, data_dir, "exports", "sentiment_words"))


def review_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled reviews, written as text and loaded from there."""
    (revs,) = _t(spark, data_dir, "hotel_reviews")
    path = _out(spark, data_dir, "exports", "review_archive")
    write_archive(revs, path)
    return read_archive(spark, path, revs.schema)


def category_keywords_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.category_keywords_export(
        _tokens(spark, data_dir), _out(spark, data_dir, "exports", "category_keywords")
    )



# ---------------------------------------------------------------- streaming


def _stream_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    return _out(spark, data_dir, "streams", name)


def streaming_rating_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    from ratewise.streaming.ratings import ingest_rating_stream

    return ingest_rating_stream(
        spark, stream_source(data_dir, "rating_lines"), _stream_dir(spark, data_dir, "rating_ingest")
    )


def streaming_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    from ratewise.streaming.ratings import movie_stats_stream

    return movie_stats_stream(
        spark, stream_source(data_dir, "movie_ratings"), _stream_dir(spark, data_dir, "movie_stats")
    )


def streaming_daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from ratewise.streaming.ratings import daily_counts_stream

    return daily_counts_stream(
        spark, stream_source(data_dir, "movie_ratings"), _stream_dir(spark, data_dir, "daily_rating_counts")
    )


def streaming_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    from ratewise.streaming.ratings import trending_movies_stream

    return trending_movies_stream(
        spark, stream_source(data_dir, "movie_ratings"), _stream_dir(spark, data_dir, "trending_movies")
    )


def streaming_rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    from ratewise.streaming.bursts import rating_bursts_stream

    return rating_bursts_stream(spark, stream_source(data_dir, "movie_ratings"), _stream_dir(spark, data_dir, "rating_bursts"))


def streaming_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from ratewise.streaming.reviews import word_counts_stream

    (stops,) = _t(spark, data_dir, "stop_terms")
    return word_counts_stream(
        spark, stream_source(data_dir, "hotel_reviews"), stops, _stream_dir(spark, data_dir, "word_counts")
    )


def streaming_category_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from ratewise.streaming.reviews import category_sentiment_stream

    return category_sentiment_stream(
        spark, stream_source(data_dir, "hotel_reviews"), _stream_dir(spark, data_dir, "category_sentiment_counts")
    )


# ---------------------------------------------------------------- approximate aggregates


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    from ratewise.plans.approx import approx_distinct_raters as run

    return run(*_t(spark, data_dir, "movie_ratings"))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    from ratewise.plans.approx import approx_top_words as run

    return run(_tokens(spark, data_dir))


def approx_distinct_words_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    from ratewise.plans.approx import approx_distinct_words_by_category as run

    return run(_tokens(spark, data_dir))


# ---------------------------------------------------------------- learned models


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    from ratewise.plans.models import rating_prediction as run

    ensure_checkpoint_dir(spark)
    return run(*_t(spark, data_dir, "movie_ratings"), model_dir=_out(spark, data_dir, "models", "rating_prediction"))


def user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    from ratewise.plans.models import user_recommendations as run

    ensure_checkpoint_dir(spark)
    return run(*_t(spark, data_dir, "movie_ratings", "films"))


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    from ratewise.plans.models import sentiment_classifier as run

    revs, stops = _t(spark, data_dir, "hotel_reviews", "stop_terms")
    return run(revs, stops, model_dir=_out(spark, data_dir, "models", "sentiment_classifier"))


def user_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    from ratewise.plans.models import user_taste_clusters as run

    ensure_checkpoint_dir(spark)
    return run(
        *_t(spark, data_dir, "movie_ratings", "films", "viewers"),
        model_dir=_out(spark, data_dir, "models", "user_taste_clusters"),
    )


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    from ratewise.plans.models import review_topics as run

    ensure_checkpoint_dir(spark)
    revs, stops = _t(spark, data_dir, "hotel_reviews", "stop_terms")
    return run(revs, stops, model_dir=_out(spark, data_dir, "models", "review_topics"))
