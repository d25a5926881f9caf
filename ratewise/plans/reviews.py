"""Review analyses: normalisation, tokens, label counts, frequent words and keywords.

Review records are rows whose aspect, category and sentiment are non-null and non-empty;
repeated rows and repeated ids all count.  Tokens come from the lower-cased review with every
non-word character replaced by a space, split on single spaces; stop words match whole tokens.
The stop-word list is broadcast after a bounded size probe, so the anti join never shuffles the
token stream.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.text import clean_review_text, composed, is_token, lower_label, review_token_array
from ratewise.operators.relational import (
    arg_max,
    broadcast_if_small,
    count_by,
    top_k,
    top_k_per_group,
)
from ratewise.operators.tfidf import top_keywords
from ratewise.sources.dimensions import normalized_stopwords
from ratewise.plans import sql_fragments as _q

LABELS = ["aspect", "category", "sentiment"]


def review_records(reviews: DataFrame) -> DataFrame:
    """Rows with all three labels present and non-empty."""
    cond = None
    for c in LABELS:
        ok = F.col(c).isNotNull() & (F.col(c) != "")
        cond = ok if cond is None else cond & ok
    return reviews.where(cond)


def raw_tokens(reviews: DataFrame) -> DataFrame:
    """Every token occurrence before stop-word removal, with the record's labels."""
    records = review_records(reviews).where(F.col("review").isNotNull())
    return records.select(
        "id",
        F.explode(review_token_array(F.col("review"))).alias("word"),
        "aspect",
        "category",
        lower_label(F.col("sentiment")).alias("sentiment"),
    ).where(is_token("word"))


def review_tokens(reviews: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """One row per non-stop-word token occurrence: ``id, word, aspect, category, sentiment``."""
    stops = broadcast_if_small(normalized_stopwords(stop_terms).withColumnRenamed("stopword", "word"))
    return raw_tokens(reviews).join(stops, "word", "left_anti").select(
        "id", "word", "aspect", "category", "sentiment"
    )


def word_counts(tokens: DataFrame) -> DataFrame:
    return count_by(tokens, "word", name="freq")


def top_words(tokens: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent words; ties by word."""
    return top_k(word_counts(tokens), "freq", ["word"], k)


def frequent_words(tokens: DataFrame, more_than: int = 500) -> DataFrame:
    """Words occurring strictly more than ``more_than`` times."""
    return word_counts(tokens).where(F.col("freq") > more_than)


def label_counts(reviews: DataFrame, by: str) -> DataFrame:
    """Records per label value, by count descending then value."""
    counts = count_by(review_records(reviews), by, name="total_comments")
    return counts.orderBy(F.col("total_comments").desc(), F.col(by).asc())


def category_counts(reviews: DataFrame) -> DataFrame:
    return label_counts(reviews, "category")


def aspect_counts(reviews: DataFrame) -> DataFrame:
    return label_counts(reviews, "aspect")


def most_with_sentiment(reviews: DataFrame, by: str, sentiment: str) -> DataFrame:
    """The group with the most records whose lower-cased, untrimmed sentiment matches."""
    name = f"total_{sentiment}"
    hits = review_records(reviews).where(lower_label(F.col("sentiment")) == F.lit(sentiment))
    return arg_max(count_by(hits, by, name=name), name, [by])


def most_negative(reviews: DataFrame, by: str = "category") -> DataFrame:
    return most_with_sentiment(reviews, by, "negative")


def most_positive(reviews: DataFrame, by: str = "category") -> DataFrame:
    return most_with_sentiment(reviews, by, "positive")


def top_sentiment_words(tokens: DataFrame, sentiment: str, by: str = "category", k: int = 5) -> DataFrame:
    """The k most frequent words of records with the given sentiment, within each group."""
    counts = count_by(tokens.where(F.col("sentiment") == F.lit(sentiment)), by, "word", name="freq")
    return top_k_per_group(counts, by, "freq", ["word"], k).select(by, "word", "freq")


def top_positive_words(tokens: DataFrame, by: str = "category", k: int = 5) -> DataFrame:
    return top_sentiment_words(tokens, "positive", by, k)


def top_negative_words(tokens: DataFrame, by: str = "category", k: int = 5) -> DataFrame:
    return top_sentiment_words(tokens, "negative", by, k)


def group_keywords(tokens: DataFrame, by: str = "category", k: int = 5, digits: int | None = None) -> DataFrame:
    """The k most characteristic words of each group by TF-IDF (each group one document)."""
    return top_keywords(tokens, by, k, digits).select(by, "word", "tf", "df", "score")


def category_aspect_counts(reviews: DataFrame) -> DataFrame:
    return count_by(review_records(reviews), "category", "aspect", name="n_records")


def category_sentiment_counts(reviews: DataFrame) -> DataFrame:
    records = review_records(reviews).withColumn("sentiment", lower_label(F.col("sentiment")))
    return count_by(records, "category", "sentiment", name="n_records")


def sentiment_share_by_aspect(reviews: DataFrame) -> DataFrame:
    s = lower_label(F.col("sentiment"))
    return (
        review_records(reviews)
        .groupBy("aspect")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_if(s == "positive").alias("n_positive"),
            F.count_if(s == "negative").alias("n_negative"),
        )
        .withColumn("positive_share", F.col("n_positive") / F.col("n_records"))
    )


def review_length_stats(reviews: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """Per category: records, mean and maximum number of kept tokens per record.

    Each record's tokens are exploded once, those that are stop words are marked, and the others
    are counted back per record; records without tokens count 0.
    """
    records = review_records(reviews).withColumn("_rec", F.monotonically_increasing_id())
    words = records.select("_rec", "category", F.explode_outer(review_token_array(F.col("review"))).alias("word"))
    stops = normalized_stopwords(stop_terms).select(F.col("stopword").alias("word"), F.lit(True).alias("_stop"))
    marked = words.join(broadcast_if_small(stops), "word", "left")
    per_record = marked.groupBy("_rec", "category").agg(
        F.count_if(is_token("word") & F.col("_stop").isNull()).alias("_n")
    )
    return per_record.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.avg("_n").alias("avg_tokens"),
        F.max("_n").cast("bigint").alias("max_tokens"),
    )


def distinct_words_by_category(tokens: DataFrame) -> DataFrame:
    """Vocabulary size and token count per category (two-level count: per word, then per category)."""
    per_word = count_by(tokens, "category", "word", name="_n")
    return per_word.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_words"), F.sum("_n").cast("bigint").alias("n_tokens")
    )


def word_document_frequency(reviews: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """Per word: distinct review ids, distinct non-null categories and token rows.

    The texts of a review are brought together before they are split, and each of its words is passed on
    once, so no task has to remember which review had which word.
    """
    stops = broadcast_if_small(normalized_stopwords(stop_terms).withColumnRenamed("stopword", "word"))
    texts = review_records(reviews).where(F.col("review").isNotNull()).select("id", "review").repartition("id")
    words = F.array_distinct(F.flatten(F.transform(F.collect_set("review"), review_token_array)))
    once = texts.groupBy("id").agg(words.alias("words")).select("id", F.explode("words").alias("word"))
    by_word = once.groupBy("word").agg(F.count("id").alias("n_reviews"))
    by_category = count_by(raw_tokens(reviews), "word", "category", name="_n").join(stops, "word", "left_anti")
    totals = by_category.groupBy("word").agg(F.count("category").alias("n_categories"), F.sum("_n").alias("freq"))
    return totals.join(by_word, "word").select("word", "n_reviews", "n_categories", "freq")


def category_polarity_words(tokens: DataFrame, k: int = 5) -> DataFrame:
    """The k words per category that most set positive records apart from negative ones, and the reverse.

    The score is the difference of a word's smoothed log shares in both, in units of its standard
    error, so neither words common everywhere nor rare ones stand out.
    """
    positive = F.col("sentiment") == "positive"
    words = tokens.where(F.col("sentiment").isin("positive", "negative")).groupBy("category", "word").agg(
        F.count_if(positive).alias("n_positive"), F.count_if(~positive).alias("n_negative")
    )
    totals = words.groupBy("category").agg(
        (F.sum("n_positive") + F.count(F.lit(1))).alias("_positive"),
        (F.sum("n_negative") + F.count(F.lit(1))).alias("_negative"),
    )
    a, b = F.col("n_positive") + 1, F.col("n_negative") + 1
    difference = F.ln(a / F.col("_positive")) - F.ln(b / F.col("_negative"))
    scored = words.join(totals, "category").withColumn("score", F.round(difference / F.sqrt(1 / a + 1 / b), 6))
    polarity = F.when(F.col("score") > 0, "positive").when(F.col("score") < 0, "negative")
    sides = scored.withColumn("polarity", polarity).where("polarity is not null").withColumn("_strength", F.abs("score"))
    best = top_k_per_group(sides, ["category", "polarity"], "_strength", ["word"], k)
    return best.select("category", "polarity", "word", "n_positive", "n_negative", "score")


def compound_words(reviews: DataFrame, stop_terms: DataFrame, min_count: int = 5) -> DataFrame:
    """Neighbouring tokens that occur ``min_count`` times or more, with how much more often than by chance.

    A text that is stored for several labels counts once.  Stop words take part in the counts, but
    pairs with one are left out, and so are pairs that are a stop phrase themselves.  The session
    needs a checkpoint folder: the pair counts are used several times.
    """
    texts = reviews.where(F.col("review").isNotNull()).select("id", composed(F.lower("review")).alias("review")).distinct()
    tokens = texts.select(F.filter(review_token_array("review"), is_token).alias("t"))
    n = F.greatest(F.size("t") - 1, F.lit(0))
    sides = tokens.select(F.slice("t", F.lit(1), n).alias("first"), F.slice("t", F.lit(2), n).alias("second"))
    pairs = count_by(sides.select(F.inline(F.arrays_zip("first", "second"))), "first", "second", name="freq").checkpoint()
    firsts = pairs.groupBy("first").agg(F.sum("freq").cast("double").alias("_l"))
    seconds = pairs.groupBy("second").agg(F.sum("freq").cast("double").alias("_r"))
    total = pairs.agg(F.sum("freq").cast("double").alias("_t"))
    stops = broadcast_if_small(normalized_stopwords(stop_terms.select(composed(F.lower("stopword")).alias("stopword"))))
    found = pairs.where(F.col("freq") >= min_count)
    for entry in (F.col("first"), F.col("second"), F.concat_ws(" ", "first", "second")):
        found = found.join(stops, entry == F.col("stopword"), "left_anti")
    found = found.join(firsts, "first").join(seconds, "second").crossJoin(F.broadcast(total))
    score = F.round(F.ln(F.col("freq") * F.col("_t") / (F.col("_l") * F.col("_r"))), 6)
    return found.select("first", "second", "freq", score.alias("score"))


def review_clean_text(reviews: DataFrame) -> DataFrame:
    """The normalised text of every review record with a review."""
    records = review_records(reviews).where(F.col("review").isNotNull())
    return records.select("id", "aspect", "category", clean_review_text(F.col("review")).alias("clean"))


def stopword_hits(reviews: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """Token occurrences each normalised stop word removes (0 when none)."""
    stops = normalized_stopwords(stop_terms)
    small = broadcast_if_small(stops.withColumnRenamed("stopword", "word"))
    # Only stop-word tokens survive the broadcast inner join, so the count shuffles few rows.
    hits = count_by(raw_tokens(reviews).select("word").join(small, "word"), "word", name="hits")
    joined = stops.join(hits, stops["stopword"] == hits["word"], "left")
    return joined.select("stopword", F.coalesce(F.col("hits"), F.lit(0)).cast("bigint").alias("hits"))


# ---------------------------------------------------------------- SQL statements of the results

_TOK = f"WITH {_q.TOKENS} "

REVIEW_TOKENS_SQL = _TOK + "SELECT id, word, aspect, category, sentiment FROM tokens"

TOP_WORDS_SQL = _TOK + "SELECT word, count(*) AS freq FROM tokens GROUP BY word ORDER BY freq DESC, word LIMIT 5"

FREQUENT_WORDS_SQL = _TOK + "SELECT word, count(*) AS freq FROM tokens GROUP BY word HAVING count(*) > 500"

CATEGORY_COUNTS_SQL = (
    f"WITH {_q.RECORDS} SELECT category, count(*) AS total_comments FROM records GROUP BY category "
    "ORDER BY total_comments DESC, category"
)

ASPECT_COUNTS_SQL = (
    f"WITH {_q.RECORDS} SELECT aspect, count(*) AS total_comments FROM records GROUP BY aspect "
    "ORDER BY total_comments DESC, aspect"
)


def _most(by: str, sentiment: str) -> str:
    return (
        f"WITH {_q.RECORDS} SELECT {by}, count(*) AS total_{sentiment} FROM records "
        f"WHERE lower(sentiment) = '{sentiment}' GROUP BY {by} ORDER BY total_{sentiment} DESC, {by} LIMIT 1"
    )


MOST_NEGATIVE_CATEGORY_SQL = _most("category", "negative")
MOST_POSITIVE_CATEGORY_SQL = _most("category", "positive")
MOST_NEGATIVE_ASPECT_SQL = _most("aspect", "negative")
MOST_POSITIVE_ASPECT_SQL = _most("aspect", "positive")


def _sentiment_words(sentiment: str) -> str:
    return _TOK + (
        "SELECT category, word, freq FROM (SELECT category, word, count(*) AS freq, "
        "row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, word) AS rn "
        f"FROM tokens WHERE sentiment = '{sentiment}' GROUP BY category, word) WHERE rn <= 5"
    )


TOP_POSITIVE_WORDS_SQL = _sentiment_words("positive")
TOP_NEGATIVE_WORDS_SQL = _sentiment_words("negative")


def _keywords(by: str) -> str:
    return _TOK + (
        f"SELECT {by}, word, tf, df, score FROM (SELECT *, row_number() OVER (PARTITION BY {by} "
        f"ORDER BY score DESC, word) AS rn FROM (SELECT {by}, word, tf, df, tf * ln(n / df) AS score FROM ("
        f"SELECT {by}, word, count(*) AS tf, count(*) OVER (PARTITION BY word) AS df, "
        f"count(DISTINCT {by}) OVER () AS n FROM tokens WHERE {by} IS NOT NULL GROUP BY {by}, word))) WHERE rn <= 5"
    )


CATEGORY_KEYWORDS_SQL = _keywords("category")
ASPECT_KEYWORDS_SQL = _keywords("aspect")

CATEGORY_ASPECT_COUNTS_SQL = (
    f"WITH {_q.RECORDS} SELECT category, aspect, count(*) AS n_records FROM records GROUP BY 1, 2"
)

CATEGORY_SENTIMENT_COUNTS_SQL = (
    f"WITH {_q.RECORDS} SELECT category, lower(sentiment) AS sentiment, count(*) AS n_records FROM records GROUP BY 1, 2"
)

SENTIMENT_SHARE_BY_ASPECT_SQL = (
    f"WITH {_q.RECORDS} SELECT aspect, count(*) AS n_records, "
    "count(*) FILTER (WHERE lower(sentiment) = 'positive') AS n_positive, "
    "count(*) FILTER (WHERE lower(sentiment) = 'negative') AS n_negative, "
    "count(*) FILTER (WHERE lower(sentiment) = 'positive') / count(*) AS positive_share FROM records GROUP BY aspect"
)

REVIEW_LENGTH_STATS_SQL = (
    f"WITH {_q.STOPWORDS}, {_q.RECORDS}, numbered AS (SELECT row_number() OVER () AS rec, * FROM records), "
    "toks AS (SELECT rec, word FROM (SELECT rec, unnest(string_split("
    + _q.CLEAN_TEXT
    + ", ' ')) AS word FROM numbered WHERE review IS NOT NULL) "
    r"WHERE regexp_matches(word, '[^\x00-\x20]') AND word NOT IN (SELECT word FROM stops)), "
    "per AS (SELECT n.rec, n.category, count(t.word) AS k FROM numbered n LEFT JOIN toks t ON n.rec = t.rec "
    "GROUP BY n.rec, n.category) "
    "SELECT category, count(*) AS n_records, avg(k) AS avg_tokens, max(k) AS max_tokens FROM per GROUP BY category"
)

DISTINCT_WORDS_BY_CATEGORY_SQL = (
    _TOK + "SELECT category, count(DISTINCT word) AS n_words, count(*) AS n_tokens FROM tokens GROUP BY category"
)

WORD_DOCUMENT_FREQUENCY_SQL = (
    _TOK + "SELECT word, count(DISTINCT id) AS n_reviews, count(DISTINCT category) AS n_categories, "
    "count(*) AS freq FROM tokens GROUP BY word"
)

CATEGORY_POLARITY_WORDS_SQL = _TOK + (
    ", words AS (SELECT category, word, count(*) FILTER (WHERE sentiment = 'positive') AS p, "
    "count(*) FILTER (WHERE sentiment = 'negative') AS n FROM tokens "
    "WHERE sentiment IN ('positive', 'negative') GROUP BY category, word), "
    "sums AS (SELECT *, sum(p) OVER c + count(*) OVER c AS pv, sum(n) OVER c + count(*) OVER c AS nv "
    "FROM words WINDOW c AS (PARTITION BY category)), "
    "scored AS (SELECT *, round((ln((p + 1) / pv) - ln((n + 1) / nv)) / sqrt(1 / (p + 1) + 1 / (n + 1)), 6) AS score FROM sums), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY category, score > 0 ORDER BY abs(score) DESC, word) AS place "
    "FROM scored WHERE score <> 0) "
    "SELECT category, CASE WHEN score > 0 THEN 'positive' ELSE 'negative' END AS polarity, word, "
    "p AS n_positive, n AS n_negative, score FROM ranked WHERE place <= 5"
)

COMPOUND_WORDS_SQL = (
    "WITH stops AS (SELECT DISTINCT " + _q.trim_ctl("nfc_normalize(lower(stopword))") + " AS word FROM stop_terms), "
    "texts AS (SELECT DISTINCT id, nfc_normalize(lower(review)) AS review FROM hotel_reviews WHERE review IS NOT NULL), "
    "lists AS (SELECT list_filter(string_split(" + _q.CLEAN_TEXT + r", ' '), lambda x: regexp_matches(x, '[^\x00-\x20]')) AS t FROM texts), "
    "pairs AS (SELECT unnest(t[:-2]) AS first, unnest(t[2:]) AS second FROM lists WHERE len(t) > 1), "
    "counts AS (SELECT first, second, count(*) AS freq FROM pairs GROUP BY first, second), "
    "sums AS (SELECT *, sum(freq) OVER () AS t, sum(freq) OVER (PARTITION BY first) AS l, "
    "sum(freq) OVER (PARTITION BY second) AS r FROM counts) "
    "SELECT first, second, freq, round(ln(freq * t / (l * r)), 6) AS score FROM sums WHERE freq >= 5 "
    "AND first NOT IN (SELECT word FROM stops) AND second NOT IN (SELECT word FROM stops) "
    "AND first || ' ' || second NOT IN (SELECT word FROM stops)"
)

REVIEW_CLEAN_TEXT_SQL = (
    f"WITH {_q.RECORDS} SELECT id, aspect, category, {_q.CLEAN_TEXT} AS clean FROM records WHERE review IS NOT NULL"
)

STOPWORD_HITS_SQL = (
    f"WITH {_q.STOPWORDS}, {_q.RAW_TOKENS} SELECT s.word AS stopword, count(r.word) AS hits "
    "FROM stops s LEFT JOIN raw_tokens r ON s.word = r.word GROUP BY s.word"
)

LOAD_STOP_TERMS_SQL = f"WITH {_q.STOPWORDS} SELECT word AS stopword FROM stops"

REVIEW_TOKEN_EXPORT_SQL = _TOK + (
    "SELECT concat_ws(';', coalesce(id, ''), coalesce(word, ''), coalesce(aspect, ''), coalesce(category, ''), "
    "coalesce(sentiment, '')) AS line FROM tokens"
)
