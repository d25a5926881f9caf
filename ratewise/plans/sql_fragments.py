"""Shared DuckDB SQL fragments for the SQL statements of what each analysis returns.

The statements run over the input tables registered as views under their own names and are
used by the test suite as an independent statement of each result.
"""

# Trim characters up to U+0020 at both ends.
TRIM_CTL = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def trim_ctl(x: str) -> str:
    return TRIM_CTL.format(x=x)


VALID = (
    "valid AS (SELECT * FROM movie_ratings "
    "WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating))"
)

LATEST_TITLES = "titles AS (SELECT movie_id, arg_max(title, line_no) AS title FROM films GROUP BY movie_id)"

LATEST_GENRES = (
    "latest_genres AS (SELECT movie_id, arg_max(genres, line_no) AS genres FROM films "
    "WHERE genres IS NOT NULL GROUP BY movie_id)"
)

GENRE_LABELS = (
    LATEST_GENRES
    + ", labels AS (SELECT DISTINCT movie_id, genre FROM ("
    + "SELECT movie_id, " + trim_ctl("g") + " AS genre FROM ("
    + "SELECT movie_id, unnest(string_split(genres, '|')) AS g FROM latest_genres)) WHERE genre <> '')"
)


def latest_user_attr(attr: str) -> str:
    return (
        f"user_{attr} AS (SELECT user_id, arg_max({attr}, line_no) AS {attr} FROM viewers "
        f"WHERE {attr} IS NOT NULL GROUP BY user_id)"
    )


COARSE_BAND = (
    "CASE WHEN {a} <= 18 THEN '0-18' WHEN {a} <= 35 THEN '18-35' "
    "WHEN {a} <= 50 THEN '35-50' ELSE '50+' END"
)
FINE_BAND = (
    "CASE WHEN {a} < 18 THEN 'Under18' WHEN {a} <= 24 THEN '18-24' WHEN {a} <= 34 THEN '25-34' "
    "WHEN {a} <= 44 THEN '35-44' WHEN {a} <= 54 THEN '45-54' ELSE '55+' END"
)

UTC_DAY = "(DATE '1970-01-01' + CAST(floor({ts} / 86400) AS INTEGER))"


def utc_day(ts: str) -> str:
    return UTC_DAY.format(ts=ts)


def utc_year(ts: str) -> str:
    return f"CAST(year({utc_day(ts)}) AS INTEGER)"


# Two decimals, the exact mean rounded half-up (away from zero), from a DOUBLE mean.
def fixed2(x: str) -> str:
    return f"printf('%.2f', round(CAST({x} AS DECIMAL(38, 10)), 2))"


def fixed2_or_na(x: str) -> str:
    return f"coalesce({fixed2(x)}, 'N/A')"


STOPWORDS = "stops AS (SELECT DISTINCT " + trim_ctl("lower(stopword)") + " AS word FROM stop_terms)"

RECORDS = (
    "records AS (SELECT * FROM hotel_reviews WHERE aspect IS NOT NULL AND aspect <> '' "
    "AND category IS NOT NULL AND category <> '' AND sentiment IS NOT NULL AND sentiment <> '')"
)

CLEAN_TEXT = trim_ctl(r"regexp_replace(lower(review), '[^\p{L}\p{N} \t\n\x0B\f\r]', ' ', 'g')")

RAW_TOKENS = (
    RECORDS
    + ", raw_tokens AS (SELECT id, word, aspect, category, sentiment FROM ("
    + "SELECT id, unnest(string_split(" + CLEAN_TEXT + ", ' ')) AS word, aspect, category, "
    + "lower(sentiment) AS sentiment FROM records WHERE review IS NOT NULL) "
    + r"WHERE regexp_matches(word, '[^\x00-\x20]'))"
)

TOKENS = (
    STOPWORDS
    + ", "
    + RAW_TOKENS
    + ", tokens AS (SELECT * FROM raw_tokens WHERE word NOT IN (SELECT word FROM stops))"
)

# Exact sum of ratings in millionths, and two decimals of sum / n rounded half-up from it.
MICROS_SUM = "sum(CAST(round(rating * 1000000) AS HUGEINT))"


def exact_fixed2(s: str, n: str) -> str:
    h = f"((2 * abs({s}) + 10000 * {n}) // (20000 * {n}))"
    return (
        f"CASE WHEN {n} IS NULL OR {n} = 0 THEN NULL ELSE "
        f"(CASE WHEN {s} < 0 THEN '-' ELSE '' END) || CAST({h} // 100 AS VARCHAR) || '.' || "
        f"lpad(CAST({h} % 100 AS VARCHAR), 2, '0') END"
    )
