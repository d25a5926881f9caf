"""UTC calendar parts of Unix-second timestamps, independent of the session time zone.

``year(timestamp_seconds(ts))`` follows ``spark.sql.session.timeZone``; these helpers go through
``date_from_unix_date`` (days since the epoch), which has no time zone at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_day(ts: Column | str) -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(t / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_day(ts))


def utc_month_start(ts: Column | str) -> Column:
    return F.trunc(utc_day(ts), "month")
