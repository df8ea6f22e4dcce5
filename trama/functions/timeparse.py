"""Strict parsing of posting times written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss with every field at its full digit count.
POST_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_post_time(text: Column) -> Column:
    """Timestamp for 'yyyy-MM-dd HH:mm:ss' naming a real UTC calendar time.

    Any other text, an impossible date (2024-02-30) or time (25:00:00,
    12:00:60) gives NULL instead of failing the job.
    """
    return F.when(text.rlike(POST_TIME_SHAPE), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def landing_day(path: Column) -> Column:
    """Arrival day from a landing path holding /yyyy/mm/dd/; NULL if absent."""
    found = F.regexp_extract(path, r"/([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    return F.replace(found, F.lit("/"), F.lit("-")).try_cast("date")


def period_label(year: Column, month: Column) -> Column:
    """'YYYY-MM' with a zero-padded month; NULL when either part is NULL."""
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-"),
                    F.lpad(month.cast("string"), 2, "0"))
