"""Small column helpers: arrays, crawl time strings, epoch arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Crawl times are stored as text in this layout; it sorts like time.
CRAWL_FORMAT = "yyyy-MM-dd HH:mm:ss"
CRAWL_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_non_null(array) -> Column:
    """First non-null element of an array column; null when there is none."""
    return F.get(F.filter(_col(array), lambda x: x.isNotNull()), 0)


def parse_crawl_time(c) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text to a timestamp; null when the text is not valid."""
    c = _col(c)
    return F.when(c.rlike(CRAWL_PATTERN), F.try_to_timestamp(c, F.lit(CRAWL_FORMAT)))


def crawl_day(c) -> Column:
    """Date part of a crawl time text; null when the text is not a valid time."""
    return F.to_date(parse_crawl_time(c))


def to_crawl_text(ts) -> Column:
    """Timestamp to crawl time text, truncated to the second."""
    return F.date_format(_col(ts), CRAWL_FORMAT)


def epoch_micros(ts) -> Column:
    """Microseconds since the epoch of a timestamp (UTC session)."""
    return F.unix_micros(_col(ts).cast("timestamp"))
