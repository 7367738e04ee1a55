"""Strict parsing of the incident log's wall-clock start times."""

from pyspark.sql import Column, functions as F

# Text must have exactly this shape, yyyy-MM-dd HH:mm:ss, before it is parsed.
START_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def start_time_is_valid(text: Column | str) -> Column:
    """True when the text is exactly ``yyyy-MM-dd HH:mm:ss`` naming a real time."""
    t = F.col(text) if isinstance(text, str) else text
    return t.rlike(START_TIME_PATTERN) & t.try_cast("timestamp_ntz").isNotNull()


def parse_start_time(text: Column | str) -> Column:
    """Wall-clock text to ``timestamp_ntz``; null, empty or malformed text gives null.

    Text of the right shape is cast, which is much faster than parsing by a format.  A bad value
    never raises under ANSI mode and the result never depends on the session time zone.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(START_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def ntz_as_utc(ts: Column | str) -> Column:
    """Read a wall-clock ``timestamp_ntz`` as a UTC instant (``timestamp``)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
        F.second(c).cast("decimal(8,6)"), F.lit("UTC"))
