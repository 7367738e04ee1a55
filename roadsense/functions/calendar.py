"""Calendar features and the weekend and peak-hour flags."""

from pyspark.sql import Column, functions as F

# Full English day names, Monday first; their position is the ISO day number.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
WEEKEND_DAYS = ["Saturday", "Sunday"]
# Training counts 7-10 and 17-20 as peak; serving and the dashboard start at 8.
TRAIN_PEAK_HOURS = [7, 8, 9, 10, 17, 18, 19, 20]
SERVE_PEAK_HOURS = [8, 9, 10, 17, 18, 19, 20]


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def hour_of(ts) -> Column:
    return F.hour(_c(ts))


def day_name_of(ts) -> Column:
    """Full English day name (``Monday``); Spark's ``dayname`` abbreviates."""
    return F.date_format(_c(ts), "EEEE")


def month_name_of(ts) -> Column:
    """Full English month name (``January``)."""
    return F.date_format(_c(ts), "MMMM")


def day_number_of(ts) -> Column:
    """ISO day of week: 1 for Monday .. 7 for Sunday."""
    return (F.weekday(_c(ts)) + 1).cast("int")


def weekend_flag(day_name, trim: bool = False) -> Column:
    """1 when the day name is exactly Saturday or Sunday, else 0 (null gives 0)."""
    d = _c(day_name)
    if trim:
        d = F.trim(d)
    return F.when(d.isin(*WEEKEND_DAYS), 1).otherwise(0).cast("int")


def peak_flag(hour, hours=TRAIN_PEAK_HOURS) -> Column:
    """1 when the hour is one of ``hours``, else 0 (null gives 0)."""
    return F.when(_c(hour).isin(*hours), 1).otherwise(0).cast("int")
