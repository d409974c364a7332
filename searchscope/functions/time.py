"""Calendar and time-of-day features of wall-clock timestamps.

All inputs are TIMESTAMP_NTZ values taken as stored, so no session time zone
shifts a bucket.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export text form of a timestamp: always six fraction digits.
# ISO text form used in topic messages.


def wall_clock(value) -> Column:
    """A TIMESTAMP_NTZ literal for a naive datetime, built from its text so that
    neither the Python process's nor the session's time zone shifts it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_of_week(c: Column) -> Column:
    """1 is Sunday, 7 is Saturday; null stays null."""
    return F.dayofweek(c)


def hour_of_day(c: Column) -> Column:
    return F.hour(c)


def is_weekend(c: Column) -> Column:
    """True on Saturday and Sunday; false otherwise, including for null."""
    return F.coalesce(F.dayofweek(c).isin(1, 7), F.lit(False))


def time_period(c: Column) -> Column:
    """Night 0-5, Morning 6-11, Afternoon 12-17, Evening otherwise (null too)."""
    h = F.hour(c)
    return (F.when(h < 6, "Night").when(h < 12, "Morning")
            .when(h < 18, "Afternoon").otherwise("Evening"))


def activity_date(c: Column) -> Column:
    return F.to_date(c)


def activity_month(c: Column) -> Column:
    return F.month(F.to_date(c))


def percent_text(numerator: Column, denominator) -> Column:
    """``numerator / denominator * 100`` as text with exactly two decimals."""
    ratio = numerator.cast("double") / denominator
    return F.format_string("%.2f", ratio * F.lit(100.0))


def activeness(days: Column, denominator=30) -> Column:
    """Active days over a fixed base, as a two-decimal percentage; never capped."""
    return percent_text(days, F.lit(float(denominator)) if isinstance(denominator, (int, float))
                        else denominator)


def days_in_month(c: Column) -> Column:
    return F.dayofmonth(F.last_day(c))


def with_date_parts(df, column: str = "createdat"):
    """Add ``year``, ``month`` and ``day`` of a timestamp's calendar date."""
    d = F.to_date(F.col(column))
    return df.withColumns({"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)})


def parse_timestamp(c: Column) -> Column:
    """ISO or space-separated text with 0 to 6 fraction digits; null when unreadable."""
    return c.try_cast("timestamp_ntz")


def format_timestamp(c: Column) -> Column:
    """Export text with six fraction digits, as the clock showed it in any time zone."""
    text = c.cast("string")
    return F.rpad(F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0")


def export_folder_name(run_date: Column) -> Column:
    """Folder ``t<month>`` with an unpadded month number."""
    return F.format_string("t%d", F.month(run_date))


def export_file_stem(run_date: Column, kind: str = "daily") -> Column:
    """``yyyyMMdd`` of the run date, with ``_full_load`` for snapshots."""
    stem = F.date_format(run_date, "yyyyMMdd")
    return F.concat(stem, F.lit("_full_load")) if kind == "full" else stem


def previous_month(c: Column) -> Column:
    """Month number before the date's month; January rolls back to 12."""
    return F.month(F.add_months(c, -1))


def with_ingest_time(df, now=None, column: str = "cassandra_timestamp"):
    """Stamp rows with their arrival time: the micro-batch or query clock, or ``now``."""
    stamp = F.localtimestamp() if now is None else wall_clock(now)
    return df.withColumn(column, stamp)
