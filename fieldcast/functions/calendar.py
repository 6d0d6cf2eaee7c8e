"""Calendar columns of the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names are padded with blanks to the length of the longest one.
DAY_NAME_WIDTH = 9


def day_name(d: Column) -> Column:
    """English weekday name, capitalized, right-padded to nine characters."""
    return F.rpad(F.date_format(d, "EEEE"), DAY_NAME_WIDTH, " ")


def calendar_parts(d: Column) -> list[Column]:
    """Day, month, calendar year, quarter and ISO-8601 week of a date.

    The ISO week sits beside the calendar year, so 2027-01-01 is year 2027,
    week 53.
    """
    return [
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.weekofyear(d).alias("week_of_year"),
        day_name(d).alias("day_name"),
    ]


def midnight(d: Column) -> Column:
    """Local midnight of a date as ``timestamp_ntz`` (no zone shift)."""
    return d.cast("timestamp_ntz")


def season_start(d: Column, month: int = 11, day: int = 1) -> Column:
    """First day of the dormancy season holding date ``d``.

    A season starts on ``month``/``day`` each year; earlier dates belong to
    the season that started the year before.
    """
    this_year = F.make_date(F.year(d), F.lit(month), F.lit(day))
    return F.when(d >= this_year, this_year).otherwise(F.make_date(F.year(d) - 1, F.lit(month), F.lit(day)))
