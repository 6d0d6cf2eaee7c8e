"""Warehouse layer: location and date dimensions, spray and chill facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldcast.functions import rules
from fieldcast.functions.calendar import calendar_parts
from fieldcast.operators.joins import broadcast_if_small
from fieldcast.operators.keys import dense_ids
from fieldcast.operators.staging import with_date


def dim_location(stg_locations: DataFrame) -> DataFrame:
    """Location dimension: staged locations that carry an id.

    Ids are unique by construction, so no further de-duplication is needed.
    """
    return stg_locations.filter(F.col("location_id").isNotNull()).select(
        "location_id", "location_name", "latitude", "longitude"
    )


def staged_dates(*tables: DataFrame) -> DataFrame:
    """Distinct calendar dates of ``weather_time`` in any of ``tables``."""
    out = None
    for t in tables:
        part = t.select(F.to_date("weather_time").alias("date"))
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def dim_date(staged_history: DataFrame, staged_forecast: DataFrame) -> DataFrame:
    """Date dimension: every staged date, numbered 1..N ascending; gaps stay gaps.

    The number of dates grows with the calendar span, not with the data
    volume (a few thousand for a decade), so numbering them in one ordered
    window is cheap.
    """
    dates = staged_dates(staged_history, staged_forecast).filter(F.col("date").isNotNull())
    numbered = dates.withColumn("date_id", F.row_number().over(Window.orderBy("date")).cast("long"))
    return numbered.select("date_id", "date", *calendar_parts(F.col("date")))


def _with_location_id(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Inner join on exact name and coordinates; a null in any of them drops the row."""
    loc = broadcast_if_small(locations.select("location_id", "location_name", "latitude", "longitude"))
    cond = (
        (df["city"] == loc["location_name"])
        & (df["latitude"] == loc["latitude"])
        & (df["longitude"] == loc["longitude"])
    )
    return df.join(loc, cond, "inner").drop(loc["latitude"]).drop(loc["longitude"]).drop("location_name")


def _with_date_id(df: DataFrame, dates: DataFrame, date_col) -> DataFrame:
    """Inner join on the calendar date; the date dimension is bounded by the calendar span."""
    d = F.broadcast(dates.select(F.col("date_id"), F.col("date").alias("__date")))
    return df.join(d, date_col == d["__date"], "inner").drop("__date")


def keyed_spray_hours(staged_forecast: DataFrame, locations: DataFrame, dates: DataFrame) -> DataFrame:
    """Staged forecast hours with their dimension ids, stored advice label and reason label."""
    rows = staged_forecast.select(
        "city", "latitude", "longitude", "weather_time", "temperature", "humidity", "windspeed", "precipitation"
    )
    rows = _with_date_id(_with_location_id(rows, locations), dates, F.to_date(F.col("weather_time")))
    return rows.select(
        "location_id", "date_id", "weather_time", "temperature", "humidity", "windspeed", "precipitation",
        rules.spray_class_text(rules.spray_class()).alias("spray_application"),
        rules.spray_reason_text(rules.spray_reason()).alias("reason_spray_application"),
    )


def fact_spray_recommendation(staged_forecast: DataFrame, locations: DataFrame, dates: DataFrame) -> DataFrame:
    """Hourly spraying advice and its reason for every staged forecast hour.

    ``spray_id`` numbers the rows by location and hour.
    """
    numbered = dense_ids(keyed_spray_hours(staged_forecast, locations, dates), ["location_id", "weather_time"],
                         "spray_id")
    return numbered.select(
        "spray_id", "location_id", "date_id", "weather_time", "temperature", "humidity", "windspeed",
        "precipitation", "spray_application", "reason_spray_application",
    )


def daily_chill(readings: DataFrame) -> DataFrame:
    """Chill units per location triple and date, with the number of readings.

    Weights are summed map-side before the shuffle, so a location holding a
    large share of the rows costs one partial sum per task.
    """
    return (
        with_date(readings).groupBy("city", "latitude", "longitude", "date")
        .agg(F.sum(rules.chill_weight()).alias("__sum"), F.count(F.lit(1)).alias("hours"))
        .select("city", "latitude", "longitude", "date",
                rules.floor_at_zero("__sum").alias("total_chill_units"), "hours")
    )


def fact_chill_units(staged_history: DataFrame, locations: DataFrame, dates: DataFrame) -> DataFrame:
    """Daily chill units per location id and date id, floored at zero per day.

    Every staged row counts, so an hour staged by two loads counts twice.
    The daily sums are taken on the location triple before the dimension
    joins: the joins then see one row per location-day instead of one per
    reading.  ``chill_id`` numbers the rows by location and date.
    """
    return fact_chill_from_days(daily_chill(staged_history), locations, dates)


def keyed_chill_days(days: DataFrame, locations: DataFrame, dates: DataFrame) -> DataFrame:
    """Per-location-day chill totals (from ``daily_chill``) keyed by the dimension ids."""
    days = _with_date_id(_with_location_id(days, locations), dates, F.col("date"))
    return days.select("location_id", "date_id", "total_chill_units")


def fact_chill_from_days(days: DataFrame, locations: DataFrame, dates: DataFrame) -> DataFrame:
    """The chill fact from per-location-day totals (the output of ``daily_chill``)."""
    numbered = dense_ids(keyed_chill_days(days, locations, dates), ["location_id", "date_id"], "chill_id")
    return numbered.select("chill_id", "location_id", "date_id", "total_chill_units")
