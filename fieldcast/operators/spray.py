"""Spraying reports: advice on any readings, first ideal hours, windows, changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldcast.functions import rules
from fieldcast.functions.ordering import newest_first, oldest_first
from fieldcast.operators.joins import broadcast_if_small
from fieldcast.sources.schemas import LOCATION_KEY, READING_COLUMNS

HOUR_KEY = [*LOCATION_KEY, "weather_time"]
GOOD_CLASSES = ["ideal", "caution"]


def with_advice(readings: DataFrame) -> DataFrame:
    """Add ``spray_class`` and ``reason`` codes from wind and rain."""
    return readings.withColumn("spray_class", rules.spray_class()).withColumn("reason", rules.spray_reason())


def spray_advice_all_hours(latest_forecast: DataFrame) -> DataFrame:
    """Advice on the best-known forecast of every location-hour."""
    return with_advice(latest_forecast).select(
        *HOUR_KEY, "inserted_at", "windspeed", "precipitation", "spray_class", "reason"
    )


def spray_advice_history(observed: DataFrame) -> DataFrame:
    """Retrospective advice on every observed location-hour."""
    return with_advice(observed).select(*HOUR_KEY, "windspeed", "precipitation", "spray_class", "reason")


def first_ideal_spray_hour(staged_forecast: DataFrame) -> DataFrame:
    """Earliest ideal hour of each location in the staged horizon.

    The minimum of a struct led by the (unique) hour is taken with partial
    aggregation, so no location's hours are gathered in one place.
    """
    ideal = staged_forecast.filter(rules.spray_class() == "ideal")
    first = ideal.groupBy(*LOCATION_KEY).agg(
        F.min(F.struct("weather_time", "temperature", "windspeed", "precipitation")).alias("f")
    )
    return first.select(*LOCATION_KEY, "f.weather_time", "f.temperature", "f.windspeed", "f.precipitation")


def spray_windows(staged_forecast: DataFrame) -> DataFrame:
    """Maximal runs of consecutive good (ideal or caution) hours per location.

    A run breaks where the previous good hour is not exactly one hour
    earlier, which covers both missing and not-good hours.  Hour arithmetic
    is on wall-clock time, so no time zone shifts it.
    """
    good = with_advice(staged_forecast).filter(F.col("spray_class").isin(GOOD_CLASSES))
    by_time = Window.partitionBy(*LOCATION_KEY).orderBy("weather_time")
    prev = F.lag("weather_time").over(by_time)
    starts = good.withColumn(
        "__start", F.when(prev.isNull() | (prev != F.col("weather_time") - F.expr("INTERVAL 1 HOUR")), 1).otherwise(0)
    )
    runs = starts.withColumn("__run", F.sum("__start").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*LOCATION_KEY, "__run").agg(
        F.min("weather_time").alias("window_start"),
        F.max("weather_time").alias("window_end"),
        F.count(F.lit(1)).alias("hours"),
        F.sum(F.when(F.col("spray_class") == "ideal", 1).otherwise(0)).cast("long").alias("ideal_hours"),
    ).drop("__run")


def spray_class_changes(raw_forecast: DataFrame) -> DataFrame:
    """Location-hours whose spray class differs between first and latest revision.

    Exact copies are folded first, so each hour's group holds at most one
    row per distinct revision.
    """
    rows = raw_forecast.filter(
        F.col("temperature").isNotNull() & F.col("weather_time").isNotNull() & F.col("inserted_at").isNotNull()
    ).select(*READING_COLUMNS).distinct()
    hour = Window.partitionBy(*HOUR_KEY)
    ranked = (
        rows.withColumn("__cls", rules.spray_class())
        .withColumn("__first", F.row_number().over(hour.orderBy(*oldest_first())))
        .withColumn("__last", F.row_number().over(hour.orderBy(*newest_first())))
    )
    per_hour = ranked.groupBy(*HOUR_KEY).agg(
        F.max(F.when(F.col("__first") == 1, F.col("__cls"))).alias("first_class"),
        F.max(F.when(F.col("__last") == 1, F.col("__cls"))).alias("latest_class"),
        F.countDistinct("inserted_at").alias("revisions"),
    )
    return per_hour.filter((F.col("revisions") >= 2) & (F.col("first_class") != F.col("latest_class")))


def spray_advice_verification(raw_forecast: DataFrame, observed: DataFrame) -> DataFrame:
    """How often each forecast advice met each advice of the observed weather, by lead day.

    Of the forecasts a location-hour got on one day the latest counts, so a
    repeated load changes nothing.  ``observed`` holds one row per location-hour;
    hours without one are left out, and so are forecasts of past days.
    """
    lead_day = F.datediff(F.to_date("weather_time"), F.to_date("inserted_at"))
    rows = raw_forecast.filter(
        F.col("temperature").isNotNull() & F.col("weather_time").isNotNull() & F.col("inserted_at").isNotNull()
    ).withColumn("lead_day", lead_day).filter(F.col("lead_day") >= 0)
    latest = Window.partitionBy(*HOUR_KEY, "lead_day").orderBy(*newest_first())
    forecasts = rows.withColumn("__nth", F.row_number().over(latest)).filter(F.col("__nth") == 1).select(
        *HOUR_KEY, "lead_day", rules.spray_class().alias("forecast_class"))
    seen = observed.select(*HOUR_KEY, rules.spray_class().alias("observed_class"))
    return forecasts.join(seen, HOUR_KEY).groupBy("lead_day", "forecast_class", "observed_class").agg(
        F.count(F.lit(1)).alias("hours"))


def spray_hours_by_day(fact: DataFrame, locations: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact hours per location, date and stored spray label.

    Counted on the ids first; the dimensions join the small counts.
    """
    counts = fact.groupBy("location_id", "date_id", "spray_application").agg(F.count(F.lit(1)).alias("hours"))
    loc = broadcast_if_small(locations.select("location_id", "location_name", "latitude", "longitude"))
    return (
        counts.join(F.broadcast(dates.select("date_id", "date")), "date_id")
        .join(loc, "location_id")
        .select("location_name", "latitude", "longitude", "date", "spray_application", "hours")
    )


def spray_outlook_by_day(staged_forecast: DataFrame) -> DataFrame:
    """Per location and day of the horizon: hours, ideal and good hours, the first good
    hour and the longest run of consecutive good hours within the day.

    Windows are partitioned by location and day, so each holds at most a
    day's hours.  A run counts only hours exactly one hour apart.
    """
    rows = with_advice(staged_forecast).select(
        *LOCATION_KEY, "weather_time", F.to_date("weather_time").alias("date"),
        F.col("spray_class").isin(GOOD_CLASSES).alias("__good"),
        (F.col("spray_class") == "ideal").alias("__ideal"),
    )
    day = Window.partitionBy(*LOCATION_KEY, "date").orderBy("weather_time")
    prev_time = F.lag("weather_time").over(day)
    prev_good = F.lag("__good").over(day)
    starts = rows.withColumn(
        "__start",
        (F.col("__good") & (prev_time.isNull() | ~prev_good
                            | (prev_time != F.col("weather_time") - F.expr("INTERVAL 1 HOUR")))).cast("int"),
    )
    runs = starts.withColumn("__run", F.sum("__start").over(day.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.withColumn(
        "__len", F.sum(F.col("__good").cast("int")).over(Window.partitionBy(*LOCATION_KEY, "date", "__run")))
    return runs.groupBy(*LOCATION_KEY, "date").agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum(F.col("__ideal").cast("long")).alias("ideal_hours"),
        F.sum(F.col("__good").cast("long")).alias("good_hours"),
        F.min(F.when(F.col("__good"), F.col("weather_time"))).alias("first_good_hour"),
        F.coalesce(F.max(F.when(F.col("__good"), F.col("__len"))), F.lit(0)).cast("long").alias("longest_good_run"),
    )
