"""Chill-unit reports built on the daily chill fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldcast.functions.calendar import season_start
from fieldcast.operators.joins import broadcast_if_small
from fieldcast.sources.schemas import LOCATION_KEY

# Chill units a location must collect in one season (the requirement date report).
CHILL_REQUIREMENT = 200.0
# Chill units that the outlook waits for.
OUTLOOK_REQUIREMENT = 100.0


def _fact_dates(fact: DataFrame, dates: DataFrame) -> DataFrame:
    # The date dimension grows with the calendar span only, so it is broadcast.
    return fact.join(F.broadcast(dates), "date_id")


def monthly_chill_units(fact: DataFrame, locations: DataFrame, dates: DataFrame) -> DataFrame:
    """Chill units per location and calendar month; months without fact rows are absent.

    Months are summed on the location id first, so the location dimension
    joins one row per location-month.
    """
    months = (
        _fact_dates(fact, dates)
        .groupBy("location_id", "year", "month")
        .agg(F.count(F.lit(1)).alias("days"), F.sum("total_chill_units").alias("chill_units"))
    )
    loc = broadcast_if_small(locations.select("location_id", "location_name", "latitude", "longitude"))
    return months.join(loc, "location_id").select(
        "location_id", "location_name", "latitude", "longitude", "year", "month", "days", "chill_units"
    )


def cumulative_chill_season(fact: DataFrame, dates: DataFrame, start_month: int = 11, start_day: int = 1) -> DataFrame:
    """Running chill units per location through each dormancy season, day by day.

    The window is partitioned by location and season, so one task holds at
    most a season of days for one location.
    """
    rows = _fact_dates(fact, dates).select(
        "location_id", "date", season_start(F.col("date"), start_month, start_day).alias("season_start"),
        "total_chill_units",
    )
    running = (
        Window.partitionBy("location_id", "season_start").orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.withColumn("cumulative", F.sum("total_chill_units").over(running))


def chill_requirement_date(cumulative: DataFrame, threshold: float = CHILL_REQUIREMENT) -> DataFrame:
    """First date of each location-season on which the running total reaches ``threshold``."""
    return (
        cumulative.filter(F.col("cumulative") >= threshold)
        .groupBy("location_id", "season_start")
        .agg(F.min("date").alias("reached_on"))
        .withColumn("days_to_reach", F.datediff("reached_on", "season_start").cast("int"))
    )


def seasonal_chill_totals(fact: DataFrame, dates: DataFrame, threshold: float = CHILL_REQUIREMENT,
                          start_month: int = 11, start_day: int = 1) -> DataFrame:
    """Per location and dormancy season: days with a fact row, total chill units, first and last
    date, and whether the total reached ``threshold``.

    A plain grouping by location and season, summed map-side.
    """
    rows = _fact_dates(fact, dates).withColumn("season_start", season_start(F.col("date"), start_month, start_day))
    return (
        rows.groupBy("location_id", "season_start")
        .agg(F.count(F.lit(1)).alias("days"), F.sum("total_chill_units").alias("chill_units"),
             F.min("date").alias("first_date"), F.max("date").alias("last_date"))
        .withColumn("requirement_met", F.col("chill_units") >= threshold)
    )


def chill_vs_last_season(cumulative: DataFrame) -> DataFrame:
    """Each location's running chill beside that of the same day a season earlier.

    Every row of ``cumulative`` also asks for the day one year before it (28
    February for a leap day).  The question is sorted among the rows of that
    earlier season, where the latest total up to then answers it, so one window
    over a location's season replaces a join on unequal dates.  A season without
    rows up to that day gives null.
    """
    row = F.struct("season_start", F.col("date").alias("__on"), F.lit(0).alias("__asks"),
                   F.col("cumulative").alias("__total"))
    question = F.struct(F.add_months("season_start", -12).alias("season_start"), F.add_months("date", -12).alias("__on"),
                        F.lit(1).alias("__asks"), F.lit(None).cast("double").alias("__total"))
    rows = cumulative.select("location_id", "date", "cumulative", F.explode(F.array(row, question)).alias("__r"))
    so_far = (Window.partitionBy("location_id", "__r.season_start").orderBy("__r.__on", "__r.__asks")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    answered = rows.withColumn("previous_cumulative", F.last("__r.__total", ignorenulls=True).over(so_far))
    return answered.filter(F.col("__r.__asks") == 1).select(
        "location_id", "date", F.add_months("__r.season_start", 12).alias("season_start"), "cumulative",
        F.col("__r.__on").alias("previous_date"), "previous_cumulative",
        (F.col("cumulative") - F.col("previous_cumulative")).alias("difference"))


def chill_outlook(observed_days: DataFrame, forecast_days: DataFrame, requirement: float = OUTLOOK_REQUIREMENT) -> DataFrame:
    """This season's chill so far, what the forecast adds, and the day the requirement is reached.

    Both inputs hold one total per location and day, of this season's observed days
    and of the forecast days after them.  Locations without a forecast are left
    out.  ``reached_on`` is null when the forecast ends below ``requirement``.
    """
    days = observed_days.withColumn("__forecast", F.lit(False)).unionByName(
        forecast_days.withColumn("__forecast", F.lit(True)))
    so_far = (Window.partitionBy(*LOCATION_KEY).orderBy("date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = days.withColumn("__total", F.sum("total_chill_units").over(so_far))

    def chill(of_forecast: bool) -> Column:
        return F.sum(F.when(F.col("__forecast") == of_forecast, F.col("total_chill_units")).otherwise(0.0))

    return running.groupBy(*LOCATION_KEY).agg(
        F.count_if(~F.col("__forecast")).alias("observed_days"),
        chill(False).alias("observed_chill"), chill(True).alias("forecast_chill"),
        F.sum("total_chill_units").alias("projected_chill"),
        F.min(F.when(F.col("__total") >= requirement, F.col("date"))).alias("reached_on"),
        F.max("__forecast").alias("__has_forecast"),
    ).filter("__has_forecast").drop("__has_forecast")
