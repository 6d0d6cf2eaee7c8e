"""Climate profile: temperature and rain of each location by hour of day, month, season and overall."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.functions.calendar import season_start
from fieldcast.sources.schemas import LOCATION_KEY

LEVELS = ("hour", "month", "season")


def climate_profile(observed: DataFrame) -> DataFrame:
    """Every level of the profile from one pass over ``observed``, which holds one row per location and hour.

    Readings are first summed up per location, season, month and hour of day; the levels are grouping sets over
    those few rows.  A season is named by the year in which it starts.
    """
    parts = {"hour": F.hour("weather_time"), "month": F.month("weather_time"), "season": F.year(season_start(F.to_date("weather_time")))}
    cells = observed.groupBy(*LOCATION_KEY, *(p.cast("int").alias(n) for n, p in parts.items())).agg(
        F.count(F.lit(1)).alias("hours"), F.sum("temperature").alias("warmth"), F.min("temperature").alias("coldest"),
        F.max("temperature").alias("warmest"), F.sum("precipitation").alias("rain"))
    sets = [[F.col(c) for c in (*LOCATION_KEY, *level)] for level in ((LEVELS[0],), (LEVELS[1],), (LEVELS[2],), ())]
    grouped = cells.groupingSets(sets, *LOCATION_KEY, *LEVELS).agg(
        *(F.grouping(n).alias(f"without_{n}") for n in LEVELS), F.sum("hours").alias("hours"), F.sum("warmth").alias("warmth"),
        F.min("coldest").alias("min_temperature"), F.max("warmest").alias("max_temperature"), F.sum("rain").alias("total_precipitation"))
    level = F.lit("all")
    for n in LEVELS:
        level = F.when(F.col(f"without_{n}") == 0, n).otherwise(level)
    return grouped.select(*LOCATION_KEY, level.alias("level"), F.coalesce(*LEVELS).alias("period"), "hours",
                          (F.col("warmth") / F.col("hours")).alias("mean_temperature"), "min_temperature", "max_temperature", "total_precipitation")
