"""Rain spells, and the spraying windows that they spoil."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldcast.sources.schemas import LOCATION_KEY

SPELL_GAP_HOURS = 3  # dry hours no longer than this don't end a spell
DRYING_HOURS = 6


def rain_spells(observed: DataFrame, gap_hours: int = SPELL_GAP_HOURS) -> DataFrame:
    """Maximal series of rainy hours of a location, each at most ``gap_hours`` after the one before.

    ``observed`` holds one row per location and hour.  Dry, unknown and NaN hours are dropped in the scan.
    """
    rainy = observed.filter((F.col("precipitation") > 0) & ~F.isnan("precipitation")).select(
        *LOCATION_KEY, "weather_time", "precipitation")
    by_time = Window.partitionBy(*LOCATION_KEY).orderBy("weather_time")
    before = F.lag("weather_time").over(by_time)
    begins = before.isNull() | (F.col("weather_time") > before + F.make_dt_interval(hours=F.lit(gap_hours)))
    spells = rainy.withColumn("__begins", begins.cast("int")).withColumn(
        "__spell", F.sum("__begins").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return spells.groupBy(*LOCATION_KEY, "__spell").agg(
        F.min("weather_time").alias("spell_start"), F.max("weather_time").alias("spell_end"),
        F.count(F.lit(1)).alias("rainy_hours"), F.sum("precipitation").alias("total_precipitation"),
        F.max("precipitation").alias("peak_precipitation")).drop("__spell")


def _days(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(F.to_date(start), F.to_date(end)))


def rained_out_windows(windows: DataFrame, spells: DataFrame, drying_hours: int = DRYING_HOURS) -> DataFrame:
    """Spraying windows with each spell that fell during them or within ``drying_hours`` after an hour of theirs.

    ``lost_hours`` counts the window's hours from which the spell was that near.  Windows and spells meet on
    location and day, so no pair of intervals is compared that shares no day; a pair that shares several counts on the first.
    """
    first_lost = F.col("spell_start") - F.make_dt_interval(hours=F.lit(drying_hours))
    asked = windows.select(*LOCATION_KEY, "window_start", "window_end", F.col("hours").alias("window_hours"),
                           _days(F.col("window_start"), F.col("window_end")).alias("__day"))
    fell = spells.select(*LOCATION_KEY, "spell_start", "spell_end", first_lost.alias("__from"), _days(first_lost, F.col("spell_end")).alias("__day"))
    seconds = lambda a, b: F.timestamp_diff("SECOND", a, b)
    begin, end = F.col("window_start"), F.least("window_end", "spell_end")
    lost = F.floor(seconds(begin, end) / 3600) - F.greatest(F.ceil(seconds(begin, F.col("__from")) / 3600), F.lit(0)) + 1
    first_day = F.greatest(F.to_date("window_start"), F.to_date("__from"))
    return (asked.join(fell, [*LOCATION_KEY, "__day"]).filter(F.col("__day") == first_day)
            .withColumn("lost_hours", lost.cast("bigint")).filter(F.col("lost_hours") > 0)
            .select(*LOCATION_KEY, "window_start", "window_end", "window_hours", "spell_start", "spell_end", "lost_hours"))
