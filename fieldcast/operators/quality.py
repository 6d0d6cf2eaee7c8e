"""Data-quality and coverage reports on raw and staged readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.operators.staging import HOUR_KEY, REQUIRED_HISTORY, with_date
from fieldcast.sources.schemas import LOCATION_KEY, READING_COLUMNS

# Raw history rows loaded this many hours or more after the hour they describe are late.
LATENESS_HOURS = 48


def _incomplete() -> F.Column:
    cond = None
    for c in REQUIRED_HISTORY:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return cond


def quarantine_incomplete_history(raw_history: DataFrame) -> DataFrame:
    """Raw rows that staging drops, each with the names of its missing columns.

    NaN is a value, so only SQL nulls send a row here.
    """
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_HISTORY])
    return raw_history.filter(_incomplete()).select(*READING_COLUMNS, missing.alias("missing"))


def raw_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table and load: rows, incomplete and repeated rows, locations, hours covered.

    Rows are first dealt out by location and hour and folded into distinct
    rows with a copy count, so scan tasks keep none in memory; every figure is
    then a sum over the folded rows.  A null load time forms its own group.
    """
    out = None
    for name, df in tables.items():
        folded = df.repartition(*HOUR_KEY).groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("__n"))
        per_load = folded.groupBy("inserted_at").agg(
            F.sum("__n").alias("rows"),
            F.sum(F.when(_incomplete(), F.col("__n")).otherwise(0)).alias("incomplete"),
            (F.sum("__n") - F.count(F.lit(1))).alias("repeated"),
            F.min("weather_time").alias("first_hour"),
            F.max("weather_time").alias("last_hour"),
        )
        locs = df.select("inserted_at", *LOCATION_KEY).distinct().groupBy("inserted_at").agg(
            F.count(F.lit(1)).alias("locations")
        )
        report = per_load.join(locs, per_load["inserted_at"].eqNullSafe(locs["inserted_at"])).select(
            F.lit(name).alias("table_name"), per_load["inserted_at"],
            F.col("rows").cast("long"), F.col("incomplete").cast("long"), F.col("repeated").cast("long"),
            F.col("locations").cast("long"), "first_hour", "last_hour",
        )
        out = report if out is None else out.unionByName(report)
    return out


def late_history_rows(raw_history: DataFrame, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Late raw rows per load and location, with the hours they cover and the worst delay."""
    late = raw_history.filter(
        F.col("weather_time").isNotNull()
        & (F.col("inserted_at") > F.col("weather_time") + F.make_dt_interval(hours=F.lit(lateness_hours)))
    )
    delay = F.expr("timestampdiff(HOUR, weather_time, inserted_at)")
    return late.groupBy("inserted_at", *LOCATION_KEY).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.min("weather_time").alias("first_hour"),
        F.max("weather_time").alias("last_hour"),
        F.max(delay).cast("long").alias("max_delay_hours"),
    )


def location_day_coverage(staged_history: DataFrame) -> DataFrame:
    """Readings, distinct hours, reloaded hours and load span per location and day.

    Counted per hour first, then per day: two partial aggregations, no
    distinct-count expansion.  On ``staging.dated_history`` neither shuffles.
    """
    per_hour = with_date(staged_history).groupBy(*LOCATION_KEY, "date", "weather_time").agg(
        F.count(F.lit(1)).alias("__n"), F.min("inserted_at").alias("__first"), F.max("inserted_at").alias("__last")
    )
    return per_hour.groupBy(*LOCATION_KEY, "date").agg(
        F.sum("__n").cast("long").alias("readings"),
        F.count(F.lit(1)).alias("hours"),
        F.sum(F.when(F.col("__n") > 1, 1).otherwise(0)).cast("long").alias("repeated_hours"),
        F.min("__first").alias("first_load"),
        F.max("__last").alias("last_load"),
    )


def daily_weather_summary(observed: DataFrame) -> DataFrame:
    """Temperature range and mean, rain total, peak wind and mean humidity per location-day."""
    return observed.groupBy(*LOCATION_KEY, F.to_date("weather_time").alias("date")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("mean_temperature"),
        F.sum("precipitation").alias("total_precipitation"),
        F.max("windspeed").alias("max_windspeed"),
        F.avg("humidity").alias("mean_humidity"),
    )


def site_list_conflicts(sites: DataFrame) -> DataFrame:
    """Coordinates listed under two or more different names across the loaders' lists."""
    located = sites.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    # Fold repeated entries before collecting, so a heavily repeated site costs one row.
    pairs = located.select("latitude", "longitude", "city", "loader").distinct()
    grouped = pairs.groupBy("latitude", "longitude").agg(
        F.sort_array(F.collect_set("city")).alias("names"),
        F.sort_array(F.collect_set("loader")).alias("loaders"),
    )
    return grouped.filter(F.size("names") >= 2)
