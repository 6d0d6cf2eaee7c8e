"""Sketch-based monitors for very large histories.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts, a
Greenwald-Khanna summary for percentiles), which aggregate partially in
every task and merge small states in the shuffle, so a hot city or
location never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.sources.schemas import LOCATION_KEY

# Relative standard deviation of the distinct-hour estimate.
HOURS_RSD = 0.01
# Percentile accuracy: the rank error is at most rows / accuracy.  A 1% rank
# error is asked for; 1,000 keeps a tenfold margin with a small sketch per location.
PERCENTILE_ACCURACY = 1_000
# City names holding at least this share of raw history rows are heavy.
HEAVY_SHARE = 0.01


def approx_temperature_quantiles(staged_history: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th temperature percentiles per location.

    Each returned value is a temperature that occurs for the location.
    """
    q = F.percentile_approx("temperature", [0.1, 0.5, 0.9], accuracy)
    agg = staged_history.groupBy(*LOCATION_KEY).agg(F.count(F.lit(1)).alias("readings"), q.alias("__q"))
    return agg.select(*LOCATION_KEY, "readings", F.col("__q")[0].alias("p10"), F.col("__q")[1].alias("p50"),
                      F.col("__q")[2].alias("p90"))


def approx_hours_per_city(raw_history: DataFrame, rsd: float = HOURS_RSD) -> DataFrame:
    """Exact rows and estimated distinct location-hours per city name."""
    rows = raw_history.filter(F.col("weather_time").isNotNull())
    hour_id = F.xxhash64("latitude", "longitude", "weather_time")
    return rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(hour_id, rsd).cast("long").alias("hours"),
    )


def heavy_cities(raw_history: DataFrame, min_share: float = HEAVY_SHARE) -> DataFrame:
    """City names holding at least ``min_share`` of the raw history rows.

    Counts per city are exact: a count aggregates to one row per city in
    every task before the shuffle, so the hot name costs nothing extra.  The
    total is a single number computed first.
    """
    total = raw_history.count()
    if total == 0:
        return raw_history.sparkSession.createDataFrame([], "city string, rows bigint, share double")
    counts = raw_history.groupBy("city").agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("rows") >= F.lit(min_share * total)).select(
        "city", "rows", (F.col("rows") / F.lit(float(total))).alias("share")
    )
