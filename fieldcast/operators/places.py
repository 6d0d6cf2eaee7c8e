"""Places: the names they carried, and the weather of missing hours from places nearby."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldcast.sources.schemas import LOCATION_KEY

EARTH_KM = 6371.0
NEAR_KM = 100.0
ESTIMATED = ["temperature", "humidity", "windspeed"]


def name_history(raw_history: DataFrame) -> DataFrame:
    """Which name each place carried when, with the number of loads in each period.

    A place is an exact pair of coordinates, and its name at a load the first in code-point order of
    those that the load gives.  Rows shrink to one a load in every task before the shuffle, so
    windows see loads, not readings.
    """
    place = ["latitude", "longitude"]
    loads = raw_history.groupBy(*place, "inserted_at").agg(F.min("city").alias("location_name"))
    by_time = Window.partitionBy(*place).orderBy("inserted_at")
    renamed = ~F.col("location_name").eqNullSafe(F.lag("location_name").over(by_time)) | (F.row_number().over(by_time) == 1)
    periods = loads.withColumn("__renamed", renamed.cast("int")).withColumn("__period", F.sum("__renamed").over(by_time))
    periods = periods.groupBy(*place, "__period").agg(
        F.first("location_name").alias("location_name"), F.min("inserted_at").alias("valid_from"), F.count(F.lit(1)).alias("loads"))
    valid_to = F.lead("valid_from").over(Window.partitionBy(*place).orderBy("valid_from"))
    return periods.select(*place, "location_name", "valid_from", valid_to.alias("valid_to"), "loads")


def distance_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    h = half(latitude, other_latitude) + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * half(longitude, other_longitude)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cube(latitude: str, longitude: str, within_km: float) -> list[Column]:
    """``x``, ``y`` and ``z`` of the cube, ``within_km`` wide, that a place lies in."""
    up, around = F.radians(latitude), F.radians(longitude)
    axes = (F.cos(up) * F.cos(around), F.cos(up) * F.sin(around), F.sin(up))
    return [F.floor(a * EARTH_KM / within_km).alias(c) for a, c in zip(axes, "xyz")]


def neighbours(locations: DataFrame, within_km: float = NEAR_KM) -> DataFrame:
    """Every location with each other one at most ``within_km`` away: ``near_*`` columns and ``distance``.

    Space is cut into cubes of that width, so neighbours lie in the same cube or one beside it; poles and
    the date line need no special case.  Each location is looked up in 27 cubes, and only those pairs are measured.
    """
    placed = locations.select(*LOCATION_KEY, *_cube("latitude", "longitude", within_km))
    steps = F.explode(F.expr("flatten(flatten(transform(sequence(-1, 1), i -> transform(sequence(-1, 1), j -> "
                             "transform(sequence(-1, 1), k -> struct(x + i as x, y + j as y, z + k as z))))))"))
    asked = placed.select(*LOCATION_KEY, steps.alias("cube")).select(*LOCATION_KEY, "cube.*")
    near = placed.select(*(F.col(c).alias(f"near_{c}") for c in LOCATION_KEY), "x", "y", "z")
    distance = distance_km(*(F.col(c) for c in ("latitude", "longitude", "near_latitude", "near_longitude")))
    itself = F.lit(True)
    for c in LOCATION_KEY:
        itself = itself & F.col(c).eqNullSafe(F.col(f"near_{c}"))
    return (asked.join(near, ["x", "y", "z"]).filter(~itself).withColumn("distance", distance)
            .filter(F.col("distance") <= within_km).drop("x", "y", "z"))


def missing_hours(observed: DataFrame) -> DataFrame:
    """Full clock hours between the first and the last row of each location that have no row."""
    span = observed.groupBy(*LOCATION_KEY).agg(F.min("weather_time").alias("first"), F.max("weather_time").alias("last"))
    first = F.date_trunc("hour", F.col("first") + F.expr("INTERVAL 59 MINUTES 59.999999 SECONDS")).cast("timestamp_ntz")
    hours = F.when(first <= F.col("last"), F.sequence(first, F.col("last"), F.expr("INTERVAL 1 HOUR")))
    due = span.select(*LOCATION_KEY, F.explode(hours).alias("weather_time"))
    return due.join(observed.select(*LOCATION_KEY, "weather_time"), [*LOCATION_KEY, "weather_time"], "left_anti")


def cubes_with_neighbours(locations: DataFrame, within_km: float = NEAR_KM) -> DataFrame:
    """For each location that has neighbours, ``cubes``: those they lie in, 27 at most however many neighbours there are."""
    cube = F.struct(*_cube("near_latitude", "near_longitude", within_km))
    return neighbours(locations, within_km).groupBy(*LOCATION_KEY).agg(F.collect_set(cube).alias("cubes"))


def estimate_missing_hours(observed: DataFrame, within_km: float = NEAR_KM) -> DataFrame:
    """Missing hours with the mean weather of the neighbours that reported them, nearer ones weighing more.

    ``observed`` holds one row per location and hour and is read several times, so it should be stored.  A missing
    hour meets the readings of that hour cube by cube, where each task sums up what it finds.  Shuffles thus
    carry a few rows for each missing hour, not one for each of its neighbours.
    """
    around = cubes_with_neighbours(observed.select(*LOCATION_KEY).distinct(), within_km)
    asked = missing_hours(observed).join(around, LOCATION_KEY, "left").select(
        *LOCATION_KEY, "weather_time", F.explode_outer("cubes").alias("cube")).select(*LOCATION_KEY, "weather_time", "cube.*")
    seen = observed.filter(F.col("city").isNotNull()).select(
        *(F.col(c).alias(f"near_{c}") for c in LOCATION_KEY), F.col("weather_time").alias("near_time"), *ESTIMATED,
        *(c.alias(f"near_{n}") for c, n in zip(_cube("latitude", "longitude", within_km), "xyz")))
    distance = distance_km(*(F.col(c) for c in ("latitude", "longitude", "near_latitude", "near_longitude")))
    other = F.lit(False)
    for c in LOCATION_KEY:
        other = other | (F.col(c) != F.col(f"near_{c}"))
    met = F.col("weather_time") == F.col("near_time")
    for c in "xyz":
        met = met & (F.col(c) == F.col(f"near_{c}"))
    pairs = asked.join(seen, met & other & (distance <= within_km), "left")
    weight = 1 / (1 + F.col("distance"))

    def mean(c: str) -> Column:
        # Rounding must not carry a mean beyond the values it comes from.
        value = F.sum(F.col(c) * weight) / F.sum(F.when(F.col(c).isNotNull(), weight))
        return F.when(value.isNotNull(), F.greatest(F.least(value, F.max(c)), F.min(c))).alias(c)

    return pairs.withColumn("distance", distance).groupBy(*LOCATION_KEY, "weather_time").agg(
        F.count("near_time").alias("neighbours"), *(mean(c) for c in ESTIMATED))
