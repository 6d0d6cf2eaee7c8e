"""Sketch-based monitors stay within their stated error of the exact answer."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from conftest import data_dir
from fieldcast.operators import approx, staging
from fieldcast.sources import tables


def test_hours_per_city_within_five_percent(spark):
    raw = tables.hourly_weather(spark, data_dir("odd"))
    got = {r.city: (r.rows, r.hours) for r in approx.approx_hours_per_city(raw).collect()}
    exact = raw.filter(F.col("weather_time").isNotNull()).groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("latitude", "longitude", "weather_time").alias("hours"),
    ).collect()
    assert len(got) == len(exact)
    for r in exact:
        rows, hours = got[r.city]
        assert rows == r.rows
        assert abs(hours - r.hours) <= 0.05 * r.hours


def test_quantiles_are_observed_values_of_the_right_rank(spark):
    stg = staging.stg_hourly_weather(tables.hourly_weather(spark, data_dir("odd")))
    temps = {}
    for r in stg.select("city", "latitude", "longitude", "temperature").collect():
        temps.setdefault((r.city, r.latitude, r.longitude), []).append(r.temperature)
    for r in approx.approx_temperature_quantiles(stg).collect():
        values = sorted(temps[(r.city, r.latitude, r.longitude)], key=lambda t: (math.isnan(t), t))
        n = len(values)
        assert r.readings == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v or (math.isnan(x) and math.isnan(v))]
            assert ranks, "a returned value must occur"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_heavy_cities(spark):
    raw = tables.hourly_weather(spark, data_dir("odd"))
    n = raw.count()
    exact = {r.city: r[1] for r in raw.groupBy("city").count().collect()}
    got = {r.city: (r.rows, r.share) for r in approx.heavy_cities(raw).collect()}
    for city, rows in exact.items():
        if rows >= 0.01 * n:
            assert city in got
        if rows < 0.005 * n:
            assert city not in got
    for city, (rows, share) in got.items():
        assert abs(rows - exact[city]) <= 0.001 * n and abs(share - rows / n) < 1e-12
