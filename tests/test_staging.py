"""Hand-derived staging cases: duplicates, revisions, ties, horizon bounds, locations."""

from __future__ import annotations

import datetime as dt

from fieldcast.operators import staging, warehouse
from fieldcast.sources.schemas import READING

T0 = dt.datetime(2024, 1, 20, 5)
LOAD1 = dt.datetime(2024, 1, 18, 1)
LOAD2 = dt.datetime(2024, 1, 19, 1)


def reading(city="Amber Hill", lat=10.0, lon=8.5, t=T0, temp=10.0, wind=3.0, hum=50.0, pres=1010.0, cloud=5.0,
            rain=0.0, ins=LOAD1):
    return (city, lat, lon, t, temp, wind, hum, pres, cloud, rain, ins)


def frame(spark, rows):
    return spark.createDataFrame(rows, READING)


def test_history_duplicates_and_reloads(spark):
    rows = [reading(), reading(), reading(ins=LOAD2), reading(temp=None), reading(hum=None), reading(wind=None),
            reading(t=None), reading(pres=None, cloud=None, rain=None, ins=LOAD2),
            reading(temp=float("nan"), ins=LOAD2)]
    got = staging.stg_hourly_weather(frame(spark, rows)).collect()
    assert len(got) == 4


def test_one_per_hour_latest_load_then_smallest(spark):
    rows = [reading(temp=10.0, ins=LOAD1), reading(temp=12.0, ins=LOAD2), reading(temp=11.0, ins=LOAD2),
            reading(city="Amber Hill ", temp=1.0)]
    got = sorted((r.city, r.temperature) for r in staging.one_per_hour(frame(spark, rows)).collect())
    assert got == [("Amber Hill", 11.0), ("Amber Hill ", 1.0)]


AS_OF = "2024-01-20 02:00:00"


def test_forecast_horizon_bounds(spark):
    times = [dt.datetime(2024, 1, 19, 23), dt.datetime(2024, 1, 25, 0), dt.datetime(2024, 1, 20, 0),
             dt.datetime(2024, 1, 24, 23), None]
    rows = [reading(t=t) for t in times]
    got = sorted(r.weather_time for r in staging.stg_forecast(frame(spark, rows), AS_OF).collect())
    assert got == [dt.datetime(2024, 1, 20, 0), dt.datetime(2024, 1, 24, 23)]


def pick(spark, rows):
    out = staging.stg_forecast(frame(spark, rows), AS_OF).collect()
    assert len(out) == 1 and out[0].rn == 1
    return out[0]


def test_forecast_newer_revision_wins(spark):
    assert pick(spark, [reading(temp=10.0, ins=LOAD1), reading(temp=12.0, ins=LOAD2)]).temperature == 12.0


def test_forecast_null_temperature_never_replaces(spark):
    assert pick(spark, [reading(temp=10.0, ins=LOAD1), reading(temp=None, ins=LOAD2)]).temperature == 10.0


def test_forecast_null_wind_does_not_disqualify(spark):
    assert pick(spark, [reading(temp=10.0, ins=LOAD1), reading(temp=12.0, wind=None, ins=LOAD2)]).temperature == 12.0


def test_forecast_null_load_time_counts_as_newest(spark):
    assert pick(spark, [reading(temp=10.0, ins=LOAD2), reading(temp=12.0, ins=None)]).temperature == 12.0


def test_forecast_tie_goes_to_smallest_measures(spark):
    assert pick(spark, [reading(temp=12.0, ins=LOAD2), reading(temp=10.0, ins=LOAD2)]).temperature == 10.0


def test_forecast_nan_sorts_above_numbers(spark):
    assert pick(spark, [reading(temp=float("nan"), ins=LOAD2), reading(temp=99.0, ins=LOAD2)]).temperature == 99.0


def test_forecast_other_coordinates_are_other_locations(spark):
    rows = [reading(), reading(lat=10.01)]
    assert staging.stg_forecast(frame(spark, rows), AS_OF).count() == 2


def test_location_ids(spark):
    sites = [("Yellow Field", 12.5, 7.25), ("Amber Hill", 10.0, 8.5), ("Stone Well", 11.75, 9.0), ("Long Pond", 13.0, 6.5)]
    history = frame(spark, [reading(city=c, lat=a, lon=o) for c, a, o in sites[:2]])
    forecast = frame(spark, [reading(city=c, lat=a, lon=o) for c, a, o in sites[2:]] + [reading(lon=None)])
    got = [(r.location_id, r.location_name, r.longitude)
           for r in staging.stg_locations(history, forecast).orderBy("location_id").collect()]
    assert got == [(1, "Amber Hill", 8.5), (2, "Amber Hill", None), (3, "Long Pond", 6.5), (4, "Stone Well", 9.0),
                   (5, "Yellow Field", 7.25)]


def test_null_coordinate_location_gets_no_fact_rows(spark):
    history = frame(spark, [reading(), reading(lon=None)])
    forecast = frame(spark, [])
    locations = staging.stg_locations(history, forecast)
    dates = warehouse.dim_date(history, forecast)
    fact = warehouse.fact_chill_units(history, warehouse.dim_location(locations), dates).collect()
    assert locations.count() == 2 and len(fact) == 1


def test_reloaded_day_counts_twice_unless_one_per_hour(spark):
    day = [reading(t=dt.datetime(2024, 1, 10, h), temp=5.0, ins=ins) for h in range(24) for ins in (LOAD1, LOAD2)]
    history = frame(spark, day)
    forecast = frame(spark, [])
    locations = warehouse.dim_location(staging.stg_locations(history, forecast))
    dates = warehouse.dim_date(history, forecast)
    both = warehouse.fact_chill_units(staging.stg_hourly_weather(history), locations, dates).first()
    once = warehouse.fact_chill_units(staging.one_per_hour(staging.stg_hourly_weather(history)), locations,
                                      dates).first()
    assert (both.total_chill_units, once.total_chill_units) == (48.0, 24.0)


def test_wall_clock_hours_survive_any_session_zone(spark):
    """Midnight of 2024-04-26 does not exist on Cairo clocks; as wall-clock time it stays."""
    spark.conf.set("spark.sql.session.timeZone", "Africa/Cairo")
    try:
        times = [dt.datetime(2024, 4, 26, 0), dt.datetime(2024, 4, 26, 0, 30), dt.datetime(2024, 4, 25, 23)]
        rows = [reading(t=t, ins=dt.datetime(2024, 4, 25, 1)) for t in times]
        got = sorted(r.weather_time for r in staging.stg_forecast(frame(spark, rows), "2024-04-26 02:00:00").collect())
        assert got == times[:2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
