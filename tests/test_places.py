"""Names of places, neighbours and estimates, rain spells and spoiled windows, worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

from fieldcast.operators import climate, places, rain
from fieldcast.sources.schemas import READING

DAY = dt.datetime(2026, 12, 3)


def _hour(n):
    return DAY + dt.timedelta(hours=n)


def _reading(city, n, temperature=10.0, rain_mm=0.0, at=(1.0, 1.0), loaded=DAY):
    return (city, *at, _hour(n), temperature, 3.0, 50.0, 1010.0, 0.0, rain_mm, loaded)


def test_a_name_that_comes_back_opens_a_new_period(spark):
    rows = [_reading(name, 0, loaded=_hour(24 * i)) for i, name in enumerate(["Farm", "Farm", "farm", "Farm"])]
    rows += [_reading("Farm", 1, loaded=_hour(48)), _reading("Zoo", 1)]  # in one load, the first name in order counts
    got = sorted(tuple(r)[2:] for r in places.name_history(spark.createDataFrame(rows * 2, READING)).collect())
    assert got == [("Farm", DAY, None, 4)]
    rows = [r for r in rows if r[10] != _hour(48) or r[0] == "farm"]
    got = sorted((tuple(r)[2:] for r in places.name_history(spark.createDataFrame(rows, READING)).collect()), key=lambda r: r[1])
    assert got == [("Farm", DAY, _hour(48), 2), ("farm", _hour(48), _hour(72), 1), ("Farm", _hour(72), None, 1)]


def test_neighbours_as_by_comparing_all(spark):
    rng = random.Random(1)
    at = [(rng.uniform(-1, 1) + lat, rng.uniform(-1, 1) + lon) for lat, lon in ((30, 31), (0, 179.5), (89.5, 0), (-60, 12)) for _ in range(25)]
    at += [(89.7, 170.0), (0.1, -179.9), at[0]]
    spots = [(f"c{i}", *x) for i, x in enumerate(at)]

    def km(a, b):
        (la, oa), (lb, ob) = (map(math.radians, x) for x in (a, b))
        return 6371 * math.acos(min(1, math.sin(la) * math.sin(lb) + math.cos(la) * math.cos(lb) * math.cos(oa - ob)))

    want = {(a[0], b[0]) for a in spots for b in spots if a != b and km(a[1:], b[1:]) <= 100}
    got = places.neighbours(spark.createDataFrame(spots, "city string, latitude double, longitude double")).collect()
    assert len(got) == len(want) and {(r.city, r.near_city) for r in got} == want


def test_missing_hours_take_their_neighbours_weather(spark):
    rows = [_reading("A", 0), _reading("A", 4), _reading("B", 1, 20.0), _reading("B", 2, float("nan")), _reading("C", 1, 30.0, at=(1.0, 1.5)),
            _reading("far", 3, 0.0, at=(40.0, 1.0))]
    got = {r.weather_time: r for r in places.estimate_missing_hours(spark.createDataFrame(rows, READING)).collect()}
    assert sorted(got) == [_hour(1), _hour(2), _hour(3)] and {r.city for r in got.values()} == {"A"}
    far = 1 / (1 + 2 * 6371 * math.asin(math.cos(math.radians(1)) * math.sin(math.radians(0.25))))
    assert got[_hour(1)].neighbours == 2 and abs(got[_hour(1)].temperature - (20 + 30 * far) / (1 + far)) < 1e-9
    assert math.isnan(got[_hour(2)].temperature) and got[_hour(2)].humidity == 50.0
    assert tuple(got[_hour(3)])[4:] == (0, None, None, None)


def test_many_neighbours_share_a_few_cubes(spark):
    spots = [(f"c{i}", 30.0 + i / 1000, 31.0) for i in range(60)] + [("far", 40.0, 1.0)]
    got = places.cubes_with_neighbours(spark.createDataFrame(spots, "city string, latitude double, longitude double")).collect()
    assert len(got) == 60 and all(len(r.cubes) <= 4 for r in got)
    rows = [_reading(c, n, float(i), at=at) for i, (c, *at) in enumerate(spots) for n in range(3) if (i, n) != (7, 1)]
    (r,) = places.estimate_missing_hours(spark.createDataFrame(rows, READING)).collect()
    assert (r.city, r.weather_time, r.neighbours) == ("c7", _hour(1), 59) and 0 < r.temperature < 59


def test_spells_and_the_windows_they_spoil(spark):
    wet = [(0, 1.0), (3, 2.0), (7, 4.0), (8, float("nan")), (9, None), (10, 0.5)]
    spells = rain.rain_spells(spark.createDataFrame([_reading("A", n, rain_mm=r) for n, r in wet], READING))
    assert sorted(tuple(r)[3:] for r in spells.collect()) == [
        (_hour(0), _hour(3), 2, 3.0, 2.0), (_hour(7), _hour(10), 2, 4.5, 4.0)]
    windows = spark.createDataFrame(
        [("A", 1.0, 1.0, _hour(-30), _hour(-7), 24), ("A", 1.0, 1.0, _hour(-6), _hour(-5), 2), ("A", 1.0, 1.0, _hour(2), _hour(30), 29)],
        "city string, latitude double, longitude double, window_start timestamp_ntz, window_end timestamp_ntz, hours bigint")
    got = sorted((r.window_start, r.spell_start, r.lost_hours) for r in rain.rained_out_windows(windows, spells).collect())
    assert got == [(_hour(-6), _hour(0), 2), (_hour(2), _hour(0), 2), (_hour(2), _hour(7), 9)]


def test_levels_of_the_climate_profile(spark):
    rows = [_reading("A", 0, 10.0, 1.0), _reading("A", 24, 20.0, None), _reading("A", -24 * 60, 0.0, None)]  # the last in October
    got = {(r.level, r.period): tuple(r)[5:] for r in climate.climate_profile(spark.createDataFrame(rows, READING)).collect()}
    assert got == {("hour", 0): (3, 10.0, 0.0, 20.0, 1.0), ("month", 12): (2, 15.0, 10.0, 20.0, 1.0), ("month", 10): (1, 0.0, 0.0, 0.0, None),
                   ("season", 2026): (2, 15.0, 10.0, 20.0, 1.0), ("season", 2025): (1, 0.0, 0.0, 0.0, None), ("all", None): (3, 10.0, 0.0, 20.0, 1.0)}
