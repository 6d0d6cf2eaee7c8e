"""Incremental jobs end where a full recomputation ends, whatever the order or split."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from fieldcast.operators import staging
from fieldcast.operators.warehouse import daily_chill
from fieldcast.plans import incremental
from fieldcast.sources import tables
from fieldcast.sources.schemas import READING


def _loads(raw):
    return sorted(r[0] for r in raw.select("inserted_at").distinct().collect())


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_staging_in_steps_equals_batch(spark, tmp_path):
    raw = tables.hourly_weather(spark, data_dir("odd"))
    loads = _loads(raw)
    path = str(tmp_path / "staged")
    for cut in (loads[len(loads) // 3], loads[2 * len(loads) // 3], loads[-1]):
        incremental.stage_new_loads(raw.filter(F.col("inserted_at") <= cut), path)
    assert incremental.stage_new_loads(raw, path) == 0
    assert_same_rows(_rows(incremental.read_staged(spark, path)), _rows(staging.stg_hourly_weather(raw)))


def test_merge_in_any_order_and_again(spark, tmp_path):
    raw = tables.hourly_weather(spark, data_dir("sf0.001"))
    loads = _loads(raw)
    random.Random(7).shuffle(loads)
    path = str(tmp_path / "keyed")
    chunks = [loads[i::3] for i in range(3)]
    for chunk in chunks + chunks[:1]:
        incremental.merge_loads(raw.filter(F.col("inserted_at").isin(chunk)), path)
    expected = staging.one_per_hour(staging.stg_hourly_weather(raw))
    assert_same_rows(_rows(incremental.read_keyed(spark, path)), _rows(expected))


def test_daily_chill_in_steps_equals_full(spark, tmp_path):
    raw = tables.hourly_weather(spark, data_dir("sf0.001"))
    loads = _loads(raw)
    path = str(tmp_path / "chill")
    for cut in (loads[len(loads) // 2], loads[-1], loads[-1]):
        incremental.refresh_daily_chill(raw.filter(F.col("inserted_at") <= cut), path)
    full = daily_chill(staging.stg_hourly_weather(raw))
    assert_same_rows(_rows(incremental.read_daily_chill(spark, path)), _rows(full))


def test_a_merge_shuffles_new_rows_only_for_the_pick(spark, tmp_path, monkeypatch):
    loaded = dt.datetime(2026, 12, 4)
    rows = [("Farm", 1.0, 1.0, dt.datetime(2026, 12, 3, n), float(t), 3.0, 50.0, 1010.0, 0.0, 0.0, loaded) for n in range(3) for t in (9, 5, 5)]
    plans, pick = [], staging.one_per_hour

    def watched(candidates):
        plans.append(candidates._jdf.queryExecution().executedPlan().toString())
        return pick(candidates)

    monkeypatch.setattr(staging, "one_per_hour", watched)
    table = str(tmp_path / "hours")
    for _ in range(2):
        incremental.merge_loads(spark.createDataFrame(rows, READING), table)
        assert [r.temperature for r in incremental.read_keyed(spark, table).collect()] == [5.0] * 3
    assert "Exchange" not in plans[0]


def test_first_rows_of_a_table_are_written_once(spark, tmp_path, monkeypatch):
    """Only a merge into an existing table stores its result elsewhere first."""
    stored = []
    monkeypatch.setattr(incremental, "kept", lambda df, purpose: stored.append(purpose) or tables.kept(df, purpose))
    raw = tables.hourly_weather(spark, data_dir("sf0.001"))
    path = str(tmp_path / "keyed")
    incremental.merge_loads(raw, path)
    assert not stored
    incremental.merge_loads(raw, path)
    assert stored == ["months"]
    assert_same_rows(_rows(incremental.read_keyed(spark, path)), _rows(staging.observed_hours(raw)))
