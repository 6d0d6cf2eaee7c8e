"""The range clauses that split a JDBC read of a wall-clock time column.

No database is started here; the round trip itself needs a database every
executor can reach.
"""

from __future__ import annotations

import datetime as dt
import re

from fieldcast.sources.jdbc import time_range_clauses


def _bounds(clause: str):
    found = re.findall(r"(>=|<) \{ts '([^']+)'\}", clause)
    return {op: dt.datetime.fromisoformat(v) for op, v in found}


def test_ranges_cover_the_span_without_overlap():
    lo, hi = dt.datetime(2024, 1, 1), dt.datetime(2026, 12, 31, 23)
    clauses = time_range_clauses("weather_time", lo, hi, 8)
    assert len(clauses) == 8
    assert "IS NULL" in clauses[0] and all("IS NULL" not in c for c in clauses[1:])
    assert ">=" not in clauses[0] and "<" not in clauses[-1].split(">=")[1]
    edges = [_bounds(c) for c in clauses]
    for left, right in zip(edges[:-1], edges[1:]):
        assert left["<"] == right[">="]
    assert lo < edges[1][">="] and edges[-1][">="] < hi
    assert all('"weather_time"' in c for c in clauses)


def test_single_instant_gives_one_unbounded_range():
    t = dt.datetime(2024, 1, 1, 5)
    assert time_range_clauses("weather_time", t, t, 4) == ['(1 = 1) OR "weather_time" IS NULL']
