"""Orderings that pick one revision of a location-hour.

Forecast revisions and reloaded history hours are told apart by
``inserted_at``.  The newest wins; a missing load time counts as newest,
the way a descending SQL sort places nulls first.  Ties are broken by the
six measures ascending with nulls last (NaN sorts above every number), so
the pick is deterministic whatever the row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldcast.sources.schemas import MEASURES


def measure_tiebreak() -> list[Column]:
    return [F.col(m).asc_nulls_last() for m in MEASURES]


def newest_first() -> list[Column]:
    """Newest load first (null load time first), then the measure tie-break."""
    return [F.col("inserted_at").desc_nulls_first(), *measure_tiebreak()]


def oldest_first() -> list[Column]:
    """Oldest load first, then the same measure tie-break."""
    return [F.col("inserted_at").asc_nulls_last(), *measure_tiebreak()]
