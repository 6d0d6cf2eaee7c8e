"""Bounded training samples drawn by hash, the same on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_label(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label (all, if fewer), chosen by a hash of ``key``.

    Labels must be few: their counts are brought to the driver.
    """
    counts = rows.groupBy(label).count().collect()
    share = F.lit(0.0)
    for r in counts:
        share = F.when(F.col(label).eqNullSafe(F.lit(r[0])), F.lit(per_label / r[1])).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(key, F.lit(label)), F.lit(1 << 30)) < share * (1 << 30))
