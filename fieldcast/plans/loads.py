"""Loads: turn landed responses into raw readings and append them run by run.

Each run's readings land in their own storage partition (``run_id``) of
the raw table, written with dynamic partition overwrite.  A retried or
repeated load therefore replaces exactly its own runs and never doubles
them, which gives every run the all-or-nothing effect of one commit.  A run
that holds a malformed response writes nothing and is reported, so it can
be fetched and loaded again whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcast.operators import responses as ops
from fieldcast.sources.schemas import READING, READING_COLUMNS


@dataclass
class LoadReport:
    """What one load did: the readings written, blocked runs and outcome counts."""

    readings: DataFrame
    blocked_runs: DataFrame
    outcomes: DataFrame


def append_runs(rows: DataFrame, table_path: str) -> None:
    """Write each run's rows as one partition of the table at ``table_path``.

    Rows are gathered by run first, so that not every task writes a file for
    every run; a run of many rows is still split over several tasks.
    """
    _write_runs(rows.hint("rebalance", "run_id"), table_path)


def _append_counts(counts: DataFrame, table_path: str) -> None:
    """``append_runs`` for a few rows a run: the time goes into files, so runs are spread over tasks by number, not size."""
    tasks = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    _write_runs(counts.repartition(tasks, "run_id"), table_path)


def _write_runs(rows: DataFrame, table_path: str) -> None:
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(table_path)
    )


def load_responses(responses: DataFrame, run_kind: str, load_at: str | Column, table_path: str,
                   on_malformed: str = "block") -> LoadReport:
    """Load the responses of ``run_kind`` runs and read back what was appended to ``table_path``.

    Bodies are parsed twice: once to count requests per run, city and outcome,
    stored in ``<table>._outcomes``, and once to write the readings of the
    runs that those counts allow.  Whatever else the report says comes
    from the stored counts.  ``<table>._blocked_runs`` keeps the runs held back
    by a malformed response, for each run kind's latest load.
    """
    spark, base = responses.sparkSession, table_path.rstrip("/")
    chosen = responses.filter(F.col("run_kind") == run_kind)
    _append_counts(ops.outcomes_by_run(chosen), base + "._outcomes")
    stored = spark.read.schema("city string, outcome string, requests bigint, run_id bigint").parquet(base + "._outcomes")
    outcomes = stored.join(chosen.select("run_id").distinct(), "run_id", "left_semi")
    readings, blocked = ops.loadable_readings(chosen, load_at, on_malformed, outcomes)
    append_runs(readings, table_path)
    (blocked.withColumn("run_kind", F.lit(run_kind)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_kind").parquet(base + "._blocked_runs"))
    loaded = outcomes.filter(F.col("outcome") == "ok").select("run_id").distinct().join(blocked, "run_id", "left_anti")
    written = spark.read.schema(f"{READING}, run_id bigint").parquet(table_path).join(loaded, "run_id", "left_semi")
    return LoadReport(
        readings=written.select(*READING_COLUMNS), blocked_runs=blocked,
        outcomes=outcomes.groupBy("city", "outcome").agg(F.sum("requests").alias("requests")))
