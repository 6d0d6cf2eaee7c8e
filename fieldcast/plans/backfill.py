"""Iterative backfill: fetch, land and load months in rounds until all succeed.

Each round is one load run, and each month a unit of its own: good months are
loaded at once, and only those whose response was not usable are requested again
next round.  The pending set
between rounds is checkpointed to the shared folder, so lineage does not
grow with the number of rounds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.operators import responses as ops
from fieldcast.plans import loads
from fieldcast.session import shared_dir
from fieldcast.sources import fetch

MAX_ROUNDS = 5
MONTH_KEY = ["city", "latitude", "longitude", "start_date", "end_date"]

# A transport takes the tagged requests of one round and its number (from 1)
# and returns landed-response rows for them.
Transport = Callable[[DataFrame, int], DataFrame]


def backfill_in_rounds(requests: DataFrame, transport: Transport, landing_path: str, history_path: str,
                       load_at: str, first_run_id: int = 1, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Run up to ``max_rounds`` rounds; return one row per month with how it ended.

    Columns: the month's location and dates, ``rounds`` (attempts made),
    ``last_outcome`` and ``loaded``.
    """
    shared_dir(requests.sparkSession)
    pending = requests.select(*MONTH_KEY, "endpoint", "forecast_days", "variables", "timezone")
    results = None
    for round_no in range(1, max_rounds + 1):
        if pending.isEmpty():
            break
        run_id = first_run_id + round_no - 1
        tagged = fetch.with_response_ids(pending, "backfill", run_id)
        landed = fetch.land(transport(tagged, round_no), f"{landing_path}/round={round_no}")
        loads.load_responses(landed, "backfill", load_at, history_path, on_malformed="skip")
        outcome = ops.screen_responses_with_key(landed).select(*MONTH_KEY, "outcome")
        done = outcome.withColumn("loaded", F.col("outcome") == "ok")
        done = done.withColumn("rounds", F.lit(round_no)).checkpoint(eager=True)
        results = done if results is None else results.unionByName(done)
        retry = done.filter(~F.col("loaded")).select(*MONTH_KEY)
        pending = pending.join(retry, [pending[c].eqNullSafe(retry[c]) for c in MONTH_KEY], "left_semi")
        pending = pending.checkpoint(eager=True)
    last = results.groupBy(*MONTH_KEY).agg(
        F.max(F.struct("rounds", "outcome", "loaded")).alias("__last"))
    return last.select(*MONTH_KEY, F.col("__last.rounds").alias("rounds"),
                       F.col("__last.outcome").alias("last_outcome"), F.col("__last.loaded").alias("loaded"))


def replay_transport(landed: DataFrame) -> Transport:
    """A transport that answers round ``k`` with the ``k``-th landed response of each month."""
    def call(tagged: DataFrame, round_no: int) -> DataFrame:
        return fetch.replay_landed(tagged, landed, attempt=round_no)
    return call
