"""A journal of runs, so that one that stopped part-way goes on where it was.

A run is a row of named steps. Each step may be repeated without harm, because
it replaces what an earlier attempt wrote; a step noted as done is not repeated.
So a stop between a step and its note costs time, never a double count.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from bazaar.functions import now_stamp, wall_clock
from bazaar.operators.tables import Warehouse

TABLE = "run_journal"
RUN_JOURNAL = StructType(
    [
        StructField("run_id", StringType(), True, {"comment": "run, as named by its caller"}),
        StructField("step", StringType(), True, {"comment": "step that is done"}),
        StructField("noted_at", TimestampNTZType(), True, {"comment": "when the step was noted"}),
    ]
)
STARTED, FINISHED = "started", "finished"


class RunJournal:
    """The steps that run ``run_id`` of the warehouse has done, and those it does from now on.

    ``started`` is the time of the first attempt, so that every attempt can
    stamp its rows alike. One process at a time may work on a warehouse.
    """

    def __init__(self, wh: Warehouse, run_id: str):
        self.wh, self.run_id = wh, run_id
        if not wh.exists(TABLE):
            wh.create_table(TABLE, RUN_JOURNAL)
        self.done: dict[str, datetime] = {
            r["step"]: r["noted_at"] for r in wh.read(TABLE).where(F.col("run_id") == run_id).groupBy("step").agg(F.min("noted_at").alias("noted_at")).collect()
        }
        if STARTED not in self.done:
            self.note(STARTED)
        self.started = self.done[STARTED]

    def note(self, step: str) -> None:
        at = now_stamp()
        row = self.wh.spark.range(1).select(F.lit(self.run_id).alias("run_id"), F.lit(step).alias("step"), wall_clock(at).alias("noted_at"))
        self.wh.append(TABLE, row.coalesce(1))
        self.done[step] = at

    def once(self, step: str, action: Callable[[], None]) -> None:
        """Do ``action`` unless an earlier attempt has."""
        if step not in self.done:
            action()
            self.note(step)

    def finish(self) -> None:
        self.once(FINISHED, lambda: None)


def runs(wh: Warehouse, finished: bool) -> list[str]:
    """Runs that have finished, or that have stopped part-way, in the order they started."""
    if not wh.exists(TABLE):
        return []
    found = wh.read(TABLE).groupBy("run_id").agg(F.max(F.col("step") == FINISHED).alias("finished"), F.min("noted_at").alias("started"))
    return [r["run_id"] for r in found.where(F.col("finished") == finished).orderBy("started", "run_id").collect()]
