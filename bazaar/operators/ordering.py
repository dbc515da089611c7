"""Global order without a single-partition window.

``Window.orderBy`` with no ``partitionBy`` moves every row into one task. The
helpers here give each row its global position, a running total and the
previous row's values while the work stays spread over all tasks:

1. ``orderBy`` range-partitions and sorts the rows (distributed sort);
2. each row gets its partition id and its index within the partition, and the
   result is written once to the shared folder and read back, so the
   numbering is fixed even if a task is retried;
3. per-partition totals (one row per partition, so bounded by the partition
   count) give each partition its offset; they are broadcast back.

Running values inside a partition use windows partitioned by the partition id,
so every window still runs in its own task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import materialize

PID, IDX, POS = "_pid", "_idx", "_pos"


def globally_ordered(df: DataFrame, *order: Column | str) -> DataFrame:
    """Rows with ``_pid``, ``_idx`` and 1-based global position ``_pos`` in ``order``.

    ``order`` must be a total order (end it with a unique key) for positions
    to be deterministic.
    """
    sorted_rows = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias(PID),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias(IDX),
    )
    fixed = materialize(sorted_rows, "ordered")
    sizes = fixed.groupBy(PID).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(PID, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        fixed.join(F.broadcast(offsets), PID)
        .withColumn(POS, F.col("_offset") + F.col(IDX) + 1)
        .drop("_offset")
    )


def _in_partition() -> Window:
    return Window.partitionBy(PID).orderBy(IDX)


def running_sum(ordered: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over this row and all rows before it.

    NULL values are skipped; the sum is NULL until the first non-NULL value.
    """
    local = ordered.withColumn("_local", F.sum(value).over(_in_partition().rowsBetween(Window.unboundedPreceding, 0)))
    totals = ordered.groupBy(PID).agg(F.sum(value).alias("_total"))
    before = Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(PID, F.sum("_total").over(before).alias("_prefix"))
    out = local.join(F.broadcast(prefix), PID)
    summed = (
        F.when(F.col("_prefix").isNull(), F.col("_local"))
        .when(F.col("_local").isNull(), F.col("_prefix"))
        .otherwise(F.col("_prefix") + F.col("_local"))
    )
    return out.withColumn(name, summed).drop("_local", "_prefix")


def previous_values(ordered: DataFrame, cols: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for each column: its value on the row just before in global order."""
    w = _in_partition()
    out = ordered
    for c in cols:
        out = out.withColumn(prefix + c, F.lag(c).over(w))
    last = ordered.groupBy(PID).agg(F.max_by(F.struct(*cols), IDX).alias("_last"))
    by_pid = Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(PID, F.last("_last", ignorenulls=True).over(by_pid).alias("_carry"))
    out = out.join(F.broadcast(carried), PID, "left")
    for c in cols:
        out = out.withColumn(
            prefix + c, F.when(F.col(IDX) == 0, F.col(f"_carry.{c}")).otherwise(F.col(prefix + c))
        )
    return out.drop("_carry")


def running_max(ordered: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` on this row or any row before it."""
    local = ordered.withColumn("_local", F.max(value).over(_in_partition().rowsBetween(Window.unboundedPreceding, 0)))
    tops = ordered.groupBy(PID).agg(F.max(value).alias("_top"))
    before = Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    prefix = tops.select(PID, F.max("_top").over(before).alias("_prefix"))
    out = local.join(F.broadcast(prefix), PID)
    return out.withColumn(name, F.greatest("_local", "_prefix")).drop("_local", "_prefix")


def drop_ordering(df: DataFrame) -> DataFrame:
    return df.drop(PID, IDX, POS)
