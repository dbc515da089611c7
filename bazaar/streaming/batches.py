"""Micro-batch outputs that are safe to write twice.

Structured Streaming may run a micro-batch's ``foreachBatch`` function again
after a failure, with the same batch id. Every table a streaming job keeps is
therefore a folder partitioned by ``batch_id``: a batch writes only its own
partition with dynamic partition overwrite, so a retry replaces what the
failed attempt left. State a batch needs from earlier batches is read from
partitions with a smaller id, which a retry of this batch never changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the ``batch_id`` partition of the folder ``path``, replacing it if present."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast(LongType()))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def read_all(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every partition written so far, with ``batch_id``; empty when nothing was written."""
    full = StructType(list(schema.fields) + [StructField(BATCH, LongType())])
    if not _exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def read_before(spark: SparkSession, path: str, schema: StructType, batch_id: int) -> DataFrame:
    """Rows written by batches before ``batch_id`` (partition pruning skips the rest)."""
    return read_all(spark, path, schema).where(F.col(BATCH) < batch_id)


def latest_before(spark: SparkSession, path: str, schema: StructType, batch_id: int) -> DataFrame:
    """The newest snapshot partition written before ``batch_id`` (empty if none).

    Only partition values are read to find it.
    """
    earlier = read_before(spark, path, schema, batch_id)
    newest = earlier.agg(F.max(BATCH)).first()[0]
    if newest is None:
        return earlier.limit(0)
    return earlier.where(F.col(BATCH) == newest)


def latest_rows(log: DataFrame, key: list[str]) -> DataFrame:
    """For each key, the row from the greatest ``batch_id`` of a log of absolute values."""
    values = [c for c in log.columns if c not in key and c != BATCH]
    picked = log.groupBy(*key).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return picked.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])


def current_before(
    spark: SparkSession,
    log: str,
    snapshots: str,
    schema: StructType,
    key: list[str],
    batch_id: int,
    snapshot_before: int | None = None,
) -> DataFrame:
    """Latest row per key as of the start of ``batch_id``.

    Reads the newest snapshot written before ``snapshot_before`` (default
    ``batch_id``) and only the log partitions after it, so the work is
    bounded by the keyed state plus the batches since the snapshot, not by
    the whole history.
    """
    snap = latest_before(spark, snapshots, schema, batch_id if snapshot_before is None else snapshot_before)
    since = snap.agg(F.max(BATCH)).first()[0]
    recent = read_before(spark, log, schema, batch_id)
    if since is not None:
        recent = recent.where(F.col(BATCH) > since)
    return latest_rows(snap.unionByName(recent), key)


def snapshot_every(
    spark: SparkSession, log: str, snapshots: str, schema: StructType, key: list[str], batch_id: int, every: int
) -> None:
    """After ``batch_id`` is logged, write a snapshot of the latest rows every ``every`` batches."""
    if (batch_id + 1) % every == 0:
        state = current_before(spark, log, snapshots, schema, key, batch_id + 1, snapshot_before=batch_id)
        write_batch(state, snapshots, batch_id)
