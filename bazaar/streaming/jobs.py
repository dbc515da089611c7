"""Streaming jobs over the order, payment and landing feeds.

Each job reads a feed folder as a file stream, so every load that lands new
files there becomes input of a micro-batch, and keeps its results and state
in folders under one root (see ``bazaar.streaming.batches``), next to the
query's checkpoint. A restart resumes from the checkpoint: offsets say which
files were read, and batch-id partitions make a retried batch replace its own
output. Per-key state is either Spark's own streaming aggregation state
(dedup, monthly GMV) or a table the job keeps (current orders, alerts, file
log); both are partitioned across the cluster.

Feeds arrive in load-time order. Jobs whose answer depends on that order
(first copy, first alert, watermark) handle several loads inside one
micro-batch by load time, set-wise, as if each load were its own batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from bazaar.functions import now_stamp, wall_clock, wall_seconds
from bazaar.operators.versions import current_orders, earliest_purchase, merge_order_feed, order_table
from bazaar.plans.loads import RAW_SCHEMA, RAW_TABLE, accepted, file_status
from bazaar.schemas import RAW_ORDER_PAYMENTS, RAW_ORDERS, conform
from bazaar.session import run_folder
from bazaar.sources.landing import KINDS, parse_kind
from bazaar.sources.tables import LANDING_EXPORT_LINES, landing_lines, raw_orders, raw_payments
from bazaar.streaming.batches import (
    BATCH,
    current_before,
    latest_before,
    latest_rows,
    read_all,
    read_before,
    snapshot_every,
    write_batch,
)
from bazaar.streaming.replay import replay

SLICES = 4
# Micro-batches between snapshots of a job's per-key state log.
SNAPSHOT_EVERY = 2
WIDE = DecimalType(22, 2)


def _plain(schema: StructType) -> StructType:
    return StructType([StructField(f.name, f.dataType, True) for f in schema.fields])


def feed_stream(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """A file stream over ``folder`` with a declared schema."""
    return spark.readStream.schema(_plain(schema)).parquet(folder)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run the query on everything landed so far, then stop it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _once(build: Callable[[], DataStreamWriter], checkpoint: str) -> Callable[[], None]:
    return lambda: run_until_caught_up(build(), checkpoint)


# Current orders -------------------------------------------------------------


def order_upsert(stream: DataFrame, table_path: str) -> DataStreamWriter:
    """Merge each micro-batch's newest version per order into the current-orders table."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_order_feed(batch.sparkSession, table_path, batch, f"batch-{batch_id}")

    return stream.writeStream.foreachBatch(merge)


def run_stream_order_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the raw orders as load-time slices into a feed folder, stream them through ``order_upsert`` and return the current-orders table."""
    root = run_folder(spark, "stream-order-upsert")
    raw = raw_orders(spark, source_dir)
    feed = f"{root}/feed"
    build = lambda: order_upsert(feed_stream(spark, feed, RAW_ORDERS), f"{root}/current")
    replay({"orders": (raw, "etl_time", feed)}, SLICES, _once(build, f"{root}/checkpoint"))
    names = [f.name for f in RAW_ORDERS.fields]
    order_table(spark, f"{root}/current").compact()
    return current_orders(spark, f"{root}/current").select(*names)


# Deduplicated payments ------------------------------------------------------

CONTENT = ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"]
DEDUP_LOG = StructType(
    [f for f in _plain(RAW_ORDER_PAYMENTS).fields if f.name in CONTENT]
    + [StructField("first_etl_time", TimestampNTZType()), StructField("copies", LongType())]
)


def _stamped(stream: DataFrame) -> DataFrame:
    """The stream with ``_seen``: the micro-batch's timestamp.

    Inside a streaming query ``current_timestamp()`` is the micro-batch's
    fixed timestamp, restored from the offset log when a batch is retried.
    """
    return stream.withColumn("_seen", F.current_timestamp())


def _first_seen_marks():
    """Aggregates marking the micro-batches a key was first and last seen in.

    A key whose first and last marks are equal was first seen in this batch.
    """
    return [F.min("_seen").alias("_first_seen"), F.max("_seen").alias("_last_seen")]


def dedup_payments(stream: DataFrame, out: str) -> DataStreamWriter:
    """Count copies per payment content and append each content's first copy once.

    Copies are counted by Spark's streaming aggregation, whose state (one
    entry per distinct content, NULLs equal) is kept in the checkpoint; each
    micro-batch receives the updated counts. A content whose first-seen mark
    is this batch's is new, and its first copy is appended; no earlier output
    has to be read.
    """
    counts = _stamped(stream).groupBy(*CONTENT).agg(
        F.min("etl_time").alias("first_etl_time"), F.count(F.lit(1)).alias("copies"), *_first_seen_marks()
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        first = batch.where(F.col("_first_seen") == F.col("_last_seen"))
        write_batch(first.select(*CONTENT, F.col("first_etl_time").alias("etl_time")), f"{out}/first_copies", batch_id)
        write_batch(batch.select(*CONTENT, "first_etl_time", "copies"), f"{out}/counts", batch_id)
        batch.unpersist()

    return counts.writeStream.outputMode("update").foreachBatch(write)


def dedup_result(spark: SparkSession, out: str) -> DataFrame:
    return latest_rows(read_all(spark, f"{out}/counts", DEDUP_LOG), CONTENT).select(*CONTENT, "first_etl_time", "copies")


def run_stream_dedup_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the raw payments as load-time slices into a feed folder, stream them through ``dedup_payments`` and return one row per payment content."""
    root = run_folder(spark, "stream-dedup")
    raw = raw_payments(spark, source_dir)
    feed = f"{root}/feed"
    build = lambda: dedup_payments(feed_stream(spark, feed, RAW_ORDER_PAYMENTS), f"{root}/out")
    replay({"payments": (raw, "etl_time", feed)}, SLICES, _once(build, f"{root}/checkpoint"))
    return dedup_result(spark, f"{root}/out")


# Late order alerts ------------------------------------------------------------

ALERTS = StructType(
    [
        StructField("order_id", StringType()),
        StructField("alert_etl_time", TimestampNTZType()),
        StructField("days_late", IntegerType()),
        StructField("order_status", StringType()),
    ]
)


def late_order_alerts(stream: DataFrame, out: str) -> DataStreamWriter:
    """Append one alert per order the first time a feed row shows it delivered late.

    A streaming aggregation keeps, per order, its best late row: the earliest
    load, then the most days late, then the greatest status. An order whose
    first-seen mark is this micro-batch's raises its alert now; orders
    alerted before only update state.
    """
    arrived, promised = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    late = _stamped(stream).where(
        F.col("order_id").isNotNull() & (F.col("order_id") != "") & arrived.isNotNull() & promised.isNotNull() & (arrived > promised)
    )
    days = F.datediff(F.to_date(arrived), F.to_date(promised)).cast("int")
    best = late.groupBy("order_id").agg(
        F.max(
            F.struct(
                (-wall_seconds("etl_time")).alias("earliest"),
                days.alias("days_late"),
                F.col("order_status").alias("order_status"),
                F.col("etl_time").alias("etl_time"),
            )
        ).alias("a"),
        *_first_seen_marks(),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("_first_seen") == F.col("_last_seen")).select(
            "order_id",
            F.col("a.etl_time").alias("alert_etl_time"),
            F.col("a.days_late").alias("days_late"),
            F.col("a.order_status").alias("order_status"),
        )
        write_batch(new, out, batch_id)

    return best.writeStream.outputMode("update").foreachBatch(write)


def run_stream_late_order_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the raw orders as load-time slices into a feed folder, stream them through ``late_order_alerts`` and return the alerts table."""
    root = run_folder(spark, "stream-alerts")
    raw = raw_orders(spark, source_dir)
    feed = f"{root}/feed"
    build = lambda: late_order_alerts(feed_stream(spark, feed, RAW_ORDERS), f"{root}/alerts")
    replay({"orders": (raw, "etl_time", feed)}, SLICES, _once(build, f"{root}/checkpoint"))
    return read_all(spark, f"{root}/alerts", ALERTS).drop(BATCH)


# Monthly GMV from two feeds ---------------------------------------------------

PER_ORDER = StructType(
    [
        StructField("order_id", StringType()),
        StructField("purchase_time", TimestampNTZType()),
        StructField("payments", LongType()),
        StructField("paid", WIDE),
    ]
)
MONTHLY = StructType(
    [
        StructField("order_month", StringType()),
        StructField("payments", LongType()),
        StructField("orders", LongType()),
        StructField("gmv", WIDE),
    ]
)


def _contribution(per_order: DataFrame, sign: int) -> DataFrame:
    counted = per_order.where(F.col("purchase_time").isNotNull() & (F.col("payments") > 0))
    return counted.select(
        F.substring(F.col("purchase_time").cast("string"), 1, 7).alias("order_month"),
        (F.col("payments") * sign).alias("payments"),
        F.lit(sign).cast("long").alias("orders"),
        (F.coalesce(F.col("paid"), F.lit(0)) * sign).cast(WIDE).alias("gmv"),
    )


def monthly_gmv(orders: DataFrame, payments: DataFrame, out: str) -> DataStreamWriter:
    """Keep paid value per purchase month while order and payment rows arrive in any order.

    A streaming aggregation keeps, per order, the earliest purchase time, the
    payment row count and the paid sum, whichever feed brings them. Each
    micro-batch receives the orders whose figures changed; the monthly table
    moves by the difference between their new and previous contributions.
    Previous figures come from the newest per-order snapshot and the log of
    the batches since, so a batch reads the per-order state, not the whole
    history.
    """
    events = orders.select(
        "order_id",
        F.col("order_purchase_timestamp").alias("purchase_time"),
        F.lit(None).cast(DecimalType(10, 2)).alias("payment_value"),
        F.lit(False).alias("is_payment"),
    ).unionByName(
        payments.select(
            "order_id",
            F.lit(None).cast(TimestampNTZType()).alias("purchase_time"),
            "payment_value",
            F.lit(True).alias("is_payment"),
        )
    )
    per_order = (
        events.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("purchase_time").alias("purchase_time"),
            F.count_if(F.col("is_payment")).alias("payments"),
            F.sum("payment_value").cast(WIDE).alias("paid"),
        )
    )

    def write(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        changed = changed.persist()
        state = current_before(spark, f"{out}/orders", f"{out}/order_snapshots", PER_ORDER, ["order_id"], batch_id)
        previous = state.join(changed.select("order_id"), "order_id", "left_semi")
        before = latest_before(spark, f"{out}/monthly", MONTHLY, batch_id).drop(BATCH)
        monthly = (
            before.unionByName(_contribution(changed, 1))
            .unionByName(_contribution(previous, -1))
            .groupBy("order_month")
            .agg(F.sum("payments").alias("payments"), F.sum("orders").alias("orders"), F.sum("gmv").cast(WIDE).alias("gmv"))
            .where(F.col("orders") > 0)
        )
        write_batch(monthly, f"{out}/monthly", batch_id)
        write_batch(changed, f"{out}/orders", batch_id)
        snapshot_every(spark, f"{out}/orders", f"{out}/order_snapshots", PER_ORDER, ["order_id"], batch_id, SNAPSHOT_EVERY)
        changed.unpersist()

    return per_order.writeStream.outputMode("update").foreachBatch(write)


def monthly_gmv_result(spark: SparkSession, out: str) -> DataFrame:
    log = read_all(spark, f"{out}/monthly", MONTHLY)
    newest = log.agg(F.max(BATCH)).first()[0]
    return log.where(F.col(BATCH) == F.lit(newest)).select("order_month", "payments", "orders", "gmv")


def run_stream_monthly_gmv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay raw orders and payments as separate load-time feeds, stream both through ``monthly_gmv`` and return paid value per purchase month."""
    root = run_folder(spark, "stream-monthly-gmv")
    o, p = raw_orders(spark, source_dir), raw_payments(spark, source_dir)
    feeds = {"orders": (o, "etl_time", f"{root}/orders"), "payments": (p, "etl_time", f"{root}/payments")}
    build = lambda: monthly_gmv(
        feed_stream(spark, f"{root}/orders", RAW_ORDERS), feed_stream(spark, f"{root}/payments", RAW_ORDER_PAYMENTS), f"{root}/out"
    )
    replay(feeds, SLICES, _once(build, f"{root}/checkpoint"))
    return monthly_gmv_result(spark, f"{root}/out")


# Daily paid value with a watermark ----------------------------------------------

DAILY = StructType(
    [StructField("purchase_date", DateType()), StructField("payments", LongType()), StructField("gmv", WIDE)]
)
MARK_STATE = StructType([StructField("max_purchase", TimestampNTZType())])
DELAY = "INTERVAL 30 DAYS"


def payment_daily_watermark(stream: DataFrame, purchase_times: DataFrame, out: str, delay: str = DELAY) -> DataStreamWriter:
    """Daily paid value by purchase date, dropping payments older than the watermark.

    ``purchase_times`` (order_id, purchase_time) is a static lookup. The
    watermark of a load is the greatest purchase time of all earlier loads
    minus ``delay``; a payment purchased before it is late. Late payments are
    counted in the row with a NULL date. Loads inside one micro-batch are
    ordered by load time with a window over the batch's distinct load times
    (one row per load), and the greatest purchase time seen so far is carried
    to the next batch as state. A day's row is emitted once the watermark has
    passed the end of the day.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        timed = batch.join(purchase_times, "order_id", "inner").persist()
        carried = latest_before(spark, f"{out}/state", MARK_STATE, batch_id).agg(F.max("max_purchase")).first()[0]
        per_load = timed.groupBy("etl_time").agg(F.max("purchase_time").alias("load_max"))
        earlier_loads = Window.orderBy("etl_time").rowsBetween(Window.unboundedPreceding, -1)
        carried_col = wall_clock(carried)
        marks = per_load.select(
            "etl_time", (F.greatest(F.max("load_max").over(earlier_loads), carried_col) - F.expr(delay)).alias("mark")
        )
        rows = timed.join(marks, "etl_time")
        late = F.coalesce(F.col("purchase_time") < F.col("mark"), F.lit(False))
        day = F.when(~late, F.to_date("purchase_time"))
        current = rows.groupBy(day.alias("purchase_date")).agg(
            F.count(F.lit(1)).alias("payments"), F.sum("payment_value").cast(WIDE).alias("gmv")
        )
        before = latest_before(spark, f"{out}/daily", DAILY, batch_id).drop(BATCH)
        daily = before.unionByName(current).groupBy("purchase_date").agg(
            F.sum("payments").alias("payments"), F.sum("gmv").cast(WIDE).alias("gmv")
        )
        newest = timed.agg(F.max("purchase_time")).first()[0]
        highest = max((v for v in (newest, carried) if v is not None), default=None)
        state = spark.createDataFrame([(highest,)], MARK_STATE)
        write_batch(daily, f"{out}/daily", batch_id)
        write_batch(state, f"{out}/state", batch_id)
        emitted = read_before(spark, f"{out}/emitted", DAILY, batch_id).select("purchase_date")
        watermark = wall_clock(highest) - F.expr(delay)
        done = (
            read_all(spark, f"{out}/daily", DAILY)
            .where(F.col(BATCH) == batch_id)
            .where(F.col("purchase_date").isNotNull())
            .where(F.date_add("purchase_date", 1).cast(TimestampNTZType()) <= watermark)
            .join(emitted, "purchase_date", "left_anti")
            .select("purchase_date", "payments", "gmv")
        )
        write_batch(done, f"{out}/emitted", batch_id)
        timed.unpersist()

    return stream.writeStream.foreachBatch(write)


def daily_watermark_result(spark: SparkSession, out: str) -> DataFrame:
    log = read_all(spark, f"{out}/daily", DAILY)
    newest = log.agg(F.max(BATCH)).first()[0]
    return log.where(F.col(BATCH) == F.lit(newest)).select("purchase_date", "payments", "gmv")


def run_stream_payment_daily_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the raw payments as load-time slices, stream them through ``payment_daily_watermark`` with purchase times from the raw orders, and return the daily totals."""
    root = run_folder(spark, "stream-watermark")
    p = raw_payments(spark, source_dir)
    lookup = earliest_purchase(raw_orders(spark, source_dir)).select("order_id", "purchase_time")
    feed = f"{root}/feed"
    build = lambda: payment_daily_watermark(feed_stream(spark, feed, RAW_ORDER_PAYMENTS), lookup, f"{root}/out")
    replay({"payments": (p, "etl_time", feed)}, SLICES, _once(build, f"{root}/checkpoint"))
    return daily_watermark_result(spark, f"{root}/out")


# Landing ingest -------------------------------------------------------------

FILES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("kind", StringType()),
        StructField("arrived_at", TimestampNTZType()),
        StructField("status", StringType()),
        StructField("data_lines", LongType()),
    ]
)


def ingest_landing(stream: DataFrame, out: str) -> DataStreamWriter:
    """Load the first delivery of each landed file into the raw tables, whole or not at all.

    A delivery is a file name and its arrival time. Its lines may reach the
    stream in several micro-batches: whenever more come, the delivery is
    judged and written again with all lines so far, and readers take each
    file's newest batch (``ingested_rows``). Later deliveries of a name are
    ignored. Lines, rows and file records are written under the batch id, so a
    retried batch replaces them.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = read_before(spark, f"{out}/files", FILES, batch_id).groupBy("file_name").agg(F.min("arrived_at").alias("known"))
        arrived = batch.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at")).join(known, "file_name", "left")
        firsts = arrived.select("file_name", F.coalesce("known", "arrived_at").alias("arrived_at"))
        delivery = ["file_name", "arrived_at"]
        write_batch(batch.join(firsts, delivery, "left_semi"), f"{out}/lines", batch_id)
        so_far = read_all(spark, f"{out}/lines", LANDING_EXPORT_LINES).where(F.col(BATCH) <= batch_id)
        added = so_far.where(F.col(BATCH) == batch_id).select(*delivery).distinct().persist()
        new_files = added.withColumn("deliveries", F.lit(1))
        lines = so_far.drop(BATCH).join(added, delivery, "left_semi").persist()
        stamp = now_stamp()
        records = []
        for kind in KINDS:
            parsed = parse_kind(lines, kind).persist()
            firsts = new_files.where(F.col("file_name").startswith(kind + "_"))
            status = file_status(parsed, firsts, kind)
            rows = accepted(parsed, status, kind).withColumn("etl_time", wall_clock(stamp))
            table = RAW_TABLE[kind]
            write_batch(conform(rows, _with_file(kind), table), f"{out}/{table}", batch_id)
            records.append(
                status.select("file_name", "kind", F.col("first_arrived_at").alias("arrived_at"), "status", "data_lines")
            )
            parsed.unpersist()
        write_batch(records[0].unionByName(records[1]).unionByName(records[2]), f"{out}/files", batch_id)
        lines.unpersist()
        added.unpersist()

    return stream.writeStream.foreachBatch(write)


def _with_file(kind: str) -> StructType:
    return StructType([*RAW_SCHEMA[kind].fields, StructField("file_name", StringType())])


def ingested_rows(spark: SparkSession, out: str, kind: str) -> DataFrame:
    """The raw rows that ``ingest_landing`` loaded from files of ``kind``."""
    newest = read_all(spark, f"{out}/files", FILES).groupBy("file_name").agg(F.max(BATCH).alias(BATCH))
    rows = read_all(spark, f"{out}/{RAW_TABLE[kind]}", _plain(_with_file(kind)))
    return rows.join(newest, ["file_name", BATCH], "left_semi").select(*RAW_SCHEMA[kind].names)


def ingest_summary(spark: SparkSession, out: str) -> DataFrame:
    files = latest_rows(read_all(spark, f"{out}/files", FILES), ["file_name"])
    per_kind = files.groupBy("kind").agg(
        F.count_if(F.col("status") == "loaded").alias("files_loaded"),
        F.count_if(F.col("status") == "rejected").alias("files_rejected"),
        F.coalesce(F.sum(F.when(F.col("status") == "loaded", F.col("data_lines"))), F.lit(0)).cast("long").alias("rows_loaded"),
    )
    kinds = spark.createDataFrame([(k,) for k in KINDS], "kind string")
    return kinds.join(per_kind, "kind", "left").select(
        "kind",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["files_loaded", "files_rejected", "rows_loaded"]],
    )


def run_stream_ingest_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the landed lines as arriving files, stream them through ``ingest_landing`` and return the per-file load summary."""
    root = run_folder(spark, "stream-ingest")
    lines = landing_lines(spark, source_dir)
    feed = f"{root}/feed"
    build = lambda: ingest_landing(feed_stream(spark, feed, LANDING_EXPORT_LINES), f"{root}/out")
    replay({"landing": (lines, "arrived_at", feed)}, SLICES, _once(build, f"{root}/checkpoint"))
    return ingest_summary(spark, f"{root}/out")
