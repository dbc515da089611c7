"""Global order helpers across many partitions, against plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from bazaar.operators.ordering import IDX, PID, POS, globally_ordered, previous_values, running_max, running_sum


def test_positions_running_values_and_previous_rows(spark):
    # Made-up rows with many ties in the first key and a unique id as the last key.
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 20), f"id{i:05d}", rnd.choice([None, rnd.randint(-50, 50)])) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, id string, v int").repartition(7)
    old = {c: spark.conf.get(c) for c in ["spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions"]}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    try:
        ordered = globally_ordered(df, F.desc("k"), F.asc("id"))
        out = previous_values(running_max(running_sum(ordered, "v", "cum"), "v", "top"), ["id", "v"])
        got = sorted(out.select(POS, "id", "cum", "top", "prev_id", "prev_v", PID).collect(), key=lambda r: r[POS])
        assert len({r[PID] for r in got}) > 1
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    cum, top, prev = None, None, None
    for pos, ((k, ident, v), row) in enumerate(zip(want, got), start=1):
        cum = v if cum is None else (cum if v is None else cum + v)
        top = v if top is None else (top if v is None else max(top, v))
        assert (row[POS], row["id"], row["cum"], row["top"]) == (pos, ident, cum, top)
        assert (row["prev_id"], row["prev_v"]) == ((prev[1], prev[2]) if prev else (None, None))
        prev = (k, ident, v)
