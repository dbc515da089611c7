"""The feed table against a plain dictionary, over many feeds, and with writes that stop part-way."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from bazaar.operators.keyed_log import KeyedLog, sums_by

SCHEMA = StructType([StructField("key", StringType()), StructField("n", LongType())])


def table(spark, folder):
    return KeyedLog(spark, str(folder), SCHEMA, sums_by("key"))


def literal(spark, feed):
    """The rows of a dictionary as constants, which need no task in Python."""
    stack = ", ".join(f"{'NULL' if k is None else repr(k)}, {n}L" for k, n in feed.items())
    return spark.sql(f"SELECT stack({len(feed)}, {stack}) AS (key, n)")


def counts(df):
    rows = [tuple(r) for r in df.collect()]
    assert len({key for key, _ in rows}) == len(rows)
    return dict(rows)


def test_read_cost_stays_level_over_a_hundred_feeds(spark, tmp_path):
    log, total, chance = table(spark, tmp_path / "t"), Counter(), random.Random(3)
    most = 0
    for number in range(100):
        feed = {chance.choice(["a", "b", "c", None, ""]): chance.randrange(9) for _ in range(2)}
        log.add(f"feed {number}/x", lambda feed=feed: literal(spark, feed))
        total.update(feed)
        if number % 10 == 9:
            most = max(most, len(log._cover()))
            log.remove_merged()
    assert most <= 8 + 7 + 7
    reader = log.rows()
    assert counts(reader) == dict(total)
    assert log.feeds() == [f"feed {n}/x" for n in range(100)]
    log.compact()
    assert len(log._cover()) == 1 and counts(spark.read.parquet(log._cover()[0].folder)) == dict(total)
    assert counts(reader) == dict(total)  # a reader that began before goes on
    log.remove_merged()
    assert len(log._complete()) == 1 and counts(log.rows()) == dict(total)


def test_stopped_and_repeated_feeds_count_once(spark, tmp_path):
    log = table(spark, tmp_path / "t")
    one = spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA)
    assert counts(log.rows()) == {} and log.feeds() == []
    log.add("one", lambda: one)
    with pytest.raises(Exception, match="made up"):
        log.add("two", lambda: one.withColumn("n", F.raise_error(F.lit("made up")).cast("long")))
    assert log.feeds() == ["one"] and counts(log.rows()) == {"a": 1, "b": 2}
    log.add("three", lambda: one)  # the feed that stopped comes later
    log.compact()
    for feed in ("two", "one", "three", "two"):
        table(spark, tmp_path / "t").add(feed, lambda: one)
    log.compact()
    assert counts(log.rows()) == {"a": 3, "b": 6} and log.feeds() == ["one", "two", "three"]
