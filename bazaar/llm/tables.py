"""Reading the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "documents")


def held_out(parts: int, part: int = 2):
    """True for the documents a model must not learn from: one part of ``parts``, by the id's checksum."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part
