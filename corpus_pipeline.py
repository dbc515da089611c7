"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a table that is written as
Parquet and read back as the next stage's documents. ``folder`` holds the
corpus tables; only the benchmark is read from it. All stages but the last
return the columns of ``documents`` and a row number, by which rows are told
apart: ids may repeat or be null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.decontaminate import without_passages
from bazaar.llm.language import in_known_language
from bazaar.llm.packing import pack_documents
from bazaar.llm.sentence_spans import remove_repeats
from bazaar.llm.shingle_join import keep_one_of_each
from bazaar.llm.tables import documents, read
from bazaar.session import Staging, materialize

ROW = "_row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a row number; one that an earlier stage has written stays."""
    return docs if ROW in docs.columns else materialize(docs.withColumn(ROW, F.monotonically_increasing_id()), "row-numbers")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that resemble none of the corpus's languages, and number the others' rows."""
    return in_known_language(docs.drop(ROW)).withColumn(ROW, F.monotonically_increasing_id())


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(numbered(docs), ROW)


def distinct_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; ``n_chars``, if there, is counted anew."""
    docs = numbered(docs)
    columns = docs.columns
    cut = remove_repeats(docs, row=ROW)
    if "n_chars" in columns:
        kind = docs.schema["n_chars"].dataType
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return cut.select(columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_passages(docs, read(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's token ids in training sequences."""
    return pack_documents(docs, "word_bpe_49k.json")


STAGES = [
    ("language", known_language),
    ("near_duplicates", distinct_documents),
    ("repeated_passages", distinct_passages),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = documents(spark, folder)
    staging = Staging(spark, "corpus-pipeline")
    for _, stage in STAGES:
        after = staging.save(stage(spark, docs, folder))
        staging.remove(docs)
        docs = after
    return docs
