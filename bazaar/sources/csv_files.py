"""Reading order, payment and item export files with Spark's CSV reader.

Files are comma-separated with a header row, ``"`` quoting and ``""``
escapes, and fields bound by position. Every field is read as text under a
declared schema (never inferred): the reader returns each line whole, and
the line is split and typed by the same rules as landed lines
(``bazaar.sources.landing``). Empty fields stay '' (only timestamps turn
empty into NULL) and an unquoted ``\\N`` is NULL.

The reader splits large files across tasks and skips each file's header, so
a load scales with the files' total size, not with the largest file. It also
skips blank lines; they are bad lines like any other, so a second scan with the
text reader, which keeps nothing else, adds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bazaar.sources.landing import clean_line, typed_lines

# A separator no export line contains, so the CSV reader hands over whole lines.
WHOLE_LINE = "\u0001"
BLANK_LINE = r"^[\x00-\x20]*\z"
LINE_SCHEMA = StructType([StructField("line", StringType(), True)])


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line) of every data line of the export files under ``path``.

    The CSV reader with quoting off and an unused separator returns each line
    whole and skips the first line of every file, even when a file is split
    across tasks. A blank line is one without any character above the space.
    """
    blank = spark.read.text(path).where(F.col("value").rlike(BLANK_LINE)).select(F.col("_metadata.file_path").alias("file_name"), F.lit("").alias("line"))
    return blank.unionByName(
        spark.read.schema(LINE_SCHEMA)
        .option("header", True)
        .option("sep", WHOLE_LINE)
        .option("quote", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
        .select(F.col("_metadata.file_path").alias("file_name"), F.coalesce(F.col("line"), F.lit("")).alias("line"))
    )


def read_export_files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Typed rows of the ``kind`` export files under ``path``.

    Columns: file_name, reason (NULL when the line is good), then the kind's
    raw columns. Lines are split and typed exactly like landed lines.
    """
    lines = read_export_lines(spark, path).select("file_name", clean_line("line").alias("_text"))
    return typed_lines(lines, kind)
