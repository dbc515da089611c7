"""Catalog tables of the warehouse: create with comments, replace safely, append.

Tables are external Parquet tables in one catalog database. The rows of a table
lie in a folder of their own, ``<root>/<table>/<version>``. Replacing a table
writes the new rows once, to a new version, and then points the table at it in
a single catalog change. Until then readers see the old rows, also when the
write fails (``conform`` raises inside the tasks) or is stopped, and a reader
that began before the change finishes on the version it began with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bazaar.schemas import TABLE_COMMENTS, TABLE_SCHEMAS


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column_ddl(schema: StructType) -> str:
    """Column definitions; a row inserted without an ``etl_time`` gets the time of the insert."""
    parts = []
    for f in schema.fields:
        comment = f.metadata.get("comment")
        ddl = f"`{f.name}` {f.dataType.simpleString()}"
        if f.name == "etl_time":
            ddl += " DEFAULT localtimestamp()"
        if comment:
            ddl += f" COMMENT {_sql_text(comment)}"
        parts.append(ddl)
    return ", ".join(parts)


class Warehouse:
    """The warehouse's tables under ``root``, registered in catalog ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._written: set[str] = set()  # versions written by this object
        self._replaced: list[str] = []  # those of them that a later one has replaced

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def location(self, table: str) -> str:
        """Where the table's first version lies."""
        return f"{self.root}/{table}/first"

    def current_location(self, table: str) -> str:
        """The folder that holds the table's rows now."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}")
        return described.where("col_name = 'Location'").first()["data_type"]

    def create_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` COMMENT 'marketplace order warehouse' "
            f"LOCATION {_sql_text(self.root)}"
        )

    def create_table(self, table: str, schema: StructType | None = None, partitioned_by: list[str] | None = None) -> None:
        """Create ``table`` with its declared, commented columns unless it exists."""
        self.create_database()
        schema = schema or TABLE_SCHEMAS[table]
        comment = TABLE_COMMENTS.get(table, table)
        partition = ""
        if partitioned_by:  # whatever the session's default, writing a partition leaves the others alone
            partition = f"OPTIONS ('partitionOverwriteMode' 'dynamic') PARTITIONED BY ({', '.join(partitioned_by)}) "
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({column_ddl(schema)}) USING parquet "
            f"{partition}COMMENT {_sql_text(comment)} LOCATION {_sql_text(self.location(table))}"
        )

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def replace(self, table: str, rows: DataFrame) -> None:
        """Make ``rows`` (already conformed, in table column order) the table's only rows.

        The version replaced stays on disk for its readers; see ``remove_replaced``.
        """
        if not self.exists(table):
            self.create_table(table)
        version = f"{self.root}/{table}/{uuid.uuid4().hex[:12]}"
        rows.write.mode("errorifexists").parquet(version)
        before = self.current_location(table)
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION {_sql_text(version)}")
        self.spark.catalog.refreshTable(self.name(table))
        if before in self._written:
            self._replaced.append(before)
        self._written.add(version)

    def append(self, table: str, rows: DataFrame) -> None:
        """Append ``rows`` (already conformed, in table column order) to ``table``."""
        if not self.exists(table):
            self.create_table(table)
        rows.write.insertInto(self.name(table), overwrite=False)

    def replace_partition(self, table: str, rows: DataFrame) -> None:
        """Make ``rows``, which end with the partition columns, the only rows of the partitions they belong to."""
        rows.write.insertInto(self.name(table), overwrite=True)

    def remove_replaced(self) -> None:
        """Delete the versions that this object wrote and replaced, once nothing reads them any more."""
        for folder in self._replaced:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self._replaced.clear()


def scratch_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A fresh warehouse for one run of one job, in the session's shared folder."""
    from bazaar.session import run_folder

    root = run_folder(spark, label)
    database = "bazaar_" + root.rsplit("-", 1)[-1]
    return Warehouse(spark, root, database)
