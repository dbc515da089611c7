"""Session helpers: building a session and finding the shared working folder."""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from measured shuffle sizes, and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "bazaar", master: str | None = None, **conf: str) -> SparkSession:
    """Return a session with the recommended settings plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder jobs write checkpoints, staging tables and stream state to.

    It is ``spark.checkpoint.dir`` (or the context's checkpoint folder) when
    set; otherwise a ``_work`` folder under ``spark.sql.warehouse.dir``, the
    storage the session's tables already live in. On a cluster that fallback
    must not be a machine's own disk: other machines would not find the files,
    so a local path is refused there.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
        if _is_local_path(folder) and not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set spark.checkpoint.dir to a folder all machines share; {folder} is on a local disk")
    return folder.rstrip("/")


def _is_local_path(folder: str) -> bool:
    return folder.startswith(("file:", "/"))


# Folders made by this process under the shared folder and not yet removed.
_run_folders: list[str] = []


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of one job.

    It is removed by ``remove_run_folders`` or when Python exits normally.
    """
    folder = f"{shared_dir(spark)}/bazaar/{label}-{uuid.uuid4().hex[:12]}"
    if not _run_folders:
        atexit.register(_remove_at_exit)
    _run_folders.append(folder)
    return folder


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete ``folder``, which must lie in a folder that ``run_folder`` gave out in this process."""
    if not any(folder == own or folder.startswith(own + "/") for own in _run_folders):
        raise ValueError(f"{folder} was not made by this run")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    if folder in _run_folders:
        _run_folders.remove(folder)


def remove_run_folders(spark: SparkSession) -> None:
    """Delete every working folder of this process; call it once all results have been written."""
    for folder in list(_run_folders):
        remove_folder(spark, folder)


def _remove_at_exit() -> None:
    spark = SparkSession.getActiveSession()
    if spark is not None and spark.sparkContext._jsc is not None:
        remove_run_folders(spark)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    This fixes the rows (and any numbering computed on them) and cuts the
    lineage: later stages, retries and lost executors read the written files
    instead of recomputing the plan. The folder is new for every call.
    """
    return Staging(df.sparkSession, label).save(df)


class Staging:
    """Intermediate tables of one run, written as Parquet to a folder of the run's own.

    ``save`` cuts the lineage like ``materialize``; ``remove`` deletes a saved
    table as soon as nothing reads it any more, so a long job holds only what
    it still needs.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = run_folder(spark, label)
        self._saved: list[tuple[DataFrame, str]] = []

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._saved.append((out, path))
        return out

    def remove(self, *tables: DataFrame) -> None:
        for table in tables:
            for entry in [e for e in self._saved if e[0] is table]:
                remove_folder(self.spark, entry[1])
                self._saved.remove(entry)
