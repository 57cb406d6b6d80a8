"""Reading the raw Parquet tables of a data folder.

Every table lives in ``<folder>/<name>.parquet``. Readers return lazy
DataFrames, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "run_logs", "eval_logs", "device_manifest", "model_catalog", "model_files",
    "graph_nodes", "graph_weights", "graph_io", "metric_samples", "gpu_samples",
    "placement_requests", "images", "run_log_files", "metric_responses", "model_uploads", "trial_logs",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def table_state(spark: SparkSession, folder: str, *names: str) -> tuple:
    """Size and time of the last change of some tables, which tell whether results
    stored earlier are still theirs."""
    state = []
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        state.append((files.getContentSummary(path).getLength(), files.getFileStatus(path).getModificationTime()))
    return tuple(state)


class Tables:
    """Attribute access to the tables of one folder: ``Tables(spark, d).run_logs``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
