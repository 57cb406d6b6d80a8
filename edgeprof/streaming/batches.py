"""Micro-batches that may be replayed: written once, with a state handed from one to the next.

Each batch writes to folders of its own, keyed by batch id. A batch that runs again after a
failure finds what it had finished and does only the rest, from the same earlier state.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from edgeprof.session import checkpoint_dir, is_local_path, local_path
from edgeprof.sources.tables import table_path, table_state

# New files of up to this size together make one batch. Each batch also reads what earlier ones
# stored, so many small batches would cost more than their files.
BATCH_BYTES = 256 << 20


def committed(path: str) -> bool:
    """Whether a batch folder holds a finished write (its ``_SUCCESS`` marker)."""
    if is_local_path(path):
        return os.path.exists(os.path.join(local_path(path), "_SUCCESS"))
    from pyspark import SparkContext
    sc = SparkContext.getOrCreate()
    p = sc._jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    return p.getFileSystem(sc._jsc.hadoopConfiguration()).exists(p)


def write_batch_once(df: DataFrame, folder: str, batch_id: int, *partition_by: str) -> None:
    """Writes a micro-batch to ``folder/batch_id=<id>`` unless that batch is
    already committed. Nothing is deleted: an attempt that failed before its
    job commit left only a hidden ``_temporary`` folder, which readers skip
    and the next attempt writes beside."""
    target = f"{folder}/batch_id={batch_id}"
    if not committed(target):
        df.write.mode("append").partitionBy(*partition_by).parquet(target)


def carried(spark: SparkSession, folder: str, batch_id: int, schema: str) -> Row | None:
    """The one row that the batch before ``batch_id`` wrote to ``folder``; None for the first batch."""
    return spark.read.schema(schema).parquet(f"{folder}/batch_id={batch_id - 1}").first() if batch_id else None


def instant(micros: int | None) -> Column:
    """A moment that one batch handed on as microseconds, which no time zone changes."""
    return F.timestamp_micros(F.lit(micros).cast("long"))


def _is_folder(spark: SparkSession, path: str) -> bool:
    table = spark._jvm.org.apache.hadoop.fs.Path(path)
    return table.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(table).isDirectory()


def read_table_stream(spark: SparkSession, folder: str, name: str, schema: str,
                      max_files: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """A table of a folder as a file stream, be it one file or a folder of files.

    A batch takes all new files, or at most ``max_files``, or as many as have ``max_bytes`` together."""
    stream = spark.readStream.schema(schema)
    if max_files:
        stream = stream.option("maxFilesPerTrigger", max_files)
    elif max_bytes:
        stream = stream.option("maxBytesPerTrigger", max_bytes)
    path = table_path(folder, name)
    if _is_folder(spark, path):
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def lasting_folder(spark: SparkSession, name: str, folder: str, *tables: str, may_grow: bool = True) -> str:
    """Where a stream or a predictor over some tables is kept from one session to the next.

    It lies under the checkpoint folder and depends on the given name and the tables. A
    changed table leads to a new folder, unless it is a folder of files that ``may_grow``."""
    state = [t if may_grow and _is_folder(spark, table_path(folder, t)) else (t, table_state(spark, folder, t))
             for t in tables]
    key = hashlib.sha256(repr((folder.rstrip("/"), state)).encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark).rstrip('/')}/edgeprof-kept/{name}/{key}"
