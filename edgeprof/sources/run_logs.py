"""Run logs as CSV files: the collector's on-disk format.

A collector appends one CSV per (model, device), columns sorted by name,
nulls as empty cells and one header per file. Files written by different
collector versions have different headers (GPU logs carry one more column),
so a folder is read one header group at a time and the groups are united by
column name -- a single read over mixed headers would misalign columns.
"""

from __future__ import annotations

import csv
import io
import sys
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgeprof.operators.runs import union_logs
from edgeprof.session import ship_package

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Typed schema of a run-log column, by name; unknown columns read as text.
RUN_LOG_TYPES = {
    "run_id": T.LongType(), "log_file": T.StringType(), "session_id": T.LongType(),
    "model_name": T.StringType(), "device": T.StringType(), "execution_number": T.LongType(),
    "device_cpu_cores": T.IntegerType(), "device_load_percent": T.DoubleType(),
    "device_disk_usage_percent": T.DoubleType(), "total_cpu_usage_percent": T.DoubleType(),
    "total_memory_usage_percent": T.DoubleType(), "gpu_usage_percent": T.DoubleType(),
    "disk_io_read_bytes": T.LongType(), "disk_io_write_bytes": T.LongType(),
    "execution_time": T.StringType(), "start_timestamp": T.TimestampNTZType(),
    "end_timestamp": T.TimestampNTZType(), "total_parameters": T.StringType(),
    "conv_layers": T.LongType(), "pool_layers": T.LongType(), "fully_conn_layers": T.LongType(),
    "filter_details": T.LongType(), "network_type": T.StringType(),
}

# Blanks are data (a device may be logged as ``'JETSON '``), so CSV
# whitespace trimming is off on both sides.
_KEEP_BLANKS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# A quoted empty cell is empty text, an unquoted one is null. The reader
# would turn both into null, so quoted empties are read as this marker first
# and turned back into empty text.
_EMPTY_MARK = "\u0000empty\u0000"

_KEY_COPIES = {"model_name": "log_model", "device": "log_device"}


def write_run_logs(runs: DataFrame, folder: str) -> None:
    """Appends runs as CSV, one folder per (model, device).

    The partition columns are copies of the keys, so every file still holds
    all columns, sorted by name. There is no shuffle by key: a hot model
    would put all its rows in one task; each task instead writes one file per
    key it holds."""
    cols = sorted(runs.columns)
    keyed = runs.select(*cols, *[F.col(k).alias(v) for k, v in _KEY_COPIES.items()])
    (keyed.write.mode("append").partitionBy(*_KEY_COPIES.values())
     .option("header", True).options(**_KEEP_BLANKS).option("timestampNTZFormat", TIMESTAMP_FORMAT)
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .csv(folder))


def _schema_for(columns) -> T.StructType:
    return T.StructType([T.StructField(c, RUN_LOG_TYPES.get(c, T.StringType())) for c in columns])


def _csv(spark: SparkSession, columns):
    return (spark.read.schema(_schema_for(columns)).option("header", True).options(**_KEEP_BLANKS)
            .option("emptyValue", _EMPTY_MARK).option("timestampNTZFormat", TIMESTAMP_FORMAT))


def _restore_empty(df: DataFrame) -> DataFrame:
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c))
                           for c in text})


def read_written_run_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Reads back a folder written by ``write_run_logs`` (one header layout)."""
    first = (spark.read.text(folder + "/*/*/*.csv").limit(1).collect())
    if not first:
        raise FileNotFoundError(f"no run logs under {folder}")
    header = first[0][0].split(",")
    return _restore_empty(_csv(spark, header).option("recursiveFileLookup", True)
                          .csv(folder).select(*header))


def _csv_headers(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Header line of every ``*.csv`` directly in a folder, read through the
    Hadoop file system (first line of each file only)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        raise FileNotFoundError(folder)
    headers = {}
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isFile() and name.lower().endswith(".csv") and status.getLen() > 0:
            stream = fs.open(status.getPath())
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            try:
                line = reader.readLine()
            finally:
                reader.close()
            if line:
                headers[status.getPath().toString()] = line.strip().split(",")
    return headers


def read_run_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV directly in ``folder``, each with its own header.

    Files are grouped by header; each group is one typed CSV read; the
    groups are united by column name with absent columns null. A missing or
    empty folder is an error."""
    headers = _csv_headers(spark, folder)
    if not headers:
        raise FileNotFoundError(f"no run-log CSV files in {folder}")
    groups = defaultdict(list)
    for path, cols in headers.items():
        groups[tuple(cols)].append(path)
    frames = [_restore_empty(_csv(spark, cols).csv(paths)) for cols, paths in sorted(groups.items())]
    return union_logs(*frames)


def parse_run_logs(files: DataFrame, folder: str = "logs") -> DataFrame:
    """Run rows of collected log files, given as one row per file.

    ``files`` has ``file_id``, ``file_path`` and ``content``. Files directly in ``folder``
    whose name ends in ``.csv`` are read, each by its own header, in parallel; no such file
    is an error. ``line_no`` counts a file's rows from 1, without empty lines. Columns that
    a header lacks, empty cells and values of another type are null; further columns of a
    file are left out.
    """
    logs = files.where(F.col("file_path").startswith(f"{folder}/") & F.col("file_path").endswith(".csv")
                       & ~F.substring("file_path", len(folder) + 2, 1 << 30).contains("/"))
    if logs.isEmpty():
        raise FileNotFoundError(f"no run-log CSV files in {folder}")
    names = [c for c in RUN_LOG_TYPES if c not in ("run_id", "log_file", "session_id")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            for file_id, content in zip(batch["file_id"], batch["content"]):
                lines = filter(None, csv.reader(io.StringIO(content, newline="")))
                header = next(lines, [])
                cells = (dict(zip(header, line)) for line in lines)
                yield pd.DataFrame([(file_id, n, *[row.get(c) or None for c in names])
                                    for n, row in enumerate(cells, 1)], columns=["file_id", "line_no", *names])

    ship_package(files.sparkSession)
    text = (logs.where("content IS NOT NULL").select(F.col("file_id").cast("string"), "content")
            .mapInPandas(parse, "file_id string, line_no long, " + ", ".join(f"{c} string" for c in names)))
    return text.select(F.col("file_id").cast("long").alias("file_id"), "line_no",
                       *[F.col(c).try_cast(RUN_LOG_TYPES[c]).alias(c) for c in names])
