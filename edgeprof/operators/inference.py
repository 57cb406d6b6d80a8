"""Batch inference over tensor tables with a neural-network runtime.

Tensors are rows ``(id, shape, data)``. The model file is shipped once per
executor as a broadcast variable and one runtime session is opened per task,
not per row; rows are scored in Arrow batches through ``mapInPandas``.
Split parts run in order within the same task, each on the first output of
the one before, so a chained run needs no shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeprof.operators.evaluation import small

SCORED_SCHEMA = ("id long, output string, shape array<int>, data array<float>, "
                 "bytes_in long, bytes_out long")
CHAINED_SCHEMA = ("id long, part_no int, output string, shape array<int>, data array<float>, "
                  "bytes_in long, bytes_out long")

SCORED_COLS = ["id", "output", "shape", "data", "bytes_in", "bytes_out"]
CHAINED_COLS = ["id", "part_no", "output", "shape", "data", "bytes_in", "bytes_out"]

# Output rows are yielded in groups of this size to keep Arrow batches small.
OUTPUT_ROWS = 64


def _session(content: bytes):
    import onnxruntime as ort
    opts = ort.SessionOptions()
    opts.intra_op_num_threads = 1
    return ort.InferenceSession(content, sess_options=opts, providers=["CPUExecutionProvider"])


def _run(sess, x: np.ndarray):
    feeds = {i.name: x for i in sess.get_inputs()}
    names = [o.name for o in sess.get_outputs()]
    return names, sess.run(names, feeds)


def batch_inference(spark: SparkSession, tensors: DataFrame, model: bytes) -> DataFrame:
    """Scores every tensor, feeding the same tensor to each model input.

    Returns the first output's name, shape and values, with the bytes in and
    the bytes out summed over all outputs."""
    bmodel = spark.sparkContext.broadcast(model)

    def score(batches):
        sess = _session(bmodel.value)
        rows = []
        for pdf in batches:
            for i, shape, data in zip(pdf["id"], pdf["shape"], pdf["data"]):
                x = np.asarray(data, dtype=np.float32).reshape([int(s) for s in shape])
                names, outs = _run(sess, x)
                first = np.asarray(outs[0], dtype=np.float32)
                rows.append((int(i), names[0], list(first.shape), first.reshape(-1),
                             int(x.nbytes), int(sum(np.asarray(o).nbytes for o in outs))))
                if len(rows) >= OUTPUT_ROWS:
                    yield pd.DataFrame(rows, columns=SCORED_COLS)
                    rows = []
        if rows:
            yield pd.DataFrame(rows, columns=SCORED_COLS)

    return tensors.select("id", "shape", "data").mapInPandas(score, SCORED_SCHEMA)


def chained_inference(spark: SparkSession, tensors: DataFrame, parts: list[bytes],
                      keep_all: bool = True) -> DataFrame:
    """Runs the parts in order, each on the previous part's first output.

    With ``keep_all`` every part's first output is returned (``part_no`` from
    1); otherwise only the last part's."""
    bparts = spark.sparkContext.broadcast(list(parts))

    def score(batches):
        sessions = [_session(p) for p in bparts.value]
        rows = []
        for pdf in batches:
            for i, shape, data in zip(pdf["id"], pdf["shape"], pdf["data"]):
                x = np.asarray(data, dtype=np.float32).reshape([int(s) for s in shape])
                for k, sess in enumerate(sessions, start=1):
                    names, outs = _run(sess, x)
                    y = np.asarray(outs[0], dtype=np.float32)
                    if keep_all or k == len(sessions):
                        rows.append((int(i), k, names[0], list(y.shape), y.reshape(-1),
                                     int(x.nbytes), int(sum(np.asarray(o).nbytes for o in outs))))
                    x = y
                if len(rows) >= OUTPUT_ROWS:
                    yield pd.DataFrame(rows, columns=CHAINED_COLS)
                    rows = []
        if rows:
            yield pd.DataFrame(rows, columns=CHAINED_COLS)

    return tensors.select("id", "shape", "data").mapInPandas(score, CHAINED_SCHEMA)


def stage_tensors(outputs: DataFrame, folder: str, model_id: int) -> DataFrame:
    """Stores each part's first output per run under ``folder`` (partitioned
    by model and part) and reads it back with its size in bytes."""
    staged = outputs.select(F.lit(model_id).cast("long").alias("model_id"), "part_no",
                            F.col("id").alias("run"), "shape", "data")
    staged.write.mode("errorifexists").partitionBy("model_id", "part_no").parquet(folder)
    back = outputs.sparkSession.read.parquet(folder)
    return back.select("model_id", "part_no", "run", "shape", "data",
                       (F.size("data") * F.lit(4)).cast("long").alias("bytes"))


def link_stages(staged: DataFrame) -> DataFrame:
    """Pairs part n's output of a run with part n+1 of the same run: the
    tensor part n+1 reads. A self-join on ``(model_id, run, part_no - 1)``."""
    prev = staged.select("model_id", "run", (F.col("part_no") + 1).alias("part_no"),
                         F.col("shape").alias("input_shape"), F.col("bytes").alias("input_bytes"))
    cur = staged.select("model_id", "run", "part_no", F.col("shape").alias("output_shape"),
                        F.col("bytes").alias("output_bytes"))
    return cur.join(prev, ["model_id", "run", "part_no"])


def top_labels(scores: DataFrame, labels: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best classes per input with their names.

    Scores are sorted as (score, index) pairs per row with higher-order
    functions; the label list is broadcast if it is small enough."""
    pairs = F.transform(F.col("data"), lambda s, i: F.struct((-s).alias("neg"), i.alias("idx")))
    best = F.slice(F.array_sort(pairs), 1, k)
    ranked = scores.select("id", F.posexplode(best).alias("rank", "b")).select(
        "id", (F.col("rank") + 1).alias("rank"), F.col("b.idx").alias("class_index"),
        (-F.col("b.neg")).alias("score"))
    return ranked.join(small(labels), "class_index", "left").select(
        "id", "rank", "class_index", "label", "score")
