"""Model files as tables: ingest a corpus, export split parts.

Files arrive as rows ``(model_id, content)`` -- for example from the
``binaryFile`` source. Each file is decoded once in ``mapInPandas``; its
node, weight and interface lists come back as arrays and are exploded by
Spark, so node order is kept as ``node_idx`` and weight payloads never leave
the task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeprof.sources import onnx_format as OX

PARSED_SCHEMA = (
    "model_id long, error string, "
    "nodes array<struct<name: string, op_type: string, inputs: array<string>, outputs: array<string>>>, "
    "weights array<struct<name: string, dims: array<long>, data_type: int>>, "
    "io array<struct<direction: string, ordinal: int, name: string>>")


def _decode(batches):
    for pdf in batches:
        rows = []
        for mid, content in zip(pdf["model_id"], pdf["content"]):
            try:
                t = OX.graph_tables(bytes(content))
                rows.append((int(mid), None,
                             [{"name": n, "op_type": o, "inputs": i, "outputs": out}
                              for _, n, o, i, out in t["nodes"]],
                             [{"name": n, "dims": d, "data_type": dt} for n, d, dt in t["weights"]],
                             [{"direction": d, "ordinal": o, "name": n} for d, o, n in t["io"]]))
            except Exception as exc:  # a bad file becomes an error row
                rows.append((int(mid), f"{type(exc).__name__}: {exc}", None, None, None))
        yield pd.DataFrame(rows, columns=["model_id", "error", "nodes", "weights", "io"])


def read_model_files(spark: SparkSession, folder: str, glob: str = "*.onnx") -> DataFrame:
    """Model files of a folder (recursively, case-insensitive extension) as
    ``(path, model_id, content)``; the id is a hash of the path."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", glob).load(folder))
    return files.select("path", F.xxhash64("path").alias("model_id"), "content")


def ingest_model_graphs(files: DataFrame) -> dict[str, DataFrame]:
    """Node, weight and interface tables of a corpus, and one error row per
    file that does not decode. Returns a dict with keys ``nodes``,
    ``weights``, ``graph_io`` and ``errors``; callers persist ``parsed``."""
    parsed = files.select("model_id", "content").mapInPandas(_decode, PARSED_SCHEMA)
    return split_parsed(parsed)


def split_parsed(parsed: DataFrame) -> dict[str, DataFrame]:
    ok = parsed.filter(F.col("error").isNull())
    nodes = ok.select("model_id", F.posexplode("nodes").alias("node_idx", "n")).select(
        "model_id", F.col("node_idx").cast("int"), "n.name", "n.op_type", "n.inputs", "n.outputs")
    weights = ok.select("model_id", F.explode("weights").alias("w")).select(
        "model_id", "w.name", "w.dims", "w.data_type")
    io = ok.select("model_id", F.explode("io").alias("x")).select(
        "model_id", "x.direction", "x.ordinal", "x.name")
    errors = parsed.filter(F.col("error").isNotNull()).select("model_id", "error")
    return {"parsed": parsed, "nodes": nodes, "weights": weights, "graph_io": io, "errors": errors}


UPLOAD_SCHEMA = (
    "upload_id long, status string, "
    "nodes array<struct<name: string, op_type: string, inputs: array<string>, outputs: array<string>>>, "
    "weights array<struct<name: string, dims: array<long>, data_type: int>>, "
    "inputs array<string>, outputs array<string>")
SIZED_UPLOAD_SCHEMA = UPLOAD_SCHEMA + ", input_bytes long, output_bytes long"


def decode_uploads(uploads: DataFrame) -> DataFrame:
    """One row per uploaded ``.onnx`` file (in any case) with its operators, weights and interface.

    ``uploads`` has ``upload_id``, ``file_path`` and ``content``. A file that is no complete
    model, or one without a graph, has the status ``error`` and nulls."""
    return decode_sized_uploads(uploads).drop("input_bytes", "output_bytes")


def decode_sized_uploads(uploads: DataFrame) -> DataFrame:
    """``decode_uploads`` with the bytes that a run of each model reads and writes, null where
    its interface leaves a shape open."""
    def decode(batches):
        for pdf in batches:
            rows = []
            for key, content in zip(pdf["upload_id"], pdf["content"]):
                try:
                    tables, sizes = OX.graph_tables(content or b""), OX.interface_bytes(content or b"")
                except (OX.DecodeError, UnicodeDecodeError):
                    rows.append((key, "error", *[None] * 6))
                    continue
                ends = {way: [name for kind, _, name in tables["io"] if kind == way] for way in ("input", "output")}
                rows.append((key, "ok", [row[1:] for row in tables["nodes"]], tables["weights"],
                             ends["input"], ends["output"], *sizes))
            out = pd.DataFrame(rows, columns=["upload_id", "status", "nodes", "weights", "inputs", "outputs",
                                              "input_bytes", "output_bytes"])
            # Sizes beyond 2^53 must not turn into floating-point numbers beside a null.
            yield out.astype({"input_bytes": "Int64", "output_bytes": "Int64"})

    models = uploads.filter(F.lower("file_path").endswith(".onnx")).select("upload_id", "content")
    return models.mapInPandas(decode, SIZED_UPLOAD_SCHEMA)


PART_SCHEMA = "model_id long, part_no int, content binary, error string"


def _export(batches):
    for pdf in batches:
        for key, content, parts in zip(pdf["model_id"], pdf["content"], pdf["parts"]):
            parent = None
            for part in parts:
                try:
                    if parent is None:
                        parent = OX.parse_model(content)
                        bare = OX.emptied(parent)
                    file, error = OX.extract_part(parent, bare, part["node_idx"], part["inputs"], part["outputs"]), None
                except Exception as exc:  # a part that cannot be built is reported
                    file, error = None, f"{type(exc).__name__}: {exc}"
                yield pd.DataFrame({"model_id": [key], "part_no": [part["part_no"]], "content": [file], "error": [error]})


def export_parts(files: DataFrame, parts: DataFrame, part_nodes: DataFrame) -> DataFrame:
    """One model file per part: the part's nodes (from ``part_nodes``), the
    weights they consume, the part's inputs and outputs. Rows
    ``(model_id, part_no, content, error)``. Each file is read and parsed once
    for all of its parts."""
    members = part_nodes.groupBy("model_id", "part_no").agg(
        F.sort_array(F.collect_list("node_idx")).alias("node_idx"))
    todo = (parts.select("model_id", "part_no", "inputs", "outputs").join(members, ["model_id", "part_no"])
            .groupBy("model_id").agg(F.sort_array(F.collect_list(
                F.struct("part_no", "node_idx", "inputs", "outputs"))).alias("parts")))
    return files.select("model_id", "content").join(todo, "model_id").mapInPandas(_export, PART_SCHEMA)
