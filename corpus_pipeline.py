"""From raw documents to packed training sequences.

The stages run in order; each is written as Parquet and read again, so a lost executor
or a stopped job costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeprof.llm.common import read, stored, with_row_ids
from edgeprof.llm.mixing import mix_documents
from edgeprof.llm.near_duplicates import near_duplicates
from edgeprof.llm.packing import pack_documents
from edgeprof.llm.quality import judge
from edgeprof.llm.secrets import redact_documents
from edgeprof.streaming.batches import lasting_folder


def keep(rows: DataFrame, judge_rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The ``rows`` that ``judge_rows`` marks as ``kept``, each judged by its own ``row_id``."""
    judged = judge_rows(rows.drop("doc_id").withColumnRenamed("row_id", "doc_id"))
    out = judged.where("NOT kept").select(F.col("doc_id").alias("row_id")).distinct()
    return rows.join(out, "row_id", "left_anti")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    labels = read(spark, sf_dir, "labels")
    return keep(with_row_ids(docs), lambda rows: judge(rows, labels)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies (five words, 80% alike)."""
    rows = keep(with_row_ids(docs), near_duplicates)
    # Only ids below 0 can stand for several rows, which are then equal.
    once = rows.where("row_id < 0").dropDuplicates(["row_id"])
    return rows.where("row_id >= 0").unionByName(once).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets inside texts; drops no document."""
    return redact_documents(docs, lasting_folder(spark, "secret-ledger", sf_dir))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and samples documents so that sources reach their target weights."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the tokens of all documents in sequences of 4096."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
