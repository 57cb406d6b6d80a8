"""What the corpus operators share: reading, storing and splitting into words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeprof.session import run_folder, ship_package

# A word is a run of characters other than ASCII white space. ``bytes.split()``
# cuts UTF-8 text at exactly the same places.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a data folder; the path goes to Spark's reader as given."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Used where several later steps need the same narrow table: the lineage is
    cut, and a lost executor costs a reread and not a recomputation.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` with this package at hand in the Python workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def utf8(name: str) -> Column:
    """A text column as UTF-8 bytes, null as empty, for code that works on bytes."""
    return F.coalesce(F.col(name), F.lit("")).cast("binary")


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_id``: the document's id where no other row has it. Rows with a missing
    or repeated id get a number below 0 from their id, text and language, which only equal rows share."""
    again = stored(docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("rows"))
                   .where("rows > 1").select(F.col("doc_id").alias("again")), "repeated-ids")
    own = F.when(F.col("again").isNull(), F.col("doc_id").cast("long"))
    made = -F.shiftrightunsigned(F.xxhash64("doc_id", "text", "lang"), 1) - 1
    return docs.join(again, F.col("doc_id") == F.col("again"), "left").withColumn(
        "row_id", F.coalesce(own, made)).drop("again")
