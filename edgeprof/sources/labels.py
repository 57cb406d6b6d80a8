"""Class-name lists: one name per line, the line position is the class index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_class_labels(spark: SparkSession, path: str) -> DataFrame:
    """``(class_index, label)`` from a text file of names, trimmed; a final
    empty line (a trailing newline) is not a class."""
    whole = spark.read.text(path, wholetext=True)
    lines = whole.select(F.posexplode(F.split(F.regexp_replace("value", r"\r?\n$", ""),
                                              r"\r?\n")).alias("class_index", "label"))
    return lines.select(F.col("class_index").cast("int"), F.trim("label").alias("label"))
