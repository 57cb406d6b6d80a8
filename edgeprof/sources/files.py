"""Listing sample and model files in a folder tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "bmp", "gif", "tiff")
MODEL_EXTENSIONS = ("onnx",)


def scan_files(spark: SparkSession, folder: str, extensions=IMAGE_EXTENSIONS) -> DataFrame:
    """Every file under ``folder`` (recursively) whose extension, ignoring
    case, is one of ``extensions``: ``(path, extension, size_bytes)``.

    Only file metadata is read: the ``binaryFile`` source lists the tree and
    the content column is never selected."""
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
               .select("path", F.col("length").alias("size_bytes")))
    ext = F.lower(F.regexp_extract("path", r"\.([^./]*)$", 1))
    return (listing.withColumn("extension", ext)
            .filter(F.col("extension").isin(*[e.lower() for e in extensions]))
            .select("path", "extension", "size_bytes"))
