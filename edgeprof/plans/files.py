"""Jobs over uploaded model files and sample images: names and pixels."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeprof.functions import names as N
from edgeprof.functions import pixels as PX
from edgeprof.session import ship_package
from edgeprof.sources.model_files import decode_uploads
from edgeprof.sources.tables import read_table


def part_names_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split-part number, stem and previous part name of every uploaded file."""
    p = N.part_fields("file_name")
    return read_table(spark, sf_dir, "model_files").select(
        "model_id", p["stem"].alias("stem"), p["part_no"].alias("part_no"),
        p["prev_name"].alias("prev_name"))


PART_NAMES_SQL = r"""
WITH b AS (SELECT model_id, regexp_replace(regexp_extract(file_name, '([^/]*)$', 1), '\.[^.]*$', '') AS base
           FROM model_files),
p AS (SELECT model_id, base, CASE WHEN regexp_matches(base, '_part[0-9]+$')
                                  THEN TRY_CAST(regexp_extract(base, '_part([0-9]+)$', 1) AS INTEGER) END AS part_no
      FROM b)
SELECT model_id,
       CASE WHEN part_no IS NOT NULL THEN regexp_replace(base, '_part[0-9]+$', '') ELSE base END AS stem,
       part_no,
       CASE WHEN part_no > 1 THEN regexp_replace(base, '_part[0-9]+$', '') || '_part'
                                   || CAST(part_no - 1 AS VARCHAR) || '.onnx' END AS prev_name
FROM p"""


def clean_model_name_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Safe base name with the .onnx extension for every uploaded file."""
    return read_table(spark, sf_dir, "model_files").select(
        "model_id", N.clean_model_name("file_name").alias("clean_name"))


CLEAN_MODEL_NAME_SQL = r"""
SELECT model_id,
       regexp_replace(regexp_replace(regexp_extract(file_name, '([^/\\]*)$', 1), '[^a-zA-Z0-9_.\-]', '_', 'g'),
                      '\.[^.]*$', '') || '.onnx' AS clean_name
FROM model_files"""


def tensor_bytes_job(spark: SparkSession, sf_dir: str, header_bytes: int = 0) -> DataFrame:
    """Output bytes of each model, plus ``header_bytes`` per graph output."""
    files = read_table(spark, sf_dir, "model_files")
    if header_bytes == 0:
        return files.select("model_id", F.col("output_bytes").alias("out_bytes"))
    outs = (read_table(spark, sf_dir, "graph_io").filter(F.col("direction") == "output")
            .dropDuplicates(["model_id", "direction", "ordinal"]).groupBy("model_id")
            .agg(F.count(F.lit(1)).alias("n_out")))
    return (files.join(outs, "model_id", "left")
            .select("model_id", (F.col("output_bytes")
                                 + F.coalesce("n_out", F.lit(1)) * F.lit(header_bytes)).alias("out_bytes")))


TENSOR_BYTES_SQL = "SELECT model_id, output_bytes AS out_bytes FROM model_files"


def _images(spark, sf_dir):
    return read_table(spark, sf_dir, "images")


def scan_sample_files_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample files whose extension marks an image, with their byte size."""
    ext = F.lower(F.regexp_extract("file_path", r"\.([^./]*)$", 1))
    return (_images(spark, sf_dir).withColumn("extension", ext)
            .filter(F.col("extension").isin(*PX.IMAGE_EXTENSIONS))
            .select("image_id", "file_path", "extension",
                    F.length("pixels").cast("long").alias("size_bytes")))


SCAN_SAMPLE_FILES_SQL = r"""
SELECT image_id, file_path, lower(regexp_extract(file_path, '\.([^./]*)$', 1)) AS extension,
       CAST(octet_length(pixels) AS BIGINT) AS size_bytes
FROM images
WHERE lower(regexp_extract(file_path, '\.([^./]*)$', 1)) IN ('jpg', 'jpeg', 'png', 'bmp', 'gif', 'tiff')"""


def resize_geometry_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Target size of every image for the aspect-preserving resize."""
    new_h, new_w = PX.resize_geometry()
    return _images(spark, sf_dir).select("image_id", new_h.alias("new_h"), new_w.alias("new_w"))


RESIZE_GEOMETRY_SQL = """
SELECT image_id,
       CAST(CASE WHEN height > width THEN (256 * CAST(height AS BIGINT)) // width ELSE 256 END AS INTEGER) AS new_h,
       CAST(CASE WHEN height > width THEN 256 ELSE (256 * CAST(width AS BIGINT)) // height END AS INTEGER) AS new_w
FROM images"""


IMAGES_PER_TASK = 64


def complete_images(images: DataFrame) -> DataFrame:
    """Images whose pixels are all there, dealt to tasks of about ``IMAGES_PER_TASK``.

    A Python worker gets the images of a task in a batch of up to ten thousand, and their
    tensors are many times larger. So the images are dealt out while they are small."""
    return images.filter(PX.complete()).repartition(images.count() // IMAGES_PER_TASK + 1)


def _complete(spark, sf_dir):
    ship_package(spark)
    return complete_images(_images(spark, sf_dir))


def center_crop_job(spark: SparkSession, sf_dir: str, out: int = 24) -> DataFrame:
    """Central block (at most ``out`` x ``out``) of every complete image."""
    imgs = _complete(spark, sf_dir).withColumn("crop_h", F.least(F.lit(out), "height")) \
        .withColumn("crop_w", F.least(F.lit(out), "width"))
    return imgs.select("image_id", F.col("crop_h").cast("int"), F.col("crop_w").cast("int"),
                       PX.center_crop_bytes("pixels", "height", "width", "crop_h", "crop_w")
                       .alias("crop"))


def normalize_pixels_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean/deviation-normalized RGB CHW floats of every complete image."""
    return _complete(spark, sf_dir).select(
        "image_id", PX.normalize_chw("pixels", "height", "width").alias("tensor"))


def tensor_layout_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each complete image as an NCHW RGB tensor with a batch axis of one."""
    return _complete(spark, sf_dir).select(
        "image_id", F.array(F.lit(1), F.lit(3), F.col("height"), F.col("width")).alias("shape"),
        PX.chw_rgb("pixels", "height", "width").alias("data"))


OUTPUT_ROWS = 32

PREPARED_SCHEMA = "image_id long, recipe string, shape array<int>, data array<float>"


def prepare_images(images: DataFrame, recipes=PX.RECIPES) -> DataFrame:
    """Every complete image through each recipe, in ``mapInPandas`` batches.

    Output is yielded every ``OUTPUT_ROWS`` tensors, so an Arrow batch stays
    a few tens of megabytes even for 224 x 224 x 3 floats."""
    wanted = list(recipes)
    cols = ["image_id", "recipe", "shape", "data"]

    def run(batches):
        for pdf in batches:
            rows = []
            for iid, buf, h, w in zip(pdf["image_id"], pdf["pixels"], pdf["height"], pdf["width"]):
                for r in wanted:
                    shape, data = PX.prepare_image(buf, int(h), int(w), r)
                    rows.append((int(iid), r, shape, data))
                    if len(rows) >= OUTPUT_ROWS:
                        yield pd.DataFrame(rows, columns=cols)
                        rows = []
            if rows:
                yield pd.DataFrame(rows, columns=cols)

    return (complete_images(images).select("image_id", "pixels", "height", "width")
            .mapInPandas(run, PREPARED_SCHEMA))


def prepare_images_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All four preprocessing recipes applied to every complete image."""
    ship_package(spark)
    return prepare_images(_images(spark, sf_dir))


def read_model_files_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Uploaded model files as operators, weights and interface; bad files are marked."""
    ship_package(spark)
    return decode_uploads(read_table(spark, sf_dir, "model_uploads"))
