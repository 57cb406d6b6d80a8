"""Worked answers for the column functions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from edgeprof.functions import names as N
from edgeprof.functions.devices import classify_device_model, encode_device
from edgeprof.functions.durations import duration_seconds, elapsed_text
from edgeprof.functions.numbers import finite_double, integer_text, quantize_cpu, quantize_disk
from edgeprof.functions.pixels import resize_geometry


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(fn("x")).collect()]


def test_duration_seconds(spark):
    got = one_col(spark, ["25:01:02.000003", "junk", "25:00:01", "0:00:01.500000", "", "nan",
                          None, "0:00:60", "1:2:3", "0:00:01.5", "100:00:00"], duration_seconds)
    assert got == [90062.000003, None, 90001.0, 1.5, None, None, None, None, None, None, 360000.0]


def test_elapsed_text(spark):
    t0 = dt.datetime(2026, 1, 1, 0, 0, 0)
    rows = [(t0, t0 + dt.timedelta(hours=101, seconds=2, microseconds=5)),
            (t0 + dt.timedelta(seconds=1), t0), (t0, None)]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    got = [r[0] for r in df.select(elapsed_text("s", "e")).collect()]
    assert got == ["101:00:02.000005", "-00:00:01.000000", None]


def test_quantize(spark):
    df = spark.createDataFrame([(74.96,), (74.94,)], "x double")
    assert [r[0] for r in df.select(quantize_cpu("x")).collect()] == [75, 74]
    assert [r[0] for r in df.select(quantize_disk("x")).collect()] == [75.0, 74.9]


def test_number_text(spark):
    assert one_col(spark, ["1.5", "NaN", "+Inf", "", "n/a", "--", " 7 ", None], finite_double) == \
        [1.5, None, None, None, None, None, 7.0, None]
    assert one_col(spark, ["123", "123.0", "12.5", "x", None], integer_text) == [123, 123, None, None, None]


def test_devices(spark):
    assert one_col(spark, ["raspberrypi", "RaspberryPi", "JETSON ", "jetson", "rpi", None],
                   encode_device) == [0, 0, -1, 1, -1, -1]
    assert one_col(spark, ["Raspberry Pi 4B", "NVIDIA Jetson Nano", "Generic x86", "raspberry", None],
                   classify_device_model) == [0, 1, 0, 0, 0]


def test_clean_model_name(spark):
    # Made-up upload names with paths, blanks and non-ASCII letters.
    got = one_col(spark, ["../uploads/orca_v3.onnx", "wren_tiny (copy).onnx", "vireo_ü.onnx",
                          "cobalt_det", "LUMEN_S.bin", "a\\b\\c.ONNX"], N.clean_model_name)
    assert got == ["orca_v3.onnx", "wren_tiny__copy_.onnx", "vireo__.onnx", "cobalt_det.onnx",
                   "LUMEN_S.onnx", "c.onnx"]


def test_part_fields(spark):
    df = spark.createDataFrame([("deeplab_part2.onnx",), ("yolov5_part12.ONNX",), ("resnet.onnx",),
                                ("x/y_part1",)], "f string")
    p = N.part_fields("f")
    got = [tuple(r) for r in df.select(p["stem"], p["part_no"], p["prev_name"]).collect()]
    assert got == [("deeplab", 2, "deeplab_part1.onnx"), ("yolov5", 12, "yolov5_part11.onnx"),
                   ("resnet", None, None), ("y", 1, None)]


def test_resize_geometry(spark):
    df = spark.createDataFrame([(480, 640), (640, 480), (100, 100)], "height int, width int")
    h, w = resize_geometry()
    assert [tuple(r) for r in df.select(h, w).collect()] == [(256, 341), (341, 256), (256, 256)]


def test_pixel_tensors(spark):
    import numpy as np
    from edgeprof.functions.pixels import center_crop_bytes, chw_rgb, normalize_chw
    h, w = 5, 4
    img = np.arange(h * w * 3, dtype=np.uint8).reshape(h, w, 3)
    df = spark.createDataFrame([(bytearray(img.tobytes()), h, w, 3, 2)],
                               "pixels binary, height int, width int, oh int, ow int")
    crop, chw, norm = df.select(center_crop_bytes("pixels", "height", "width", "oh", "ow"),
                                chw_rgb("pixels", "height", "width"),
                                normalize_chw("pixels", "height", "width")).first()
    assert crop == img[1:4, 1:3, :].reshape(-1).tolist()
    rgb = np.transpose(img[:, :, ::-1], (2, 0, 1)).astype(np.float32)
    assert chw == rgb.reshape(-1).tolist()
    mean = np.array([0.485, 0.456, 0.406]).reshape(3, 1, 1)
    sd = np.array([0.229, 0.224, 0.225]).reshape(3, 1, 1)
    want = ((rgb / 255.0 - mean) / sd).astype(np.float32).reshape(-1)
    assert np.allclose(norm, want, rtol=1e-6)


def test_no_task_gets_many_images(spark):
    from edgeprof.plans.files import IMAGES_PER_TASK, complete_images, prepare_images

    images = spark.range(300).coalesce(1).selectExpr(
        "id AS image_id", "2 AS height", "1 AS width", "3 AS channels", "CAST(IF(id = 7, 'abc', 'abcdef') AS BINARY) AS pixels")
    dealt = complete_images(images).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in dealt) == 299  # all but the incomplete one
    assert max(r["count"] for r in dealt) <= IMAGES_PER_TASK
    assert prepare_images(images, ["deeplab"]).select("image_id").distinct().count() == 299
