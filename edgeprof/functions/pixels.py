"""Image geometry and pixel tensors.

Images are rows of ``(height, width, channels, pixels)`` with raw H x W x 3
bytes in BGR order, row-major. Geometry is integer column arithmetic; pixel
transforms are Arrow-batched pandas UDFs that view each row's bytes as a
NumPy array, so no Python code runs per pixel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Per-channel mean and standard deviation of the default recipe, in R, G, B
# order.
RGB_MEAN = (0.485, 0.456, 0.406)
RGB_STD = (0.229, 0.224, 0.225)

# Resize target of the aspect-preserving resize: output side and the scale
# percentage of the crop within the resized image.
DEFAULT_OUT = 224
DEFAULT_SCALE = 87.5

IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "bmp", "gif", "tiff")


def complete(height="height", width="width", channels="channels", pixels="pixels") -> Column:
    """True when the pixel buffer holds exactly H x W x C bytes."""
    return F.length(F.col(pixels)) == F.col(height) * F.col(width) * F.col(channels)


def resize_geometry(height="height", width="width", out_h: int = DEFAULT_OUT,
                    out_w: int = DEFAULT_OUT, scale: float = DEFAULT_SCALE) -> tuple[Column, Column]:
    """Target (new_h, new_w) of the aspect-preserving resize.

    ``nh = floor(100 * out_h / scale)``, likewise ``nw``; the longer side is
    scaled by the aspect ratio, with integer floors."""
    nh = int(100 * out_h // scale)
    nw = int(100 * out_w // scale)
    h, w = F.col(height).cast("long"), F.col(width).cast("long")
    new_h = F.when(h > w, F.floor(F.lit(nh) * h / w)).otherwise(F.lit(nh)).cast("int")
    new_w = F.when(h > w, F.lit(nw)).otherwise(F.floor(F.lit(nw) * w / h)).cast("int")
    return new_h, new_w


def crop_bounds(size: int, out: int) -> tuple[int, int]:
    """Start (inclusive) and end (exclusive) of a centered crop."""
    return (size - out) // 2, (size + out) // 2


def _as_hwc(buf: bytes, h: int, w: int) -> np.ndarray:
    return np.frombuffer(buf, dtype=np.uint8).reshape(h, w, 3)


@pandas_udf(T.ArrayType(T.IntegerType()))
def center_crop_bytes(pixels: pd.Series, height: pd.Series, width: pd.Series,
                      out_h: pd.Series, out_w: pd.Series) -> pd.Series:
    """Central ``out_h x out_w`` block of each image, HWC order, as ints."""
    out = []
    for buf, h, w, oh, ow in zip(pixels, height, width, out_h, out_w):
        img = _as_hwc(buf, int(h), int(w))
        r0, r1 = crop_bounds(int(h), int(oh))
        c0, c1 = crop_bounds(int(w), int(ow))
        out.append(img[r0:r1, c0:c1, :].reshape(-1).astype(np.int32))
    return pd.Series(out)


@pandas_udf(T.ArrayType(T.FloatType()))
def normalize_chw(pixels: pd.Series, height: pd.Series, width: pd.Series) -> pd.Series:
    """BGR bytes to RGB, ``(x/255 - mean) / sd`` per channel, CHW order.

    Computed in double precision and stored as float."""
    mean = np.array(RGB_MEAN, dtype=np.float64).reshape(3, 1, 1)
    std = np.array(RGB_STD, dtype=np.float64).reshape(3, 1, 1)
    out = []
    for buf, h, w in zip(pixels, height, width):
        rgb = _as_hwc(buf, int(h), int(w))[:, :, ::-1].astype(np.float64) / 255.0
        chw = np.transpose(rgb, (2, 0, 1))
        out.append(((chw - mean) / std).astype(np.float32).reshape(-1))
    return pd.Series(out)


@pandas_udf(T.ArrayType(T.FloatType()))
def chw_rgb(pixels: pd.Series, height: pd.Series, width: pd.Series) -> pd.Series:
    """BGR HWC bytes to RGB CHW floats (values unchanged)."""
    out = []
    for buf, h, w in zip(pixels, height, width):
        rgb = _as_hwc(buf, int(h), int(w))[:, :, ::-1]
        out.append(np.transpose(rgb, (2, 0, 1)).astype(np.float32).reshape(-1))
    return pd.Series(out)


def bilinear_resize(img: np.ndarray, new_h: int, new_w: int) -> np.ndarray:
    """Bilinear resize of an HWC float image with half-pixel centers."""
    h, w = img.shape[:2]
    ys = (np.arange(new_h, dtype=np.float64) + 0.5) * h / new_h - 0.5
    xs = (np.arange(new_w, dtype=np.float64) + 0.5) * w / new_w - 0.5
    ys = np.clip(ys, 0, h - 1)
    xs = np.clip(xs, 0, w - 1)
    y0 = np.floor(ys).astype(int)
    x0 = np.floor(xs).astype(int)
    y1 = np.minimum(y0 + 1, h - 1)
    x1 = np.minimum(x0 + 1, w - 1)
    wy = (ys - y0)[:, None, None]
    wx = (xs - x0)[None, :, None]
    top = img[y0][:, x0] * (1 - wx) + img[y0][:, x1] * wx
    bottom = img[y1][:, x0] * (1 - wx) + img[y1][:, x1] * wx
    return (top * (1 - wy) + bottom * wy).astype(np.float32)


def _center(img: np.ndarray, oh: int, ow: int) -> np.ndarray:
    h, w = img.shape[:2]
    r0, r1 = crop_bounds(h, min(oh, h))
    c0, c1 = crop_bounds(w, min(ow, w))
    return img[r0:r1, c0:c1]


def prepare_image(buf: bytes, h: int, w: int, recipe: str, out: int = DEFAULT_OUT):
    """One image through a preprocessing recipe; returns (shape, flat data).

    * ``default``: RGB, resize to 256 x 256, crop ``out``, mean/sd, NCHW.
    * ``efficientnet``: RGB, aspect-preserving resize, crop ``out``,
      ``(x - 127) / 128``, NHWC.
    * ``nasnet``: RGB, ``x / 127.5 - 1``, NHWC.
    * ``deeplab``: raw BGR floats, HWC.
    """
    img = _as_hwc(buf, h, w).astype(np.float32)
    if recipe == "deeplab":
        return [h, w, 3], img.reshape(-1)
    rgb = img[:, :, ::-1]
    if recipe == "default":
        side = int(100 * out // DEFAULT_SCALE)
        x = _center(bilinear_resize(rgb, side, side), out, out) / np.float32(255.0)
        x = (x - np.array(RGB_MEAN, np.float32)) / np.array(RGB_STD, np.float32)
        x = np.transpose(x, (2, 0, 1))[None]
    elif recipe == "efficientnet":
        nh = nw = int(100 * out // DEFAULT_SCALE)
        new_h, new_w = (nh * h // w, nw) if h > w else (nh, nw * w // h)
        x = (_center(bilinear_resize(rgb, new_h, new_w), out, out) - 127.0) / 128.0
        x = x[None]
    elif recipe == "nasnet":
        x = (rgb / np.float32(127.5) - 1.0)[None]
    else:
        raise ValueError(f"unknown recipe {recipe}")
    return list(x.shape), np.ascontiguousarray(x, dtype=np.float32).reshape(-1)


RECIPES = ("default", "efficientnet", "nasnet", "deeplab")
