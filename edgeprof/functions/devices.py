"""Device encodings used by training and by serving."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device kinds a collector may log.
KNOWN_DEVICES = ("raspberrypi", "jetson", "desktop")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_device(c, unknown: int = -1) -> Column:
    """Training code of a device text: raspberrypi 0, jetson 1, else ``unknown``.

    Case is ignored but blanks are not, so ``'JETSON '`` is unknown; null is
    unknown too.
    """
    low = F.lower(_col(c))
    return (F.when(low == "raspberrypi", F.lit(0))
            .when(low == "jetson", F.lit(1))
            .otherwise(F.lit(unknown)).cast("int"))


def normalize_device(c) -> Column:
    """Device text trimmed and lower-cased; null stays null."""
    return F.lower(F.trim(_col(c)))


def classify_device_model(c, unknown: int = 0) -> Column:
    """Serving code of a fleet device-model name.

    Case-sensitive substring match: ``Raspberry`` gives 0, else ``Jetson``
    gives 1, else (or null) ``unknown``.
    """
    c = _col(c)
    return (F.when(c.contains("Raspberry"), F.lit(0))
            .when(c.contains("Jetson"), F.lit(1))
            .otherwise(F.lit(unknown)).cast("int"))


def device_type_code(c) -> Column:
    """Code of a device type sent with a standalone request.

    ``raspberrypi`` gives 0, ``jetson`` 1, anything else 0.
    """
    c = _col(c)
    return F.when(c == "jetson", F.lit(1)).otherwise(F.lit(0)).cast("int")
