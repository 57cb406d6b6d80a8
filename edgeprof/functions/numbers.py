"""Numbers stored as text, and the rounding used when serving percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction,
# optional exponent. NaN, Inf, empty text and words do not match.
FINITE_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# An integer count as written by the collector, possibly with a ``.0`` tail.
INTEGER_TEXT = r"^([0-9]+)(\.0)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_double(c) -> Column:
    """Double of a numeric text, null unless it is a finite decimal number."""
    c = _col(c)
    return F.when(c.rlike(FINITE_NUMBER), F.trim(c).try_cast("double"))


def integer_text(c, as_type: str = "bigint") -> Column:
    """Integer of a text such as ``123`` or ``123.0``; anything else is null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT),
                  F.regexp_extract(c, INTEGER_TEXT, 1).try_cast(as_type))


def quantize_cpu(c) -> Column:
    """CPU percent as served: rounded to one decimal (half away from zero),
    then truncated to a whole percent, so 74.96 gives 75 and 74.94 gives 74."""
    return F.round(_col(c), 1).cast("int")


def quantize_disk(c) -> Column:
    """Disk percent as served: rounded to one decimal."""
    return F.round(_col(c), 1)
