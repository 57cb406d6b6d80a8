"""Execution-time text and timestamp spans.

Logs store a duration as ``H:MM:SS`` or ``H:MM:SS.ffffff``: one or more hour
digits (hours may exceed 24), two-digit minutes and seconds below 60, and
exactly six fraction digits when a fraction is present. Anything else --
empty text, ``nan``, ``error``, a malformed value or null -- is not a
duration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DURATION_PATTERN = r"^([0-9]+):([0-5][0-9]):([0-5][0-9])(\.([0-9]{6}))?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_seconds(c) -> Column:
    """Seconds (double) of a duration text, or null when it does not parse.

    Whole seconds are summed exactly as decimals and the fraction appended as
    text, so the double is the correctly rounded value of the decimal
    duration (``25:01:02.000003`` is ``90062.000003``).
    """
    c = _col(c)
    hours = F.regexp_extract(c, DURATION_PATTERN, 1).cast("decimal(38,0)")
    minutes = F.regexp_extract(c, DURATION_PATTERN, 2).cast("int")
    seconds = F.regexp_extract(c, DURATION_PATTERN, 3).cast("int")
    frac = F.regexp_extract(c, DURATION_PATTERN, 5)
    whole = hours * F.lit(3600) + minutes * F.lit(60) + seconds
    text = F.concat(whole.cast("string"), F.lit("."),
                    F.when(frac == "", F.lit("0")).otherwise(frac))
    return F.when(c.rlike(DURATION_PATTERN), text.cast("double"))


def elapsed_text(start: str, end: str) -> Column:
    """``end - start`` (column names) as ``HH:MM:SS.ffffff``.

    Hours have at least two digits (more when needed); minutes and seconds
    two; the fraction always six. A negative span is prefixed with ``-``. A
    null end (or start) gives null.
    """
    micros = F.expr(f"timestampdiff(MICROSECOND, `{start}`, `{end}`)")
    mag = F.abs(micros)
    hours = F.floor(mag / F.lit(3_600_000_000)).cast("long")
    minutes = (F.floor(mag / F.lit(60_000_000)) % 60).cast("long")
    secs = (F.floor(mag / F.lit(1_000_000)) % 60).cast("long")
    frac = (mag % 1_000_000).cast("long")
    body = F.format_string("%02d:%02d:%02d.%06d", hours, minutes, secs, frac)
    return F.when(micros.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.when(micros < 0, F.lit("-")).otherwise(F.lit("")), body))


def utc_day(ts) -> Column:
    """Calendar day (UTC) of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_hour(ts) -> Column:
    """Start of the UTC hour of a timestamp, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / F.lit(3600)) * F.lit(3600))
