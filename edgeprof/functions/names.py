"""Model file names: sanitizing uploads and recognizing split parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PART_SUFFIX = r"_part([0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(c) -> Column:
    """The text after the last ``/`` or ``\\``."""
    return F.regexp_extract(_col(c), r"([^/\\]*)$", 1)


def strip_extension(c) -> Column:
    """Remove the last dot and what follows it, if there is a dot."""
    return F.regexp_replace(_col(c), r"\.[^.]*$", "")


def clean_model_name(c) -> Column:
    """A safe model file name: base name, characters outside
    ``[a-zA-Z0-9_.-]`` replaced by ``_`` (one per code point), the extension
    replaced by ``.onnx``. Case is kept."""
    safe = F.regexp_replace(base_name(c), r"[^a-zA-Z0-9_.\-]", "_")
    return F.concat(strip_extension(safe), F.lit(".onnx"))


def part_fields(c) -> dict[str, Column]:
    """Split-part fields of a file name.

    ``base`` is the name after the last ``/`` without its extension;
    ``part_no`` the digits of a final ``_part<n>``; ``stem`` the base without
    that suffix; ``prev_name`` the previous part's file name when n > 1.
    """
    base = strip_extension(F.regexp_extract(_col(c), r"([^/]*)$", 1))
    digits = F.regexp_extract(base, PART_SUFFIX, 1)
    part_no = F.when(base.rlike(PART_SUFFIX), digits.try_cast("int"))
    stem = F.when(part_no.isNotNull(), F.regexp_replace(base, PART_SUFFIX, "")).otherwise(base)
    prev = F.when(part_no > 1, F.concat(stem, F.lit("_part"), (part_no - 1).cast("string"),
                                       F.lit(".onnx")))
    return {"base": base, "part_no": part_no, "stem": stem, "prev_name": prev}


def part_file_name(stem, part_no) -> Column:
    """``<stem>_part<n>.onnx``."""
    return F.concat(_col(stem), F.lit("_part"), _col(part_no).cast("string"), F.lit(".onnx"))
