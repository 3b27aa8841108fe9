"""Composite lookup keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between the parts of a composite key (the control character U+0001).
KEY_SEPARATOR = "\u0001"
# Text written in place of a missing part, so that a key is never null.
NULL_PART = "null"


def composite_key(*parts, sep: str = KEY_SEPARATOR) -> Column:
    """Join parts with ``sep``; a null part is written as ``null``.

    ``concat_ws`` alone would skip null parts and shift the others, so each
    part is replaced first.
    """
    cols = [F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit(NULL_PART))
            for p in parts]
    return F.concat_ws(sep, *cols)
