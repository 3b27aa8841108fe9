"""Rendering values as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(c) -> Column:
    """A double as the shortest decimal that reads back as the same value.

    Spark's cast writes the shortest round-trip digits with at least one digit
    after the point (``35.8``, ``3.0``, ``-0.5``); it switches to exponent form
    only below 1e-3 and from 1e7 on in magnitude.
    """
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def labelled_tuple(label, *values) -> Column:
    """``label> (a,b,c)``: a labelled line in the form a console printer writes."""
    lab = F.lit(label) if isinstance(label, str) else label
    return F.concat(lab, F.lit("> ("), F.concat_ws(",", *values), F.lit(")"))
