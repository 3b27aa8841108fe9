"""Epoch-aligned, half-open time windows over integral time columns.

Times here are plain integers (epoch seconds or milliseconds, as stored), so
window bounds are exact integer arithmetic that stays inside whole-stage code
generation.  ``F.window`` is used where a timestamp column is the natural form.

Sliding windows fan each row out to ``size / slide`` windows.  When many rows
share a key, :func:`slices_to_windows` lets a job aggregate per slide-sized
slice first and fan out the (far fewer) slice aggregates instead of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def window_start(time_col, size: int) -> Column:
    """Start of the epoch-aligned tumbling window of length ``size`` holding ``time_col``."""
    t = _c(time_col)
    return t - F.pmod(t, F.lit(size).cast("long"))


def assign_tumbling(df: DataFrame, time_col: str, size: int,
                    start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Add the bounds of the tumbling window holding each row."""
    s = window_start(time_col, size)
    return df.withColumn(start, s).withColumn(end, F.col(start) + F.lit(size).cast("long"))


def assign_sliding(df: DataFrame, time_col: str, size: int, slide: int,
                   start: str = "window_start", end: str = "window_end") -> DataFrame:
    """One row per (row, window) for every sliding window holding the row.

    Windows start at multiples of ``slide`` and are ``size`` long; a row at
    ``t`` lies in every window with ``start <= t < start + size``.
    """
    fan = -(-size // slide)  # ceil
    t = _c(time_col)
    last = window_start(t, slide)
    k = "__k"
    out = (df.withColumn(k, F.explode(F.sequence(F.lit(0), F.lit(fan - 1))))
           .withColumn(start, last - F.col(k) * F.lit(slide).cast("long"))
           .where(F.col(start) + F.lit(size).cast("long") > t)
           .drop(k))
    return out.withColumn(end, F.col(start) + F.lit(size).cast("long"))


def slices_to_windows(df: DataFrame, slice_col: str, size: int, slide: int,
                      start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Fan slide-aligned slices out to the ``size / slide`` windows covering them.

    ``slice_col`` holds slice starts (multiples of ``slide``); every row of a
    slice lies in exactly the same windows, so pre-aggregated slices can be
    expanded instead of raw rows.  Requires ``size`` to be a multiple of ``slide``.
    """
    if size % slide:
        raise ValueError("slice fan-out needs size to be a multiple of slide")
    fan = size // slide
    k = "__k"
    return (df.withColumn(k, F.explode(F.sequence(F.lit(0), F.lit(fan - 1))))
            .withColumn(start, F.col(slice_col) - F.col(k) * F.lit(slide).cast("long"))
            .withColumn(end, F.col(start) + F.lit(size).cast("long"))
            .drop(k))
