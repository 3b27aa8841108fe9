"""Routing rows: tags, tag selection, side outputs and merges.

A split stream becomes one tag column; each output is a filter on it, so all
outputs share one scan.  A side output is a second DataFrame derived from the
same input; in a streaming job both are written from one ``foreachBatch`` so
the input is read once per batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tag_rows(df: DataFrame, tag_col: str, rules: list[tuple[str, Column]],
             otherwise: str | None = None) -> DataFrame:
    """Tag each row with the first rule whose predicate holds (else ``otherwise``)."""
    expr = None
    for tag, pred in rules:
        expr = F.when(pred, F.lit(tag)) if expr is None else expr.when(pred, F.lit(tag))
    if otherwise is not None:
        expr = expr.otherwise(F.lit(otherwise))
    return df.withColumn(tag_col, expr)


def select_tags(df: DataFrame, tag_col: str, *tags: str) -> DataFrame:
    """Rows carrying any of ``tags``."""
    return df.where(F.col(tag_col).isin(list(tags)))


def side_output(df: DataFrame, predicate: Column,
                shape: Callable[[DataFrame], DataFrame] | None = None
                ) -> tuple[DataFrame, DataFrame]:
    """``(main, side)``: every row unchanged, and the rows matching ``predicate``.

    A null predicate sends nothing to the side output.
    """
    side = df.where(F.coalesce(predicate, F.lit(False)))
    return df, (shape(side) if shape else side)


def merge(*frames: DataFrame) -> DataFrame:
    """Union by column name, keeping duplicates; missing columns become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def drop_empty_lines(df: DataFrame, column: str = "value") -> DataFrame:
    """Drop null and empty lines; lines of white space only are kept."""
    return df.where(F.col(column).isNotNull() & (F.col(column) != ""))


def explode_tokens(df: DataFrame, column: str, pattern: str = "", lower: bool = False,
                   name: str = "token") -> DataFrame:
    """One row per non-empty piece of ``column`` split at ``pattern``.

    An empty pattern yields one row per character (Unicode code point).
    """
    text = F.lower(F.col(column)) if lower else F.col(column)
    out = df.select("*", F.explode(F.split(text, pattern)).alias(name))
    return out.where(F.col(name) != "")
