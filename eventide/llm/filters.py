"""A filter of fixed size for the rows that a later join needs.

The filter is a bitmap over hash slots, 4 MB however many keys it holds, so it can go along with
every task of a scan.  Rows that pass it by chance are dropped by the join; rows that it should
pass are never lost.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 25


def slot(column: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(column), 64 - BITS).cast("int")


def _words(rows: DataFrame, column: str) -> DataFrame:
    """The slots of a column's values, 64 in a row: at most 2^19 rows (word, bits)."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("slot") % 64)
    return (rows.select(slot(column).alias("slot")).groupBy((F.col("slot") / 64).cast("int").alias("word"))
            .agg(F.bit_or(bit).alias("bits")))


def possible_matches(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows whose value of ``column`` may occur in ``wanted``, found without a shuffle of ``rows``."""
    found = rows.withColumn("word", (slot(column) / 64).cast("int")).join(F.broadcast(_words(wanted, column)), "word")
    return found.where(F.getbit("bits", slot(column) % 64) == 1).select(rows.columns)


def bitmap(rows: DataFrame, column: str) -> np.ndarray:
    """The slots of a column's values as packed bits."""
    found = _words(rows, column).toArrow()
    out = np.zeros(1 << BITS - 6, np.int64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy()
    return out.view(np.uint8)


def passes(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
