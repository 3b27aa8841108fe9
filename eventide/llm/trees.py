"""Sums of equally long numpy vectors over all tasks, added in a tree."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame


def tree_sum(vectors: DataFrame, zero: np.ndarray) -> np.ndarray:
    """The sum of ``vectors(values binary)``, each the bytes of an array like ``zero``.

    Tasks add what they hold, then fewer tasks add those sums, so that the driver receives a few
    vectors however many tasks there are.
    """
    kind, shape = zero.dtype, zero.shape
    return vectors.rdd.treeAggregate(
        zero, lambda total, row: total + np.frombuffer(row[0], kind).reshape(shape), lambda a, b: a + b)
