"""Top-N per group.

``row_number`` over a window partitioned by the group and filtered to
``rank <= n`` lets Spark insert a partial ``WindowGroupLimit`` before the
shuffle, so each map task sends at most ``n`` rows per group however many
candidates a group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: list[str] | str, order: list, n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order`` (a total order).

    Ties must be broken inside ``order``; ranks are 1..n and tied rows never
    add extra ranks.
    """
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))
