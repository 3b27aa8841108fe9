"""Exactly-once micro-batch outputs and carried state.

Spark re-runs a micro-batch with the same id and the same input after a
failure or restart.  Writing each batch's output to its own folder
``<root>/<name>/batch_id=<id>`` with overwrite makes such a retry replace, not
duplicate, what the failed attempt wrote.  State carried from batch to batch is
written the same way and read back from ``batch_id = id - 1`` (batch ids are
consecutive across restarts).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "batch_id"


def batch_path(root: str, name: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{name}/{BATCH_COL}={int(batch_id)}"


def write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Write (or rewrite) one batch's rows of output ``name``."""
    df.write.mode("overwrite").parquet(batch_path(root, name, batch_id))


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def read_state(spark: SparkSession, root: str, name: str, batch_id: int,
               schema: T.StructType) -> DataFrame:
    """The state written by batch ``batch_id``; empty before the first batch.

    Missing or damaged state of an earlier batch raises an error: going on without it would
    forget open windows.
    """
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(root, name, batch_id))


def read_outputs(spark: SparkSession, root: str, name: str,
                 schema: T.StructType | None = None, with_batch: bool = False) -> DataFrame:
    """All batches of output ``name`` (the append view)."""
    path = f"{root.rstrip('/')}/{name}"
    if not _exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(path)
    if schema is not None:
        df = df.select(*schema.fieldNames(), *([BATCH_COL] if with_batch else []))
    elif not with_batch:
        df = df.drop(BATCH_COL)
    return df


def run_available(query: StreamingQuery, timeout_s: float = 600) -> StreamingQuery:
    """Wait until an ``availableNow`` query has processed everything, then stop it."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.processAllAvailable()
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


class StateRetention:
    """Removes carried state that is no longer needed, written by this run only.

    A retried or restarted batch ``n`` reads the state of batch ``n - 1``, so
    once batch ``n`` has written its own state, the state of batch ``n - 2``
    can go -- but only the folders this query run wrote itself; state left by
    an earlier run stays untouched.  Removal works on local or mounted paths;
    on other file systems the folders are kept.
    """

    def __init__(self, root: str, names: list[str], keep: int = 2):
        self.root, self.names, self.keep = root, list(names), keep
        self.written: set[int] = set()

    def wrote(self, batch_id: int) -> None:
        import os
        import shutil

        from eventide.session import local_path
        self.written.add(int(batch_id))
        old = int(batch_id) - self.keep
        if old not in self.written:
            return
        for name in self.names:
            path = local_path(batch_path(self.root, name, old))
            if "://" not in path and os.path.isdir(path):
                shutil.rmtree(path)
        self.written.discard(old)
