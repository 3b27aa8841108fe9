"""User-function entry points over Spark's Arrow-based Python paths.

Each takes plain Python/pandas callables and runs them inside Spark tasks on
Arrow batches; nothing passes through the driver.

* :func:`map_column` / :func:`filter_rows` -- scalar mapping and predicate (pandas UDF)
* :func:`flat_map`        -- zero or more output rows per input row (mapInPandas)
* :func:`map_partitions`  -- per-partition setup, rows, teardown, with the partition index
* :func:`mergeable_aggregate` -- create / add / merge / finish accumulators
* :func:`ordered_fold`    -- fold each key's rows in arrival order
* :func:`window_apply`    -- a function of (key, window bounds, pre-aggregate)
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.walk import Steps, walk


def _schema(s) -> T.StructType:
    return T._parse_datatype_string(s) if isinstance(s, str) else s


def map_column(fn: Callable[..., pd.Series], return_type, *cols) -> Column:
    """A column computed by ``fn`` from pandas Series of ``cols``."""
    udf = F.pandas_udf(fn, returnType=return_type)
    return udf(*cols)


def filter_rows(df: DataFrame, predicate: Callable[..., pd.Series], *cols) -> DataFrame:
    """Rows for which ``predicate`` (pandas Series in, boolean Series out) holds."""
    keep = map_column(predicate, T.BooleanType(), *cols)
    return df.where(F.coalesce(keep, F.lit(False)))


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema) -> DataFrame:
    """Apply ``fn`` to each Arrow batch; it may return any number of rows per input row."""
    schema = _schema(schema)
    names = schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = fn(pdf)
            if out is not None and len(out):
                yield out[names]
    return df.mapInPandas(run, schema)


class PartitionFunction:
    """Per-partition logic: ``open`` once, ``process`` every batch, ``close`` once."""

    def open(self, partition_index: int) -> None:
        pass

    def process(self, pdf: pd.DataFrame) -> pd.DataFrame | None:
        return pdf

    def close(self) -> pd.DataFrame | None:
        return None


def map_partitions(df: DataFrame, factory: Callable[[], PartitionFunction], schema) -> DataFrame:
    """Run a fresh ``PartitionFunction`` in every partition; teardown runs even on error."""
    schema = _schema(schema)
    names = schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fn = factory()
        ctx = TaskContext.get()
        fn.open(ctx.partitionId() if ctx else 0)
        tail = None
        try:
            for pdf in batches:
                out = fn.process(pdf)
                if out is not None and len(out):
                    yield out[names]
        finally:
            tail = fn.close()
        if tail is not None and len(tail):
            yield tail[names]
    return df.mapInPandas(run, schema)


class Accumulator:
    """A mergeable aggregate, applied to whole pandas batches at a time.

    ``fields`` name the accumulator's numeric parts.  ``add`` folds a batch of
    rows into one accumulator per key, ``merge`` combines accumulators that
    share a key, and ``finish`` turns accumulators into result columns.  All
    three receive and return pandas DataFrames holding the key columns.
    """

    fields: tuple[str, ...] = ()
    field_type: T.DataType = T.DoubleType()
    result_schema: str = ""

    def add(self, rows: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        raise NotImplementedError

    def merge(self, accs: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        raise NotImplementedError

    def finish(self, accs: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        raise NotImplementedError


def mergeable_aggregate(df: DataFrame, keys: list[str] | str, acc: Accumulator) -> DataFrame:
    """Aggregate per key with a user accumulator.

    Each task folds its rows into one accumulator per key (``add``, then
    ``merge`` across its batches); only these partials are shuffled, at most
    one per key and task.  Reduce tasks receive them sorted by key and merge
    batch by batch, carrying only the last key of a batch into the next, then
    ``finish``.  No task holds more than a batch plus one key's partials.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_fields = [df.schema[k] for k in keys]
    part_schema = T.StructType(key_fields + [T.StructField(f, acc.field_type) for f in acc.fields])
    pandas_type = "int64" if isinstance(acc.field_type, T.IntegralType) else "float64"
    out_schema = T.StructType(key_fields + list(_schema(acc.result_schema).fields))
    part_cols, out_cols = part_schema.fieldNames(), out_schema.fieldNames()

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [acc.add(pdf, keys) for pdf in batches if len(pdf)]
        if parts:
            merged = acc.merge(pd.concat(parts, ignore_index=True), keys)
            yield merged[part_cols].astype({f: pandas_type for f in acc.fields})

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            merged = acc.merge(pdf, keys)
            last = merged[keys].iloc[-1]
            tail = ((merged[keys] == last) | (merged[keys].isna() & last.isna())).all(axis=1)
            carry = merged[tail][part_cols]
            done = merged[~tail]
            if len(done):
                yield acc.finish(done, keys)[out_cols]
        if carry is not None and len(carry):
            yield acc.finish(acc.merge(carry, keys), keys)[out_cols]

    partials = df.mapInPandas(partial, part_schema)
    ordered = partials.repartition(*keys).sortWithinPartitions(*keys)
    return ordered.mapInPandas(final, out_schema)


def ordered_fold(df: DataFrame, key: str, order: list[str], steps: Steps, **segments) -> DataFrame:
    """Fold each key's rows in ``order`` into one row ``(key, *state)`` by the user's ``steps``."""
    return walk(df, key, order, steps, **segments)[1]


def window_apply(pre_aggregated: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                 schema) -> DataFrame:
    """Call ``fn`` with windows' keys, bounds and pre-aggregates (one row per window).

    The window contents are reduced by Spark's partial aggregation first, so the
    user function never holds a window's rows.
    """
    return flat_map(pre_aggregated, fn, schema)
