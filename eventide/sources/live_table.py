"""A table that is kept up to date by key while changes arrive in batches.

Rows are spread over buckets by a hash of their key.  A batch of changes is merged into the buckets
it touches; these are written anew under the batch's version, the others stay as they are.  A small
index of the newest version of every bucket is written last, so readers see a batch wholly or not at
all.  A batch that is run again starts from the versions before its own and replaces what the failed
attempt wrote: it changes nothing.

How rows of one key are merged is stated by one aggregate for each column, such as the sum of counts
or the value with the greatest time.  The order of batches matters only if the aggregates make it so.

Optionally every version is accompanied by a log: rows that left the table as ``is_add`` false, rows
that entered it as true.  All logs together rebuild the table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import remove_folder

BUCKET = "table_bucket"
INDEX = "bucket int, written long, buckets int, version long"


class LiveTable:
    """The table in folder ``root``: ``schema`` (DDL), its ``keys``, and the ``rule`` that merges rows.

    ``rule`` names an aggregate over the table's own columns for each column that is not a key.  A
    bucket should fit one task; their number is fixed with the first version.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: list[str],
                 rule: dict[str, Column], buckets: int = 32, log: bool = False):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.keys, self.rule, self.buckets, self.log = list(keys), dict(rule), int(buckets), log
        self._own: set[tuple[int, int]] = set()
        self._indexes: set[int] = set()

    def _index(self, before: int | None = None) -> dict[int, int]:
        """The newest version of every bucket, as of the last version (before ``before``)."""
        try:
            index = self.spark.read.schema(INDEX).parquet(f"{self.root}/index")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return {}
            raise
        if before is not None:
            index = index.where(F.col("version") < before)
        last = (index.groupBy("version").agg(F.collect_list(F.struct("bucket", "written")).alias("rows"),
                                             F.max("buckets").alias("buckets"))
                .orderBy(F.desc("version")).first())
        if last is None:
            return {}
        if last.buckets != self.buckets:
            raise ValueError(f"{self.root} has {last.buckets} buckets, not {self.buckets}")
        return {r.bucket: r.written for r in last.rows}

    def _folder(self, bucket: int, version: int) -> str:
        return f"{self.root}/rows/version={version}/{BUCKET}={bucket}"

    def _rows(self, index: dict[int, int]) -> DataFrame:
        if not index:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(self._folder(*x) for x in sorted(index.items())))

    def _merged(self, rows: DataFrame, *also: str) -> DataFrame:
        columns = self.spark.createDataFrame([], self.schema).columns
        return rows.groupBy(*also, *self.keys).agg(*[self.rule[c].alias(c) for c in columns if c not in self.keys]) \
            .select(*also, *columns)

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Merge ``changes``, with the table's columns, as ``version``; versions only grow."""
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int").alias(BUCKET)
        new = self._merged(changes).select("*", bucket).persist()
        touched = [r[0] for r in new.select(BUCKET).distinct().collect()]
        index = self._index(version)
        old = self._rows({b: v for b, v in index.items() if b in touched})
        if touched:
            # Dealt out by bucket once; the merge needs no further shuffle and writes one file a bucket.
            rows = old.select("*", bucket).unionByName(new).repartition(min(len(touched), self.buckets), BUCKET)
            self._merged(rows, BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(f"{self.root}/rows/version={version}")
        new.unpersist()
        now = index | dict.fromkeys(touched, version)
        if self.log:
            after = self._rows(dict.fromkeys(touched, version))
            # A row that is in both cancels out.
            both = old.withColumn("__more", F.lit(-1)).unionByName(after.withColumn("__more", F.lit(1)))
            (both.groupBy(*old.columns).agg(F.sum("__more").alias("__more")).where(F.col("__more") != 0)
             .select(*old.columns, (F.col("__more") > 0).alias("is_add"))
             .write.mode("overwrite").parquet(f"{self.root}/log/version={version}"))
        (self.spark.createDataFrame([(b, v, self.buckets) for b, v in now.items()], "bucket int, written long, buckets int")
         .coalesce(1).write.mode("overwrite").parquet(f"{self.root}/index/version={version}"))
        self._own |= {(b, version) for b in touched}
        self._clean(version, set(now.items()) | set(index.items()))

    def _clean(self, version: int, needed: set[tuple[int, int]]) -> None:
        """Remove what this object wrote and neither this version nor the one before it needs."""
        for old in self._own - needed:
            remove_folder(self.spark, self._folder(*old))
        self._own &= needed
        self._indexes.add(version)
        for old in sorted(self._indexes)[:-2]:
            remove_folder(self.spark, f"{self.root}/index/version={old}")
            self._indexes.discard(old)

    def read(self) -> DataFrame:
        """The table as the last finished version left it."""
        return self._rows(self._index())

    def read_log(self) -> DataFrame:
        """All rows that left or entered the table, with ``is_add`` and their ``version``."""
        empty = self.spark.createDataFrame([], f"{self.schema}, is_add boolean, version long")
        if not self._index():
            return empty
        return self.spark.read.schema(empty.schema).parquet(f"{self.root}/log")


def rebuild(log: DataFrame) -> DataFrame:
    """The table that a log of added and removed rows leads to."""
    columns = [c for c in log.columns if c not in ("is_add", "version")]
    left = log.groupBy(*columns).agg(F.sum(F.when(F.col("is_add"), 1).otherwise(-1)).alias("__left"))
    return left.where(F.col("__left") > 0).select(*columns)
