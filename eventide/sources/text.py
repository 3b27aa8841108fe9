"""Text, CSV and literal inputs.

* :func:`text_scan`   -- one row per line of text files (``value``)
* :func:`numbered_lines` -- lines of a folder with their place over all its files as ``seq``
* :func:`csv_scan`    -- CSV with an explicit schema, no inference
* :func:`line_stream` -- lines of files arriving in a watched folder, as a stream
* :func:`split_numbers` -- lines that start with their own number and a tab, as ``(seq, line)``
* :func:`literal_table` -- a small table from literals with arrival positions as ``seq``

Jobs that depend on arrival order need a ``seq`` column.  A folder that is complete can be numbered;
lines that arrive one by one carry their number, and literals are numbered as they are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.parsing import strict_long


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` as a ``value`` column."""
    return spark.read.text(path)


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of a folder of text files as ``(seq, line)``, numbered from 1 in order of file name.

    Large files are read in blocks by many tasks.  A task knows the order of lines within a block;
    the numbers of lines in all earlier blocks, one small row each, give every block its first
    number.  No task sees all lines, and none are moved.
    """
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"))
    blocks = lines.groupBy("file", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")
    return (lines.join(F.broadcast(blocks.select("file", "block", shift.alias("shift"))), ["file", "block"])
            .select((F.col("place") + F.col("shift")).alias("seq"), "line"))


def split_numbers(lines: DataFrame) -> DataFrame:
    """``value`` lines of the form number, tab, text as ``(seq, line)``; without a tab ``line`` is null."""
    parts = F.split("value", "\t", 2)
    return lines.select(strict_long(parts[0]).alias("seq"), F.try_element_at(parts, F.lit(2)).alias("line"))


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str,
             sep: str = ",", header: bool = False, mode: str = "PERMISSIVE") -> DataFrame:
    """Delimited files read with a declared schema (fields by position)."""
    return (spark.read.schema(schema).option("sep", sep).option("header", header)
            .option("mode", mode).csv(path))


def line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None
                ) -> DataFrame:
    """Lines of text files as they arrive in ``folder`` (a streaming ``value`` column)."""
    reader = spark.readStream.option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder)


def literal_table(spark: SparkSession, rows: list[tuple], schema: T.StructType | str,
                  seq: str = "seq") -> DataFrame:
    """A table of literal rows, each tagged with its 1-based position as ``seq``."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    full = T.StructType([T.StructField(seq, T.LongType(), False), *schema.fields])
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)], full)
