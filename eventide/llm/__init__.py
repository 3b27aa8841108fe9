"""Operators for preparing text corpora: deduplication, decontamination, scoring, counting, mixing.

Every operator takes DataFrames with the columns it names and leaves other columns alone.
Those that need numpy, pandas or a tokenizer run inside tasks on Arrow batches; partitioning,
joins and grouping stay with Spark.  Nothing else in the package imports this one.
"""
