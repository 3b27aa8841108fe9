"""Structured Streaming forms of the jobs.

Every job takes streaming DataFrames (or a folder to watch), an output folder
and a checkpoint folder, and returns the started ``StreamingQuery``.  Outputs
are written per micro-batch under ``batch_id=<n>`` so a retried batch
overwrites exactly what it wrote before; state that Spark's own operators do
not keep is carried the same way, read back from the previous batch.
"""
