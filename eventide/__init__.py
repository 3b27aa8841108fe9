"""eventide: event-stream analytics as Spark DataFrame operators.

The package is a library of functions from DataFrame to DataFrame (usable with
``df.transform``) plus job-level plans that combine them.  Every operator works
on whole tables and is written with Spark's DataFrame/SQL API so that Catalyst
plans it and the work is partitioned across the cluster.

Sub-packages:

* ``sources``   -- table loaders, text/CSV/JSON readers, Kafka framing, tables kept up to date by key
* ``functions`` -- column expressions (parsing, formatting, composite keys)
* ``operators`` -- reusable operators (prefix scans, windows, top-N, lateness, joins, routing)
* ``plans``     -- the jobs: click ranking, sensor alerts, JSON events, sales totals, ...
* ``streaming`` -- Structured Streaming forms of the jobs, restartable from checkpoints
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions and classes by value.

    Python workers then run pandas-based operators without the package being
    installed on every executor.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:  # pyspark absent: nothing to ship
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
