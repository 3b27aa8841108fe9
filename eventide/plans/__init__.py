"""Job-level plans.  Each public job takes DataFrames and returns DataFrames;
the ``*_job(spark, folder)`` wrappers read the tables from a folder first."""
