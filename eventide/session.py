"""Session helpers: building a session and finding the shared work folder.

Jobs that must cut lineage or keep streaming state write under the folder named
by the session setting ``spark.checkpoint.dir`` (or the SparkContext checkpoint
folder).  On a cluster that is a shared file system; the library never picks a
machine-local folder on its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC for all time arithmetic, adaptive
# execution for runtime re-planning of joins, skew and partition counts.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "eventide",
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session setting ``spark.checkpoint.dir``, falling back to the
    SparkContext checkpoint folder.  A local-mode session with neither gets a
    fresh temporary folder (there is only one machine); on a cluster the
    setting is required, since a machine-local folder would not be shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = None
    if not root:
        try:
            sc = spark.sparkContext
            root = sc.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root and sc is not None and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventide-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir on the session")
    return local_path(root).rstrip("/")


def local_path(path: str) -> str:
    """``file:`` URIs as plain paths; other paths and URIs unchanged."""
    if path.startswith("file:"):
        rest = path[len("file:"):]
        if rest.startswith("//"):
            rest = rest[2:]
        return "/" + rest.lstrip("/")
    return path


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def written(df, job: str):
    """Write ``df`` as a Parquet table in the folder of one run of ``job``, and read it back."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote itself, on whatever file system it lies."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def ensure_utc(spark: SparkSession) -> None:
    """Apply the settings that results depend on: UTC times, and JSON objects that may repeat a
    field, whose last value counts."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    For an intermediate result that several branches of a job consume: each
    branch reads the checkpointed table instead of recomputing its lineage,
    and the table survives the loss of the executors that computed it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
