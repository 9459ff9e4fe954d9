"""Session construction and shared-folder lookup."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Settings every job relies on: AQE re-plans joins and coalesces shuffle partitions at
# run time, skew joins are split, and times are shown in UTC unless a job says otherwise.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

# Folders named since the innermost temporary_tables() began; None outside of one.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def build_session(master: str = "local[8]", app: str = "campusflow", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) when set.  Only
    when neither is set -- a local session, as in tests -- a fresh folder is made under
    the system temp directory.  The folder is registered as the context's checkpoint
    folder if none is, so ``DataFrame.checkpoint`` writes there.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder and not context.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not folder:
        folder = tempfile.mkdtemp(prefix="campusflow-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def file_uri(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host of its file system, the cluster's default one if it names none."""
    given = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = given.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(given).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getRawPath().rstrip('/')}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder for one run of a job, inside :func:`shared_dir`."""
    base = shared_dir(spark).rstrip("/")
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    made = _made.get()
    if made is not None:
        made.append(path)
    return path


def remove_dir(spark: SparkSession, folder: str) -> None:
    """Remove a folder that :func:`fresh_dir` named earlier in the same run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the folders that :func:`fresh_dir` named inside the block when the block ends.

    For jobs that write all their results; DataFrames that still read such a folder
    must not outlive the block.
    """
    made: list[str] = []
    token = _made.set(made)
    try:
        yield
    finally:
        _made.reset(token)
        for folder in made:
            remove_dir(spark, folder)
