"""Where jobs keep their state: checkpoints, landed tables and sink folders.

Jobs that write (streams, archives, stores) need a folder every executor can
reach. The cluster names it in ``spark.checkpoint.dir``; jobs read it from
the session. Only a local session without that setting gets a fresh private
folder, created once per session.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


_LOCAL_FOLDERS: dict[str, str] = {}
#: Tables that ``written`` made inside the current ``passing_tables`` block.
_PASSING: ContextVar[list[str] | None] = ContextVar("passing_tables", default=None)


def shared_dir(spark: SparkSession) -> str:
    """The session's shared state folder (``spark.checkpoint.dir``).

    When it is unset and Spark runs in local mode, one new folder is created
    per application and made its checkpoint folder; on a cluster the setting
    is required, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_DIR_KEY, None) or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured
    app = sc.applicationId
    if app in _LOCAL_FOLDERS:
        return _LOCAL_FOLDERS[app]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder on shared storage; jobs keep their state there")
    folder = tempfile.mkdtemp(prefix="clickenrich-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(folder, "rdd-checkpoints"))
    _LOCAL_FOLDERS[app] = folder
    return folder


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A folder for one job over one input, stable across runs, so a rerun
    resumes from its checkpoint instead of starting over. The library version
    is part of the path: a new version never resumes an older one's stream
    checkpoints."""
    from clickenrich import __version__

    digest = hashlib.sha256((source if "://" in source else os.path.abspath(source)).encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "clickenrich", __version__, job, digest)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored as a Parquet table in a new folder of the shared state
    folder, and read back: it is computed once and survives lost executors."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tables/{name}-{uuid.uuid4().hex}"
    made = _PASSING.get()
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Tables that ``written`` makes inside this block are removed at its end,
    so write down what is computed from them before it ends."""
    made: list[str] = []
    outer = _PASSING.set(made)
    try:
        yield
    finally:
        _PASSING.reset(outer)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
