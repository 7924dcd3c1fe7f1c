"""Session-level helpers: shared work folders and intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Private work folders of local sessions that name no checkpoint folder, by
# application id.
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    A local session without one gets a fresh folder of its own (also used for
    `DataFrame.checkpoint()`); a cluster session must name a shared folder,
    since executors cannot see a local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="costlens-checkpoints-")
        if sc._jsc.sc().getCheckpointDir().isEmpty():
            sc.setCheckpointDir(_LOCAL_ROOTS[app])
    return _LOCAL_ROOTS[app]


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def small_methods(spark: SparkSession) -> Iterator[None]:
    """Within the block, Spark runs wide projections as many small methods.

    The JVM never compiles a method of more than 8,000 bytes of code, and the dozens
    of conversions of a report are far more when they are fused into one.
    """
    limit = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(limit, None)
    spark.conf.set(limit, "8000")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(limit)
        else:
            spark.conf.set(limit, before)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like `checkpoint()`, but computes the input a single
    time (a reliable RDD checkpoint recomputes an unpersisted input to write
    it), stores it columnar, and lets later readers prune columns. The folder
    stays with the other checkpoints of the session.
    """
    path = work_dir(df.sparkSession, name)
    with small_methods(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
