"""Session settings and the shared working folder for jobs that write.

Jobs that load or migrate tables materialise their batches under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), so a lost executor can be
recovered from written files instead of from long lineage. Only a local
session with no such setting gets a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings this library relies on: AQE to re-plan joins and coalesce or split
# partitions at run time, UTC so that timestamps never shift calendar days.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


BATCH_BYTES = 2 << 20


def build_session(master: str = "local[*]", app_name: str = "ecoledger", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder; a
    cluster session without it is refused, because a machine-local folder is
    not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running loads")
        root = tempfile.mkdtemp(prefix="ecoledger-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder, unique to this run, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ecoledger-runs/{label}-{uuid.uuid4().hex[:12]}"


def freed_shuffles(spark: SparkSession):
    """Free the shuffle files of each query inside as soon as it ends, not when the driver next collects garbage.

    For jobs of many steps that write their results, since no later step reads those files.
    """
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def small_batches(spark: SparkSession):
    """Hand rows to Python in batches of a few MB in each query that runs inside.

    By default a batch grows to 10,000 rows, and an executor and its Python workers hold several at once.
    """
    return _setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


@contextmanager
def _setting(spark: SparkSession, name: str, value: str):
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
