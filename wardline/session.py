"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC dates, adaptive execution (partition
# coalescing, skew-join splitting, runtime broadcast conversion) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app: str = "wardline", master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """A SparkSession with the defaults above; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    On a cluster it must be configured (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``) to a shared file system. Only a local
    session without one gets a fresh folder under the system temp directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardline-ckpt-"))
    return sc.getCheckpointDir()


def store(df, name: str, target: str | None = None):
    """Writes ``df`` as a table of its own and returns it read back.

    ``target`` is the table's folder. It gets a new version with each run, and
    ``SnapshotTable(spark, target).read()`` returns the newest one. By default
    the rows go to a new folder in the checkpoint folder.
    """
    from wardline.streaming.storage import SnapshotTable

    spark = df.sparkSession
    if target:
        path = SnapshotTable(spark, target).write(df)
    else:
        path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df):
    """Writes ``df`` once into the checkpoint folder and returns it read back.

    For results that several later steps read: they share one computation,
    and the lineage is cut, so a lost executor re-reads the files instead of
    recomputing the input. The data is held in memory only while it is
    written, so nothing stays cached afterwards.
    """
    from pyspark import StorageLevel

    checkpoint_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()
