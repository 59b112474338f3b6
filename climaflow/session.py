"""Session defaults and the shared folders jobs write into.

Jobs never pick a machine-local folder on a cluster: intermediate tables,
stream checkpoints and job outputs live under the folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
a fresh temporary folder, so tests and laptops work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "climaflow", master: str | None = None,
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    Adaptive execution coalesces small shuffles, splits skewed join
    partitions and turns joins against small runtime results into
    broadcasts, so no job needs a hand-placed broadcast hint for data whose
    size is not bounded by construction.  Streaming state (record ids for
    de-duplication, one running mean per city) lives in RocksDB, on local
    disk, instead of executor memory.  Checkpointed rows (see
    :func:`materialize`) are deleted by Spark once nothing refers to them.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or a directory set on the context).  A
    local session without one gets a new temporary folder; a cluster session
    without one is a configuration error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(_CHECKPOINT_CONF, None) or spark.conf.get(_CHECKPOINT_CONF, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder every executor can reach; "
            "climaflow keeps checkpoints and intermediate tables there."
        )
    folder = tempfile.mkdtemp(prefix="climaflow-")
    spark.conf.set(_CHECKPOINT_CONF, folder)
    sc.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    Used where later steps must see exactly the same rows twice (ids derived
    from a physical partitioning) and where a lost executor must not force a
    recomputation that could differ.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
