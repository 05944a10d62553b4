"""Session settings and the shared work folder.

Jobs cut lineage and stage rows in the folder the cluster names in
``spark.checkpoint.dir``; it must be shared storage that survives the loss of
an executor.  Only when a session has none (a local test) is a fresh local
folder set.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around.  Adaptive execution re-plans joins with
# measured sizes (broadcasting a side only when it is proven small), splits
# skewed shuffle partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (per-day totals, visit ids within the lateness bound)
    # lives in RocksDB off the JVM heap and is checkpointed incrementally.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "salesgrid") -> SparkSession:
    """A session with the recommended settings (used by tests and local runs)."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if master.startswith("local"):
        # On one machine, listing partition folders from the driver is faster
        # than a distributed listing job; clusters keep Spark's default.
        builder = builder.config("spark.sql.sources.parallelPartitionDiscovery.threshold", "100000")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.  Where none is set, a session on one
    machine gets a fresh local one; a cluster must name a shared one."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir
    if not current:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="salesgrid-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/salesgrid/{purpose}/{uuid.uuid4().hex}"
