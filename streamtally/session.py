"""Where jobs keep checkpoints and intermediate tables.

Jobs write under the shared folder named by ``spark.checkpoint.dir``, which a cluster points at
storage every executor can reach. Only a local-mode session without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SUBDIR = "streamtally"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        root = tempfile.mkdtemp(prefix="streamtally-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{_SUBDIR}/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder and return the checkpointed frame.

    The input is persisted while it is written, so it is computed once rather than once for the
    action and again for the checkpoint files; the persisted copy is released afterwards.
    """
    checkpoint_root(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


# Settings the jobs are designed for on a cluster: adaptive execution (coalescing small shuffle
# partitions, splitting skewed join partitions, switching to broadcast when a side is measured small)
# and the RocksDB state store, whose state lives off the JVM heap and is checkpointed incrementally.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_recommended_settings(spark: SparkSession) -> None:
    """Set the runtime SQL settings above on a session (streams started afterwards pick them up)."""
    for k, v in RECOMMENDED_SETTINGS.items():
        spark.conf.set(k, v)
