"""Where jobs write: a new folder under the cluster's shared checkpoint folder.

Jobs that persist snapshots or cut lineage write below `spark.checkpoint.dir`,
which a cluster points at shared storage.  A local-mode session without the
setting gets a fresh temporary folder, since there the machine is the cluster;
on a real cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Batches of up to this many rows are sent to every executor when a whole table is joined to them.
SMALL_ROWS = 500_000


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="upkeep-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def pinned(df: DataFrame) -> DataFrame:
    """Checkpoint a batch that several plans read, so it is computed once and
    survives the loss of an executor (written under spark.checkpoint.dir)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def is_small(batch: DataFrame) -> bool:
    return batch.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS


def sent_if_small(batch: DataFrame) -> DataFrame:
    """A pinned batch, marked for a broadcast join if it is small.

    Spark knows no size for a checkpointed frame, so it would sort and shuffle the
    whole table that is joined to it.  The right side of left, semi and anti joins only.
    """
    return F.broadcast(batch) if is_small(batch) else batch


def new_folder(spark: SparkSession, label: str) -> str:
    """A folder path that no job has used: `<checkpoint root>/upkeep/<label>-<uuid>`."""
    return f"{checkpoint_root(spark)}/upkeep/{label}-{uuid.uuid4().hex}"
