"""Where iterative and streaming jobs keep reliable checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    It comes from ``spark.checkpoint.dir`` or ``setCheckpointDir``.  When none
    is set and Spark runs in local mode, a fresh private folder is set; on a
    cluster a missing setting is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="emberlens-checkpoints-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No checkpoint directory: set spark.checkpoint.dir or call sparkContext.setCheckpointDir "
            "to a shared folder before running streaming or iterative jobs."
        )
    return root


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint directory and read it back.

    This cuts the lineage like ``checkpoint()`` and lives on the same shared
    storage, but computes the plan only once (an eager checkpoint of an
    uncached plan computes it twice).  The folder is new for every call.
    """
    path = os.path.join(checkpoint_root(df.sparkSession), "tables", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
