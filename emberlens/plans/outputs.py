"""Where named jobs write their tables.

A job that publishes a table writes it as Parquet and returns the table read
back from storage, so later jobs read the written copy.  Unless the caller
names a folder, tables go to a fresh folder under the session's checkpoint
directory (shared storage on a cluster).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame

from emberlens.operators.lineage import checkpoint_root


def output_path(df: DataFrame, name: str, out_dir: str | None = None) -> str:
    base = out_dir or os.path.join(checkpoint_root(df.sparkSession), "outputs")
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}") if out_dir is None else os.path.join(base, name)


def publish(df: DataFrame, name: str, out_dir: str | None = None, partition_by: tuple = ()) -> DataFrame:
    """Write ``df`` as table ``name`` (replacing an earlier copy) and return it read back."""
    path = output_path(df, name, out_dir)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)
