"""Streaming jobs: batches, repeats across batches, and stop/restart."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from emberlens.plans.sql import reference_sql
from emberlens.streaming import archive_streams
from tests.compare import assert_same, duckdb_result


def _split(df, folder, parts, order):
    """Write ``df`` as ``parts`` Parquet folders of consecutive ``order`` ranges."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part-{p:03d}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _files(paths):
    return [os.path.join(p, f) for p in paths for f in sorted(os.listdir(p)) if f.endswith(".parquet")]


def test_yearly_counts_drop_repeats_across_batches(spark, sf001, tmp_path):
    archive = spark.read.parquet(os.path.join(sf001, "fire_reports.parquet"))
    # Every record is delivered in two different batches.
    paths = _split(archive, str(tmp_path / "a"), 3, "objectid") + _split(archive, str(tmp_path / "b"), 2, "fod_id")
    source = tmp_path / "incoming"
    source.mkdir()
    for i, f in enumerate(_files(paths)):
        os.link(f, source / f"{i:03d}.parquet")
    out = archive_streams.stream_yearly_counts(spark, str(source), run_dir=str(tmp_path / "run"),
                                               max_files_per_trigger=2)
    assert_same(out.collect(), out.columns, duckdb_result(sf001, reference_sql("stream_yearly_counts")))
