"""Exact de-duplication with keyed streaming state.

Each text is normalised (runs of white space become one space) and hashed.  A
stream over the digests keeps, per digest and without expiry, the smallest id,
the number of rows and where the content lies; the state lives on disk
(RocksDB), so it may outgrow memory.  Where a digest was hit more than once,
the full bytes of its texts are compared, and texts that differ in spite of
equal digests stay apart.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlens.llm.common import SPACE, drop_keyed, session_settings, unused, whole_text, write_table
from emberlens.operators.lineage import checkpoint_root

STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # One store per partition: don't reserve disk for logs that stay small.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}


def normalised(column: str = "text") -> Column:
    return F.regexp_replace(whole_text(column), SPACE, " ")


def _digest(text: Column, hex_digits: int) -> Column:
    return F.substring(F.sha2(text, 256), 1, hex_digits)


def keyed_state(arrivals: DataFrame) -> DataFrame:
    """Per digest: the row that stays and the number of rows, over a stream (or a table) of arrivals.

    ``arrivals`` has ``digest``, ``doc_id`` and ``locator``.  The smallest
    ``doc_id`` stays; a null id gives way to any other.
    """
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "locator")
    return arrivals.groupBy("digest").agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("n"))


def _run_state(spark, arrivals_path: str) -> DataFrame:
    """Feed the arrivals through the keyed state; return its last value for each digest."""
    run = os.path.join(checkpoint_root(spark), "streams", f"digests-{uuid.uuid4().hex}")
    schema = spark.read.parquet(arrivals_path).schema
    sink = os.path.join(run, "state")

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(sink, f"batch={batch_id}"))

    with session_settings(spark, STATE_ON_DISK):
        changes = keyed_state(spark.readStream.schema(schema).parquet(arrivals_path))
        (changes.writeStream.outputMode("update").foreachBatch(keep)
         .option("checkpointLocation", os.path.join(run, "checkpoint"))
         .trigger(availableNow=True).start().awaitTermination())
    batches = spark.read.schema(changes.schema).option("recursiveFileLookup", "true").parquet(sink)
    # Ids only get smaller and counts only larger, so these are the values after the last batch.
    return batches.groupBy("digest").agg(F.min("first").alias("first"), F.max("n").alias("n"))


def find_copies(docs: DataFrame, digest_digits: int = 64) -> DataFrame:
    """One row per document: which row of its equal texts stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Null texts
    count as empty, and empty texts are copies of each other.  Of rows with
    equal text and equal id exactly one is kept.  An empty table gives an empty
    result; columns besides ``doc_id`` and ``text`` are ignored.
    ``digest_digits`` shortens the key of the state; results don't depend on it.
    """
    spark = docs.sparkSession
    text = docs.select("doc_id", normalised().alias("text"))
    arrivals = text.select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"), _digest(F.col("text"), digest_digits).alias("digest"),
        F.struct(F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("row")).alias("locator"))
    path = write_table(arrivals, "arrivals")
    rows = spark.read.schema(arrivals.schema).parquet(path)
    if rows.isEmpty():
        state = keyed_state(rows)
    else:
        state = _run_state(spark, path)
    differing = _differing(text, state, digest_digits)
    result = _decide(rows, state, ["digest"])
    if differing.isEmpty():
        return result
    # Digests shared by different texts: group those rows by the text's full digest instead.
    apart = rows.join(differing, "digest", "left_semi").withColumn("digest", F.col("text_sha256"))
    return result.join(apart.select("text_sha256").distinct(), "text_sha256", "left_anti").select(
        *result.columns).unionByName(_decide(apart, keyed_state(apart), ["digest"]))


def _differing(text: DataFrame, state: DataFrame, digest_digits: int) -> DataFrame:
    """Digests hit more than once whose texts aren't all equal, byte by byte."""
    hits = state.where("n > 1").select("digest")
    seen = text.select(_digest(F.col("text"), digest_digits).alias("digest"), "text").join(hits, "digest", "left_semi")
    return seen.groupBy("digest").agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a <> b").select("digest")


def _decide(rows: DataFrame, state: DataFrame, on: list[str]) -> DataFrame:
    return rows.join(state, on).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("locator") == F.col("first.locator")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text another row has that stays; all columns stay.

    Of rows that repeat both id and text one stays, whichever it is.
    """
    key, = unused(docs, "copy_key")
    found = find_copies(docs).withColumn("fate", F.sha2(F.concat_ws(" ", "text_sha256", "doc_id"), 256))
    fates = found.groupBy("fate").agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n")).where("not kept or n > 1")
    keyed = docs.withColumn(key, F.sha2(F.concat_ws(" ", F.sha2(normalised(), 256), "doc_id"), 256))
    return drop_keyed(keyed, fates, key)
