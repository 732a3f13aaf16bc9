"""Editions and versions of the archive: what a release holds, and what it held before."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlens.functions.parsing import num
from emberlens.operators.joins import repeated_keys, split_by_keys
from emberlens.operators.lineage import materialize
from emberlens.plans.feed import feed_csv_ingest, feed_upsert
from emberlens.plans.redundancy import redundant_groups
from emberlens.plans.reports import TYPED_FROM, coordinate_problem, typed_records
from emberlens.sources.archive import ARCHIVE_COLUMNS


@dataclass
class Release:
    kept: DataFrame
    rejected: DataFrame


def archive_release(archive: DataFrame, feed: DataFrame) -> Release:
    """A new edition: deliveries merged, incomplete and redundant records rejected, values typed.

    A record needs a discovery date, a size and a place in the country; the
    first of these that it lacks is the reason for its rejection.  Of records
    that report the same fire the one with the smallest objectid stays, and
    ``reports`` counts them.
    """
    merged = feed_upsert(archive, feed)
    reason = F.when(num("discovery_date").isNull(), "date").when(num("fire_size").isNull(), "size").when(coordinate_problem().isNotNull(), "location")
    judged = materialize(merged.select("objectid", *TYPED_FROM, reason.alias("reason")), "judged")
    complete = judged.where("reason is null")
    groups = materialize(redundant_groups(complete), "groups")
    redundant = groups.where("objectid <> group_id").select("objectid")
    rejected = judged.where("reason is not null").select("objectid", "reason").unionByName(redundant.withColumn("reason", F.lit("redundant")))
    # Of a group the first record stays and counts them all; the others count none.
    sizes = groups.groupBy(F.col("group_id").alias("objectid")).agg(F.count(F.lit(1)).alias("reports"))
    sizes = materialize(sizes.unionByName(redundant.withColumn("reports", F.lit(0).cast("long"))), "reports")
    grouped, alone = split_by_keys(complete, sizes, "objectid")
    counted = grouped.join(sizes, "objectid", "left").withColumn("reports", F.coalesce("reports", F.lit(1).cast("long"))).where("reports > 0")
    kept = typed_records(counted.unionByName(alone.withColumn("reports", F.lit(1).cast("long"))), "reports")
    return Release(kept=kept, rejected=rejected)


def fire_record_history(archive: DataFrame, feed: DataFrame) -> DataFrame:
    """Every version of each record with the time from and to which it was valid.

    The archive's row comes first, then the valid lines as they arrived; a
    report equal to the one before starts no version.  Null and empty text are
    equal.  Records that occur once and that the feed doesn't name have one version
    and are neither shuffled nor compared.
    """
    valid = materialize(feed_csv_ingest(feed).drop("batch_id").withColumnRenamed("arrived_ts", "valid_from"), "valid-lines")
    rows = archive.select(*ARCHIVE_COLUMNS, F.lit(None).cast("long").alias("feed_seq"), F.lit(None).cast("timestamp_ntz").alias("valid_from"))
    several, alone = split_by_keys(rows, repeated_keys(archive, "objectid").unionByName(valid.select("objectid")), "objectid")
    reports = several.dropDuplicates(["objectid"]).unionByName(valid)
    in_order = Window.partitionBy("objectid").orderBy(F.col("valid_from").asc_nulls_first(), F.col("feed_seq").asc_nulls_first())
    content = F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ARCHIVE_COLUMNS])
    changed = reports.withColumn("content", content).withColumn("before", F.lag("content").over(in_order)).where(
        F.col("before").isNull() | (F.col("before") != F.col("content")))
    versions = changed.select(*rows.columns, F.row_number().over(in_order).alias("version"), F.lead("valid_from").over(in_order).alias("valid_to"))
    single = alone.withColumn("version", F.lit(1)).withColumn("valid_to", F.lit(None).cast("timestamp_ntz"))
    return versions.unionByName(single).select(*ARCHIVE_COLUMNS, "version", "feed_seq", "valid_from", "valid_to")
