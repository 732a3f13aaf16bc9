"""Fires that the archive holds under several record ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.functions.parsing import num
from emberlens.operators.proximity import near_groups
from emberlens.sources.archive import records

# The coarsest location that the archive accepts is a square mile section.
SAME_PLACE_MILES = 1.0


def redundant_groups(rows: DataFrame, within: float = SAME_PLACE_MILES) -> DataFrame:
    """``objectid, group_id`` of records with the discovery day and place of another.

    ``rows`` has one row per ``objectid`` with ``discovery_date``, ``latitude``
    and ``longitude`` as text.  Records are linked when found on the same day at
    most ``within`` miles apart, directly or through others.  Records without a
    day or a possible place, and those at 0, 0, are linked with none.
    """
    at = rows.select(F.col("objectid").alias("key"), num("discovery_date").alias("part"), num("latitude").alias("lat"), num("longitude").alias("lon"))
    placed = at.where(F.col("part").isNotNull() & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180) & ~((F.col("lat") == 0) & (F.col("lon") == 0)))
    return near_groups(placed, within).select(F.col("key").alias("objectid"), F.col("group").alias("group_id"))


def redundant_reports(raw: DataFrame) -> DataFrame:
    """Records that report the same fire as another, with their group and its number of records."""
    rec = records(raw, "discovery_date", "latitude", "longitude", "source_system", "fire_size")
    found = redundant_groups(rec)
    sizes = found.groupBy("group_id").agg(F.count(F.lit(1)).alias("reports"))
    return found.join(sizes, "group_id").join(rec, "objectid").select("group_id", "objectid", "reports", "source_system", "fire_size")
