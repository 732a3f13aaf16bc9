"""What a release of the archive promises."""

from pyspark.sql import functions as F

from emberlens.plans import jobs, releases
from emberlens.plans.redundancy import redundant_groups
from emberlens.sources.archive import fire_reports, report_feed


def test_release_accounts_for_every_record(spark, sf001):
    """Copies of fires under new ids, added here, are rejected as redundant; others lack a date, size or place."""
    raw, feed = fire_reports(spark, sf001), report_feed(spark, sf001)
    twins = raw.where("objectid % 50 = 0").dropDuplicates(["objectid"]).withColumn("objectid", F.col("objectid") + 10_000_000)
    damaged = twins.limit(30).withColumn("objectid", F.col("objectid") + 10_000_000)
    archive = raw.unionByName(twins).unionByName(damaged.withColumn("discovery_date", F.lit("unknown"))).persist()
    edition = releases.archive_release(archive, feed)
    kept, rejected = edition.kept.persist(), edition.rejected.persist()
    merged = jobs.feed.feed_upsert(archive, feed)
    ids = kept.select("objectid").unionByName(rejected.select("objectid"))
    assert ids.count() == ids.distinct().count() == merged.count()
    assert ids.join(merged, "objectid", "left_anti").isEmpty()
    counts = {r["reason"]: r["count"] for r in rejected.groupBy("reason").count().collect()}
    assert counts["date"] >= 30 and counts["redundant"] > 100 and set(counts) <= {"date", "size", "location", "redundant"}
    assert kept.agg(F.sum("reports")).first()[0] == kept.count() + counts["redundant"]
    assert redundant_groups(merged.join(kept.select("objectid"), "objectid", "left_semi")).isEmpty()


def test_history_shuffles_no_record_that_occurs_once(spark, sf0001):
    """Only repeated and delivered records are collapsed and put in order."""
    history = releases.fire_record_history(fire_reports(spark, sf0001), report_feed(spark, sf0001))
    assert history._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(objectid") == 2


def test_release_collapses_merged_records_only_once(spark, sf0001):
    """Merging leaves one row per record, so typing them shuffles no whole records again."""
    edition = releases.archive_release(fire_reports(spark, sf0001), report_feed(spark, sf0001))
    assert "Exchange hashpartitioning" not in edition.kept._jdf.queryExecution().executedPlan().toString()
