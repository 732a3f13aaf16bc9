"""Values that records lack, recovered from other columns, other fires or a model."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.functions.parsing import hhmm_hour, num, to_int
from emberlens.operators.features import encoding_stages
from emberlens.operators.lineage import materialize
from emberlens.operators.models import forest
from emberlens.operators.nearest import nearest_in_group
from emberlens.operators.sampling import keyed_split
from emberlens.plans.reports import coordinate_problem
from emberlens.sources.archive import records


def county_recovery(raw: DataFrame) -> DataFrame:
    """County number of every record: its own, that of its FIPS code, or that of the nearest fire.

    The nearest fire lies in the same state and has a number of its own, so a
    number taken from another fire is never passed on.  Records without a
    usable place or state, and those of states without any number, keep null.
    """
    usable = coordinate_problem().isNull()
    own, fips = to_int("county"), to_int("fips_code")
    rec = records(raw, "state", "county", "fips_code", "latitude", "longitude").select(
        F.col("objectid").cast("long"), F.col("state").alias("group"),
        F.when(usable, num("latitude")).alias("x"), F.when(usable, num("longitude")).alias("y"),
        F.coalesce(own, fips).alias("code"), F.when(own.isNotNull(), "county").when(fips.isNotNull(), "fips").alias("source"))
    rec = materialize(rec, "county-numbers")
    lacking = rec.where("code is null")
    donors = rec.where("code is not null").withColumn("key", F.struct("objectid", "code"))
    near = nearest_in_group(donors, lacking)
    found = lacking.join(near, ["group", "x", "y"], "left").select(
        "objectid", F.col("key.code").alias("county_code"), F.when(F.col("key").isNull(), "none").otherwise("nearest").alias("source"),
        F.col("key.objectid").alias("donor_id"), F.col("distance").alias("distance_deg"))
    known = rec.where("code is not null").select(
        "objectid", F.col("code").alias("county_code"), "source", F.lit(None).cast("long").alias("donor_id"),
        F.lit(None).cast("double").alias("distance_deg"))
    return known.unionByName(found)


CAUSE_TEXT = ["state", "source_system_type", "fire_size_class", "owner_code"]
CAUSE_NUMBERS = ["latitude", "longitude", "fire_year", "discovery_doy", "fire_size"]
# Stands for a missing number: far from all others, so that trees can tell it apart.
MISSING = -1000.0
# Fires that one task learns from.  A forest keeps them many times as large as they are stored, so files are no measure.
ROWS_PER_TASK = 100_000


def missing_cause_fill(raw: DataFrame, causes: DataFrame) -> DataFrame:
    """The most likely cause, with its probability, of every fire that lacks one.

    A forest learns from four fifths of the fires with a known cause; the fifth
    that is held out is predicted as well, so its ``recorded_cause`` shows how
    far the predictions can be trusted.  Missing attributes are values of their
    own, so no fire is left out.  Without any known cause to learn from the
    predictions are null.
    """
    # One row per cause code.
    codes = sorted(r[0] for r in causes.where("cause_group <> 'Unknown'").select(F.col("cause_code").cast("int")).distinct().collect() if r[0] is not None)
    rec = records(raw, "stat_cause_code", "discovery_time", *CAUSE_TEXT, *CAUSE_NUMBERS)
    number = lambda c: F.coalesce(c.cast("double"), F.lit(MISSING))
    code = to_int("stat_cause_code")
    rows = keyed_split(rec.select(
        F.col("objectid").cast("long"), F.when(code.isin(codes), code).alias("recorded_cause"),
        *[F.coalesce(F.trim(c), F.lit("")).alias(c) for c in CAUSE_TEXT], *[number(num(c)).alias(c) for c in CAUSE_NUMBERS],
        number(hhmm_hour("discovery_time")).alias("hour")))
    known = F.array(*[F.lit(c) for c in codes]).cast("array<int>")
    rows = materialize(rows.withColumn("label", F.array_position(known, F.col("recorded_cause")).cast("double") - 1), "cause-attributes")
    train = rows.where("recorded_cause is not null and side = 'train'")
    wanted = rows.where("recorded_cause is null or side = 'test'")
    n_train = train.count()
    if not n_train:
        return wanted.select("objectid", "recorded_cause", F.lit(None).cast("int").alias("predicted_cause"), F.lit(None).cast("double").alias("probability"))
    encoding = Pipeline(stages=encoding_stages(CAUSE_TEXT, [*CAUSE_NUMBERS, "hour"], None, category_invalid="keep")).fit(train)
    model = forest(max_depth=8).fit(encoding.transform(train.repartition(-(-n_train // ROWS_PER_TASK), "objectid")))
    place = F.col("prediction").cast("int") + 1
    return model.transform(encoding.transform(wanted)).select(
        "objectid", "recorded_cause", F.element_at(known, place).alias("predicted_cause"),
        F.element_at(vector_to_array("probability"), place).alias("probability"))
