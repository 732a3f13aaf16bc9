"""Which attributes of a fire its size class depends on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlens.functions.parsing import to_int
from emberlens.operators.features import fit_encoding
from emberlens.operators.lineage import materialize
from emberlens.operators.models import SEED, forest
from emberlens.operators.sampling import train_test
from emberlens.plans.training import SIZE_NUMERIC, size_rows

DATES = ["fire_year", "discovery_doy"]
ATTRIBUTES = ["state", *SIZE_NUMERIC, *DATES]
# Rows among which values are exchanged in one go.
EXCHANGE_ROWS = 10_000


def exchanged(rows: DataFrame, columns: list[str], n_rows: int, seed: int = SEED) -> DataFrame:
    """Add ``other``, the ``columns`` of another row, such that each row's values are handed on exactly once.

    Rows are dealt at random into circles, in which each takes the values of
    the next.  So no sort over all rows is needed, and all partners are equally likely.
    """
    circle = F.pmod(F.xxhash64(F.lit(seed), "objectid"), F.lit(max(1, n_rows // EXCHANGE_ROWS)))
    order = Window.partitionBy("circle").orderBy(F.xxhash64("objectid", F.lit(seed)), "objectid")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    values = F.struct(*columns)
    other = F.coalesce(F.lead(values).over(order), F.first(values).over(whole))
    return rows.withColumn("circle", circle).withColumn("other", other).drop("circle")


def severity_drivers(raw: DataFrame) -> DataFrame:
    """Attributes ranked by how much worse the size class is predicted once their values are exchanged.

    One forest is fitted.  The held-out fires are then predicted as they are and
    once per attribute with that attribute taken from another fire; what the
    accuracy loses is what the forest owed to it.
    """
    rows = size_rows(raw).select("objectid", "fire_size_class", "state", *SIZE_NUMERIC, *[to_int(c).alias(c) for c in DATES])
    rows = materialize(rows.dropna(subset=DATES), "severity-rows")
    encoding = fit_encoding(rows, ["state"], SIZE_NUMERIC + DATES, "fire_size_class")
    train, test = train_test(rows)
    model = forest().fit(encoding.transform(train).select("label", "features"))
    mixed = exchanged(test, ATTRIBUTES, test.count()).withColumn("attribute", F.explode(F.array(*[F.lit(a) for a in ["", *ATTRIBUTES]])))
    mixed = mixed.select("attribute", "fire_size_class", *[
        F.when(F.col("attribute") == a, F.col(f"other.{a}")).otherwise(F.col(a)).alias(a) for a in ATTRIBUTES])
    right = (F.col("prediction") == F.col("label")).cast("double")
    shares = model.transform(encoding.transform(mixed)).groupBy("attribute").agg(F.count(F.lit(1)).alias("n_test"), F.avg(right).alias("share"))
    # Nine rows from here on.
    everything = Window.partitionBy()
    found = shares.withColumn("accuracy", F.max(F.when(F.col("attribute") == "", F.col("share"))).over(everything)).where("attribute <> ''")
    found = found.select("attribute", "n_test", "accuracy", F.col("share").alias("shuffled_accuracy"), (F.col("accuracy") - F.col("share")).alias("accuracy_drop"))
    return found.withColumn("rank", F.rank().over(Window.orderBy(F.desc("accuracy_drop"))))
