"""Descriptive reports over the fire-report archive.

Each function takes the raw archive (and, where needed, a code list) as
DataFrames and returns one result table.  Reports that describe fires start
from ``records``: copies of a re-delivered record are collapsed on the
``objectid`` plus only the columns the report reads, so the de-duplicating
shuffle carries a handful of columns rather than the whole row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlens.functions.parsing import (
    blank,
    date_duration,
    day_of_year_date,
    doy_duration,
    hhmm_hour,
    hhmm_minutes,
    julian_to_date,
    num,
    num_decimal,
    tidy,
    to_float,
    to_int,
)
from emberlens.operators.aggregates import (
    correlation_matrix,
    equal_width_histogram,
    exact_sum_or_zero,
    fill_series,
    frequency_ranking,
    grid_cells,
    least_squares_slope,
    profile_columns,
    with_share_and_rank,
    CORRELATION_DIGITS,
)
from emberlens.operators.joins import broadcast_if_small
from emberlens.operators.lineage import materialize
from emberlens.sources.archive import ARCHIVE_COLUMNS, records

def _fires():
    return F.count(F.lit(1))

# Meteorological seasons by month of discovery.
SEASONS = ["winter", "spring", "summer", "autumn"]


def cause_frequency(raw: DataFrame) -> DataFrame:
    """Rows per cause description, most frequent first (every copy counted)."""
    return frequency_ranking(raw, "stat_cause_descr")


TYPED_FROM = [
    "fire_year", "discovery_date", "discovery_doy", "discovery_time", "stat_cause_code",
    "stat_cause_descr", "cont_date", "cont_doy", "cont_time", "fire_size", "fire_size_class",
    "latitude", "longitude", "owner_code", "state", "county", "nwcg_reporting_unit_id", "fire_name",
]


def typed_fire_table(raw: DataFrame) -> DataFrame:
    """One typed row per record: dates, minutes, numbers and tidy text."""
    return typed_records(records(raw, *TYPED_FROM))


def typed_records(rec: DataFrame, *extra: str) -> DataFrame:
    """``rec``, with one row per record, typed; columns named in ``extra`` follow as they are."""
    discovery = julian_to_date("discovery_date")
    containment = julian_to_date("cont_date")
    county_code = to_int("county")
    return rec.select(
        F.col("objectid").cast("long").alias("objectid"),
        to_int("fire_year").alias("fire_year"),
        discovery.alias("discovery_date"),
        to_int("discovery_doy").alias("discovery_doy"),
        hhmm_minutes("discovery_time").alias("discovery_minute"),
        to_int("stat_cause_code").alias("stat_cause_code"),
        tidy("stat_cause_descr").alias("stat_cause_descr"),
        containment.alias("cont_date"),
        to_int("cont_doy").alias("cont_doy"),
        hhmm_minutes("cont_time").alias("cont_minute"),
        num("fire_size").alias("fire_size"),
        tidy("fire_size_class").alias("fire_size_class"),
        num("latitude").alias("latitude"),
        num("longitude").alias("longitude"),
        to_int("owner_code").alias("owner_code"),
        tidy("state").alias("state"),
        county_code.alias("county_code"),
        F.when(county_code.isNull(), tidy("county")).alias("county_name"),
        (F.datediff(containment, discovery) + 1).alias("duration_days"),
        tidy("nwcg_reporting_unit_id").alias("nwcg_reporting_unit_id"),
        tidy("fire_name").alias("fire_name"),
        *extra,
    )


def report_dedup(raw: DataFrame) -> DataFrame:
    """The archive with exact repeated rows removed, every column unchanged."""
    return raw.select(*ARCHIVE_COLUMNS).distinct()


def dataset_profile(raw: DataFrame) -> DataFrame:
    """Rows, blanks, distinct values and numeric range of every archive column."""
    return profile_columns(raw, ARCHIVE_COLUMNS, num)


def _year_counts(raw: DataFrame) -> DataFrame:
    rec = records(raw, "fire_year", "fire_size")
    return (
        rec.select(to_int("fire_year").alias("year"), num_decimal("fire_size").alias("size"))
        .where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(_fires().alias("fires"), exact_sum_or_zero(F.col("size")).alias("acres"))
    )


def yearly_trend(raw: DataFrame) -> DataFrame:
    """Fires and acres per year (empty years as 0), change and least-squares slope."""
    # A row per year, stored so that the archive is read once.
    counts = materialize(_year_counts(raw), "year-counts")
    dense = fill_series(counts, "year", F.min("year"), F.max("year"), {"fires": 0, "acres": 0.0})
    # One number per span of years, applied as a literal.
    slope = dense.agg(least_squares_slope(F.col("year"), F.col("fires"))).first()[0]
    order = Window.orderBy("year")
    return dense.withColumn("slope", F.lit(slope).cast("double")).select(
        F.col("year").cast("int"),
        F.col("fires").cast("long"),
        (F.col("fires") - F.lag("fires").over(order)).cast("long").alias("change"),
        F.col("acres").cast("double"),
        F.col("slope"),
    )


def region_ranking_state(raw: DataFrame) -> DataFrame:
    """States ranked by fires, with share of all records and acres burned."""
    rec = records(raw, "state", "fire_size")
    grouped = rec.groupBy("state").agg(_fires().alias("fires"), exact_sum_or_zero(num_decimal("fire_size")).alias("acres"))
    return with_share_and_rank(grouped, "fires").select("state", "fires", "share", "acres", "rank")


def county_key(c="county"):
    """Trimmed county text with leading zeros removed from all-digit values."""
    t = tidy(c)
    return F.when(t.rlike("^[0-9]+$"), F.regexp_replace(t, "^0+(?=[0-9])", "")).otherwise(t)


def region_ranking_county(raw: DataFrame) -> DataFrame:
    """State-and-county regions ranked by fires; 063, 63 and ' 63 ' agree."""
    rec = records(raw, "state", "county", "fire_size")
    grouped = rec.groupBy(F.col("state"), county_key().alias("county_key")).agg(
        _fires().alias("fires"), exact_sum_or_zero(num_decimal("fire_size")).alias("acres")
    )
    return with_share_and_rank(grouped, "fires").select("state", "county_key", "fires", "share", "acres", "rank")


def _dated_records(raw: DataFrame, *extra: str) -> DataFrame:
    rec = records(raw, "fire_year", "discovery_doy", *extra)
    parsed = rec.select("*", to_int("fire_year").alias("_y"), to_int("discovery_doy").alias("_d"))
    return parsed.withColumn("day", day_of_year_date(F.col("_y"), F.col("_d"))).where(F.col("day").isNotNull())


def _dense_counts(counts: DataFrame, key: str, keys, value_cols: dict) -> DataFrame:
    """Left-join aggregated counts onto a fixed list of keys, filling gaps."""
    frame = counts.sparkSession.range(1).select(F.explode(F.array(*[F.lit(k) for k in keys])).alias(key))
    out = F.broadcast(frame).join(counts, key, "left")
    for c, v in value_cols.items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return out


def seasonality_month(raw: DataFrame) -> DataFrame:
    counts = _dated_records(raw).groupBy(F.month("day").alias("month")).agg(_fires().alias("fires"))
    dense = _dense_counts(counts, "month", range(1, 13), {"fires": 0})
    return with_share_and_rank(dense, "fires", rank_col=None).select(
        F.col("month").cast("int"), F.col("fires").cast("long"), "share"
    )


def seasonality_weekday(raw: DataFrame) -> DataFrame:
    counts = _dated_records(raw).groupBy((F.weekday("day") + 1).alias("weekday")).agg(_fires().alias("fires"))
    dense = _dense_counts(counts, "weekday", range(1, 8), {"fires": 0})
    return with_share_and_rank(dense, "fires", rank_col=None).select(
        F.col("weekday").cast("int"), F.col("fires").cast("long"), "share"
    )


def season_of(month_col):
    return (
        F.when(month_col.isin(12, 1, 2), "winter")
        .when(month_col.isin(3, 4, 5), "spring")
        .when(month_col.isin(6, 7, 8), "summer")
        .otherwise("autumn")
    )


def seasonality_season(raw: DataFrame) -> DataFrame:
    dated = _dated_records(raw, "fire_size")
    counts = dated.groupBy(season_of(F.month("day")).alias("season")).agg(
        _fires().alias("fires"), exact_sum_or_zero(num_decimal("fire_size")).alias("acres")
    )
    dense = _dense_counts(counts, "season", SEASONS, {"fires": 0, "acres": 0.0})
    return with_share_and_rank(dense, "fires", rank_col=None).select(
        "season", F.col("fires").cast("long"), "share", F.col("acres").cast("double")
    )


def seasonality_hour(raw: DataFrame) -> DataFrame:
    """Fires per discovery hour 0-23, plus a null-hour row for missing or bad times."""
    rec = records(raw, "discovery_time")
    counts = rec.groupBy(hhmm_hour("discovery_time").alias("hour")).agg(_fires().alias("fires"))
    frame = raw.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(h) for h in range(24)], F.lit(None).cast("int"))).alias("hour")
    )
    dense = F.broadcast(frame).join(counts, frame["hour"].eqNullSafe(counts["hour"]), "left").select(
        frame["hour"], F.coalesce(counts["fires"], F.lit(0)).alias("fires")
    )
    return with_share_and_rank(dense, "fires", rank_col=None).select(
        F.col("hour").cast("int"), F.col("fires").cast("long"), "share"
    )


def fire_size_histogram(raw: DataFrame, bins: int = 20) -> DataFrame:
    rec = records(raw, "fire_size").select(num("fire_size").alias("size"))
    return equal_width_histogram(rec, "size", bins, count="fires")


def heat_grid(raw: DataFrame, cell: float = 1.0) -> DataFrame:
    """Fire counts per one-degree cell (south-west corner in whole degrees)."""
    rec = records(raw, "latitude", "longitude")
    return grid_cells(rec, num("latitude"), num("longitude"), cell)


def acre_heat_grid(raw: DataFrame, cell: float = 0.25) -> DataFrame:
    """Fires and acres per quarter-degree cell, cells numbered by index."""
    rec = records(raw, "latitude", "longitude", "fire_size")
    return grid_cells(rec, num("latitude"), num("longitude"), cell, weight=num_decimal("fire_size"))


# Candidate predictors of fire size, in the order they are reported.
SIZE_CANDIDATES = ["latitude", "longitude", "stat_cause_code", "county", "fire_year", "discovery_doy", "duration"]


def select_by_correlation(raw: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Rank candidate features by |Pearson r| with fire size; keep those at or above ``threshold``."""
    rec = records(raw, "fire_size", "latitude", "longitude", "stat_cause_code", "county", "fire_year", "discovery_doy", "cont_doy")
    typed = rec.select(
        num("fire_size").alias("target"),
        num("latitude").alias("latitude"),
        num("longitude").alias("longitude"),
        to_int("stat_cause_code").alias("stat_cause_code"),
        to_int("county").alias("county"),
        to_int("fire_year").alias("fire_year"),
        to_int("discovery_doy").alias("discovery_doy"),
        doy_duration().alias("duration"),
    )
    aggs = []
    for i, c in enumerate(SIZE_CANDIDATES):
        x, y = F.col(c).cast("double"), F.col("target")
        aggs += [F.regr_count(y, x).alias(f"n{i}"), F.regr_sxx(y, x).alias(f"sxx{i}"),
                 F.regr_syy(y, x).alias(f"syy{i}"), F.regr_sxy(y, x).alias(f"sxy{i}")]
    stats = typed.agg(*aggs)
    entries = []
    for i, c in enumerate(SIZE_CANDIDATES):
        n, sxx, syy, sxy = (F.col(f"{p}{i}") for p in ("n", "sxx", "syy", "sxy"))
        r = F.when((n >= 2) & (sxx > 0) & (syy > 0),
                   F.round(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sxy / F.sqrt(sxx * syy))), CORRELATION_DIGITS))
        entries.append(F.struct(F.lit(c).alias("feature"), n.cast("long").alias("n"), r.cast("double").alias("r")))
    table = stats.select(F.inline(F.array(*entries)))
    order = Window.orderBy(F.abs("r").desc_nulls_last(), F.col("feature"))
    return table.select(
        "feature", "n", "r",
        F.row_number().over(order).cast("int").alias("rank"),
        F.coalesce(F.abs("r") >= F.lit(threshold), F.lit(False)).alias("selected"),
    )


def cause_code_check(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Records whose cause code is unknown or whose description disagrees with the code list."""
    rec = records(raw, "stat_cause_code", "stat_cause_descr").withColumn("code", to_int("stat_cause_code"))
    lookup = broadcast_if_small(codes.select(F.col("cause_code").alias("code"), F.col("cause_descr").alias("expected_descr")))
    joined = rec.join(lookup, "code", "left")
    descr, expected = F.col("stat_cause_descr"), F.col("expected_descr")
    folded_equal = F.lower(F.trim(descr)) == F.lower(expected)
    problem = (
        F.when(F.col("code").isNull() | expected.isNull(), "unknown_code")
        .when(descr.isNull() | ~folded_equal, "descr_mismatch")
        .when(descr != expected, "descr_format")
    )
    return joined.select(
        F.col("objectid").cast("long"), "stat_cause_code", "stat_cause_descr",
        expected.alias("expected_descr"), problem.alias("problem"),
    ).where(F.col("problem").isNotNull())


def coordinate_problem() -> Column:
    """What is wrong with a raw record's location; null if nothing is."""
    lat, lon = num("latitude"), num("longitude")
    return (
        F.when(blank("latitude") | blank("longitude"), "missing")
        .when(lat.isNull() | lon.isNull(), "not_numeric")
        .when((lat == 0) & (lon == 0), "zero")
        .when(~lat.between(17, 72) | ~lon.between(-180, -64), "out_of_range")
    )


def coordinate_check(raw: DataFrame) -> DataFrame:
    """Records with a missing, unparseable, zero or out-of-country location."""
    return records(raw, "state", "latitude", "longitude").select(
        F.col("objectid").cast("long"), "state", "latitude", "longitude", coordinate_problem().alias("problem")
    ).where(F.col("problem").isNotNull())


def unit_reference_check(raw: DataFrame, units: DataFrame) -> DataFrame:
    """Reporting-unit ids cited by records that the unit register lacks."""
    rec = records(raw, "nwcg_reporting_unit_id", "state")
    known = broadcast_if_small(units.select(F.col("unit_id").alias("nwcg_reporting_unit_id")))
    unknown = rec.join(known, "nwcg_reporting_unit_id", "left_anti")
    return unknown.groupBy(F.col("nwcg_reporting_unit_id").alias("unit_id")).agg(
        _fires().alias("fires"), F.count_distinct("state").alias("states")
    )


def _with_units(raw: DataFrame, units: DataFrame, *cols: str) -> DataFrame:
    rec = records(raw, "nwcg_reporting_unit_id", *cols)
    lookup = broadcast_if_small(
        units.select(F.col("unit_id").alias("nwcg_reporting_unit_id"), "geographic_area", "unit_name")
    )
    return rec.join(lookup, "nwcg_reporting_unit_id", "left")


def geographic_area_ranking(raw: DataFrame, units: DataFrame) -> DataFrame:
    joined = _with_units(raw, units, "fire_size")
    grouped = joined.groupBy("geographic_area").agg(
        _fires().alias("fires"), exact_sum_or_zero(num_decimal("fire_size")).alias("acres")
    )
    return with_share_and_rank(grouped, "fires").select("geographic_area", "fires", "acres", "share", "rank")


def reporting_unit_top(raw: DataFrame, units: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` busiest units per geographic area, ties at the cut kept."""
    joined = _with_units(raw, units).where(F.col("geographic_area").isNotNull())
    grouped = joined.groupBy("geographic_area", F.col("nwcg_reporting_unit_id").alias("unit_id"), "unit_name").agg(
        _fires().alias("fires")
    )
    ranked = with_share_and_rank(grouped, "fires", share_col=None, partition_by=["geographic_area"])
    return ranked.where(F.col("rank") <= top).select("geographic_area", "unit_id", "unit_name", "fires", "rank")


def area_unit_rollup(raw: DataFrame, units: DataFrame) -> DataFrame:
    """Fires and acres per unit, per geographic area and for the whole archive."""
    joined = _with_units(raw, units, "fire_size").select(
        F.coalesce(F.col("geographic_area"), F.lit("unknown")).alias("geographic_area"),
        F.col("nwcg_reporting_unit_id").alias("unit_id"),
        num_decimal("fire_size").alias("size"),
    )
    rolled = joined.rollup("geographic_area", "unit_id").agg(
        _fires().alias("fires"), exact_sum_or_zero(F.col("size")).alias("acres"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "unit").when(F.col("_g") == 1, "area").otherwise("total")
    return rolled.select(level.alias("level"), "geographic_area", "unit_id", F.col("fires").cast("long"), "acres")


def state_trend(raw: DataFrame) -> DataFrame:
    """Per state: total fires over the archive's year span and their yearly slope.

    Years without fires count as zero; their contribution to the slope comes
    from closed-form sums over the span, so no zero rows are materialised.
    """
    rec = records(raw, "state", "fire_year").withColumn("year", to_int("fire_year")).where(F.col("year").isNotNull())
    per_year = materialize(rec.groupBy("state", "year").agg(_fires().alias("fires")), "state-years")
    lo_year, hi_year = per_year.agg(F.min("year"), F.max("year")).first()
    per_state = per_year.groupBy("state").agg(
        F.sum("fires").alias("fires"),
        F.sum(F.col("year").cast("long") * F.col("fires")).cast("decimal(38,0)").alias("sxy"),
    )
    if lo_year is None:
        lo_year = hi_year = 0
    n = F.lit(hi_year - lo_year + 1).cast("decimal(38,0)")
    lo, hi = F.lit(lo_year).cast("decimal(38,0)"), F.lit(hi_year).cast("decimal(38,0)")
    sx = (lo + hi) * n / 2
    sxx = (hi * (hi + 1) * (2 * hi + 1) - (lo - 1) * lo * (2 * lo - 1)) / 6
    sy = F.col("fires").cast("decimal(38,0)")
    numerator = (n * F.col("sxy") - sx * sy).cast("double")
    denominator = (n * sxx - sx * sx).cast("double")
    return per_state.select(
        "state",
        n.cast("int").alias("years"),
        F.col("fires").cast("long"),
        (F.col("fires") / n.cast("double")).alias("mean_fires"),
        F.when(denominator != 0, numerator / denominator).alias("slope"),
    )


def cause_trend(raw: DataFrame) -> DataFrame:
    rec = records(raw, "fire_year", "stat_cause_code")
    typed = rec.select(to_int("fire_year").alias("year"), to_int("stat_cause_code").alias("cause_code")).where(
        F.col("year").isNotNull()
    )
    grouped = typed.groupBy("year", "cause_code").agg(_fires().alias("fires"))
    return with_share_and_rank(grouped, "fires", rank_col=None, partition_by=["year"]).select(
        "year", "cause_code", "fires", "share"
    )


def cause_mix_by_state(raw: DataFrame) -> DataFrame:
    rec = records(raw, "state", "stat_cause_code")
    grouped = rec.groupBy("state", to_int("stat_cause_code").alias("cause_code")).agg(_fires().alias("fires"))
    return with_share_and_rank(grouped, "fires", partition_by=["state"]).select(
        "state", "cause_code", "fires", "share", "rank"
    )


def cause_seasonality(raw: DataFrame) -> DataFrame:
    """Monthly profile per cause; every month of a cause present, 0 when empty."""
    dated = _dated_records(raw, "stat_cause_code").withColumn("cause_code", to_int("stat_cause_code")).where(
        F.col("cause_code").isNotNull()
    )
    counts = dated.groupBy("cause_code", F.month("day").alias("month")).agg(_fires().alias("fires"))
    causes = counts.groupBy("cause_code").agg(F.sum("fires").alias("total"))
    frame = causes.select("cause_code", "total", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    return frame.join(counts, ["cause_code", "month"], "left").select(
        "cause_code",
        F.col("month").cast("int"),
        F.coalesce(F.col("fires"), F.lit(0)).cast("long").alias("fires"),
        (F.coalesce(F.col("fires"), F.lit(0)) / F.col("total")).alias("share"),
    )


def size_class_by_state(raw: DataFrame) -> DataFrame:
    rec = records(raw, "state", "fire_size_class", "fire_size")
    grouped = rec.groupBy("state", "fire_size_class").agg(
        _fires().alias("fires"), exact_sum_or_zero(num_decimal("fire_size")).alias("acres")
    )
    return with_share_and_rank(grouped, "fires", rank_col=None, partition_by=["state"]).select(
        "state", "fire_size_class", "fires", "acres", "share"
    )


def acres_by_year(raw: DataFrame) -> DataFrame:
    rec = records(raw, "fire_year", "fire_size")
    typed = rec.select(
        "objectid", to_int("fire_year").alias("year"), num("fire_size").alias("size"), num_decimal("fire_size").alias("dsize")
    ).where(F.col("year").isNotNull() & F.col("size").isNotNull())
    return typed.groupBy("year").agg(
        _fires().alias("fires"),
        exact_sum_or_zero(F.col("dsize")).alias("acres"),
        F.max("size").alias("max_acres"),
        F.min_by("objectid", F.struct(-F.col("size"), F.col("objectid"))).alias("largest_objectid"),
    ).select(
        "year", "fires", "acres", (F.col("acres") / F.col("fires")).alias("mean_acres"), "max_acres",
        F.col("largest_objectid").cast("long"),
    )


def largest_fires_per_state(raw: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` largest records per state, ties by objectid.

    ``row_number() <= top`` lets Spark keep only the top rows of each state in
    every map task before the shuffle, so a state holding a large share of
    all fires does not send all of them to one task.
    """
    rec = records(raw, "state", "fire_name", "fire_size", "fire_year")
    sized = rec.withColumn("size", num("fire_size")).where(F.col("size").isNotNull())
    order = Window.partitionBy("state").orderBy(F.desc("size"), F.asc("objectid"))
    return sized.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top).select(
        "state", F.col("position").cast("int"), F.col("objectid").cast("long"), "fire_name",
        F.col("size").alias("fire_size"), "fire_year",
    )


def containment_duration_stats(raw: DataFrame) -> DataFrame:
    rec = records(raw, "fire_size_class", "cont_date", "discovery_date")
    days = rec.withColumn("days", date_duration()).where(F.col("days").isNotNull())
    return days.groupBy("fire_size_class").agg(
        _fires().alias("fires"),
        (F.sum("days") / _fires()).alias("mean_days"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
        (F.sum(F.when(F.col("days") > 1, 1).otherwise(0)) / _fires()).alias("multi_day_share"),
    )


def new_year_span_audit(raw: DataFrame) -> DataFrame:
    """Records whose day-of-year duration disagrees with the calendar duration."""
    rec = records(raw, "fire_year", "discovery_doy", "cont_doy", "discovery_date", "cont_date")
    typed = rec.select(
        F.col("objectid").cast("long"), "fire_year",
        doy_duration().alias("doy_duration"),
        F.floor(date_duration()).try_cast("int").alias("date_duration"),
    )
    return typed.where(
        F.col("doy_duration").isNotNull() & F.col("date_duration").isNotNull()
        & (F.col("doy_duration") != F.col("date_duration"))
    )


def duplicate_report_audit(raw: DataFrame) -> DataFrame:
    """Objectids delivered more than once, with whether all copies are identical.

    Only objectids are shuffled to count copies; full rows are compared only
    for the objectids that repeat.
    """
    copies = raw.groupBy("objectid").agg(_fires().alias("copies")).where(F.col("copies") > 1)
    repeated = raw.select(*ARCHIVE_COLUMNS).join(copies.select("objectid"), "objectid", "left_semi")
    variants = repeated.distinct().groupBy("objectid").agg(_fires().alias("variants"))
    return copies.join(variants, "objectid").select(
        F.col("objectid").cast("long"), F.col("copies").cast("long"), (F.col("variants") == 1).alias("identical")
    )


def owner_acres(raw: DataFrame) -> DataFrame:
    rec = records(raw, "owner_descr", "fire_size")
    grouped = rec.groupBy(tidy("owner_descr").alias("owner")).agg(
        _fires().alias("fires"), exact_sum_or_zero(num_decimal("fire_size")).alias("acres")
    )
    total = Window.partitionBy()
    return grouped.select(
        "owner", "fires", "acres",
        F.try_divide(F.col("acres"), F.sum("acres").over(total)).alias("acre_share"),
        F.rank().over(total.orderBy(F.desc("acres"))).cast("int").alias("rank"),
    )


def size_quantiles_by_class(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 fire size per size class (rank error about 1/accuracy)."""
    rec = records(raw, "fire_size_class", "fire_size").withColumn("size", num("fire_size")).where(
        F.col("size").isNotNull()
    )
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return rec.groupBy("fire_size_class").agg(_fires().alias("fires"), q.alias("q")).select(
        "fire_size_class", "fires", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def duration_quantiles_by_cause(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    rec = records(raw, "stat_cause_code", "cont_date", "discovery_date")
    days = rec.select(to_int("stat_cause_code").alias("cause_code"), date_duration().alias("days")).where(
        F.col("days").isNotNull()
    )
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return days.groupBy("cause_code").agg(_fires().alias("fires"), q.alias("q")).select(
        "cause_code", "fires", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def distinct_fire_names_by_state(raw: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Records and approximate distinct incident names per state.

    Uses an HLL sketch per state; the sketch counts small sets exactly and
    stays within about 1% beyond, while shuffling only fixed-size sketches.
    """
    rec = records(raw, "state", "fire_name")
    name = F.upper(tidy("fire_name"))
    return rec.groupBy("state").agg(
        _fires().alias("records"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(name, lg_config_k)), F.lit(0)).cast("long").alias("names"),
    )


def complex_summary(raw: DataFrame) -> DataFrame:
    rec = records(raw, "complex_name", "fire_size", "state", "discovery_date")
    named = rec.withColumn("complex", F.upper(tidy("complex_name"))).where(F.col("complex").isNotNull())
    return named.groupBy(F.col("complex").alias("complex_name")).agg(
        _fires().alias("fires"),
        exact_sum_or_zero(num_decimal("fire_size")).alias("acres"),
        F.count_distinct("state").alias("states"),
        F.min(num("discovery_date")).alias("first_discovery"),
        F.max(num("discovery_date")).alias("last_discovery"),
    )


def size_feature_correlation(raw: DataFrame) -> DataFrame:
    """Pairwise correlation of the size model's five numeric features (before the cast drop)."""
    from emberlens.plans.training import SIZE_SOURCE_COLUMNS

    kept = raw.where(~_any_blank(SIZE_SOURCE_COLUMNS))
    typed = kept.select(
        to_int("stat_cause_code").alias("stat_cause_code"),
        to_float("latitude").alias("latitude"),
        to_float("longitude").alias("longitude"),
        to_int("county").alias("county"),
        doy_duration().alias("duration"),
    )
    return correlation_matrix(typed, ["stat_cause_code", "latitude", "longitude", "county", "duration"])


def cause_feature_correlation(raw: DataFrame) -> DataFrame:
    """Pairwise correlation of location, cause, year and duration on the cause model's rows."""
    from emberlens.plans.training import CAUSE_SOURCE_COLUMNS

    kept = raw.where(~_any_blank(CAUSE_SOURCE_COLUMNS))
    typed = kept.select(
        to_float("latitude").alias("latitude"),
        to_float("longitude").alias("longitude"),
        to_int("stat_cause_code").alias("stat_cause_code"),
        to_int("fire_year").alias("fire_year"),
        doy_duration().alias("duration"),
    )
    return correlation_matrix(typed, ["latitude", "longitude", "stat_cause_code", "fire_year", "duration"])


def _any_blank(cols):
    cond = F.lit(False)
    for c in cols:
        cond = cond | blank(c)
    return cond


def keyed_split(raw: DataFrame, seed: int = 2018, test_fraction: float = 0.2) -> DataFrame:
    """Train or test side per record, a function of ``seed`` and objectid alone."""
    from emberlens.operators.sampling import keyed_split as split

    return split(records(raw), "objectid", seed, test_fraction).select(F.col("objectid").cast("long"), "side")


def class_undersample(raw: DataFrame, cap: int = 150000, seed: int = 2018) -> DataFrame:
    """Exactly ``min(count, cap)`` records per cause code, chosen by keyed hash."""
    from emberlens.operators.sampling import capped_sample

    rec = records(raw, "stat_cause_code").select(
        F.col("objectid").cast("long").alias("objectid"), to_int("stat_cause_code").alias("stat_cause_code")
    ).where(F.col("stat_cause_code").isNotNull())
    return capped_sample(rec, "stat_cause_code", cap, key="objectid", seed=seed)


def cluster_input(raw: DataFrame) -> DataFrame:
    """Typed location, whole-acre size and day-of-year duration; rows failing a parse dropped."""
    typed = raw.select(
        F.col("objectid").cast("long").alias("objectid"),
        to_float("latitude").alias("latitude"),
        to_float("longitude").alias("longitude"),
        to_int("fire_size").alias("fire_size"),
        doy_duration().alias("duration"),
    )
    return typed.na.drop()


def cause_by_area(raw: DataFrame, units: DataFrame) -> DataFrame:
    """Fires and acres per cause code within each geographic area.

    Records join the unit register on the reporting unit; unmatched records
    fall under a null area.  ``acre_share`` is the cause's share of the
    area's acres and ``rank`` orders causes by acres within the area.
    """
    joined = _with_units(raw, units, "stat_cause_code", "fire_size")
    grouped = joined.groupBy("geographic_area", to_int("stat_cause_code").alias("cause_code")).agg(
        _fires().alias("fires"), exact_sum_or_zero(num_decimal("fire_size")).alias("acres")
    )
    area = Window.partitionBy("geographic_area")
    return grouped.select(
        "geographic_area", "cause_code", "fires", "acres",
        F.try_divide(F.col("acres"), F.sum("acres").over(area)).alias("acre_share"),
        F.rank().over(area.orderBy(F.desc("acres"))).cast("int").alias("rank"),
    )


def recurring_cells(raw: DataFrame, cell: float = 1.0) -> DataFrame:
    """One-degree cells that burn year after year.

    Per occupied cell: fires, the number of distinct discovery years with a
    fire, and the first and last such year.  Records without a parseable
    location or year are left out; a cell number that no int can hold is null.
    """
    rec = records(raw, "latitude", "longitude", "fire_year")
    lat, lon = num("latitude"), num("longitude")
    typed = rec.select(
        F.floor(lat / F.lit(cell)).try_cast("int").alias("lat_cell"),
        F.floor(lon / F.lit(cell)).try_cast("int").alias("lon_cell"),
        to_int("fire_year").alias("year"),
    ).where(F.col("lat_cell").isNotNull() & F.col("lon_cell").isNotNull() & F.col("year").isNotNull())
    return typed.groupBy("lat_cell", "lon_cell").agg(
        _fires().alias("fires"),
        F.count_distinct("year").alias("years_with_fires"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def size_class_trend(raw: DataFrame) -> DataFrame:
    """Fires and acres per size class per year, with the class's share of the year's fires.

    Shows whether large fires are becoming a bigger part of each year.
    Records without an integer year are left out.
    """
    rec = records(raw, "fire_year", "fire_size_class", "fire_size")
    typed = rec.select(to_int("fire_year").alias("year"), "fire_size_class", num_decimal("fire_size").alias("size")).where(
        F.col("year").isNotNull()
    )
    grouped = typed.groupBy("year", "fire_size_class").agg(
        _fires().alias("fires"), exact_sum_or_zero(F.col("size")).alias("acres")
    )
    return with_share_and_rank(grouped, "fires", rank_col=None, partition_by=["year"]).select(
        "year", "fire_size_class", "fires", "acres", "share"
    )


def cause_hour_profile(raw: DataFrame) -> DataFrame:
    """Fires per cause code and hour of discovery, with the hour's share of the cause's timed fires.

    Lightning and human causes peak at different times of day.  Records
    without a valid discovery time are left out; a null cause code is its own group.
    """
    rec = records(raw, "stat_cause_code", "discovery_time")
    typed = rec.select(to_int("stat_cause_code").alias("cause_code"), hhmm_hour("discovery_time").alias("hour")).where(
        F.col("hour").isNotNull()
    )
    grouped = typed.groupBy("cause_code", "hour").agg(_fires().alias("fires"))
    return with_share_and_rank(grouped, "fires", rank_col=None, partition_by=["cause_code"]).select(
        "cause_code", "hour", "fires", "share"
    )
