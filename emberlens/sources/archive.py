"""Readers for the fire-report archive and its code lists.

The archive holds one row per delivered fire record, every column except the
two ids kept as the raw text the agencies sent.  Re-delivered records appear
as exact copies of an earlier row, so most analyses start from ``records``,
which collapses those copies while shuffling only the columns they need.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of a fire report, in the order of the bulk CSV file.
ARCHIVE_COLUMNS = [
    "objectid", "fod_id", "fpa_id", "source_system_type", "source_system",
    "nwcg_reporting_agency", "nwcg_reporting_unit_id", "nwcg_reporting_unit_name",
    "source_reporting_unit", "source_reporting_unit_name", "local_fire_report_id",
    "local_incident_id", "fire_code", "fire_name", "ics_209_incident_number",
    "ics_209_name", "mtbs_id", "mtbs_fire_name", "complex_name", "fire_year",
    "discovery_date", "discovery_doy", "discovery_time", "stat_cause_code",
    "stat_cause_descr", "cont_date", "cont_doy", "cont_time", "fire_size",
    "fire_size_class", "latitude", "longitude", "owner_code", "owner_descr",
    "state", "county", "fips_code", "fips_name",
]
ID_COLUMNS = ("objectid", "fod_id")

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField(c, T.LongType() if c in ID_COLUMNS else T.StringType(), True)
        for c in ARCHIVE_COLUMNS
    ]
)
TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in ARCHIVE_COLUMNS])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def fire_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw archive: one row per delivered record, copies included."""
    return read_table(spark, data_dir, "fire_reports")


def report_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines received in later CSV deliveries."""
    return read_table(spark, data_dir, "report_feed")


def reporting_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reporting_units")


def cause_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cause_codes")


def weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily observations of weather stations, revised ones included."""
    return read_table(spark, data_dir, "weather_daily")


def records(raw: DataFrame, *columns: str) -> DataFrame:
    """One row per objectid: re-delivered copies collapsed.

    Copies of a record are equal in every column, so de-duplicating the
    projection ``objectid + columns`` is exact and shuffles only what the
    caller reads.  The partial aggregation before the shuffle removes copies
    that share a map task, so a hot record is combined early.
    """
    wanted = ["objectid"] + [c for c in columns if c != "objectid"]
    return raw.select(*wanted).distinct()


def read_fire_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headered fire-report CSV files with every column as nullable text.

    Fields holding commas or quotes are wrapped in double quotes with quotes
    doubled inside; empty fields become null.  Columns are matched by header
    name, so the schema is explicit and no inference pass runs.
    """
    return (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(TEXT_SCHEMA)
        .csv(path)
    )


def write_fire_csv(df: DataFrame, path: str) -> None:
    """Write fire reports as headered CSV in the bulk-file layout."""
    (
        df.select(*[F.col(c).cast("string") for c in ARCHIVE_COLUMNS])
        .write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
