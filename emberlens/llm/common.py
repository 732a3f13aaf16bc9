"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.operators.lineage import checkpoint_root

# White space as all operators see it: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def whole_text(column: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def write_table(df: DataFrame, name: str) -> str:
    """Write ``df`` once to a new folder below the checkpoint directory; return the folder."""
    path = os.path.join(checkpoint_root(df.sparkSession), "tables", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back, so that later steps neither recompute nor lose it."""
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, name))


def unused(df: DataFrame, *names: str) -> list[str]:
    """``names``, each lengthened until no column of ``df`` has it, whatever the case."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def unit_draw(key: Column) -> Column:
    """A 64-bit hash as a number above 0 and at most 1."""
    return (F.shiftrightunsigned(key, 11).cast("double") + 1) / F.lit(float(1 << 53))


def drop_keyed(docs: DataFrame, fates: DataFrame, key: str) -> DataFrame:
    """``docs`` without the rows whose ``key`` is to go, and with one of each that repeats.

    ``fates`` has ``fate`` (a key) and ``kept`` for the keys that go or repeat.
    Only rows of repeated keys are shuffled to find one of each.
    """
    once = docs.join(fates, docs[key] == fates["fate"], "left_anti")
    repeated = fates.where("kept")
    again = docs.join(repeated, docs[key] == repeated["fate"], "left_semi").dropDuplicates([key])
    return once.unionByName(again).drop(key)


_shared_with: set[str] = set()


def share_package(spark: SparkSession) -> None:
    """Send this package to the executors, whose Python workers need it for functions that run there."""
    context = spark.sparkContext
    if context.applicationId in _shared_with:
        return
    package = Path(__file__).resolve().parent.parent
    archive = os.path.join(tempfile.mkdtemp(prefix="package-"), f"{package.name}.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for source in package.rglob("*.py"):
            out.write(source, source.relative_to(package.parent))
    context.addPyFile(archive)
    _shared_with.add(context.applicationId)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Run a block under ``settings`` and put the session's own values back."""
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
