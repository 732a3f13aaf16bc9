"""Small literal tables built inside the JVM.

Results such as model metrics, cluster centres or a list of months are a
handful of rows.  Building them from literals keeps them JVM-side: unlike
``createDataFrame`` on a Python list, no Python worker is started to read them.
"""

from __future__ import annotations

import json
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _plain(value):
    if isinstance(value, (list, tuple)):
        return [_plain(v) for v in value]
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def literal_rows(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType | str) -> DataFrame:
    """A DataFrame of ``rows`` (tuples in schema order) made from one literal.

    The rows travel as a single JSON string that ``from_json`` parses in the
    JVM, so building the table costs one expression however many values it holds.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    payload = json.dumps([{f.name: _plain(v) for v, f in zip(row, schema.fields)} for row in rows])
    parsed = F.from_json(F.lit(payload), T.ArrayType(schema), {"allowNonNumericNumbers": "true"})
    return spark.range(1).select(F.inline(parsed)).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def from_rows(spark: SparkSession, rows, schema: T.StructType) -> DataFrame:
    """``literal_rows`` for collected ``Row`` objects."""
    return literal_rows(spark, [tuple(r[f.name] for f in schema.fields) for r in rows], schema)
