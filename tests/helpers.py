"""Builders of small input tables for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftwise.schema import EXTRACT_ROWS_SCHEMA


def extract_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Extract rows from dicts; columns not given are NULL."""
    names = [f.name for f in EXTRACT_ROWS_SCHEMA.fields]
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, EXTRACT_ROWS_SCHEMA)


def cycle(uwi: str, i: int, **values) -> dict:
    """A stored cycle of well ``uwi`` starting i hours into 2024-01-01."""
    row = {"object_key": f"store/{uwi}.csv", "uwi": uwi, "wellname": "test well", "cycle_index": i,
           "starttime": f"2024-01-{1 + i // 24:02d} {i % 24:02d}:00:00"}
    row.update(values)
    return row
