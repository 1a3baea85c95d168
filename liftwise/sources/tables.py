"""Reading the source tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from liftwise.schema import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema; nothing is inferred."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def saved(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` as Parquet and read back, so that later steps start from the files."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
