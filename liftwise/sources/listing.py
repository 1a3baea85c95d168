"""Listing stored files and reading source tables from a database."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_objects(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Files under ``folder`` (recursively) as object_key (relative path), modified and size_bytes.

    Only file metadata is read: the content column of the binary file source
    is never selected, so no file is opened.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern).load(folder))
    base = os.path.abspath(folder).rstrip("/") + "/"
    key = F.regexp_replace(F.regexp_replace("path", r"^file:", ""), "^" + base.replace(".", r"\."), "")
    return files.select(key.alias("object_key"), F.col("modificationTime").alias("modified"),
                        F.col("length").alias("size_bytes"))


def read_database_table(spark: SparkSession, url: str, table: str, partition_column: str,
                        lower: int, upper: int, partitions: int,
                        properties: dict[str, str] | None = None) -> DataFrame:
    """A source table (or a parenthesised query with an alias) read over JDBC in parallel.

    Rows are split into ``partitions`` ranges of ``partition_column`` between
    ``lower`` and ``upper``, each read by its own task; filters and selected
    columns are pushed into the database's query.
    """
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
