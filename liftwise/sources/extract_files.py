"""Per-well extract files: CSV with a header, one dataset per well, rows in time order.

A well's file is written as a folder named ``<uwi>.csv`` holding part files
in order. Rows are range-partitioned on (uwi, order), so a large well is
written by many tasks in parallel and its parts, read in name order, keep the
row order; a small well gets a single part.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwise.schema import EXTRACT_FILE_SCHEMA, EXTRACT_IDENTITY, FEATURES

# Text kept exactly: no trimming of names, quotes doubled, NaN and infinities spelled out.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}


# How an empty text reads before it is told apart from a missing one.
EMPTY_TEXT = "\u0001"

# Values may hold line breaks, and a value that does not fit its column is an error.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "emptyValue": EMPTY_TEXT}


def exact_text(rows: DataFrame) -> DataFrame:
    """Rows read with ``CSV_READ_OPTIONS``, with empty texts as such."""
    return rows.withColumns({name: F.when(F.col(name) == EMPTY_TEXT, "").otherwise(F.col(name))
                             for name, kind in rows.dtypes if kind == "string"})


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def write_per_well_csv(rows: DataFrame, target: str, order: list[str], key: str = "uwi",
                       partitions: int | None = None) -> list[str]:
    """Write one ordered CSV dataset per ``key`` value as ``<target>/<value>.csv``.

    Only the extract's columns are written (identity columns, then the 77
    features). A key without rows gets no file. Returns the well ids written.
    The files are staged in a new folder under ``target`` and moved into place
    per well, so a reader never sees a half-written well; the staging folder,
    made by this call, is removed at the end. An existing well file is never
    replaced.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staging = os.path.join(target, f"_staging-{uuid.uuid4().hex}")
    cols = [*EXTRACT_IDENTITY, *FEATURES]
    ordered = rows.repartitionByRange(n, key, *order).sortWithinPartitions(key, *order)
    (ordered.select(*cols, F.col(key).alias("_well")).write.mode("errorifexists")
     .partitionBy("_well").options(**CSV_OPTIONS).csv(staging))
    fs, stage = _hadoop_fs(spark, staging)
    written = []
    for status in fs.listStatus(stage):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith("_well="):
            continue
        well = unquote(name[len("_well="):])
        dest = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(target, f"{well}.csv"))
        if fs.exists(dest):
            raise FileExistsError(f"{dest} exists; write each run to a new folder")
        fs.mkdirs(dest.getParent())
        fs.rename(status.getPath(), dest)
        written.append(well)
    fs.delete(stage, True)
    return written


def read_extract_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read extract CSV files with the declared schema; nothing is inferred."""
    return exact_text(_file_rows(spark, paths))


def _file_rows(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return spark.read.schema(EXTRACT_FILE_SCHEMA).options(**CSV_READ_OPTIONS).option("enforceSchema", "false").csv(paths)


def first_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """path and header: the first line of every file that has one.

    Each file is opened and read up to its first line break, however long it is.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path in batch.column(0).to_pylist():
                if path.startswith("file:"):
                    files, name = LocalFileSystem(), re.sub("^file:/+", "/", path)
                else:
                    files, name = FileSystem.from_uri(quote(path, safe=":/@"))
                start = b""
                with files.open_input_stream(name) as stream:
                    while not re.search(rb"[\r\n]", start) and (more := stream.read(1 << 14)):
                        start += more
                if start:
                    found.append((path, re.split(rb"[\r\n]", start, maxsplit=1)[0].decode()))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)],
                                             ["path", "header"])

    # Without the content column only the files' names are listed.
    return spark.read.format("binaryFile").load(paths).select("path").mapInArrow(read, "path string, header string")


def header_positions(spark: SparkSession, paths: str | list[str], features=FEATURES) -> DataFrame:
    """Position of every needed feature in each file's header, counted after the identity columns.

    The header is the first line of each file. A file whose first four names
    are not the identity columns, or that lacks a needed name, raises an error
    when the result is computed.
    """
    heads = first_lines(spark, paths)
    names = F.split(F.col("header"), ",")
    identity = F.slice(names, 1, len(EXTRACT_IDENTITY))
    rest = F.slice(names, len(EXTRACT_IDENTITY) + 1, 1 << 20)
    checked = heads.withColumn(
        "_ok", identity == F.array(*[F.lit(c) for c in EXTRACT_IDENTITY]))
    checked = checked.withColumn("_rest", F.when(F.col("_ok"), rest).otherwise(
        F.raise_error(F.concat(F.lit("identity columns differ in "), F.col("path")))))
    per = checked.select("path", F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"), "_rest")
    pos = (F.array_position(F.col("_rest"), F.col("feature")) - 1).cast("int")
    return per.select(
        "path", "feature",
        F.when(pos >= 0, pos).otherwise(F.raise_error(
            F.concat(F.lit("missing feature "), F.col("feature"), F.lit(" in "), F.col("path")))).alias("position"))


def read_extract_files_with_ids(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Extract files with each row's file path and the well id in the file name.

    The id is the name of the ``<id>.csv`` file, or of the ``<id>.csv`` folder
    holding the row's part file.
    """
    rows = exact_text(_file_rows(spark, paths).select("*", F.col("_metadata.file_path").alias("path")))
    name_id = F.regexp_extract(F.col("path"), r"([^/]+)\.csv(/[^/]*)?$", 1)
    return rows.withColumn("file_uwi", name_id)
