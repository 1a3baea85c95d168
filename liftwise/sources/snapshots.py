"""Dated training snapshots: chunked sequence rows partitioned by snapshot date, plus a manifest.

Layout under a snapshot folder::

    data/snapshot_date=YYYY-MM-DD/publication=<id>/   chunked sequences
    skipped/snapshot_date=YYYY-MM-DD/publication=<id>/  wells left out, with the reason
    manifest/                                          one row per publication, written last

Every publication writes new files; a later publication of the same date
replaces the earlier one for readers, which take the newest publication in the
manifest. Nothing already published is deleted, and a half-written publication
has no manifest row, so it is never read.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("publication", T.StringType()),
    T.StructField("records", T.LongType()),
    T.StructField("examples", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])


def write_snapshot(chunks: DataFrame, folder: str, snapshot_date: dt.date) -> int:
    """Publish chunked sequences for ``snapshot_date``; returns the number of wells published.

    A well with any non-finite value is left out: readers skip it, and it is
    listed under ``skipped/`` with the reason.
    """
    spark = chunks.sparkSession
    publication = uuid.uuid4().hex
    keys = [F.lit(snapshot_date).cast("date").alias("snapshot_date"), F.lit(publication).alias("publication")]
    (chunks.select("*", *keys).write.mode("append")
     .partitionBy("snapshot_date", "publication").parquet(os.path.join(folder, "data")))
    stored = spark.read.parquet(os.path.join(folder, "data")).filter(
        (F.col("snapshot_date") == F.lit(snapshot_date)) & (F.col("publication") == F.lit(publication)))
    bad = _bad_wells(stored)
    (bad.select("uwi", F.lit("non_finite").alias("reason"), *keys).write.mode("append")
     .partitionBy("snapshot_date", "publication").parquet(os.path.join(folder, "skipped")))
    good = stored.join(bad, ["snapshot_date", "publication", "uwi"], "left_anti")
    counts = good.filter(F.col("chunk") == 0).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("num_time_steps"), F.lit(0)).alias("examples")).collect()[0]
    manifest = spark.createDataFrame(
        [(snapshot_date, publication, int(counts["records"]), int(counts["examples"]),
          dt.datetime.now(dt.timezone.utc))], MANIFEST_SCHEMA)
    manifest.write.mode("append").parquet(os.path.join(folder, "manifest"))
    return int(counts["records"])


def _bad_wells(stored: DataFrame) -> DataFrame:
    return stored.groupBy("snapshot_date", "publication", "uwi").agg(
        F.bool_and("finite").alias("ok")).filter(~F.col("ok")).select("snapshot_date", "publication", "uwi")


def published_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The newest publication of each snapshot date."""
    m = spark.read.schema(MANIFEST_SCHEMA).parquet(os.path.join(folder, "manifest"))
    return m.groupBy("snapshot_date").agg(
        F.max_by(F.struct("publication", "records", "examples", "written_at"), "written_at").alias("m")
    ).select("snapshot_date", "m.*")


def latest_date(spark: SparkSession, folder: str) -> dt.date | None:
    row = published_dates(spark, folder).agg(F.max("snapshot_date").alias("d")).collect()[0]
    return row["d"]


def read_snapshot_chunks(spark: SparkSession, folder: str, dates: list[dt.date] | None = None) -> DataFrame:
    """Chunked sequence rows of the given published dates (default: every published date)."""
    data = spark.read.parquet(os.path.join(folder, "data"))
    if dates is not None:
        data = data.filter(F.col("snapshot_date").isin(*[F.lit(d) for d in dates]))
    current = published_dates(spark, folder).select("snapshot_date", "publication")
    data = data.join(current, ["snapshot_date", "publication"], "left_semi")
    return data.join(_bad_wells(data), ["snapshot_date", "publication", "uwi"], "left_anti").drop(
        "finite", "publication")
