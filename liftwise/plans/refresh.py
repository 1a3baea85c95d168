"""The training examples as a saved table that follows the main store.

The store keeps each merge as a numbered batch. A refresh rebuilds the examples of
the wells with rows in batches it has not seen, and writes them as a new version
of those wells. Other wells keep what they have, and readers take each well's last version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from liftwise.operators.examples import LANDING_PREFIX, STORE_PREFIX, build_examples, examples_as_arrays, rows_under
from liftwise.operators.merge import KEY, store_object_key
from liftwise.operators.sequence import broadcast_small
from liftwise.schema import FEATURES
from liftwise.session import job_folder
from liftwise.sources.tables import read_table
from liftwise.streaming import landing
from liftwise.streaming.files import mark_done, path_exists, read_state

EXAMPLES_SCHEMA = StructType([
    StructField("uwi", StringType()), StructField("step", LongType()), StructField("features", ArrayType(DoubleType())),
    *(StructField(name, DoubleType()) for name in ("next_close", "next_open", "rate", "speed")),
    StructField("version", LongType())])


def latest_landed(landed: DataFrame) -> DataFrame:
    """One landed row per key: that with the latest start time, and of those the one with the greatest features."""
    best = F.max(F.struct("starttime", *FEATURES, "wellname")).alias("best")
    return landed.groupBy(*KEY).agg(best).select(*KEY, "best.*")


def rows_of_changed_wells(rows: DataFrame, batches: list[int]) -> DataFrame:
    """All stored rows of the wells that have rows in ``batches``."""
    changed = rows.where(F.col("ingest_batch").isin(batches)).select("well_bucket", "uwi").distinct()
    return rows.join(broadcast_small(changed), ["well_bucket", "uwi"], "left_semi")


def refresh_examples(spark: SparkSession, store: str, target: str) -> None:
    """Bring the examples under ``target`` up to date with the batches of ``store``.

    A batch is marked as done after its examples are written. If a run stops
    before that, the next one writes the same version again in its place.
    """
    rows = read_state(spark, store, landing.STORE_SCHEMA)
    batches = [row[0] for row in rows.select("ingest_batch").distinct().orderBy("ingest_batch").collect()]
    new = [number for number in batches if not path_exists(spark, f"{target}/_done_{number}")]
    if not new:
        return
    history = rows_of_changed_wells(rows, new).withColumn("object_key", store_object_key(F.col("uwi")))
    (examples_as_arrays(build_examples(history)).withColumn("version", F.lit(new[-1]))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(target))
    for number in new:
        mark_done(spark, f"{target}/_done_{number}")


def read_examples(spark: SparkSession, target: str) -> DataFrame:
    """Each well's examples in their last version."""
    saved = read_state(spark, target, EXAMPLES_SCHEMA)
    last = saved.groupBy("uwi").agg(F.max("version").alias("version"))
    return saved.join(broadcast_small(last), ["uwi", "version"]).drop("version")


def examples_refresh_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Save the examples of the stored rows, merge the landed rows, and rebuild the examples of wells that changed.

    Store and examples are tables under ``out_dir``. Running again there merges only
    landed rows that are new by then, and writes nothing if there are none.
    """
    folder = job_folder(spark, "examples_refresh", out_dir)
    store, target = os.path.join(folder, "store"), os.path.join(folder, "examples")
    extract = read_table(spark, root, "extract_rows")
    if not landing.store_ready(spark, store):
        landing.initialize_store(rows_under(extract, STORE_PREFIX), store)
    refresh_examples(spark, store, target)
    landing.merge_batch(store)(latest_landed(rows_under(extract, LANDING_PREFIX)), landing.next_batch(spark, store))
    refresh_examples(spark, store, target)
    return read_examples(spark, target)
