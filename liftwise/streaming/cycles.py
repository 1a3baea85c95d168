"""Running views of the source cycles while they stream in.

* Fleet totals per calculation day count distinct rows, cycles and wells.
  Exact distinct counts cannot be updated from counts alone, so the distinct
  rows seen so far are kept as a table partitioned by calculation day and
  batch. Each micro-batch adds its rows that are new, and the day deltas they
  bring; the totals are the sum of the deltas. A replayed batch overwrites its
  own partitions and compares only with earlier batches.
* The latest complete cycle of each wellbore is a streaming aggregation: the
  maximum of a struct ordered by the ranking columns, kept per wellbore in the
  state store and combined map-side before the shuffle. A late row replaces the
  held one only when it ranks higher.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StructField, StructType,
                               TimestampNTZType)

from liftwise.functions.clean import is_finite
from liftwise.schema import CLOSE_TRIGGER, CYCLE_CALC_SCHEMA, OPEN_TRIGGER
from liftwise.streaming.files import read_state

ROW_COLUMNS = tuple(f.name for f in CYCLE_CALC_SCHEMA.fields)


def cycle_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CYCLE_CALC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


# Distinct rows seen so far are kept in this many buckets of calculation day; a
# batch reads only the buckets of the days it brings.
DAY_BUCKETS = 64


def day_bucket() -> F.Column:
    return F.pmod(F.datediff(F.col("date_calc"), F.lit("1970-01-01").cast("date")), F.lit(DAY_BUCKETS))


ROWS_SCHEMA = StructType([*CYCLE_CALC_SCHEMA.fields, StructField("day_bucket", IntegerType()),
                          StructField("batch", LongType())])
DELTAS_SCHEMA = StructType([
    StructField("date_calc", DateType()), StructField("rows", LongType()), StructField("gas_mcf", DoubleType()),
    StructField("cycles", LongType()), StructField("wells", LongType()), StructField("batch", LongType())])


UPDATES_SCHEMA = StructType([
    StructField("wellbore_id", LongType()), StructField("best", StructType([
        StructField("start_time", TimestampNTZType()), StructField("cycle_index", LongType()),
        StructField("date_calc", DateType()), StructField("last_close", DoubleType()),
        StructField("last_open", DoubleType())]))])


def _daily_delta(state: str):
    rows_dir, delta_dir = f"{state}/rows", f"{state}/deltas"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        distinct_rows = batch.select(*ROW_COLUMNS).dropDuplicates().persist()
        fresh = distinct_rows
        # The first batch has none before it, so all its rows are new.
        if batch_id > 0:
            # At most DAY_BUCKETS small integers: the state partitions this batch touches.
            buckets = [r[0] for r in distinct_rows.select(day_bucket()).distinct().collect()]
            prior = (read_state(spark, rows_dir, ROWS_SCHEMA)
                     .filter(F.col("day_bucket").isin(buckets) & (F.col("batch") < F.lit(batch_id)))
                     .select(*ROW_COLUMNS))
            same = [F.col(f"n.{c}").eqNullSafe(F.col(f"p.{c}")) for c in ROW_COLUMNS]
            fresh = distinct_rows.alias("n").join(prior.alias("p"), same, "left_anti").persist()
        cycles = fresh.select("date_calc", "wellbore_id", "cycle_index").distinct()
        wells = fresh.select("date_calc", "wellbore_id").distinct()
        if batch_id > 0:
            seen_cycles = prior.select("date_calc", "wellbore_id", "cycle_index").distinct()
            seen_wells = prior.select("date_calc", "wellbore_id").distinct()
            cycles = cycles.join(seen_cycles, ["date_calc", "wellbore_id", "cycle_index"], "left_anti")
            wells = wells.join(seen_wells, ["date_calc", "wellbore_id"], "left_anti")
        counted = (F.col("is_partial_cycle") == 0) & is_finite("gas_per_cycle")
        by_rows = fresh.groupBy("date_calc").agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(counted, F.col("gas_per_cycle"))).alias("gas_mcf"))
        by_cycles = cycles.groupBy("date_calc").agg(F.count(F.lit(1)).alias("cycles"))
        by_wells = wells.groupBy("date_calc").agg(F.count(F.lit(1)).alias("wells"))
        delta = by_rows.join(by_cycles, "date_calc", "left").join(by_wells, "date_calc", "left")
        (delta.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(delta_dir))
        # Rows of a bucket are brought together first. Otherwise every task writes a small file for every bucket.
        (fresh.select("*", day_bucket().alias("day_bucket"), F.lit(batch_id).alias("batch"))
         .hint("rebalance", F.col("day_bucket")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day_bucket", "batch").parquet(rows_dir))
        fresh.unpersist()
        distinct_rows.unpersist()
    return run


def start_daily_totals(cycles: DataFrame, state: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-day fleet totals current; state tables live under ``state``."""
    writer = cycles.writeStream.foreachBatch(_daily_delta(state)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_daily_totals(spark: SparkSession, state: str) -> DataFrame:
    """Totals per calculation day: distinct rows, cycles and wells, and gas of complete cycles."""
    deltas = read_state(spark, f"{state}/deltas", DELTAS_SCHEMA)
    return deltas.groupBy("date_calc").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.coalesce(F.sum("cycles"), F.lit(0)).cast("long").alias("cycles"),
        F.coalesce(F.sum("wells"), F.lit(0)).cast("long").alias("wells"),
        F.coalesce(F.sum("gas_mcf"), F.lit(0.0)).alias("gas_mcf"))


def _ranked() -> F.Column:
    return F.struct("start_time", "cycle_index", "date_calc",
                    F.col(CLOSE_TRIGGER).alias("last_close"), F.col(OPEN_TRIGGER).alias("last_open"))


def latest_settings_updates(cycles: DataFrame) -> DataFrame:
    """Streaming aggregation: per wellbore, its highest-ranked complete cycle so far."""
    complete = cycles.filter((F.col("is_partial_cycle") == 0) & F.col(CLOSE_TRIGGER).isNotNull())
    return complete.groupBy("wellbore_id").agg(F.max(_ranked()).alias("best"))


def start_latest_settings(cycles: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep each wellbore's latest complete cycle current; updates go to ``out`` per batch."""
    def write(updates: DataFrame, batch_id: int) -> None:
        (updates.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(out))

    writer = (latest_settings_updates(cycles).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_latest_settings(spark: SparkSession, out: str) -> DataFrame:
    """Current latest complete cycle and controls per wellbore."""
    updates = read_state(spark, out, UPDATES_SCHEMA)
    return updates.groupBy("wellbore_id").agg(F.max("best").alias("b")).select(
        "wellbore_id", "b.start_time", "b.cycle_index", "b.date_calc", "b.last_close", "b.last_open")
