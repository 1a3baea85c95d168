"""Operators over the per-round training history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftwise.functions.dates import minutes_between
from liftwise.schema import TRAINING_LOG_METRICS

# The three error metrics, each logged for training and for validation wells.
METRICS = ("loss", "mcf_metric", "plunger_speed_metric")


def distinct_rows(log: DataFrame) -> DataFrame:
    """Log rows equal in every column count once (a row uploaded twice)."""
    return log.dropDuplicates()


def _valid(c) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c)


def best_epochs(log: DataFrame) -> DataFrame:
    """Flag rounds whose validation loss beats every earlier valid one of the run; equal does not beat."""
    rows = distinct_rows(log)
    # A run has at most a few thousand rounds, so one run's rows fit one task.
    earlier = Window.partitionBy("run_id").orderBy("logged_at", "epoch").rowsBetween(
        Window.unboundedPreceding, -1)
    prev_best = F.min(F.when(_valid("val_loss"), F.col("val_loss"))).over(earlier)
    best = _valid("val_loss") & (prev_best.isNull() | (F.col("val_loss") < prev_best))
    return rows.select("run_id", "epoch", "logged_at", "val_loss", F.coalesce(best, F.lit(False)).alias("is_best"))


def loss_curves(log: DataFrame) -> DataFrame:
    """Train and validation series of each metric by position within the run, in long form."""
    rows = distinct_rows(log)
    pos = F.row_number().over(Window.partitionBy("run_id").orderBy("logged_at", "epoch")).cast("long")
    series = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(split).alias("split"), F.col(col).alias("value"))
        for m in METRICS for split, col in (("train", m), ("validation", f"val_{m}"))]))
    positioned = rows.withColumn("position", pos)
    return positioned.select("run_id", "position", "epoch", series.alias("s")).select(
        "run_id", "position", "epoch", "s.metric", "s.split", "s.value")


def loss_monitor(log: DataFrame, now: dt.datetime | None = None, k: int = 5) -> DataFrame:
    """Each run's ``k`` latest rounds and the minutes since the run last logged."""
    rows = distinct_rows(log)
    run = Window.partitionBy("run_id")
    recency = F.row_number().over(run.orderBy(F.desc("logged_at"), F.desc("epoch")))
    now_col = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    out = rows.select("*", recency.alias("recency"), F.max("logged_at").over(run).alias("_last"))
    return out.filter(F.col("recency") <= k).select(
        "run_id", F.col("recency").cast("int").alias("recency"), "epoch", "logged_at",
        *TRAINING_LOG_METRICS, minutes_between(F.col("_last"), now_col).alias("minutes_since_update"))
