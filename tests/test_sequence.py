"""Positions and block windows with one key holding a third of all rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from liftwise.operators.sequence import OWN, POS, SEQ_LEN, block_window, with_positions


def skewed(spark, n=120_000):
    """Made-up rows: key 'hot' holds every third row; the order column is a unique scramble of the id."""
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("w"), (F.col("id") % 997).cast("string"))).alias("k"),
        ((F.col("id") * 7919) % 1000003).alias("t"),
        F.col("id").alias("v"))


def test_positions_and_block_frames_match_plain_windows(spark):
    df = skewed(spark)
    got = with_positions(df, "k", ["t"], partitions=16)
    spread, w = block_window(got, "k", back=3, ahead=2, block_size=500)
    framed = spread.select("k", "t", POS, SEQ_LEN, OWN,
                           F.lead("v", 2).over(w).alias("lead2"), F.lag("v", 3).over(w).alias("lag3"),
                           F.sum("v").over(w.rowsBetween(-3, -1)).alias("back3")).filter(F.col(OWN))
    plain = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t",
                     (F.row_number().over(plain) - 1).alias("want_pos"),
                     F.count(F.lit(1)).over(Window.partitionBy("k")).alias("want_len"),
                     F.lead("v", 2).over(plain).alias("want_lead2"), F.lag("v", 3).over(plain).alias("want_lag3"),
                     F.sum("v").over(plain.rowsBetween(-3, -1)).alias("want_back3"))
    joined = framed.join(want, ["k", "t"], "full_outer")
    bad = joined.filter(
        ~F.col(POS).eqNullSafe(F.col("want_pos")) | ~F.col(SEQ_LEN).eqNullSafe(F.col("want_len"))
        | ~F.col("lead2").eqNullSafe(F.col("want_lead2")) | ~F.col("lag3").eqNullSafe(F.col("want_lag3"))
        | ~F.col("back3").eqNullSafe(F.col("want_back3")))
    assert framed.count() == df.count()
    assert bad.count() == 0


def test_hot_key_spans_many_range_partitions(spark):
    df = skewed(spark)
    ranged = df.repartitionByRange(16, "k", "t").select("k", F.spark_partition_id().alias("p"))
    spread = ranged.filter(F.col("k") == "hot").select("p").distinct().count()
    assert spread >= 4


def test_positions_without_broadcast(spark, monkeypatch):
    from liftwise.operators import sequence
    df = skewed(spark, n=20_000)
    want = {(r["k"], r["t"]): (r["pos"], r["seq_len"]) for r in with_positions(df, "k", ["t"], partitions=6).collect()}
    monkeypatch.setattr(sequence, "CHUNK_BROADCAST_ROWS", 0)
    # Without the hint the planner decides; with automatic broadcasts off it shuffles.
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = with_positions(df, "k", ["t"], partitions=6)
        assert "BroadcastExchange" not in got._jdf.queryExecution().executedPlan().toString()
        assert {(r["k"], r["t"]): (r["pos"], r["seq_len"]) for r in got.collect()} == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
