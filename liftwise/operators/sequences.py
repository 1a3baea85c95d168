"""Packing examples into per-well sequences and back.

A sequence row holds a well's examples in step order: ``x`` (79 values per
step), ``y`` ([rate, speed] per step) and ``num_time_steps``, in single
precision. Sequences are stored in chunks of ``CHUNK_STEPS`` steps, so no
stored row grows with a well's history; the one-row-per-well form is
assembled only when a caller asks for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftwise.operators.examples import EXAMPLES, FEATURE_ARRAY, STEP
from liftwise.operators.sequence import BLOCK, POS, with_positions
from liftwise.schema import EXAMPLE_FEATURES, FEATURES, LABELS, NEXT_CLOSE, NEXT_OPEN

CHUNK_STEPS = 4096
WIDTH = len(EXAMPLE_FEATURES)


def _floats(cols) -> Column:
    return F.array(*[F.col(c).cast("float") for c in cols])


def _finite_floats(arr: Column) -> Column:
    return F.forall(arr, lambda v: ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))


def chunk_examples(wide: DataFrame, chunk_steps: int = CHUNK_STEPS) -> DataFrame:
    """Chunked sequence rows: uwi, chunk, x, y (chunk's steps in order) and num_time_steps.

    Each row also carries ``finite``: whether every value of the chunk is finite
    in single precision.
    """
    return _packed(wide, F.floor(F.col(STEP) / F.lit(chunk_steps)).cast("long"))


def chunk_blocks(wide: DataFrame) -> DataFrame:
    """As ``chunk_examples``, of examples in blocks of ``CHUNK_STEPS`` steps, which are packed without another shuffle."""
    return _packed(wide, F.col(BLOCK))


def _packed(wide: DataFrame, chunk: Column) -> DataFrame:
    steps = wide.select(
        "uwi", STEP, F.col(EXAMPLES).cast("long").alias("num_time_steps"),
        chunk.alias("chunk"),
        F.concat(F.col(FEATURE_ARRAY), F.array(NEXT_CLOSE, NEXT_OPEN)).cast("array<float>").alias("x1"),
        _floats(LABELS).alias("y1"))
    grouped = steps.groupBy("uwi", "chunk").agg(
        F.max("num_time_steps").alias("num_time_steps"),
        F.sort_array(F.collect_list(F.struct(STEP, "x1", "y1"))).alias("items"))
    x = F.transform("items", lambda s: s["x1"])
    y = F.transform("items", lambda s: s["y1"])
    return grouped.select("uwi", "chunk", x.alias("x"), y.alias("y"), "num_time_steps").withColumn(
        "finite", _finite_floats(F.flatten(F.col("x"))) & _finite_floats(F.flatten(F.col("y"))))


def assemble(chunks: DataFrame, keys=("uwi",)) -> DataFrame:
    """One row per well from chunked rows: x and y in step order, and num_time_steps.

    When the chunks carry ``finite``, a well with any non-finite value is left out.
    """
    aggs = [F.sort_array(F.collect_list(F.struct("chunk", "x", "y"))).alias("c"),
            F.max("num_time_steps").alias("num_time_steps")]
    if "finite" in chunks.columns:
        aggs.append(F.bool_and("finite").alias("_ok"))
    grouped = chunks.groupBy(*keys).agg(*aggs)
    if "finite" in chunks.columns:
        grouped = grouped.filter(F.col("_ok"))
    return grouped.select(
        *keys, F.flatten(F.transform("c", lambda s: s["x"])).alias("x"),
        F.flatten(F.transform("c", lambda s: s["y"])).alias("y"),
        F.col("num_time_steps").cast("long").alias("num_time_steps"))


def unpack_chunks(chunks: DataFrame, chunk_steps: int = CHUNK_STEPS, keys=("uwi",)) -> DataFrame:
    """Back to one row per well and step, with doubles of the stored single-precision values."""
    zipped = chunks.select(*keys, "chunk", F.posexplode(F.arrays_zip("x", "y")).alias("i", "xy"))
    step = (F.col("chunk") * F.lit(chunk_steps) + F.col("i")).cast("long")
    x = F.col("xy.x")
    return zipped.select(
        *keys, step.alias(STEP),
        F.slice(x, 1, len(FEATURES)).cast("array<double>").alias("features"),
        x[len(FEATURES)].cast("double").alias(NEXT_CLOSE),
        x[len(FEATURES) + 1].cast("double").alias(NEXT_OPEN),
        F.col("xy.y")[0].cast("double").alias("rate"),
        F.col("xy.y")[1].cast("double").alias("speed"))


def unpack_sequences(seqs: DataFrame, keys=("uwi",)) -> DataFrame:
    """One row per well and step from one-row-per-well sequences."""
    zipped = seqs.select(*keys, F.posexplode(F.arrays_zip("x", "y")).alias("i", "xy"))
    x = F.col("xy.x")
    return zipped.select(
        *keys, F.col("i").cast("long").alias(STEP),
        F.slice(x, 1, len(FEATURES)).cast("array<double>").alias("features"),
        x[len(FEATURES)].cast("double").alias(NEXT_CLOSE),
        x[len(FEATURES) + 1].cast("double").alias(NEXT_OPEN),
        F.col("xy.y")[0].cast("double").alias("rate"),
        F.col("xy.y")[1].cast("double").alias("speed"))


def left_pad_batches(seqs: DataFrame, batch_size: int = 4) -> DataFrame:
    """Batches of ``batch_size`` wells in uwi order; each x and y padded at the front with zero rows.

    Ranks and batch lengths come from the narrow (uwi, num_time_steps) table,
    so the sequences themselves are never moved, and the wells are ranked in
    many range partitions.
    """
    narrow = seqs.select("uwi", "num_time_steps", F.lit(0).alias("_fleet"))
    ranked = with_positions(narrow, "_fleet", ["uwi"]).withColumn(
        "batch_id", F.floor(F.col(POS) / F.lit(batch_size)).cast("long"))
    ranked = ranked.withColumn("padded_length", F.max("num_time_steps").over(
        Window.partitionBy("batch_id")).cast("long"))
    joined = seqs.join(ranked.select("uwi", "batch_id", "padded_length"), "uwi")
    pad = (F.col("padded_length") - F.col("num_time_steps")).cast("int")
    zero_x = F.array_repeat(F.lit(0.0).cast("float"), WIDTH)
    zero_y = F.array_repeat(F.lit(0.0).cast("float"), len(LABELS))
    return joined.select(
        "batch_id", "uwi",
        F.concat(F.array_repeat(zero_x, pad), F.col("x")).alias("x"),
        F.concat(F.array_repeat(zero_y, pad), F.col("y")).alias("y"),
        "num_time_steps", "padded_length")


def preview_sequences(seqs: DataFrame, n: int = 5, steps: int = 100) -> DataFrame:
    """The ``n`` wells with the smallest uwi, each cut to its first ``steps`` steps."""
    first = seqs.select("uwi").orderBy("uwi").limit(n)
    picked = seqs.join(first, "uwi", "left_semi")
    return picked.select("uwi", F.slice("x", 1, steps).alias("x"), F.slice("y", 1, steps).alias("y"),
                         "num_time_steps")
