"""Filling gaps in a well's features: a default for features a well never reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwise.operators.examples import STORE_PREFIX, rows_under
from liftwise.schema import FEATURES

EMPTY_DEFAULT = 100.0


def empty_features(rows: DataFrame, key: str = "uwi", features=FEATURES) -> DataFrame:
    """One row per key with ``_empty``: per feature, True when no row of the key holds a value."""
    present = F.transform(F.array(*[F.col(c) for c in features]), lambda v: v.isNotNull() & ~F.isnan(v))
    long = rows.select(key, F.posexplode(present).alias("i", "p"))
    per_feature = long.groupBy(key, "i").agg(F.max(F.col("p").cast("int")).alias("any"))
    return per_feature.groupBy(key).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("i", "any"))), lambda s: s["any"] == 0).alias("_empty"))


def fill_empty_columns(rows: DataFrame, key: str = "uwi", features=FEATURES,
                       default: float = EMPTY_DEFAULT) -> DataFrame:
    """A feature that a key never reports becomes ``default`` in all its rows; other values stay."""
    flags = empty_features(rows, key, features)
    # One row of flags per well; Spark broadcasts it when small, else shuffles.
    joined = rows.join(flags, key)
    filled = F.transform(F.array(*[F.col(c) for c in features]),
                         lambda v, i: F.when(F.col("_empty")[i], F.lit(default)).otherwise(v))
    keep = [c for c in rows.columns if c not in features]
    return joined.select(*keep, filled.alias("_filled")).select(
        *keep, *[F.col("_filled")[i].alias(c) for i, c in enumerate(features)])


def fill_empty_store_rows(extract: DataFrame) -> DataFrame:
    filled = fill_empty_columns(rows_under(extract, STORE_PREFIX))
    return filled.select("object_key", "uwi", "cycle_index", "starttime",
                         F.array(*[F.col(c) for c in FEATURES]).alias("features"))
