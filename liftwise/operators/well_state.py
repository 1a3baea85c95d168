"""Per-well summaries of the training examples.

Every example carries ``examples`` (its well's example count) and ``back``
(how many examples of the well follow it). A well's recent frames are then
row-local filters on ``back``, and each summary is one aggregation over at most
a few hundred rows per well, combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from liftwise.functions.clean import clip
from liftwise.operators.examples import (
    BACK, EXAMPLES, FEATURE_ARRAY, STEP, STORE_PREFIX, cleaned_feature_array, feature, plausibility_tests,
    rows_under)
from liftwise.operators.sequence import DEFAULT_BLOCK_SIZE, OWN, POS, block_window
from liftwise.schema import FEATURES, NEXT_CLOSE, NEXT_OPEN

DEFAULT_MIN_STEPS = 1000

# The recent-outcome frame: 20 examples, leaving out the newest 2.
RECENT_FRAME = (2, 21)
# The diagnostics frame: 198 examples, leaving out the newest 2.
DIAGNOSTIC_FRAME = (2, 199)
# The speed a well must keep: 0.99 of its recent mean speed, within [650, 800].
FLOOR_SHARE = 0.99
FLOOR_RANGE = (650.0, 800.0)
LABEL_CAP = 2000.0
FILL_VALUE = -1.0

# Features summarised beside each example, and how far back the summary reaches.
HISTORY_COLUMNS = ("gas_per_cycle", "plunger_speed", "shutin_length", "flow_length")
HISTORY_LAGS = (1, 2)
HISTORY_SPAN = 20


def _in_frame(frame: tuple[int, int]) -> Column:
    lo, hi = frame
    return F.col(BACK).between(lo, hi)


def speed_floor(mean_speed) -> Column:
    lo, hi = FLOOR_RANGE
    return clip(F.lit(FLOOR_SHARE) * mean_speed, lo, hi)


def well_tails(wide: DataFrame, min_steps: int = DEFAULT_MIN_STEPS) -> DataFrame:
    """One row per well with at least ``min_steps`` examples.

    Columns: uwi, examples, mean_rate, mean_speed, speed_floor, the three
    diagnostics, and ``last`` (a struct of the last example's columns).
    """
    lo = min(0, DIAGNOSTIC_FRAME[0])
    tail = wide.filter((F.col(EXAMPLES) >= F.lit(min_steps))
                       & F.col(BACK).between(lo, DIAGNOSTIC_FRAME[1]))
    recent, diag = _in_frame(RECENT_FRAME), _in_frame(DIAGNOSTIC_FRAME)
    last_cols = [c for c in wide.columns if c not in ("uwi", EXAMPLES, BACK)]
    agg = tail.groupBy("uwi").agg(
        F.max(EXAMPLES).alias(EXAMPLES),
        F.avg(F.when(recent, F.col("rate"))).alias("mean_rate"),
        F.avg(F.when(recent, F.col("speed"))).alias("mean_speed"),
        F.avg(F.when(diag, feature("fall_est_diff_mins"))).alias("avg_excess_off_time"),
        F.stddev_pop(F.when(diag, feature("shutin_length"))).alias("si_time_std"),
        F.avg(F.when(diag, feature("well_vent_sec"))).alias("avg_vent_seconds"),
        F.max_by(F.struct(*[F.col(c) for c in last_cols]), -F.col(BACK)).alias("last"),
    )
    return agg.withColumn("speed_floor", speed_floor(F.col("mean_speed")))


def fleet_speed_floor(wide: DataFrame, min_steps: int = DEFAULT_MIN_STEPS) -> DataFrame:
    """Recent mean rate and speed of each well, and the plunger speed it must keep."""
    return well_tails(wide, min_steps).select(
        "uwi", F.col(EXAMPLES).cast("long").alias(EXAMPLES), "mean_rate", "mean_speed", "speed_floor")


def recent_diagnostics(wide: DataFrame, min_steps: int = DEFAULT_MIN_STEPS) -> DataFrame:
    """Mean excess off time, spread of shut-in time and mean vent seconds over the recent frame."""
    return well_tails(wide, min_steps).select(
        "uwi", "avg_excess_off_time", "si_time_std", "avg_vent_seconds")


def last_settings(wide: DataFrame, min_steps: int = 1) -> DataFrame:
    """Controls and cycle time of each well's last example, where the search starts."""
    return wide.filter((F.col(EXAMPLES) >= F.lit(min_steps)) & (F.col(BACK) == 0)).select(
        "uwi", F.col(EXAMPLES).cast("long").alias(EXAMPLES),
        F.col(NEXT_CLOSE).alias("last_close"), F.col(NEXT_OPEN).alias("last_open"),
        feature("fdt").alias("last_cycle_time"))


def label_mask_profile(wide: DataFrame) -> DataFrame:
    """Per well: examples, labels ignored by the errors (0), labels at the cap, rows with a filled feature."""
    filled = (F.exists(FEATURE_ARRAY, lambda v: v == F.lit(FILL_VALUE))
              | (F.col(NEXT_CLOSE) == F.lit(FILL_VALUE)) | (F.col(NEXT_OPEN) == F.lit(FILL_VALUE)))

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1))).cast("long")

    return wide.groupBy("uwi").agg(
        F.count(F.lit(1)).cast("long").alias("examples"),
        count_if(F.col("rate") == 0).alias("rate_masked"),
        count_if(F.col("speed") == 0).alias("speed_masked"),
        count_if(F.col("rate") == LABEL_CAP).alias("rate_capped"),
        count_if(F.col("speed") == LABEL_CAP).alias("speed_capped"),
        count_if(filled).alias("filled"),
    )


def physical_filter_breakdown(extract: DataFrame) -> DataFrame:
    """Per stored well: rows, rows failing each plausibility test, rows kept and examples left."""
    tests = plausibility_tests()
    cleaned = cleaned_feature_array(rows_under(extract, STORE_PREFIX).select("uwi", *FEATURES))
    passed = F.lit(True)
    for t in tests.values():
        passed = passed & t
    counts = [F.count(F.when(~t, F.lit(1))).cast("long").alias(f"fail_{name}") for name, t in tests.items()]
    agg = cleaned.groupBy("uwi").agg(
        F.count(F.lit(1)).cast("long").alias("rows"), *counts,
        F.count(F.when(passed, F.lit(1))).cast("long").alias("kept"))
    return agg.select(
        "uwi", "rows", "fail_shutin", "fail_flow", "fail_speed", "fail_open", "fail_leak", "kept",
        F.greatest(F.col("kept") - 2, F.lit(0)).cast("long").alias("examples"))


def dataset_counts(wide: DataFrame, min_steps: int = DEFAULT_MIN_STEPS, batch_size: int = 3) -> DataFrame:
    """Wells, examples, shortest and longest well and batches of the training set."""
    per_well = wide.filter((F.col(EXAMPLES) >= F.lit(min_steps)) & (F.col(BACK) == 0)).select(EXAMPLES)
    agg = per_well.agg(
        F.count(F.lit(1)).cast("long").alias("wells"),
        F.coalesce(F.sum(EXAMPLES), F.lit(0)).cast("long").alias("examples"),
        F.min(EXAMPLES).cast("long").alias("min_steps_per_well"),
        F.max(EXAMPLES).cast("long").alias("max_steps_per_well"),
    )
    return agg.withColumn("batches", F.ceil(F.col("wells") / F.lit(batch_size)).cast("long"))


HISTORY_NAMES = tuple(f"{h}_{s}" for h in HISTORY_COLUMNS
                      for s in (*(f"lag{k}" for k in HISTORY_LAGS), f"mean{HISTORY_SPAN}"))
# Where a reading stands among those of all earlier examples, however long ago.
WHOLE_HISTORY_NAMES = tuple(f"{h}_standing" for h in HISTORY_COLUMNS)
MAX_STANDING = 5.0


def with_history(wide: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE,
                 also: Callable[[WindowSpec], list[Column]] = lambda w: []) -> DataFrame:
    """The examples with lags 1 and 2 and the mean of the 20 previous examples of four features.

    Only the same well's earlier examples are used; values are NULL where no
    earlier example exists. ``also`` adds columns over the same window.
    """
    spread, w = block_window(wide.withColumn(POS, F.col(STEP)), "uwi", back=HISTORY_SPAN,
                             block_size=block_size)
    span = w.rowsBetween(-HISTORY_SPAN, -1)
    out = []
    for c in HISTORY_COLUMNS:
        out += [F.lag(feature(c), k).over(w).alias(f"{c}_lag{k}") for k in HISTORY_LAGS]
        out.append(F.avg(feature(c)).over(span).alias(f"{c}_mean{HISTORY_SPAN}"))
    return spread.select(*wide.columns, OWN, *out, *also(w)).filter(F.col(OWN)).drop(OWN)


def log_scale(value: Column) -> Column:
    """The logarithm of 1 + |value| with the sign of ``value``."""
    return F.signum(value) * F.log1p(F.abs(value))


def _sums(fold: Callable[[Column], Column]) -> list[Column]:
    """Count, and sum and sum of squares of each summarised feature on a log scale."""
    out = [fold(F.lit(1)).alias("n")]
    for c in HISTORY_COLUMNS:
        value = log_scale(feature(c))
        out += [fold(value).alias(f"{c}_sum"), fold(value * value).alias(f"{c}_squares")]
    return out


def with_whole_history(wide: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """The examples with the standing of four features among all earlier examples of the well.

    The standing is the distance from the mean of the earlier values in standard
    deviations, at most 5 and 0 without earlier values or spread. It compares a
    well only with itself, so models carry over to other wells, and it is taken
    on a log scale, so that one false reading does not mark all later examples.
    A long well is summed in blocks of steps; a row per block carries the sums
    of the blocks before it.
    """
    block = F.floor(F.col(STEP) / block_size).alias("_block")
    blocks = wide.select("uwi", block, FEATURE_ARRAY).groupBy("uwi", "_block").agg(*_sums(F.sum))
    names = blocks.columns[2:]
    before = Window.partitionBy("uwi").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("uwi", "_block", F.struct(
        *(F.coalesce(F.sum(n).over(before), F.lit(0)).alias(n) for n in names)).alias("_carried"))
    earlier = Window.partitionBy("uwi", "_block").orderBy(STEP).rowsBetween(Window.unboundedPreceding, -1)
    within = F.struct(*_sums(lambda v: F.coalesce(F.sum(v).over(earlier), F.lit(0)))).alias("_within")
    summed = wide.select("*", block).join(carried, ["uwi", "_block"]).select(*wide.columns, "_carried", within)

    def total(name: str) -> Column:
        return F.col(f"_carried.{name}") + F.col(f"_within.{name}")

    out = []
    for c in HISTORY_COLUMNS:
        mean = F.try_divide(total(f"{c}_sum"), total("n"))
        variance = F.try_divide(total(f"{c}_squares"), total("n")) - mean * mean
        standing = F.try_divide(log_scale(feature(c)) - mean, F.sqrt(F.greatest(variance, F.lit(0.0))))
        out.append(F.coalesce(clip(standing, -MAX_STANDING, MAX_STANDING), F.lit(0.0)).alias(f"{c}_standing"))
    return summed.select(*wide.columns, *out)


def history_features(wide: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Per example: uwi, step and the twelve history summaries."""
    narrow = wide.select("uwi", STEP, FEATURE_ARRAY)
    return with_history(narrow, block_size).select("uwi", STEP, *HISTORY_NAMES)
