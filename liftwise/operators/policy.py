"""Controller-setting search per well against a value model.

The search starts from each well's last example. Its history stays fixed and
only the two controls u = (next_close, next_open) move:

    loss(u) = -rate(u) + (speed(u) - floor)^2   when speed(u) < floor
            = -rate(u)                           otherwise
    u(i)    = u(i-1) - clamp(100 x grad loss(u(i-1)), -2, 2)   per control

After one aggregation to a row per well, the whole search is a projection:
each iterate is a set of columns computed from the previous one, with exact
derivatives of the polynomial model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftwise.functions.clean import clip
from liftwise.operators.examples import example_sql, example_value
from liftwise.operators.value_model import PolyModel
from liftwise.operators.well_state import DEFAULT_MIN_STEPS, well_tails
from liftwise.schema import NEXT_CLOSE, NEXT_OPEN

STEPS = 4
LEARNING_RATE = 100.0
MAX_STEP = 2.0

# Columns of the published report, in order.
REPORT_COLUMNS = (
    "uwi", "pred_mcfd", "dmcfd", "avg20_dmcfd", "pred_ps_suggested", "pred_ps_original",
    "avg20_last_ps", "suggested_cr_pct_end_flow", "last_cr_pct_end_flow", "diff_cr_pct_end_flow",
    "suggested_csg_minus_line", "last_csg_minus_line", "diff_csg_minus_line",
    "avg_excess_off_time", "si_time_std", "avg_vent_seconds", "dloss_dt", "last_cycle_time",
    "policy_loss",
)


def _env(close: str, open_: str):
    """SQL lookup for the last example with the two controls replaced by columns ``close`` and ``open_``."""
    def env(name: str) -> str:
        if name == NEXT_CLOSE:
            return f"`{close}`"
        if name == NEXT_OPEN:
            return f"`{open_}`"
        return example_sql(name, prefix="`last`.")
    return env


def policy_loss(rate: Column, speed: Column, floor: Column) -> Column:
    short = F.least(speed - floor, F.lit(0.0))
    return -rate + short * short


def loss_gradient(model: PolyModel, var: str, env, speed: Column, floor: Column) -> Column:
    """d loss / d var; the penalty adds nothing once speed reaches the floor."""
    below = F.when(speed < floor, F.lit(2.0) * (speed - floor)).otherwise(F.lit(0.0))
    return -model.derivative("rate", var, env) + below * model.derivative("speed", var, env)


def _evaluate(df: DataFrame, model: PolyModel, i: int) -> DataFrame:
    """Predictions, loss and gradient at iterate i (columns c{i}, o{i})."""
    env = _env(f"c{i}", f"o{i}")
    df = df.withColumns({f"r{i}": model.predict("rate", env), f"s{i}": model.predict("speed", env)})
    floor = F.col("speed_floor")
    speed = F.col(f"s{i}")
    return df.withColumns({
        f"l{i}": policy_loss(F.col(f"r{i}"), speed, floor),
        f"gc{i}": loss_gradient(model, NEXT_CLOSE, env, speed, floor),
        f"go{i}": loss_gradient(model, NEXT_OPEN, env, speed, floor),
        f"gt{i}": loss_gradient(model, "fdt", env, speed, floor),
    })


def search_iterates(wide: DataFrame, model: PolyModel, steps: int = STEPS,
                    min_steps: int = DEFAULT_MIN_STEPS) -> DataFrame:
    """One row per well with the per-well tail summary and every iterate's columns."""
    return search_from(well_tails(wide, min_steps), model, steps)


def search_from(tails: DataFrame, model: PolyModel, steps: int = STEPS) -> DataFrame:
    """Run the search from per-well rows holding ``last`` (the last example) and ``speed_floor``."""
    state = tails.withColumns({
        "c0": F.col(f"last.{NEXT_CLOSE}"), "o0": F.col(f"last.{NEXT_OPEN}")})
    state = _evaluate(state, model, 0)
    for i in range(1, steps + 1):
        state = state.withColumns({
            f"c{i}": F.col(f"c{i-1}") - clip(F.lit(LEARNING_RATE) * F.col(f"gc{i-1}"), -MAX_STEP, MAX_STEP),
            f"o{i}": F.col(f"o{i-1}") - clip(F.lit(LEARNING_RATE) * F.col(f"go{i-1}"), -MAX_STEP, MAX_STEP),
        })
        state = _evaluate(state, model, i)
    return state


def policy_search(iterates: DataFrame, steps: int = STEPS) -> DataFrame:
    """One row per well and iteration 0..steps: controls, predictions and loss."""
    its = F.array(*[F.struct(F.lit(i).alias("iteration"), F.col(f"c{i}").alias("close"),
                             F.col(f"o{i}").alias("open"), F.col(f"r{i}").alias("pred_rate"),
                             F.col(f"s{i}").alias("pred_speed"), F.col(f"l{i}").alias("loss"))
                    for i in range(steps + 1)])
    return iterates.select("uwi", F.explode(its).alias("it")).select("uwi", "it.*")


def search_trace(iterates: DataFrame, steps: int = STEPS) -> DataFrame:
    """Fleet totals per iteration: wells, total loss and total predicted rate gain over iteration 0.

    Computed from the one-row-per-well iterates, so the search runs once.
    """
    its = F.array(*[F.struct(F.lit(i).alias("iteration"), F.col(f"l{i}").alias("loss"),
                             (F.col(f"r{i}") - F.col("r0")).alias("gain"))
                    for i in range(steps + 1)])
    long = iterates.select(F.explode(its).alias("it")).select("it.*")
    return long.groupBy("iteration").agg(
        F.count(F.lit(1)).cast("long").alias("wells"),
        F.sum("loss").alias("total_loss"),
        F.sum("gain").alias("total_rate_gain"),
    ).select(F.col("iteration").cast("int").alias("iteration"), "wells", "total_loss", "total_rate_gain")


def loss_sensitivity(iterates: DataFrame) -> DataFrame:
    """Loss and its derivatives in both controls and time at the last observed settings."""
    return iterates.select(
        "uwi", F.col("r0").alias("pred_rate"), F.col("s0").alias("pred_speed"), F.col("l0").alias("loss"),
        F.col("gc0").alias("dloss_dclose"), F.col("go0").alias("dloss_dopen"), F.col("gt0").alias("dloss_dfdt"))


def recommendations(iterates: DataFrame, steps: int = STEPS) -> DataFrame:
    """The 19-column report of suggested settings, predictions, gains and diagnostics."""
    k = steps
    return iterates.select(
        "uwi",
        F.col(f"r{k}").alias("pred_mcfd"),
        (F.col(f"r{k}") - F.col("r0")).alias("dmcfd"),
        (F.col(f"r{k}") - F.col("mean_rate")).alias("avg20_dmcfd"),
        F.col(f"s{k}").alias("pred_ps_suggested"),
        F.col("s0").alias("pred_ps_original"),
        F.col("mean_speed").alias("avg20_last_ps"),
        F.col(f"c{k}").alias("suggested_cr_pct_end_flow"),
        F.col("c0").alias("last_cr_pct_end_flow"),
        (F.col(f"c{k}") - F.col("c0")).alias("diff_cr_pct_end_flow"),
        F.col(f"o{k}").alias("suggested_csg_minus_line"),
        F.col("o0").alias("last_csg_minus_line"),
        (F.col(f"o{k}") - F.col("o0")).alias("diff_csg_minus_line"),
        "avg_excess_off_time", "si_time_std", "avg_vent_seconds",
        F.col(f"gt{k}").alias("dloss_dt"),
        example_value("fdt", prefix="last.").alias("last_cycle_time"),
        F.col(f"l{k}").alias("policy_loss"),
    )


def top_uplift(report: DataFrame, k: int = 20) -> DataFrame:
    """The k wells with the largest predicted gain (ties: smaller uwi), ranked 1..k."""
    order = [F.desc("dmcfd"), F.asc("uwi")]
    top = report.orderBy(*order).limit(k)
    # Ranking the k rows left by the top-k needs no partitioning.
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.cast("int").alias("rank"), *REPORT_COLUMNS)


# Series of the fleet histograms: report column, and the clamp applied to it.
HISTOGRAM_SERIES = (
    ("dmcfd", None),
    ("pred_ps_suggested", None),
    ("pred_ps_original", None),
    ("suggested_cr_pct_end_flow", None),
    ("last_cr_pct_end_flow", None),
    ("suggested_csg_minus_line", (0.0, 200.0)),
    ("last_csg_minus_line", (0.0, 200.0)),
)
BINS = 100


def fleet_histograms(report: DataFrame, bins: int = BINS) -> DataFrame:
    """Well counts in ``bins`` equal-width bins per series, with the fleet's total gain on every row."""
    series = []
    for name, rng in HISTOGRAM_SERIES:
        v = F.col(name)
        if rng:
            v = clip(v, *rng)
        series.append(F.struct(F.lit(name).alias("series"), v.alias("v")))
    long = report.select(F.explode(F.array(*series)).alias("s")).select("s.*").filter(F.col("v").isNotNull())
    # Ranges are aggregated first: seven rows that every task can hold, so no task gathers a whole series.
    ranges = long.groupBy("series").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    ranged = long.join(F.broadcast(ranges), "series")
    width = F.col("hi") - F.col("lo")
    binned = ranged.withColumn(
        "bin", F.when(width == 0, F.lit(1)).otherwise(
            F.least(F.floor((F.col("v") - F.col("lo")) / width * F.lit(bins)) + 1, F.lit(bins))).cast("int"))
    counts = binned.groupBy("series", "bin", "lo", "hi").agg(
        F.count(F.lit(1)).cast("long").alias("wells"), F.sum("v").alias("_sum"))
    # The dmcfd series is unclamped, so its bin sums add up to the fleet's total
    # gain; the table has at most (series x bins) rows.
    total = F.sum(F.when(F.col("series") == "dmcfd", F.col("_sum"))).over(Window.partitionBy())
    return counts.withColumn("total_dmcfd", total).select(
        "series", "bin",
        (F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / F.lit(bins)).alias("lo_edge"),
        (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / F.lit(bins)).alias("hi_edge"),
        "wells", "total_dmcfd")
