"""Quality checks and daily summaries over the source cycle table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwise.functions.clean import is_finite
from liftwise.operators.sequence import OWN, POS, block_window, with_positions
from liftwise.schema import CLOSE_TRIGGER, CYCLE_CALC_SCHEMA, FEATURES, OPEN_TRIGGER

# Rank error of the approximate percentiles: 1/accuracy of the rows.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the approximate distinct counts.
DISTINCT_RSD = 0.01


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1))).cast("long")


def cycle_duplicates(cycles: DataFrame) -> DataFrame:
    """(wellbore_id, cycle_index) pairs held by several rows: copies, distinct versions, date range."""
    every = F.struct(*[F.col(f.name) for f in CYCLE_CALC_SCHEMA.fields])
    agg = cycles.groupBy("wellbore_id", "cycle_index").agg(
        F.count(F.lit(1)).cast("long").alias("copies"),
        F.count_distinct(every).cast("long").alias("versions"),
        F.min("date_calc").alias("first_date_calc"), F.max("date_calc").alias("last_date_calc"))
    return agg.filter(F.col("copies") > 1)


def late_cycles(cycles: DataFrame, overlap: int = 7) -> DataFrame:
    """Rows calculated more than ``overlap`` days after their start date."""
    lag = F.datediff(F.col("date_calc"), F.to_date("start_time"))
    return cycles.select("wellbore_id", "cycle_index", "start_time", "date_calc",
                         lag.cast("int").alias("lag_days")).filter(F.col("lag_days") > overlap)


def well_cycle_summary(cycles: DataFrame) -> DataFrame:
    """Per wellbore: cycles, complete cycles, arrivals, first and last start, last calculation date."""
    complete = (F.col("is_partial_cycle") == 0) & F.col(CLOSE_TRIGGER).isNotNull()
    return cycles.groupBy("wellbore_id").agg(
        F.count(F.lit(1)).cast("long").alias("cycles"),
        _count_if(complete).alias("complete"),
        _count_if(F.col("plunger_arrival_flag") == "Y").alias("arrivals"),
        F.min("start_time").alias("first_start"), F.max("start_time").alias("last_start"),
        F.max("date_calc").alias("last_date_calc"))


def latest_calculation(cycles: DataFrame, keep: list[str] | None = None,
                       order: tuple[str, ...] = ("date_calc", "gas_per_cycle")) -> DataFrame:
    """One row per (wellbore_id, cycle_index): the latest date_calc, then the largest gas_per_cycle.

    ``keep`` names the columns to carry (default: all); the aggregation buffer
    holds them, so callers pass only what they read.
    """
    cols = keep or [f.name for f in CYCLE_CALC_SCHEMA.fields if f.name not in ("wellbore_id", "cycle_index")]
    pick = F.max_by(F.struct(*cols), F.struct(*order))
    return cycles.groupBy("wellbore_id", "cycle_index").agg(pick.alias("r")).select(
        "wellbore_id", "cycle_index", "r.*")


def daily_well_production(cycles: DataFrame) -> DataFrame:
    """Gas, cycles, flow hours and arrivals per wellbore and day, each complete cycle counted once."""
    counted = latest_calculation(cycles.filter(F.col("is_partial_cycle") == 0),
                                 ["start_time", "gas_per_cycle", "flow_length", "plunger_arrival_flag"])
    return counted.groupBy("wellbore_id", F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("cycles"),
        F.coalesce(F.sum(F.when(is_finite("gas_per_cycle"), F.col("gas_per_cycle"))), F.lit(0.0)).alias("gas_mcf"),
        F.coalesce(F.sum(F.when(is_finite("flow_length"), F.col("flow_length") / 3600.0)),
                   F.lit(0.0)).alias("flow_hours"),
        _count_if(F.col("plunger_arrival_flag") == "Y").alias("arrivals"))


def cycle_gaps(cycles: DataFrame, min_hours: float = 24.0) -> DataFrame:
    """Gaps of more than ``min_hours`` between consecutive distinct start times of a wellbore."""
    starts = cycles.select("wellbore_id", "start_time").distinct()
    positioned = with_positions(starts, "wellbore_id", ["start_time"])
    spread, w = block_window(positioned, "wellbore_id", ahead=1)
    nxt = spread.select("wellbore_id", OWN, POS, F.col("start_time").alias("gap_start"),
                        F.lead("start_time", 1).over(w).alias("gap_end")).filter(
        F.col(OWN) & F.col("gap_end").isNotNull())
    # Times without a zone are subtracted as they are, so no clock change of the session's zone enters.
    hours = F.expr("CAST(CAST(gap_end - gap_start AS INTERVAL SECOND) AS DECIMAL(20, 6))").cast("double") / F.lit(3600.0)
    return nxt.select("wellbore_id", "gap_start", "gap_end", hours.alias("gap_hours")).filter(
        F.col("gap_hours") > F.lit(float(min_hours)))


def rate_quantiles(cycles: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of gas_per_day per wellbore, complete cycles."""
    rows = cycles.filter((F.col("is_partial_cycle") == 0) & is_finite("gas_per_day"))
    agg = rows.groupBy("wellbore_id").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("gas_per_day", [0.1, 0.5, 0.9], accuracy).alias("q"))
    return agg.select("wellbore_id", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(("p10", "p50", "p90"))])


def active_wells_daily(cycles: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per start date: cycles (exact) and approximately how many wellbores ran."""
    return cycles.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("cycles"),
        F.approx_count_distinct("wellbore_id", rsd).cast("double").alias("active_wells"))


def well_feature_profile(rows: DataFrame, features=FEATURES, key: str = "uwi") -> DataFrame:
    """Per key and feature: rows, NULLs, NaNs, infinities, finite values and their min, max and mean.

    Rows are unpivoted into (feature, value) pairs and aggregated per key and
    feature; partial aggregation keeps the shuffle to one row per key, feature
    and task.
    """
    long = rows.select(key, F.posexplode(F.array(*[F.col(c) for c in features])).alias("i", "v"))
    fin = is_finite("v")
    v = F.col("v")
    agg = long.groupBy(key, "i").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        _count_if(v.isNull()).alias("nulls"),
        _count_if(F.isnan(v)).alias("nans"),
        _count_if(F.abs(v) == F.lit(float("inf"))).alias("infinities"),
        _count_if(fin).alias("finite"),
        F.min(F.when(fin, v)).alias("min"), F.max(F.when(fin, v)).alias("max"),
        F.avg(F.when(fin, v)).alias("mean"))
    names = F.array(*[F.lit(c) for c in features])
    return agg.select(key, names[F.col("i")].alias("feature"), "rows", "nulls", "nans", "infinities",
                      "finite", "min", "max", "mean")


def control_changes(cycles: DataFrame) -> DataFrame:
    """Each change of the close or open trigger between consecutive complete cycles of a wellbore.

    Each cycle counts once, in its latest calculation. Rows: wellbore_id,
    cycle_index, start_time, prev_close, close, prev_open, open.
    """
    complete = cycles.filter((F.col("is_partial_cycle") == 0) & F.col(CLOSE_TRIGGER).isNotNull())
    # Calculations equal in date and gas are ordered further by their settings and time.
    latest = latest_calculation(complete, ["start_time", CLOSE_TRIGGER, OPEN_TRIGGER],
                                ("date_calc", "gas_per_cycle", CLOSE_TRIGGER, OPEN_TRIGGER, "start_time"))
    positioned = with_positions(latest, "wellbore_id", ["start_time", "cycle_index"])
    spread, w = block_window(positioned, "wellbore_id", back=1)
    prev = spread.select(
        "wellbore_id", "cycle_index", "start_time", OWN,
        F.lag(CLOSE_TRIGGER, 1).over(w).alias("prev_close"), F.col(CLOSE_TRIGGER).alias("close"),
        F.lag(OPEN_TRIGGER, 1).over(w).alias("prev_open"), F.col(OPEN_TRIGGER).alias("open"),
        (F.col(POS) > 0).alias("_has_prev"))
    changed = ~F.col("prev_close").eqNullSafe(F.col("close")) | ~F.col("prev_open").eqNullSafe(F.col("open"))
    return prev.filter(F.col(OWN) & F.col("_has_prev") & changed).drop(OWN, "_has_prev")


def arrival_daily(cycles: DataFrame) -> DataFrame:
    """Per wellbore and start date: complete cycles, plunger arrivals, arrival rate, mean arrival speed.

    Each cycle counts once, in its latest calculation; the mean speed is over
    arrived plungers with a finite speed.
    """
    # Copies equal in date and gas are ordered further by speed and flag, so the
    # counted copy is fully determined.
    counted = latest_calculation(cycles.filter(F.col("is_partial_cycle") == 0),
                                 ["start_time", "plunger_arrival_flag", "plunger_speed"],
                                 ("date_calc", "gas_per_cycle", "plunger_speed", "plunger_arrival_flag"))
    arrived = F.col("plunger_arrival_flag") == "Y"
    per_day = counted.groupBy("wellbore_id", F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("cycles"),
        _count_if(arrived).alias("arrivals"),
        F.avg(F.when(arrived & is_finite("plunger_speed"), F.col("plunger_speed"))).alias("mean_arrival_speed"))
    return per_day.select("wellbore_id", "day", "cycles", "arrivals",
                          (F.col("arrivals") / F.col("cycles")).alias("arrival_rate"), "mean_arrival_speed")
