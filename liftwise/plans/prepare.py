"""Jobs that turn stored extract rows into training examples and per-well summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwise.operators import examples as ex
from liftwise.operators import fitting
from liftwise.operators import value_model as vm
from liftwise.operators import well_state as ws
from liftwise.schema import EXAMPLE_FEATURES, FEATURES
from liftwise.operators.examples import example_counts
from liftwise.sources.tables import read_table


def examples_of(spark: SparkSession, root: str) -> DataFrame:
    """Wide training examples of the stored wells under ``root``."""
    return ex.build_examples(read_table(spark, root, "extract_rows"))


def training_examples(spark: SparkSession, root: str) -> DataFrame:
    """Each stored well's ordered examples: 77 features, next controls, rate and speed."""
    return ex.examples_as_arrays(examples_of(spark, root))


def fleet_speed_floor(spark: SparkSession, root: str, min_steps: int = ws.DEFAULT_MIN_STEPS) -> DataFrame:
    """Recent gas rate and plunger speed of each well and the speed it must keep."""
    return ws.fleet_speed_floor(examples_of(spark, root), min_steps)


def recent_diagnostics(spark: SparkSession, root: str, min_steps: int = ws.DEFAULT_MIN_STEPS) -> DataFrame:
    """Excess off time, spread of shut-in time and vent seconds over each well's recent examples."""
    return ws.recent_diagnostics(examples_of(spark, root), min_steps)


def last_settings(spark: SparkSession, root: str, min_steps: int = 1) -> DataFrame:
    """Controls and time of each well's last example."""
    return ws.last_settings(examples_of(spark, root), min_steps)


def label_mask_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per well, labels masked, capped or built on filled features."""
    return ws.label_mask_profile(examples_of(spark, root))


def physical_filter_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per stored well, rows rejected by each plausibility test and examples left."""
    return ws.physical_filter_breakdown(read_table(spark, root, "extract_rows"))


def dataset_counts(spark: SparkSession, root: str, min_steps: int = ws.DEFAULT_MIN_STEPS,
                   batch_size: int = 3) -> DataFrame:
    """Wells, examples and batches of the training set."""
    return ws.dataset_counts(example_counts(read_table(spark, root, "extract_rows")), min_steps, batch_size)


def history_features(spark: SparkSession, root: str) -> DataFrame:
    """Lags and recent means of four features beside each example, earlier examples only."""
    return ws.history_features(examples_of(spark, root))


def well_split(spark: SparkSession, root: str, min_steps: int = ws.DEFAULT_MIN_STEPS,
               seed: int = 42) -> DataFrame:
    """Whole wells assigned to 'train' or 'validation' in a repeatable shuffled order."""
    return vm.split_wells(example_counts(read_table(spark, root, "extract_rows")), min_steps, seed)


def standardize_features(spark: SparkSession, root: str, training_wells: DataFrame | None = None) -> DataFrame:
    """Mean and population standard deviation of the 79 example features over the training wells."""
    wide = examples_of(spark, root)
    if training_wells is not None:
        wide = wide.join(training_wells.select("uwi").distinct(), "uwi", "left_semi")
    return vm.feature_statistics(wide)


def training_inputs(spark: SparkSession, root: str, min_steps: int = ws.DEFAULT_MIN_STEPS,
                    seed: int = 42) -> DataFrame:
    """Model inputs of the training set's examples with each well's split."""
    wide = examples_of(spark, root)
    split = vm.split_wells(wide, min_steps, seed)
    return fitting.model_inputs(wide.join(split, "uwi"))


# Reference SQL (DuckDB, tables registered as views under their names). The
# examples are written once as a common table expression; its column lists are
# spelled out from the feature list.

def _cleaned_sql(c: str) -> str:
    v = f"coalesce({c}, -1)"
    return (f"CASE WHEN isnan({v}) THEN {v} WHEN {v} < -1e6 THEN -1e6 WHEN {v} > 1e6 THEN 1e6 "
            f"ELSE {v} END AS {c}")


def _finite_clamp_sql(expr: str, lo: float, hi: float, name: str) -> str:
    v = f"(CASE WHEN isfinite({expr}) THEN {expr} ELSE -1 END)"
    return f"CASE WHEN {v} < {lo} THEN {lo} WHEN {v} > {hi} THEN {hi} ELSE {v} END AS {name}"


def _passes_sql(c: str, op: str, bound: float) -> str:
    return f"(NOT isnan({c}) AND {c} {op} {bound})"


_STORE_CLEANED_SQL = (
    "SELECT uwi, cycle_index, starttime, " + ", ".join(_cleaned_sql(c) for c in FEATURES)
    + " FROM extract_rows WHERE starts_with(object_key, 'store/')")

_PASSES_SQL = {
    "shutin": _passes_sql("shutin_length", ">", 1),
    "flow": _passes_sql("flow_length", ">", 1),
    "speed": _passes_sql("plunger_speed", ">", 1),
    "open": _passes_sql("csg_line_diff_max_si", ">", 1),
    "leak": _passes_sql("leaking_valve", "<", 0.5),
}

EXAMPLES_CTE_SQL = f"""
WITH s AS ({_STORE_CLEANED_SQL}),
k AS (SELECT * FROM s WHERE {" AND ".join(_PASSES_SQL.values())}),
l AS (SELECT *, row_number() OVER w - 1 AS step, count(*) OVER (PARTITION BY uwi) - 2 AS examples,
             lead(percent_cl_end_flow, 1) OVER w AS nc, lead(csg_line_diff_max_si, 2) OVER w AS no,
             lead(gas_per_cycle, 1) OVER w * 86400
               / nullif(lead(flow_length, 1) OVER w + lead(shutin_length, 2) OVER w, 0) AS r,
             lead(plunger_speed, 2) OVER w AS sp
      FROM k WINDOW w AS (PARTITION BY uwi ORDER BY starttime, cycle_index)),
ex AS (SELECT uwi, step, examples, examples - 1 - step AS back,
              {", ".join(_finite_clamp_sql(c, -100, 1e6, c) for c in FEATURES)},
              {_finite_clamp_sql("nc", -100, 1e6, "next_close")},
              {_finite_clamp_sql("no", -100, 1e6, "next_open")},
              {_finite_clamp_sql("r", 0, 2000, "rate")},
              {_finite_clamp_sql("sp", 0, 2000, "speed")}
       FROM l WHERE step < examples)
"""

TRAINING_EXAMPLES_SQL = EXAMPLES_CTE_SQL + f"""
SELECT uwi, step, [{", ".join(FEATURES)}] AS features, next_close, next_open, rate, speed FROM ex
"""

FLEET_SPEED_FLOOR_SQL = EXAMPLES_CTE_SQL + """
, t AS (SELECT uwi, max(examples) AS examples,
               avg(rate) FILTER (WHERE back BETWEEN 2 AND 21) AS mean_rate,
               avg(speed) FILTER (WHERE back BETWEEN 2 AND 21) AS mean_speed
        FROM ex WHERE examples >= 1000 GROUP BY uwi)
SELECT uwi, examples, mean_rate, mean_speed,
       CASE WHEN 0.99 * mean_speed < 650 THEN 650 WHEN 0.99 * mean_speed > 800 THEN 800
            ELSE 0.99 * mean_speed END AS speed_floor
FROM t
"""

RECENT_DIAGNOSTICS_SQL = EXAMPLES_CTE_SQL + """
SELECT uwi,
       avg(fall_est_diff_mins) FILTER (WHERE back BETWEEN 2 AND 199) AS avg_excess_off_time,
       stddev_pop(shutin_length) FILTER (WHERE back BETWEEN 2 AND 199) AS si_time_std,
       avg(well_vent_sec) FILTER (WHERE back BETWEEN 2 AND 199) AS avg_vent_seconds
FROM ex WHERE examples >= 1000 GROUP BY uwi
"""

LAST_SETTINGS_SQL = EXAMPLES_CTE_SQL + """
SELECT uwi, examples, next_close AS last_close, next_open AS last_open, fdt AS last_cycle_time
FROM ex WHERE back = 0 AND examples >= 1
"""

LABEL_MASK_PROFILE_SQL = EXAMPLES_CTE_SQL + f"""
SELECT uwi, count(*) AS examples,
       count(*) FILTER (WHERE rate = 0) AS rate_masked, count(*) FILTER (WHERE speed = 0) AS speed_masked,
       count(*) FILTER (WHERE rate = 2000) AS rate_capped, count(*) FILTER (WHERE speed = 2000) AS speed_capped,
       count(*) FILTER (WHERE {" OR ".join(f"{c} = -1" for c in EXAMPLE_FEATURES)}) AS filled
FROM ex GROUP BY uwi
"""

PHYSICAL_FILTER_BREAKDOWN_SQL = f"""
WITH s AS ({_STORE_CLEANED_SQL})
SELECT uwi, count(*) AS rows,
       {", ".join(f"count(*) FILTER (WHERE NOT {cond}) AS fail_{name}" for name, cond in _PASSES_SQL.items())},
       count(*) FILTER (WHERE {" AND ".join(_PASSES_SQL.values())}) AS kept,
       greatest(count(*) FILTER (WHERE {" AND ".join(_PASSES_SQL.values())}) - 2, 0) AS examples
FROM s GROUP BY uwi
"""

DATASET_COUNTS_SQL = EXAMPLES_CTE_SQL + """
, w AS (SELECT DISTINCT uwi, examples FROM ex WHERE examples >= 1000)
SELECT count(*) AS wells, coalesce(sum(examples), 0) AS examples, min(examples) AS min_steps_per_well,
       max(examples) AS max_steps_per_well, CAST(ceil(count(*) / 3.0) AS BIGINT) AS batches
FROM w
"""

HISTORY_FEATURES_SQL = EXAMPLES_CTE_SQL + f"""
SELECT uwi, step, {", ".join(
    f"lag({c}, 1) OVER w AS {c}_lag1, lag({c}, 2) OVER w AS {c}_lag2, "
    f"avg({c}) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS {c}_mean20"
    for c in ws.HISTORY_COLUMNS)}
FROM ex WINDOW w AS (PARTITION BY uwi ORDER BY step)
"""

STANDARDIZE_FEATURES_SQL = EXAMPLES_CTE_SQL + f"""
SELECT feature, avg(v) AS mean, stddev_pop(v) AS stddev, count(v) AS examples
FROM (UNPIVOT (SELECT {", ".join(EXAMPLE_FEATURES)} FROM ex) ON {", ".join(EXAMPLE_FEATURES)}
      INTO NAME feature VALUE v)
GROUP BY feature
"""

WELL_SPLIT_SQL = EXAMPLES_CTE_SQL + """
, w AS (SELECT DISTINCT uwi FROM ex WHERE examples >= 1000),
o AS (SELECT uwi, row_number() OVER (ORDER BY sha256('42:' || uwi), uwi) AS r, count(*) OVER () AS n FROM w)
SELECT uwi, CASE WHEN r <= n - floor(0.9 * n) THEN 'validation' ELSE 'train' END AS split FROM o
"""
