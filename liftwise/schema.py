"""Column names and declared types of the cycle telemetry tables.

Every stage addresses columns by name and keeps one ordered feature list, so a
change of column order in an upstream file is caught instead of silently
shifting values.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 70 measured per-cycle features, in extract-file order.
MEASURED_FEATURES = (
    "gas_per_day", "plunger_speed", "flow_rate_end_flow", "afterflow_mins", "cl_end_flow",
    "tubing_pressure_avg_flow", "casing_pressure_avg_flow", "well_vent", "load_ratio_prior_open",
    "csg_over_line", "cycle_length", "shutin_length", "flow_length", "cas_tub_diff_max",
    "cas_tub_diff_avg", "cas_tub_diff_min", "cas_tub_diff_last", "tub_line_diff_max",
    "tub_line_diff_avg", "tub_line_diff_min", "avg_bhp", "avg_bhp_si", "avg_bhp_flow",
    "gas_per_cycle", "plunger_travel_time", "avg_slug_height", "well_vent_sec", "min_dp", "max_dp",
    "leaking_valve", "lift_mins", "plunger_fall_time", "avg_tub_min_line_flow_excess",
    "casing_flat_mins", "fall_est_diff_mins", "plunger_fall_excess", "csg_tub_diff_max_si",
    "avg_dp_flow", "slug_arrival", "slug_size_lt_max", "arrival_sensor_fail", "consec_non_arrivals",
    "cas_tub_diff_max_si", "max_slug_size", "tub_lt_line_si_mins", "dp_flow_gt_115_mins",
    "dp_flow_gt_mach_mins", "tub_line_diff_max_si", "plunger_fall_est_liquid",
    "plunger_fall_est_gas", "plunger_fall_est_total_csn", "csg_build_rate", "slug_change_at_open",
    "csg_rise_total_si", "line_pressure_avg_flow", "slug_rate_per_day", "off_time_long_pcent",
    "slug_size_at_open", "slug_pcent_max_open", "tub_cas_annulus_bridge", "percent_on_time_venting",
    "line_pressure_avg_si", "casing_diff", "line_pressure_jump_at_open", "arrival_fast_dry",
    "avg_csg_min_line", "avg_csg_min_line_shutin", "gas_in_tubing_before_open",
    "gas_produced_before_arrival", "gas_ratio_produced_over_stored",
)

# The two controller settings: open trigger (psi) and close trigger (%).
OPEN_TRIGGER = "csg_line_diff_max_si"
CLOSE_TRIGGER = "percent_cl_end_flow"

# The 72 doubles of a calculated cycle in the source table.
CYCLE_DOUBLES = MEASURED_FEATURES + (OPEN_TRIGGER, CLOSE_TRIGGER)

# Columns that the extract adds between the measured features and the controls:
# cycle time and spud date as days since 1900, then casing and tubing sizes.
EXTRACT_DERIVED = ("fdt", "fspuddate", "casing_id", "tubing_id", "tubing_length_ft")

# The 77 numeric features of an extract row, positions 0-76.
FEATURES = MEASURED_FEATURES + EXTRACT_DERIVED + (OPEN_TRIGGER, CLOSE_TRIGGER)

# Columns appended to each example: the close trigger of the next cycle and the
# open trigger of the one after it (positions 77 and 78 of an example).
NEXT_CLOSE = "next_close"
NEXT_OPEN = "next_open"
EXAMPLE_FEATURES = FEATURES + (NEXT_CLOSE, NEXT_OPEN)

# The two labels: corrected gas rate (MCF per day) and plunger speed (ft/min).
LABELS = ("rate", "speed")

EXTRACT_IDENTITY = ("uwi", "wellname", "cycle_index", "starttime")


def _doubles(names):
    return [T.StructField(n, T.DoubleType(), True) for n in names]


CYCLE_CALC_SCHEMA = T.StructType(
    [
        T.StructField("wellbore_id", T.LongType(), True),
        T.StructField("cycle_index", T.LongType(), True),
        T.StructField("start_time", T.TimestampNTZType(), True),
        T.StructField("date_calc", T.DateType(), True),
        T.StructField("is_partial_cycle", T.IntegerType(), True),
        T.StructField("plunger_arrival_flag", T.StringType(), True),
    ]
    + _doubles(CYCLE_DOUBLES)
)

WELL_LIST_SCHEMA = T.StructType(
    [
        T.StructField("wellbore_id", T.LongType(), True),
        T.StructField("uwi", T.StringType(), True),
        T.StructField("wellname", T.StringType(), True),
        T.StructField("spud_date", T.StringType(), True),
    ]
)

DOWNHOLE_SECTIONS_SCHEMA = T.StructType(
    [T.StructField("wellbore_id", T.LongType(), True)]
    + _doubles(("casing_id", "tubing_id", "tubing_length_ft"))
)

BUCKET_OBJECTS_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType(), True),
        T.StructField("modified", T.TimestampType(), True),
        T.StructField("size_bytes", T.LongType(), True),
    ]
)

# One extract file line: four identity columns, then the 77 features.
EXTRACT_FILE_SCHEMA = T.StructType(
    [
        T.StructField("uwi", T.StringType(), True),
        T.StructField("wellname", T.StringType(), True),
        T.StructField("cycle_index", T.LongType(), True),
        T.StructField("starttime", T.StringType(), True),
    ]
    + _doubles(FEATURES)
)

EXTRACT_ROWS_SCHEMA = T.StructType(
    [T.StructField("object_key", T.StringType(), True)] + list(EXTRACT_FILE_SCHEMA.fields)
)

TRAINING_LOG_METRICS = (
    "loss", "mcf_metric", "plunger_speed_metric",
    "val_loss", "val_mcf_metric", "val_plunger_speed_metric",
)

TRAINING_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("epoch", T.LongType(), True),
        T.StructField("logged_at", T.TimestampType(), True),
    ]
    + _doubles(TRAINING_LOG_METRICS)
)

MODEL_TERMS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType(), True),
        T.StructField("saved_at", T.TimestampType(), True),
        T.StructField("target", T.StringType(), True),
        T.StructField("term", T.StringType(), True),
        T.StructField("coefficient", T.DoubleType(), True),
    ]
)

TABLE_SCHEMAS = {
    "cycle_calc": CYCLE_CALC_SCHEMA,
    "well_list": WELL_LIST_SCHEMA,
    "downhole_sections": DOWNHOLE_SECTIONS_SCHEMA,
    "bucket_objects": BUCKET_OBJECTS_SCHEMA,
    "extract_rows": EXTRACT_ROWS_SCHEMA,
    "training_log": TRAINING_LOG_SCHEMA,
    "model_terms": MODEL_TERMS_SCHEMA,
}
