"""Streaming jobs run until the files present are processed, then read back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from liftwise.operators.examples import LANDING_PREFIX, STORE_PREFIX, rows_under
from liftwise.session import job_folder
from liftwise.sources.tables import read_table, table_path
from liftwise.schema import EXTRACT_ROWS_SCHEMA
from liftwise.streaming import cycles as cs
from liftwise.streaming import landing
from liftwise.streaming.files import watch_path


def landing_stream_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream the landed rows of the extract table into a main store seeded with its store rows.

    The store, its progress checkpoint and the landed stream's state live under
    ``out_dir``; running again with the same folder adds nothing new.
    """
    folder = job_folder(spark, "landing_ingest", out_dir)
    store = os.path.join(folder, "store")
    if not landing.store_ready(spark, store):
        landing.initialize_store(rows_under(read_table(spark, root, "extract_rows"), STORE_PREFIX), store)
    landed = rows_under(spark.readStream.schema(EXTRACT_ROWS_SCHEMA).parquet(
        watch_path(table_path(root, "extract_rows"))), LANDING_PREFIX)
    landing.ingest(landed, store, os.path.join(folder, "checkpoint")).awaitTermination()
    return landing.read_store(spark, store)


def streaming_fleet_daily_totals(spark: SparkSession, root: str, out_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the source cycles and keep per-day fleet totals; returns the totals after the stream."""
    folder = job_folder(spark, "daily_totals", out_dir)
    stream = cs.cycle_stream(spark, watch_path(table_path(root, "cycle_calc")), max_files_per_trigger)
    cs.start_daily_totals(stream, os.path.join(folder, "state"), os.path.join(folder, "checkpoint")).awaitTermination()
    return cs.read_daily_totals(spark, os.path.join(folder, "state"))


def streaming_last_settings(spark: SparkSession, root: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the source cycles and keep each wellbore's latest complete cycle and controls."""
    folder = job_folder(spark, "last_settings", out_dir)
    stream = cs.cycle_stream(spark, watch_path(table_path(root, "cycle_calc")), max_files_per_trigger)
    cs.start_latest_settings(stream, os.path.join(folder, "updates"),
                             os.path.join(folder, "checkpoint")).awaitTermination()
    return cs.read_latest_settings(spark, os.path.join(folder, "updates"))


# Reference SQL (DuckDB, tables registered as views under their names) of the
# final results, computed over the whole table at once.

STREAMING_FLEET_DAILY_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM cycle_calc)
SELECT date_calc, count(*) AS rows, count(DISTINCT (wellbore_id, cycle_index)) AS cycles,
       count(DISTINCT wellbore_id) AS wells,
       coalesce(sum(gas_per_cycle) FILTER (WHERE is_partial_cycle = 0 AND isfinite(gas_per_cycle)), 0) AS gas_mcf
FROM d GROUP BY date_calc
"""

STREAMING_LAST_SETTINGS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY wellbore_id
                               ORDER BY start_time DESC, cycle_index DESC, date_calc DESC,
                                        percent_cl_end_flow DESC, csg_line_diff_max_si DESC NULLS LAST) AS rn
  FROM cycle_calc WHERE is_partial_cycle = 0 AND percent_cl_end_flow IS NOT NULL)
SELECT wellbore_id, start_time, cycle_index, date_calc,
       percent_cl_end_flow AS last_close, csg_line_diff_max_si AS last_open
FROM r WHERE rn = 1
"""
