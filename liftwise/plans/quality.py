"""Jobs that check and summarise the source cycle table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftwise.operators import source_checks as sc
from liftwise.sources.tables import read_table


def cycle_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Cycles stored more than once: exact copies versus recalculated versions."""
    return sc.cycle_duplicates(read_table(spark, root, "cycle_calc"))


def late_calculated_cycles(spark: SparkSession, root: str, overlap: int = 7) -> DataFrame:
    """Cycles calculated too long after they ran for an incremental pull with this overlap."""
    return sc.late_cycles(read_table(spark, root, "cycle_calc"), overlap)


def well_cycle_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per wellbore: cycles, complete cycles, arrivals and time range."""
    return sc.well_cycle_summary(read_table(spark, root, "cycle_calc"))


def daily_well_production(spark: SparkSession, root: str) -> DataFrame:
    """Gas, cycles, flow hours and arrivals per wellbore and day, latest calculation of each cycle."""
    return sc.daily_well_production(read_table(spark, root, "cycle_calc"))


def cycle_gap_report(spark: SparkSession, root: str, min_hours: float = 24.0) -> DataFrame:
    """Outages: gaps longer than ``min_hours`` between consecutive cycles of a wellbore."""
    return sc.cycle_gaps(read_table(spark, root, "cycle_calc"), min_hours)


def approx_rate_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of each wellbore's daily gas rate."""
    return sc.rate_quantiles(read_table(spark, root, "cycle_calc"))


def approx_active_wells_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the cycles run and approximately how many wellbores ran."""
    return sc.active_wells_daily(read_table(spark, root, "cycle_calc"))


def control_change_log(spark: SparkSession, root: str) -> DataFrame:
    """When each wellbore's controller settings changed, from what to what."""
    return sc.control_changes(read_table(spark, root, "cycle_calc"))


def plunger_arrival_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per wellbore and day, how often the plunger arrived and how fast, to spot failing lifts."""
    return sc.arrival_daily(read_table(spark, root, "cycle_calc"))


# Reference SQL (DuckDB, tables registered as views under their names).

CYCLE_DUPLICATE_REPORT_SQL = """
SELECT wellbore_id, cycle_index, count(*) AS copies, count(DISTINCT c) AS versions,
       min(date_calc) AS first_date_calc, max(date_calc) AS last_date_calc
FROM cycle_calc c GROUP BY wellbore_id, cycle_index HAVING count(*) > 1
"""

LATE_CALCULATED_CYCLES_SQL = """
SELECT wellbore_id, cycle_index, start_time, date_calc,
       CAST(date_calc - CAST(start_time AS DATE) AS INTEGER) AS lag_days
FROM cycle_calc WHERE date_calc - CAST(start_time AS DATE) > 7
"""

WELL_CYCLE_SUMMARY_SQL = """
SELECT wellbore_id, count(*) AS cycles,
       count(*) FILTER (WHERE is_partial_cycle = 0 AND percent_cl_end_flow IS NOT NULL) AS complete,
       count(*) FILTER (WHERE plunger_arrival_flag = 'Y') AS arrivals,
       min(start_time) AS first_start, max(start_time) AS last_start, max(date_calc) AS last_date_calc
FROM cycle_calc GROUP BY wellbore_id
"""

DAILY_WELL_PRODUCTION_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY wellbore_id, cycle_index
                               ORDER BY date_calc DESC, gas_per_cycle DESC NULLS LAST) AS rn
  FROM cycle_calc WHERE is_partial_cycle = 0)
SELECT wellbore_id, CAST(start_time AS DATE) AS day, count(*) AS cycles,
       coalesce(sum(gas_per_cycle) FILTER (WHERE isfinite(gas_per_cycle)), 0) AS gas_mcf,
       coalesce(sum(flow_length / 3600.0) FILTER (WHERE isfinite(flow_length)), 0) AS flow_hours,
       count(*) FILTER (WHERE plunger_arrival_flag = 'Y') AS arrivals
FROM r WHERE rn = 1 GROUP BY 1, 2
"""

CYCLE_GAP_REPORT_SQL = """
WITH s AS (SELECT DISTINCT wellbore_id, start_time FROM cycle_calc),
     l AS (SELECT wellbore_id, start_time AS gap_start,
                  lead(start_time) OVER (PARTITION BY wellbore_id ORDER BY start_time) AS gap_end FROM s)
SELECT wellbore_id, gap_start, gap_end,
       (epoch(gap_end) - epoch(gap_start)) / 3600.0 AS gap_hours
FROM l WHERE gap_end IS NOT NULL AND (epoch(gap_end) - epoch(gap_start)) / 3600.0 > 24
"""

CONTROL_CHANGE_LOG_SQL = """
WITH c AS (SELECT * FROM cycle_calc WHERE is_partial_cycle = 0 AND percent_cl_end_flow IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY wellbore_id, cycle_index
                                   ORDER BY date_calc DESC, gas_per_cycle DESC NULLS LAST,
                                            percent_cl_end_flow DESC, csg_line_diff_max_si DESC NULLS LAST,
                                            start_time DESC) AS rn FROM c),
l AS (SELECT wellbore_id, cycle_index, start_time,
             lag(percent_cl_end_flow) OVER w AS prev_close, percent_cl_end_flow AS close,
             lag(csg_line_diff_max_si) OVER w AS prev_open, csg_line_diff_max_si AS open,
             row_number() OVER w AS k
      FROM r WHERE rn = 1 WINDOW w AS (PARTITION BY wellbore_id ORDER BY start_time, cycle_index))
SELECT wellbore_id, cycle_index, start_time, prev_close, close, prev_open, open FROM l
WHERE k > 1 AND (close IS DISTINCT FROM prev_close OR open IS DISTINCT FROM prev_open)
"""

PLUNGER_ARRIVAL_DAILY_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY wellbore_id, cycle_index
                               ORDER BY date_calc DESC, gas_per_cycle DESC NULLS LAST,
                                        plunger_speed DESC NULLS LAST,
                                        plunger_arrival_flag DESC NULLS LAST) AS rn
  FROM cycle_calc WHERE is_partial_cycle = 0),
d AS (SELECT wellbore_id, CAST(start_time AS DATE) AS day, count(*) AS cycles,
             count(*) FILTER (WHERE plunger_arrival_flag = 'Y') AS arrivals,
             avg(plunger_speed) FILTER (WHERE plunger_arrival_flag = 'Y' AND isfinite(plunger_speed))
               AS mean_arrival_speed
      FROM r WHERE rn = 1 GROUP BY 1, 2)
SELECT wellbore_id, day, cycles, arrivals, arrivals / cycles AS arrival_rate, mean_arrival_speed FROM d
"""
