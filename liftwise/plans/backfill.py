"""Job that closes holes in the stored history."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from liftwise.operators import history_gaps as gaps
from liftwise.session import job_folder
from liftwise.sources.extract_files import write_per_well_csv
from liftwise.sources.tables import read_table


def store_backfill_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Find each stored well's missing cycles and land them for merging, one ordered CSV per well.

    Files go to ``<out_dir>/landing/<uwi>.csv``; wells without a hole get none. The
    comparison is kept in ``<out_dir>/compared``. Returns one row per stored well:
    stored_cycles, source_cycles (up to its latest stored time; later ones are not
    due yet), missing, extra (stored, but not in the source), first_missing and last_missing.
    """
    folder = job_folder(spark, "store_backfill", out_dir)
    cycles, wells = read_table(spark, root, "cycle_calc"), read_table(spark, root, "well_list")
    path = os.path.join(folder, "compared")
    gaps.compare_with_source(read_table(spark, root, "extract_rows"), cycles, wells).write.parquet(path)
    compared = spark.read.parquet(path)
    rows = gaps.rows_to_land(gaps.missing_cycles(compared), cycles, wells, read_table(spark, root, "downhole_sections"))
    write_per_well_csv(rows, os.path.join(folder, "landing"), order=["start_time", "cycle_index"])
    return gaps.gap_report(compared)


# Reference SQL (DuckDB, tables registered as views under their names) of the job's result.

STORED_HISTORY_GAPS_SQL = """
WITH stored AS (
  SELECT DISTINCT uwi, starttime,
         CASE WHEN regexp_full_match(starttime, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
              THEN TRY_CAST(starttime AS TIMESTAMP) END AS t
  FROM extract_rows WHERE starts_with(object_key, 'store/')),
latest AS (SELECT uwi, max(t) AS latest, count(*) AS stored_cycles FROM stored GROUP BY uwi),
source AS (
  SELECT DISTINCT uwi, date_trunc('second', CAST(start_time AS TIMESTAMP)) AS t
  FROM cycle_calc JOIN well_list USING (wellbore_id)
  WHERE is_partial_cycle = 0 AND percent_cl_end_flow IS NOT NULL),
due AS (
  SELECT s.uwi, s.t, EXISTS (SELECT 1 FROM stored WHERE stored.uwi = s.uwi AND stored.t = s.t) AS found
  FROM source s JOIN latest l ON s.uwi = l.uwi AND s.t <= l.latest),
per_well AS (
  SELECT uwi, count(*) AS source_cycles, count(*) FILTER (NOT found) AS missing, count(*) FILTER (found) AS found,
         min(t) FILTER (NOT found) AS first_missing, max(t) FILTER (NOT found) AS last_missing
  FROM due GROUP BY uwi)
SELECT l.uwi, stored_cycles, coalesce(source_cycles, 0) AS source_cycles, coalesce(missing, 0) AS missing,
       stored_cycles - coalesce(found, 0) AS extra, first_missing, last_missing
FROM latest l LEFT JOIN per_well p ON l.uwi = p.uwi
"""
