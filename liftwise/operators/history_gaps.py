"""Holes in the stored history: complete source cycles that the main store lacks.

A cycle is known by its well id and start time to the second. The numbering
of cycles plays no part, as the store's is older than the source's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftwise.operators.examples import STORE_PREFIX, rows_under
from liftwise.operators.extract import complete_cycles, in_extract_columns
from liftwise.operators.merge import TIME_PATTERN, TIME_SHAPE


def _start(start_time: Column) -> Column:
    return F.date_format(start_time, TIME_PATTERN)


def _valid(starttime: Column) -> Column:
    return starttime.rlike(TIME_SHAPE) & F.try_to_timestamp(starttime, F.lit(TIME_PATTERN)).isNotNull()


def _source_cycles(cycles: DataFrame, wells: DataFrame) -> DataFrame:
    """Complete source cycles with the attributes of their listed well."""
    listed = wells.where(F.col("uwi").isNotNull()).select("wellbore_id", "uwi", "wellname", "spud_date")
    return complete_cycles(cycles).join(listed, "wellbore_id")


def compare_with_source(extract: DataFrame, cycles: DataFrame, wells: DataFrame) -> DataFrame:
    """uwi, starttime, stored and in_source: each cycle once that is stored, or due because its well has a later stored one.

    A stored time that is no valid 'yyyy-MM-dd HH:mm:ss' matches nothing.
    """
    stored = rows_under(extract, STORE_PREFIX).select("uwi", "starttime").where(F.col("uwi").isNotNull())
    latest = stored.groupBy("uwi").agg(F.max(F.when(_valid(F.col("starttime")), F.col("starttime"))).alias("latest"))
    source = _source_cycles(cycles, wells).select("uwi", _start(F.col("start_time")).alias("starttime"))
    due = source.join(latest, "uwi").where(F.col("starttime") <= F.col("latest")).select("uwi", "starttime")
    both = stored.withColumns({"stored": F.lit(True), "in_source": F.lit(False)}).unionByName(
        due.withColumns({"stored": F.lit(False), "in_source": F.lit(True)}))
    return both.groupBy("uwi", "starttime").agg(F.max("stored").alias("stored"), F.max("in_source").alias("in_source"))


def missing_cycles(compared: DataFrame) -> DataFrame:
    """uwi and starttime of the source cycles that are not stored."""
    return compared.where("in_source AND NOT stored").select("uwi", "starttime")


def gap_report(compared: DataFrame) -> DataFrame:
    """Per stored well: its cycles in store and source, those missing in either, and the times between which some are missing."""
    missing = F.to_timestamp_ntz(F.when(F.expr("in_source AND NOT stored"), F.col("starttime")), F.lit(TIME_PATTERN))
    return compared.groupBy("uwi").agg(
        F.count_if("stored").alias("stored_cycles"), F.count_if("in_source").alias("source_cycles"),
        F.count_if(F.expr("in_source AND NOT stored")).alias("missing"),
        F.count_if(F.expr("stored AND NOT in_source")).alias("extra"),
        F.min(missing).alias("first_missing"), F.max(missing).alias("last_missing"))


def rows_to_land(missing: DataFrame, cycles: DataFrame, wells: DataFrame, sections: DataFrame) -> DataFrame:
    """The source rows of ``missing`` cycles in the extract's columns; repeated source rows stay repeated."""
    wanted = missing.withColumnRenamed("starttime", "_start")
    found = _source_cycles(cycles, wells).withColumn("_start", _start(F.col("start_time"))).join(
        wanted, ["uwi", "_start"], "left_semi")
    return in_extract_columns(found, sections)
