"""Incremental extract of complete cycles from the source tables.

For every well id, the pull covers calculation dates from the store file's
last change minus a seven-day overlap (or a full backfill from 2010-01-01 for
a well without a store file) through the day before the run. The per-well
start is a join to the object listing, not one query per well.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftwise.functions.clean import arrival_speed
from liftwise.functions.dates import date_days_since_1900, days_since_1900, parse_dd_mon_rr, utc_date
from liftwise.operators.sequence import broadcast_small
from liftwise.schema import CLOSE_TRIGGER, CYCLE_DOUBLES, FEATURES, MEASURED_FEATURES

BACKFILL_START = dt.date(2010, 1, 1)
OVERLAP_DAYS = 7
STALE_DAYS = 5
WELL_ID_LENGTH = 10
STORE_PREFIX = "store/"
CSV_SUFFIX = ".csv"


def store_key(uwi) -> Column:
    """Object key of a well's main-store file."""
    return F.concat(F.lit(STORE_PREFIX), uwi, F.lit(CSV_SUFFIX))


def distinct_wells(wells: DataFrame) -> DataFrame:
    """Distinct well ids exactly as stored; a NULL id appears once."""
    return wells.select("uwi").distinct()


def _listed_wells(wells: DataFrame) -> DataFrame:
    return wells.filter(F.col("uwi").isNotNull()).select("uwi").distinct()


def _store_objects(objects: DataFrame) -> DataFrame:
    return objects.filter(F.col("object_key").startswith(STORE_PREFIX)).select(
        F.col("object_key").alias("_key"), "modified")


def extract_window(wells: DataFrame, objects: DataFrame, as_of: dt.date, overlap: int = OVERLAP_DAYS,
                   backfill: dt.date = BACKFILL_START) -> DataFrame:
    """Per distinct well id: whether a store file exists and the date range to pull."""
    listed = _listed_wells(wells).withColumn("_key", store_key(F.col("uwi")))
    joined = listed.join(_store_objects(objects), "_key", "left")
    has = F.col("modified").isNotNull()
    return joined.select(
        "uwi",
        has.alias("has_store"),
        F.when(has, F.date_sub(utc_date(F.col("modified")), overlap))
         .otherwise(F.lit(backfill)).alias("start_date"),
        F.date_sub(F.lit(as_of), 1).alias("end_date"),
    )


def unloaded_wells(wells: DataFrame, objects: DataFrame) -> DataFrame:
    """Well ids of exactly 10 characters that have no main-store file yet."""
    proper = _listed_wells(wells).filter(F.length("uwi") == WELL_ID_LENGTH).withColumn(
        "_key", store_key(F.col("uwi")))
    return proper.join(_store_objects(objects), "_key", "left_anti").select("uwi")


def stale_wells(wells: DataFrame, objects: DataFrame, as_of: dt.datetime, days: int = STALE_DAYS) -> DataFrame:
    """Well ids with no store file, or one last changed more than ``days`` before ``as_of``."""
    listed = _listed_wells(wells).withColumn("_key", store_key(F.col("uwi")))
    joined = listed.join(_store_objects(objects), "_key", "left")
    cutoff = F.lit(as_of).cast("timestamp") - F.make_interval(days=F.lit(days))
    return joined.filter(F.col("modified").isNull() | (F.col("modified") < cutoff)).select("uwi", "modified")


def spud_dates(wells: DataFrame) -> DataFrame:
    """Each well's spud date read from DD-MON-RR text, and as days since 1900."""
    spud = parse_dd_mon_rr(F.col("spud_date"))
    return wells.select("wellbore_id", "spud_date", spud.alias("spud"),
                        date_days_since_1900(spud).alias("fspuddate"))


def well_date_filter(cycles: DataFrame, wells: DataFrame, uwi: str,
                     start: dt.date, end: dt.date) -> DataFrame:
    """Source cycles of one well id with date_calc in [start, end], as stored."""
    bores = wells.filter(F.col("uwi") == F.lit(uwi)).select("wellbore_id").distinct()
    rows = cycles.filter(F.col("date_calc").between(F.lit(start), F.lit(end)))
    return rows.join(bores, "wellbore_id", "left_semi").select(
        "wellbore_id", "cycle_index", "start_time", "date_calc", "is_partial_cycle",
        "plunger_arrival_flag", F.array(*[F.col(c) for c in CYCLE_DOUBLES]).alias("features"))


def complete_cycles(cycles: DataFrame) -> DataFrame:
    """Cycles that ran to completion and carry a close trigger."""
    return cycles.filter((F.col("is_partial_cycle") == 0) & F.col(CLOSE_TRIGGER).isNotNull())


def _cycles_in_window(cycles: DataFrame, bores: DataFrame) -> DataFrame:
    """Cycles joined to ``bores``, each within its well's date range.

    Wells with a store file need only recent cycles and new wells all of them,
    so each kind has its own scan with its own earliest date.
    """
    starts = bores.groupBy("has_store").agg(F.min("start_date").alias("earliest")).collect()
    # Wells are a dimension and broadcast, so that the cycles are not shuffled for
    # this join. Only beyond the limit Spark shuffles and splits a skewed wellbore's partition.
    bores = broadcast_small(bores)
    joined = None
    for has_store, earliest in starts or [(False, BACKFILL_START)]:
        part = cycles.filter(F.col("date_calc") >= F.lit(earliest)).join(
            bores.filter(F.col("has_store") == has_store), "wellbore_id")
        joined = part if joined is None else joined.unionByName(part)
    return joined.filter(F.col("date_calc").between(F.col("start_date"), F.col("end_date")))


def cycle_extract(cycles: DataFrame, wells: DataFrame, sections: DataFrame, objects: DataFrame,
                  as_of: dt.date, overlap: int = OVERLAP_DAYS) -> DataFrame:
    """New complete cycles per well id, joined to well and casing attributes, in extract columns.

    Columns: uwi, wellname, cycle_index, starttime ('yyyy-MM-dd HH:mm:ss'),
    start_time, date_calc, then the 77 features by name. Each section row of a wellbore
    repeats its cycles; a wellbore without one gets NULL section values.
    """
    window = extract_window(wells, objects, as_of, overlap)
    bores = wells.filter(F.col("uwi").isNotNull()).select("wellbore_id", "uwi", "wellname", "spud_date")
    bores = bores.join(window, "uwi")
    joined = _cycles_in_window(complete_cycles(cycles).filter(F.col("date_calc") <= F.date_sub(F.lit(as_of), 1)), bores)
    return in_extract_columns(joined, sections)


def in_extract_columns(cycles: DataFrame, sections: DataFrame) -> DataFrame:
    """Cycles that carry their well's uwi, wellname and spud_date, in the columns of ``cycle_extract``."""
    joined = cycles.join(sections.select("wellbore_id", "casing_id", "tubing_id", "tubing_length_ft"),
                         "wellbore_id", "left")
    values = {c: F.col(c) for c in MEASURED_FEATURES}
    values["plunger_speed"] = arrival_speed(F.col("plunger_arrival_flag"), F.col("plunger_speed"))
    values["fdt"] = days_since_1900(F.col("start_time"))
    values["fspuddate"] = date_days_since_1900(parse_dd_mon_rr(F.col("spud_date")))
    return joined.select(
        "uwi", "wellname", "cycle_index",
        F.date_format("start_time", "yyyy-MM-dd HH:mm:ss").alias("starttime"), "start_time", "date_calc",
        *[(values[c] if c in values else F.col(c)).cast("double").alias(c) for c in FEATURES])


def latest_versions(rows: DataFrame) -> DataFrame:
    """Each (uwi, cycle_index) of extracted rows once: as calculated last, then the one with the greatest features."""
    version = F.struct("date_calc", *FEATURES, "wellname", "starttime", "start_time")
    last = rows.groupBy("uwi", "cycle_index").agg(F.max(version).alias("v"))
    return last.select("uwi", "cycle_index", F.inline(F.array("v")))


def orphan_cycles(cycles: DataFrame, wells: DataFrame) -> DataFrame:
    """Wellbores of the source whose cycles the extract drops: no listed well, or no well id."""
    listed = wells.groupBy("wellbore_id").agg(F.count(F.col("uwi")).alias("_ids"))
    per_bore = cycles.groupBy("wellbore_id").agg(
        F.count(F.lit(1)).cast("long").alias("cycles"),
        F.min("start_time").alias("first_start"), F.max("start_time").alias("last_start"))
    joined = per_bore.join(listed, "wellbore_id", "left")
    reason = F.when(F.col("_ids").isNull(), F.lit("no_well")).when(F.col("_ids") == 0, F.lit("no_id"))
    return joined.select("wellbore_id", reason.alias("reason"), "cycles", "first_start", "last_start").filter(
        F.col("reason").isNotNull())


def section_fanout(cycles: DataFrame, sections: DataFrame) -> DataFrame:
    """Wellbores with no or several section rows: their cycles are lost or repeated by the join."""
    c = cycles.groupBy("wellbore_id").agg(F.count(F.lit(1)).cast("long").alias("cycles"))
    s = sections.groupBy("wellbore_id").agg(F.count(F.lit(1)).cast("long").alias("sections"))
    joined = c.join(s, "wellbore_id", "full_outer").select(
        "wellbore_id", F.coalesce("sections", F.lit(0)).alias("sections"),
        F.coalesce("cycles", F.lit(0)).alias("cycles"))
    return joined.filter(F.col("sections") != 1).select(
        "wellbore_id", "sections", "cycles",
        (F.col("cycles") * F.greatest(F.col("sections"), F.lit(1))).cast("long").alias("joined_rows"))
