"""Stops and reruns: early stops of the streams, repeated merges, and exact text in extract files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from liftwise.operators import source_checks as sc
from liftwise.plans import streams
from liftwise.schema import CYCLE_CALC_SCHEMA
from liftwise.sources.extract_files import read_extract_files, write_per_well_csv
from tests.conftest import assert_same_rows, duck_for
from tests.helpers import cycle, extract_rows


def test_ingest_into_an_empty_store(spark, scratch):
    rows = [dict(cycle("0500110000", i), object_key="landing/0500110000.csv") for i in (1, 2, 2)]
    table = os.path.join(scratch, "tables", "extract_rows.parquet")
    extract_rows(spark, rows).coalesce(1).write.parquet(table)
    got = streams.landing_stream_ingest(spark, os.path.join(scratch, "tables"), out_dir=os.path.join(scratch, "out"))
    assert sorted(r["cycle_index"] for r in got.collect()) == [1, 2]


def test_daily_totals_after_a_stop_in_the_first_batch(spark, odd, scratch):
    """The first batch stopped before its rows were written and left an empty folder."""
    os.makedirs(os.path.join(scratch, "state", "rows"))
    totals = streams.streaming_fleet_daily_totals(spark, odd, out_dir=scratch)
    assert_same_rows(totals, duck_for(odd), streams.STREAMING_FLEET_DAILY_TOTALS_SQL, ["date_calc"])


def test_extract_files_keep_every_text(spark, scratch):
    """Names made up for the test: line breaks, quotes, backslashes, blanks, empty and missing."""
    names = ["a\nb", 'say "hi", then', "back\\slash\\", ' "', " x ", "", None, "c\r\nd", "\\"]
    rows = extract_rows(spark, [cycle("05001 0000", i, wellname=n, gas_per_day=float(i)) for i, n in enumerate(names)])
    write_per_well_csv(rows, scratch, order=["starttime"])
    back = {r["cycle_index"]: r for r in read_extract_files(spark, os.path.join(scratch, "*.csv")).collect()}
    assert [back[i]["wellname"] for i in range(len(names))] == names
    assert {r["uwi"] for r in back.values()} == {"05001 0000"}


def test_bad_number_in_an_extract_file_is_an_error(spark, scratch):
    write_per_well_csv(extract_rows(spark, [cycle("0500110000", 1, gas_per_day=12345.0)]), scratch, order=["starttime"])
    text = spark.read.text(os.path.join(scratch, "*.csv")).select(F.replace("value", F.lit("12345.0"), F.lit("12x")))
    text.coalesce(1).write.text(os.path.join(scratch, "bad"))
    with pytest.raises(Exception, match="MALFORMED"):
        read_extract_files(spark, os.path.join(scratch, "bad")).collect()


def test_gap_hours_do_not_depend_on_the_time_zone(spark):
    """A gap of 24.5 hours over a night when clocks change in Chicago."""
    starts = [dt.datetime(2024, 3, 9, 12), dt.datetime(2024, 3, 10, 12, 30)]
    rows = [tuple({"wellbore_id": 1, "cycle_index": i, "start_time": t}.get(f.name) for f in CYCLE_CALC_SCHEMA)
            for i, t in enumerate(starts)]
    cycles = spark.createDataFrame(rows, CYCLE_CALC_SCHEMA)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/Chicago"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert [r["gap_hours"] for r in sc.cycle_gaps(cycles).collect()] == [24.5]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
