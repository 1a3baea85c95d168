"""Holes of the stored history: the report against reference SQL, and the landed rows."""

from __future__ import annotations

import glob
import os

import pytest

from liftwise.operators import history_gaps as gaps
from liftwise.operators.extract import CLOSE_TRIGGER
from liftwise.plans import backfill
from liftwise.schema import CYCLE_CALC_SCHEMA
from liftwise.sources.extract_files import read_extract_files
from liftwise.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_for, tables_dir
from tests.helpers import cycle, extract_rows


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_report_and_landed_files(spark, scratch, name):
    root = tables_dir(name)
    report = backfill.store_backfill_job(spark, root, out_dir=scratch)
    assert_same_rows(report, duck_for(root), backfill.STORED_HISTORY_GAPS_SQL, ["uwi"])
    rows = {r["uwi"]: r for r in report.collect()}
    assert all(r["source_cycles"] - r["missing"] == r["stored_cycles"] - r["extra"] for r in rows.values())
    files = glob.glob(f"{scratch}/landing/*.csv")
    with_holes = {uwi for uwi, r in rows.items() if r["missing"]}
    assert {os.path.basename(f)[:-4] for f in files} == with_holes
    if files:
        landed = read_extract_files(spark, files).select("uwi", "starttime").distinct().groupBy("uwi").count()
        assert {r["uwi"]: r["count"] for r in landed.collect()} == {uwi: rows[uwi]["missing"] for uwi in with_holes}


def test_a_hole_between_stored_cycles(spark, sf001):
    """Made-up cycles at 0, 1, 2 and 3 o'clock; 0 and 2 are stored, beside an impossible time. Only 1 o'clock is missing."""
    names = [f.name for f in CYCLE_CALC_SCHEMA.fields]
    like = read_table(spark, sf001, "cycle_calc").where(f"is_partial_cycle = 0 AND {CLOSE_TRIGGER} IS NOT NULL").first()
    times = [like["start_time"].replace(year=2024, month=1, day=1, hour=h, minute=0, second=0, microsecond=h) for h in range(4)]
    cycles = spark.createDataFrame([tuple({**like.asDict(), "start_time": t}[n] for n in names) for t in times + times[1:2]],
                                   CYCLE_CALC_SCHEMA)
    wells = spark.createDataFrame([(like["wellbore_id"], "w", "n", None)], "wellbore_id {}, uwi string, wellname string, "
                                  "spud_date string".format(dict(cycles.dtypes)["wellbore_id"]))
    stored = extract_rows(spark, [cycle("w", 0), cycle("w", 2), cycle("w", 2), cycle("w", 5, starttime="2024-02-30 00:00:00")])
    compared = gaps.compare_with_source(stored, cycles, wells)
    row = gaps.gap_report(compared).first()
    assert tuple(row)[1:5] == (3, 3, 1, 1) and row["first_missing"] == row["last_missing"] == times[1].replace(microsecond=0)
    landed = gaps.rows_to_land(gaps.missing_cycles(compared), cycles, wells, read_table(spark, sf001, "downhole_sections").limit(0))
    assert [r["starttime"] for r in landed.collect()] == ["2024-01-01 01:00:00"] * 2
    assert gaps.gap_report(gaps.compare_with_source(stored.limit(0), cycles, wells)).count() == 0
