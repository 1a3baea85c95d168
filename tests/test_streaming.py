"""Streaming jobs: split input, file-at-a-time batches, a restart and a duplicated file."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F

from liftwise.schema import CYCLE_CALC_SCHEMA
from liftwise.plans import streams
from liftwise.sources.tables import read_table, table_path
from liftwise.streaming import cycles as cs
from tests.conftest import assert_same_rows, duck_for


def _split_parquet(df, folder, parts):
    """Write ``df`` as ``parts`` parquet files in ``folder`` (a file per part), returning their paths."""
    staged = os.path.join(folder, "_staged")
    df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts))).repartition(
        parts, "_part").drop("_part").write.parquet(staged)
    return sorted(os.path.join(staged, f) for f in os.listdir(staged) if f.endswith(".parquet"))


def _deliver(files, inbox, names):
    os.makedirs(inbox, exist_ok=True)
    for src, name in zip(files, names):
        shutil.copy(src, os.path.join(inbox, name))


def test_daily_totals_survive_restart_and_repeats(spark, odd, scratch):
    cycles = read_table(spark, odd, "cycle_calc")
    files = _split_parquet(cycles, scratch, 4)
    inbox = os.path.join(scratch, "inbox")
    state, ck = os.path.join(scratch, "state"), os.path.join(scratch, "ck")
    _deliver(files[:2], inbox, ["p0.parquet", "p1.parquet"])
    cs.start_daily_totals(cs.cycle_stream(spark, inbox, 1), state, ck).awaitTermination()
    # The last file arrives twice, under a second name too.
    _deliver(files[2:] + files[-1:], inbox, ["p2.parquet", "p3.parquet", "p3_again.parquet"])
    cs.start_daily_totals(cs.cycle_stream(spark, inbox, 1), state, ck).awaitTermination()
    assert_same_rows(cs.read_daily_totals(spark, state), duck_for(odd),
                     streams.STREAMING_FLEET_DAILY_TOTALS_SQL, ["date_calc"])


def test_daily_totals_write_a_file_per_bucket_not_per_task(spark, scratch):
    """Made-up cycles of 20 days in 40 files, so that many tasks have rows of each day."""
    inbox, state = os.path.join(scratch, "inbox"), os.path.join(scratch, "state")
    days = F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 20).cast("int"))
    made = {"wellbore_id": F.col("id") % 7, "cycle_index": F.col("id"), "date_calc": days, "gas_per_cycle": F.lit(1.0),
            "start_time": days.cast("timestamp_ntz"), "is_partial_cycle": F.lit(0)}
    spark.range(4000).repartition(40).select(*(made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                                               for f in CYCLE_CALC_SCHEMA)).write.parquet(inbox)
    cs.start_daily_totals(cs.cycle_stream(spark, inbox), state, os.path.join(scratch, "ck")).awaitTermination()
    files = [name for _, _, names in os.walk(os.path.join(state, "rows")) for name in names if name.startswith("part-")]
    assert len(files) <= 2 * 20
    totals = cs.read_daily_totals(spark, state).collect()
    assert len(totals) == 20 and {(r["rows"], r["cycles"], r["wells"], r["gas_mcf"]) for r in totals} == {(200, 200, 7, 200.0)}


def test_latest_settings_survive_restart(spark, odd, scratch):
    cycles = read_table(spark, odd, "cycle_calc")
    files = _split_parquet(cycles, scratch, 3)
    inbox = os.path.join(scratch, "inbox")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    # Files arrive newest-first in name order, so later batches carry older rows.
    _deliver(files[2:], inbox, ["a.parquet"])
    cs.start_latest_settings(cs.cycle_stream(spark, inbox, 1), out, ck).awaitTermination()
    _deliver(files[:2], inbox, ["b.parquet", "c.parquet"])
    cs.start_latest_settings(cs.cycle_stream(spark, inbox, 1), out, ck).awaitTermination()
    assert_same_rows(cs.read_latest_settings(spark, out), duck_for(odd),
                     streams.STREAMING_LAST_SETTINGS_SQL, ["wellbore_id"])


def test_registered_stream_reads_the_table(spark, sf001, scratch):
    totals = streams.streaming_fleet_daily_totals(spark, sf001, out_dir=scratch)
    assert_same_rows(totals, duck_for(sf001), streams.STREAMING_FLEET_DAILY_TOTALS_SQL, ["date_calc"])
    assert table_path(sf001, "cycle_calc").endswith("cycle_calc.parquet")


def test_last_settings_without_complete_cycles_are_empty(spark, scratch):
    root = os.path.join(scratch, "tables")
    spark.createDataFrame([], CYCLE_CALC_SCHEMA).write.parquet(os.path.join(root, "cycle_calc.parquet"))
    assert streams.streaming_last_settings(spark, root, out_dir=os.path.join(scratch, "out")).count() == 0
