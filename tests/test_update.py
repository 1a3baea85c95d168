"""The whole update against its steps done one by one."""

from __future__ import annotations

import math
import re

from pyspark.sql import functions as F
from liftwise.operators import sequences as sq
from liftwise.operators.examples import (
    build_examples, examples_from, last_cycles, ordered_cycles)
from liftwise.operators.extract import latest_versions
from liftwise.operators.well_state import DIAGNOSTIC_FRAME, fleet_speed_floor, recent_diagnostics
from liftwise.plans import update
from liftwise.schema import FEATURES
from liftwise.sources.tables import read_table
from tests.conftest import norm


def test_latest_version_counts(spark):
    row = {"uwi": "w", "cycle_index": 1, "wellname": "n", "starttime": "t", **dict.fromkeys(FEATURES, 1.0)}
    versions = [("2024-01-01", 9.0), ("2024-01-02", None), ("2024-01-02", 2.0), ("2024-01-02", float("nan"))]
    schema = ", ".join(f"{c} {'double' if c in FEATURES else 'long' if c == 'cycle_index' else 'string'}" for c in row)
    rows = spark.createDataFrame([(*{**row, FEATURES[1]: v}.values(), day) for day, v in versions],
                                 schema + ", date_calc string").withColumn("start_time", F.lit("t"))
    last = latest_versions(rows).collect()
    assert len(last) == 1 and math.isnan(last[0][FEATURES[1]])


def test_cycles_are_ordered_once_for_snapshot_and_search(spark, odd):
    """Sequences are packed without another shuffle, and a well's last cycles are enough for its search."""
    stored = read_table(spark, odd, "extract_rows")
    cycles, examples = ordered_cycles(stored), build_examples(stored)
    packed = sq.chunk_blocks(examples_from(cycles, sq.CHUNK_STEPS))
    plan = packed._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(uwi#\d+, \w+#", plan)) == 1
    assert_same(packed, sq.chunk_examples(examples))
    recent = examples_from(last_cycles(cycles, DIAGNOSTIC_FRAME[1]))
    assert recent.count() == examples.where(F.col("back") <= DIAGNOSTIC_FRAME[1]).count() < examples.count()
    assert_same(fleet_speed_floor(recent, 1), fleet_speed_floor(examples, 1))
    assert_same(recent_diagnostics(recent, 1), recent_diagnostics(examples, 1))


def assert_same(got, want):
    def rows(frame):
        return sorted(repr(norm(tuple(row))) for row in frame.collect())
    assert rows(got) == rows(want) != []
