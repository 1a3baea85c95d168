"""The loss monitor with a fixed clock, against a direct pandas computation."""

from __future__ import annotations

import datetime as dt
import math

from liftwise.operators.training_log import loss_monitor
from liftwise.sources.tables import read_table
from tests.conftest import tables_dir


def test_loss_monitor_matches_pandas(spark):
    now = dt.datetime(2024, 7, 1, 12, 0, 0)
    for folder in ("sf0.01", "odd"):
        log = read_table(spark, tables_dir(folder), "training_log")
        got = {(r["run_id"], r["recency"]): r for r in loss_monitor(log, now).collect()}
        pdf = log.dropDuplicates().toPandas()
        want = {}
        for run, g in pdf.groupby("run_id"):
            g = g.sort_values(["logged_at", "epoch"], ascending=False).head(5)
            last = g["logged_at"].max()
            for k, (_, row) in enumerate(g.iterrows(), start=1):
                want[(run, k)] = (row["epoch"], (now - last.to_pydatetime()).total_seconds() / 60.0)
        assert set(got) == set(want)
        for key, (epoch, minutes) in want.items():
            assert got[key]["epoch"] == epoch
            assert math.isclose(got[key]["minutes_since_update"], minutes, rel_tol=1e-9)
