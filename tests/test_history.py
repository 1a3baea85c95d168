"""Summaries of a well's whole history, across blocks, against NumPy."""

from __future__ import annotations

import numpy as np

from liftwise.operators.examples import FEATURE_INDEX
from liftwise.operators.well_state import HISTORY_COLUMNS, with_whole_history
from liftwise.schema import FEATURES


def examples(spark, values: dict[str, list[float]]):
    rows = [(uwi, step, [v + i for i in range(len(FEATURES))]) for uwi, vs in values.items() for step, v in enumerate(vs)]
    return spark.createDataFrame(rows, "uwi string, step long, f array<double>")


def test_whole_history_matches_numpy(spark):
    values = {"a": np.random.default_rng(1).normal(50, 9, 40).tolist(), "b": [3.0], "c": [7.0]}
    got = {(r["uwi"], r["step"]): r for r in with_whole_history(examples(spark, values), block_size=7).collect()}
    assert len(got) == 42
    for (uwi, step), row in got.items():
        for c in HISTORY_COLUMNS:
            logs = np.log1p(np.array(values[uwi][:step + 1]) + FEATURE_INDEX[c])
            spread = logs[:-1].std() if step > 1 else 0.0
            want = np.clip((logs[-1] - logs[:-1].mean()) / spread, -5, 5) if spread else 0.0
            assert abs(row[f"{c}_standing"] - want) < 1e-5
