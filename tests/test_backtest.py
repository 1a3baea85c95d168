"""The monthly backtest against errors computed row by row, and its laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftwise.operators import backtest
from liftwise.operators.examples import LAST_START
from liftwise.plans.prepare import examples_of
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def wide(spark):
    return examples_of(spark, tables_dir("sf0.01")).persist()


def test_errors_equal_those_of_single_predictions(wide):
    got = backtest.monthly_backtest(wide, 300).collect()
    rows = [(r["month"], r["known"], np.array(r["z"])) for r in backtest.backtest_inputs(wide).collect()]
    assert len(rows) == wide.count() and len(got) > 2
    for row in (got[0], got[-1]):
        past = [r for r in rows if r[0] < row["month"]]
        now = [r for r in rows if r[0] == row["month"]]
        assert (row["train_examples"], row["test_examples"]) == (len(past), len(now))
        for k, label in enumerate(backtest.LABELS):
            y = backtest.INPUTS + k
            train = np.array([z for _, known, z in past if known and z[y]])
            test = np.array([z for _, known, z in now if known and z[y]])
            weights = backtest.fitted_weights(train.T @ train, k)
            assert math.isclose(row[f"{label}_mse"], np.mean((test @ weights) ** 2), rel_tol=1e-5)
            naive = np.mean((test[:, y] - test[:, backtest.PREVIOUS[label]]) ** 2)
            assert math.isclose(row[f"naive_{label}_mse"], naive, rel_tol=1e-9)


def test_previous_labels_are_those_of_the_same_well(wide):
    labels = {(r["uwi"], r["step"]): r["rate"] for r in wide.select("uwi", "step", "rate").collect()}
    pairs = sorted((labels[well, step - 1], rate) for (well, step), rate in labels.items() if step)
    z = backtest.backtest_inputs(wide).filter("known").select("z").collect()
    assert sorted((r["z"][backtest.PREVIOUS["rate"]], r["z"][backtest.INPUTS]) for r in z) == pairs


def test_later_months_change_no_row(wide):
    whole = backtest.monthly_backtest(wide, 300).collect()
    until = whole[len(whole) // 2]["month"]
    cut = backtest.monthly_backtest(wide.filter(F.col(LAST_START) < str(until)), 300).collect()
    assert len(cut) == len(whole) // 2
    for early, row in zip(cut, whole):
        assert early["month"] == row["month"] and np.allclose(early[1:], row[1:], rtol=1e-6)


def test_no_examples_give_no_rows(wide):
    assert backtest.monthly_backtest(wide.limit(0)).collect() == []
