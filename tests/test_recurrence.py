"""The recurrent value model: states by blocks, errors on wells held back, and its use as a sequence model."""

from __future__ import annotations

import numpy as np
import pytest

from liftwise.operators import recurrence
from liftwise.plans.prepare import examples_of
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def examples(spark):
    return examples_of(spark, tables_dir("sf0.1")).where("examples >= 1000").cache()


def test_blocks_give_the_states_of_one_pass(spark, examples):
    """With blocks of 800 examples a well is cut into several; one pass over the whole well gives the same."""
    layer = recurrence.RecurrentLayer(weight=0.05)
    assert layer.warm_up < 800
    got = recurrence.recurrent_inputs(examples, layer, block_size=800).toPandas().sort_values(["uwi", "step"])
    wells = examples.select("uwi", "step", recurrence.inputs_array().alias("x")).toPandas().sort_values(["uwi", "step"])
    assert len(got) == len(wells) and wells.groupby("uwi").size().max() > 1600
    for uwi, rows in wells.groupby("uwi"):
        usual, found, _ = layer.run(None, np.vstack(rows["x"]))
        mine = got[got["uwi"] == uwi]
        assert np.allclose(mine[list(recurrence.EXPECTED)], usual, rtol=1e-9, atol=1e-6)
        assert np.allclose(mine[list(recurrence.INPUTS)], found, rtol=0, atol=1e-6)


def test_later_examples_change_nothing():
    layer = recurrence.RecurrentLayer()
    rows = np.random.default_rng(1).normal(50, 9, size=(300, 79))
    whole, first = layer.run(None, rows), layer.run(None, rows[:120])
    rest = layer.run(first[2], rows[120:])
    for i in (0, 1):
        assert np.allclose(whole[i], np.vstack([first[i], rest[i]]), rtol=0, atol=1e-12)
