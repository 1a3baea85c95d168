"""Scoring and settings search through a sequence model that the caller supplies.

A model reads a well's examples in order and carries a state from one stretch to
the next, so a well may be of any length and memory is bounded by the stretch. A
well is read by one task, as its states build on each other. The search starts
from the state before a well's last example and moves that example's two
controls exactly as the search with stored terms does, with central differences.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftwise.operators.examples import BACK, FEATURE_ARRAY, STEP
from liftwise.schema import EXAMPLE_FEATURES, NEXT_CLOSE, NEXT_OPEN

# The search function and the models run in Python workers that need only
# NumPy, pandas and PyArrow, so this module is shipped by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEPS = 4
LEARNING_RATE = 100.0
MAX_STEP = 2.0
DIFF_STEP = 1e-3

PLACE = {name: i for i, name in enumerate(EXAMPLE_FEATURES)}
CONTROLS = [PLACE[NEXT_CLOSE], PLACE[NEXT_OPEN]]
MEANS_OF = [PLACE[name] for name in ("gas_per_cycle", "plunger_speed", NEXT_CLOSE, NEXT_OPEN)]
MEANS_AT_ONCE = 1000

SEARCH_SCHEMA = ("uwi string, iteration int, close double, open double, pred_rate double, pred_speed double, "
                 "loss double")


class SequenceModel(Protocol):
    """Predicts a well's next cycle from all its examples so far."""

    def run(self, state: Any, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, Any]:
        """Rate and speed at each row of ``inputs`` (a well's next examples, 79 values each), and the new state.

        ``state`` is what the call for the well's examples before returned, and None at its first.
        It must not be changed in place, and it must pickle.
        """


@dataclass
class TermsModel:
    """A value model given by its terms, which reads each example by itself: per target, factor names and coefficient."""

    terms: dict

    def run(self, state: None, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, None]:
        rate, speed = (sum((coefficient * np.prod(inputs[:, [PLACE[name] for name in factors]], axis=1)
                            for factors, coefficient in self.terms.get(target, [])), np.zeros(len(inputs)))
                       for target in ("rate", "speed"))
        return rate, speed, None


@dataclass
class RunningMeansModel:
    """Expects the well's usual rate and speed, and more or less as its controls differ from their usual values.

    Usual values are running means of gas, speed and both controls, in which each example counts ``weight``.
    """

    weight: float = 0.001

    def run(self, state: np.ndarray | None, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values = inputs[:, MEANS_OF]
        mean = values[0] if state is None else state
        means = np.empty_like(values)
        for low in range(0, len(values), MEANS_AT_ONCE):
            own = values[low:low + MEANS_AT_ONCE]
            kept = (1 - self.weight) ** np.arange(1, len(own) + 1)[:, None]
            means[low:low + len(own)] = kept * (mean + np.cumsum(self.weight * own / kept, axis=0))
            mean = means[low + len(own) - 1]
        gas, speed = means[:, 0], means[:, 1]
        close, opening = (values - means)[:, 2:].T
        rate = 10 * gas + 0.05 * close - 0.0025 * close ** 2 + 0.1 * opening - 0.0025 * opening ** 2
        return rate, speed + opening - 2 * close, mean.copy()


def inputs_array() -> Column:
    """An example's 79 inputs as one array."""
    return F.concat(FEATURE_ARRAY, F.array(NEXT_CLOSE, NEXT_OPEN))


def _in_order(wide: DataFrame) -> DataFrame:
    """Every well's examples in one partition, in order."""
    return wide.select("uwi", STEP, BACK, inputs_array().alias("inputs")).repartition("uwi").sortWithinPartitions("uwi", STEP)


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bool, np.ndarray]]:
    """Per batch and well the rows, whether the well begins with them, and their inputs.

    The first column tells wells (or other stretches of rows) apart, and the fourth holds the inputs.
    """
    before = None
    for batch in batches:
        if not len(batch):
            continue
        wells = batch.column(0).to_numpy(zero_copy_only=False)
        inputs = batch.column(3).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
        edges = [0, *(np.flatnonzero(wells[1:] != wells[:-1]) + 1), len(batch)]
        for low, high in zip(edges[:-1], edges[1:]):
            yield batch.slice(low, high - low), wells[low] != before, inputs[low:high]
            before = wells[low]


def score_with_model(wide: DataFrame, model: SequenceModel) -> DataFrame:
    """uwi, step, pred_rate and pred_speed of every example, as one pass over its well's whole history gives them."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for rows, first, inputs in stretches(batches):
            rate, speed, state = model.run(None if first else state, inputs)
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(rate), pa.array(speed)],
                                             ["uwi", "step", "pred_rate", "pred_speed"])

    return _in_order(wide).mapInArrow(scored, "uwi string, step long, pred_rate double, pred_speed double")


def last_states(wide: DataFrame, model: SequenceModel) -> DataFrame:
    """uwi, the model's state before the well's last example (pickled), and that example's inputs."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for rows, first, inputs in stretches(batches):
            state = None if first else state
            last = rows.column(2)[len(rows) - 1].as_py() == 0
            earlier = inputs[:-1] if last else inputs
            if len(earlier):
                state = model.run(state, earlier)[2]
            if last:
                yield pa.RecordBatch.from_arrays([rows.column(0)[:1], pa.array([pickle.dumps(state)]), pa.array([inputs[-1]])],
                                                 ["uwi", "state", "inputs"])

    return _in_order(wide).mapInArrow(found, "uwi string, state binary, inputs array<double>")


def search_with_model(wide: DataFrame, floors: DataFrame, model: SequenceModel, steps: int = STEPS) -> DataFrame:
    """Per well in ``floors`` (uwi, speed_floor): iterates 0..steps of the search through ``model``."""
    def iterates(uwi: str, floor: float, state: Any, inputs: np.ndarray) -> Iterator[tuple]:
        def evaluate(controls: np.ndarray) -> tuple[float, float, float]:
            tried = inputs.copy()
            tried[CONTROLS] = controls
            rate, speed, _ = model.run(state, tried[None])
            return float(rate[0]), float(speed[0]), float(min(speed[0] - floor, 0.0) ** 2 - rate[0])

        controls = inputs[CONTROLS]
        for i in range(steps + 1):
            yield uwi, i, *controls, *evaluate(controls)
            slope = np.array([evaluate(controls + move)[2] - evaluate(controls - move)[2]
                              for move in DIFF_STEP * np.eye(2)]) / (2 * DIFF_STEP)
            controls = controls - np.clip(LEARNING_RATE * slope, -MAX_STEP, MAX_STEP)

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for wells in batches:
            yield pd.DataFrame([row for well in wells.itertuples() for row in iterates(
                well.uwi, well.speed_floor, pickle.loads(well.state), np.array(well.inputs, float))],
                columns=["uwi", "iteration", "close", "open", "pred_rate", "pred_speed", "loss"])

    wells = last_states(wide, model).join(floors.select("uwi", "speed_floor"), "uwi")
    return wells.mapInPandas(searched, SEARCH_SCHEMA)
