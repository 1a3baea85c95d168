"""A recurrent value model: a fixed recurrence over each well's examples and a ridge fit on its states.

The recurrence keeps running means and spreads of a well's inputs and outcomes, and
units that mix each example's distance from those means with their own last values.
It compares a well only with itself, so nothing is learned before the fit. It forgets: after ``RecurrentLayer.warm_up`` examples nothing is left of where it began.
A long well is therefore cut into blocks that start that many examples early, so
that a block is one task's work and no task reads a whole well.

A model predicts the well's usual rate and speed plus a fitted difference. It reads
a well as any other sequence model does, so scoring and the settings search take it.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwise.operators import fitting
from liftwise.operators.caller_model import CONTROLS, PLACE, inputs_array, stretches
from liftwise.operators.examples import LABEL_RANGE, SECONDS_PER_DAY, STEP
from liftwise.operators.sequence import BLOCK, DEFAULT_BLOCK_SIZE, OWN, POS, block_window
from liftwise.schema import EXAMPLE_FEATURES

# The recurrence runs in Python workers that need only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNITS = 64
# Distances from the running means count up to this many standard deviations, and a
# standard deviation is at least this share of the mean's size (plus 1).
MAX_DISTANCE = 5.0
LEAST_SPREAD = 0.001
# What a block's start may leave in its states, as a share of the values' size.
FORGOTTEN = 1e-16

INPUTS = tuple([f"{name}_distance" for name in EXAMPLE_FEATURES] + ["close_squared", "open_squared", "close_by_open"]
               + [f"unit_{i}" for i in range(UNITS)])
EXPECTED = tuple(f"expected_{label}" for label in fitting.LABELS)

State = tuple[int, np.ndarray, np.ndarray, np.ndarray]


@dataclass
class RecurrentLayer:
    """The fixed recurrence.

    Each example counts ``weight`` in the running means; before there are 1 / ``weight`` examples they are plain means.
    """

    weight: float = 0.01
    seed: int = 42

    @property
    def warm_up(self) -> int:
        """Examples after which nothing is left of the state before them."""
        return math.ceil(math.log(FORGOTTEN) / math.log(1 - self.weight))

    @cached_property
    def weights(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Weights of inputs and last values, offsets, and how far each unit moves per example.

        The weights of a unit's last values add up to a half, so differences between two states shrink.
        """
        draw = np.random.default_rng(self.seed)
        inward = draw.normal(size=(len(EXAMPLE_FEATURES), UNITS)) / math.sqrt(len(EXAMPLE_FEATURES))
        between = draw.normal(size=(UNITS, UNITS))
        return (inward, between / (2 * np.abs(between).sum(axis=0)), 0.2 * draw.normal(size=UNITS),
                np.geomspace(1, 0.1, UNITS))

    def run(self, state: State | None, inputs: np.ndarray, seen: int = 0) -> tuple[np.ndarray, np.ndarray, State]:
        """Usual outcomes and ``INPUTS`` at each row of ``inputs``, and the state after them.

        Without a state the well's first ``seen`` examples are left out.
        """
        values = np.column_stack([inputs, own_outcomes(inputs)])
        seen, mean, variance, units = state or (seen, values[0], np.zeros(values.shape[1]), np.zeros(UNITS))
        means, spreads = np.empty_like(values), np.empty_like(values)
        for i, move in enumerate(np.maximum(self.weight, 1 / np.arange(seen + 1, seen + len(values) + 1))):
            off = values[i] - mean
            mean = means[i] = mean + move * off
            variance = spreads[i] = (1 - move) * (variance + move * off ** 2)
        spreads = np.maximum(np.sqrt(spreads), LEAST_SPREAD * (1 + np.abs(means)))
        width = inputs.shape[1]
        distance = np.clip((values - means) / spreads, -MAX_DISTANCE, MAX_DISTANCE)[:, :width]
        inward, between, offsets, speeds = self.weights
        drive = distance @ inward + offsets
        held = np.empty_like(drive)
        for i, row in enumerate(drive):
            units = held[i] = units + speeds * (np.tanh(row + units @ between) - units)
        close, opening = distance[:, CONTROLS].T
        found = np.column_stack([distance, close ** 2, opening ** 2, close * opening, held])
        return means[:, width:], found, (seen + len(values), mean.copy(), variance.copy(), units.copy())


def own_outcomes(inputs: np.ndarray) -> np.ndarray:
    """Gas rate and plunger speed of the examples' own cycles, in the range of the labels."""
    gas, flow, shutin, speed = (inputs[:, PLACE[name]] for name in (
        "gas_per_cycle", "flow_length", "shutin_length", "plunger_speed"))
    length = flow + shutin
    rate = np.divide(gas * SECONDS_PER_DAY, length, out=np.zeros(len(inputs)), where=length > 0)
    return np.clip(np.column_stack([rate, speed]), *LABEL_RANGE)


@dataclass
class RecurrentModel:
    """A fitted recurrent model, as a sequence model: per label a start value and the weights of ``INPUTS``."""

    layer: RecurrentLayer
    fitted: list[tuple[float, np.ndarray]]

    def run(self, state: State | None, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, State]:
        usual, found, state = self.layer.run(state, inputs)
        rate, speed = (usual[:, i] + start + found @ weights for i, (start, weights) in enumerate(self.fitted))
        return rate, speed, state


def recurrent_inputs(wide: DataFrame, layer: RecurrentLayer, carry: tuple[str, ...] = (),
                     block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """uwi, step, ``carry``, the usual outcomes and ``INPUTS`` of every example."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for rows, first, inputs in stretches(batches):
            usual, found, state = layer.run(None if first else state, inputs, rows.column(1)[0].as_py())
            ends = np.arange(0, found.size + 1, found.shape[1], dtype="int32")
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:3], *rows.columns[4:], *map(pa.array, usual.T), pa.ListArray.from_arrays(ends, found.ravel())],
                [*names[:3], *names[4:], *EXPECTED, "found"])

    spread, _ = block_window(wide.withColumn(POS, F.col(STEP)), "uwi", back=layer.warm_up, block_size=block_size)
    part = F.concat_ws("/", BLOCK, "uwi").alias("part")
    blocks = spread.select(part, STEP, OWN, inputs_array().alias("inputs"), "uwi", *carry)
    names = blocks.columns
    kept = blocks.drop("inputs")
    schema = ", ".join([*(f"`{name}` {kind}" for name, kind in kept.dtypes), *(f"{c} double" for c in EXPECTED),
                        "found array<double>"])
    done = blocks.repartition("part").sortWithinPartitions("part", STEP).mapInArrow(read, schema).where(OWN)
    return done.select("uwi", STEP, *carry, *EXPECTED, *(F.col("found")[i].alias(name) for i, name in enumerate(INPUTS)))


def saved_recurrent_model(spark: SparkSession, folder: str, kind: str = "best", run_id: int | None = None,
                          layer: RecurrentLayer = RecurrentLayer()) -> RecurrentModel | None:
    """The recurrent model that ``folder`` names last as ``kind`` ('latest' or 'best'), fitted on the states of ``layer``."""
    model = fitting.saved_model(spark, folder, kind, run_id)
    return RecurrentModel(layer, [fitting.line(model, label) for label in fitting.LABELS]) if model else None
