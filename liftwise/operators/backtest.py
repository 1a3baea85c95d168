"""Monthly backtest of the value model: refit on the past, predict the month ahead.

A linear model and its squared error both follow from sums of products of
inputs and labels. Those sums are taken once per calendar month, in one pass
over the examples; adding up the months before one gives its training set, so no
month is read twice however often the model is refitted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from liftwise.operators.examples import FEATURE_ARRAY, LAST_START, STEP, feature
from liftwise.operators.merge import TIME_PATTERN
from liftwise.operators.well_state import HISTORY_COLUMNS, HISTORY_NAMES, HISTORY_SPAN, log_scale, with_history
from liftwise.schema import FEATURES, NEXT_CLOSE, NEXT_OPEN

LABELS = ("rate", "speed")
MIN_TRAIN_EXAMPLES = 1000
# Ridge penalty on standardized inputs, as a share of their variance.
PENALTY = 0.1
# Least spread by which an input is standardized. An input that hardly varied so far thus gets hardly any
# weight, and a new well where it differs is not predicted far outside the range.
LEAST_SPREAD = 1.0

# Columns of the summed products: a constant, each label one step earlier, its recent mean, the other inputs, the labels.
PREVIOUS = {"rate": 1, "speed": 2}
INPUTS = 1 + 2 * len(LABELS) + len(FEATURES) + 2 + len(HISTORY_NAMES)
WIDTH = INPUTS + len(LABELS)

BACKTEST_SCHEMA = (
    "month date, train_examples long, test_examples long, rate_mse double, speed_mse double, "
    "first_rate_mse double, first_speed_mse double, naive_rate_mse double, naive_speed_mse double")


def _earlier_labels(w: WindowSpec) -> list:
    """Each label one step earlier, and its mean over the recent steps where it is known."""
    span = w.rowsBetween(-HISTORY_SPAN, -1)
    return [*(F.lag(label).over(w).alias(f"last_{label}") for label in LABELS),
            *(F.avg(F.when(F.col(label) != 0, F.col(label))).over(span).alias(f"mean_{label}") for label in LABELS)]


def backtest_inputs(wide: DataFrame) -> DataFrame:
    """month, known (whether an earlier example exists) and ``z``, the values whose products are summed.

    The month is that of the last cycle an example uses. Features and their
    history are on a log scale, so that a false reading weighs little.
    """
    hist = with_history(wide, also=_earlier_labels)
    history = [F.coalesce(name, feature(c)) for c in HISTORY_COLUMNS for name in HISTORY_NAMES
               if name.startswith(f"{c}_")]
    others = F.transform(F.concat(FEATURE_ARRAY, F.array(NEXT_CLOSE, NEXT_OPEN, *history)), log_scale)
    earlier = [F.coalesce(f"last_{label}", F.lit(0.0)) for label in LABELS]
    means = [F.coalesce(f"mean_{label}", f"last_{label}", F.lit(0.0)) for label in LABELS]
    month = F.trunc(F.try_to_timestamp(LAST_START, F.lit(TIME_PATTERN)).cast("date"), "month")
    return hist.select(month.alias("month"), (F.col(STEP) > 0).alias("known"), F.concat(
        F.array(F.lit(1.0), *earlier, *means), others, F.array(*LABELS)).alias("z")).filter(F.col("month").isNotNull())


def monthly_products(inputs: DataFrame) -> DataFrame:
    """month, place and values: row ``place`` of the month's summed products, those of each label below each other.

    A label's products leave out examples where it is 0 or that have no earlier
    example. The row after the last has the number of all examples. A task sends
    one row per month and place, so a month with many examples is no larger.
    """
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict = {}
        for batch in batches:
            z = batch.column(2).flatten().to_numpy().reshape(len(batch), WIDTH)
            known = batch.column(1).to_numpy(zero_copy_only=False)
            days = batch.column(0).cast(pa.int32()).to_numpy()
            for day in np.unique(days):
                total = totals.setdefault(int(day), np.zeros((len(LABELS) * WIDTH + 1, WIDTH)))
                total[-1, 0] += (days == day).sum()
                for k in range(len(LABELS)):
                    own = z[(days == day) & known & (z[:, INPUTS + k] != 0)]
                    total[k * WIDTH:(k + 1) * WIDTH] += own.T @ own
        for day, total in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([day] * len(total), pa.int32()).cast(pa.date32()), pa.array(range(len(total)), pa.int32()),
                 pa.array(list(total), pa.list_(pa.float64()))], ["month", "place", "values"])

    def added(key: tuple, rows: pa.Table) -> pa.Table:
        values = rows.column("values").combine_chunks().flatten().to_numpy().reshape(len(rows), WIDTH)
        return pa.table({"month": pa.array([key[0].as_py()], pa.date32()), "place": pa.array([key[1].as_py()], pa.int32()),
                         "values": pa.array([values.sum(axis=0)], pa.list_(pa.float64()))})

    schema = "month date, place int, values array<double>"
    return inputs.mapInArrow(summed, schema).groupBy("month", "place").applyInArrow(added, schema)


def fitted_weights(products: np.ndarray, label: int) -> np.ndarray:
    """Weights over all columns whose product with a row is prediction minus label; without examples it predicts 0."""
    weights = np.zeros(WIDTH)
    weights[INPUTS + label] = -1
    n = products[0, 0]
    if n:
        mean = products[0] / n
        spread = products / n - np.outer(mean, mean)
        scale = np.sqrt(np.maximum(np.diag(spread)[1:INPUTS], LEAST_SPREAD ** 2))
        inner = spread[1:INPUTS, 1:INPUTS] / np.outer(scale, scale) + PENALTY * np.eye(len(scale))
        weights[1:INPUTS] = np.linalg.solve(inner, spread[1:INPUTS, INPUTS + label] / scale) / scale
        weights[0] = mean[INPUTS + label] - weights[1:INPUTS] @ mean[1:INPUTS]
    return weights


def mean_error(products: np.ndarray, weights: np.ndarray) -> float:
    """Mean squared error over the examples in ``products``, 0 without any."""
    n = products[0, 0]
    return float(max(weights @ products @ weights, 0.0) / n) if n else 0.0


def monthly_backtest(wide: DataFrame, min_train: int = MIN_TRAIN_EXAMPLES) -> DataFrame:
    """One row per month with examples and at least ``min_train`` examples before it.

    Columns: month, train_examples, test_examples, and the squared errors of rate
    and speed by the model of all earlier months, by the first such model
    (``first_``) and by repeating the well's label of one step earlier
    (``naive_``). The driver holds one small matrix per month and label.
    """
    months: dict = {}
    for month, place, values in monthly_products(backtest_inputs(wide)).toLocalIterator():
        months.setdefault(month, np.zeros((len(LABELS) * WIDTH + 1, WIDTH)))[place] = values
    naive = np.zeros((len(LABELS), WIDTH))
    for k, label in enumerate(LABELS):
        naive[k, PREVIOUS[label]], naive[k, INPUTS + k] = 1, -1
    past, first, rows = np.zeros((len(LABELS) * WIDTH + 1, WIDTH)), None, []
    for month in sorted(months):
        now = months[month]
        if past[-1, 0] >= min_train:
            parts = [slice(k * WIDTH, (k + 1) * WIDTH) for k in range(len(LABELS))]
            refitted = [fitted_weights(past[part], k) for k, part in enumerate(parts)]
            first = first or refitted
            errors = [mean_error(now[part], weights[k]) for weights in (refitted, first, naive)
                      for k, part in enumerate(parts)]
            rows.append((month, int(past[-1, 0]), int(now[-1, 0]), *errors))
        past = past + now
    return wide.sparkSession.createDataFrame(rows, BACKTEST_SCHEMA)
