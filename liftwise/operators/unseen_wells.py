"""Errors of value models on wells that they were not fitted on.

A ridge fit follows from sums of products of inputs and labels. They are taken
once per fold, in one pass; adding up those of the other folds gives a fold's
training set, so no example is read again for each fold and round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftwise.operators import fitting, recurrence
from liftwise.operators.examples import BACK, EXAMPLES, STEP
from liftwise.operators.sequence import POS, SEQ_LEN, broadcast_small, with_positions
from liftwise.operators.value_model import error_report

FOLDS = 10


def well_folds(wide: DataFrame, seed: int = 42, min_steps: int = 1000, folds: int = FOLDS) -> DataFrame:
    """uwi and fold of the wells with ``min_steps`` examples, dealt in an order that depends only on seed and uwi.

    There are as many folds as wells if those are fewer, and no rows for a single well.
    """
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), "uwi"), 256).alias("order")
    wells = wide.where((F.col(EXAMPLES) >= min_steps) & (F.col(BACK) == 0)).select("uwi", order, F.lit(0).alias("fleet"))
    dealt = with_positions(wells, "fleet", ["order", "uwi"]).where(F.col(SEQ_LEN) > 1)
    return dealt.select("uwi", (F.col(POS) % F.least(F.col(SEQ_LEN), F.lit(folds))).cast("int").alias("fold"))


def fold_products(inputs: DataFrame) -> DataFrame:
    """fold, place and total: row ``place`` of the fold's summed products, as ``fitting.fit_products`` takes them.

    A task sends one row per fold and place, however many examples it reads.
    """
    labels = len(fitting.LABELS)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict = {}
        for batch in batches:
            if not len(batch):
                continue
            folds = batch.column(0).to_numpy()
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            width = values.shape[1]
            for fold in np.unique(folds):
                rows = values[folds == fold]
                total = totals.setdefault(int(fold), np.zeros((labels * width + 2, width)))
                total[-2] += rows.sum(axis=0)
                total[-1] += (rows ** 2).sum(axis=0)
                for k in range(labels):
                    own = rows[rows[:, width - labels + k] != 0]
                    total[k * width:(k + 1) * width] += own.T @ own
        for fold, total in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([fold] * len(total), pa.int32()), pa.array(range(len(total)), pa.int32()),
                 pa.array(list(total), pa.list_(pa.float64()))], ["fold", "place", "values"])

    # A label of NaN counts as little as one of 0.
    known = [F.when(F.isnan(label), 0.0).otherwise(F.coalesce(label, F.lit(0.0))) for label in fitting.LABELS]
    values = F.array(F.lit(1.0), *recurrence.INPUTS, *recurrence.EXPECTED, *known).alias("values")
    sums = inputs.select("fold", values).mapInArrow(summed, "fold int, place int, values array<double>")
    return sums.groupBy("fold", "place").agg(Summarizer.sum(array_to_vector("values")).alias("total"))


def models_of_other_folds(inputs: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per fold the start values and weights of both labels, fitted on all other folds.

    The driver holds one small matrix per fold and label.
    """
    found: dict = {}
    for fold, place, total in fold_products(inputs).collect():
        found.setdefault(fold, {})[place] = total.toArray()
    products = {fold: np.array([rows[place] for place in sorted(rows)]) for fold, rows in found.items()}
    models = {}
    for fold in products:
        others = sum(own for other, own in sorted(products.items()) if other != fold)
        fits = [fitting.fit_products(others, k) for k in range(len(fitting.LABELS))]
        models[fold] = np.array([start for start, _ in fits]), np.column_stack([weights for _, weights in fits])
    return models


def predicted(inputs: DataFrame, models: dict[int, tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """uwi, fold, step, the labels and their predictions by the model that ``models`` has for the fold."""
    names = ["uwi", "fold", STEP, *fitting.LABELS]
    preds = [f"pred_{label}" for label in fitting.LABELS]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            folds = batch.column(1).to_numpy()
            usual, values = (batch.column(i).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1) for i in (-2, -1))
            out = usual.copy()
            for fold in np.unique(folds):
                start, weights = models[int(fold)]
                out[folds == fold] += start + values[folds == fold] @ weights
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *map(pa.array, out.T)], [*names, *preds])

    rows = inputs.select(*names, F.array(*recurrence.EXPECTED).alias("usual"), F.array(*recurrence.INPUTS).alias("values"))
    schema = ", ".join([*(f"`{name}` {kind}" for name, kind in rows.dtypes[:-2]), *(f"{name} double" for name in preds)])
    return rows.mapInArrow(read, schema)


def unseen_well_errors(wide: DataFrame, path: str, seed: int = 42, min_steps: int = 1000) -> DataFrame:
    """Per well its errors by the models of the other folds, and by repeating its last outcome; its first example counts in none.

    The model inputs are written to ``path``, split by fold.
    """
    spark = wide.sparkSession
    rows = wide.join(broadcast_small(well_folds(wide, seed, min_steps)), "uwi")
    states = recurrence.recurrent_inputs(rows, recurrence.RecurrentLayer(), ("fold", *fitting.LABELS))
    states.write.partitionBy("fold").parquet(path)
    inputs = spark.read.schema(states.schema).parquet(path)
    labels = [F.col(label).alias(f"pred_{label}") for label in fitting.LABELS]
    last = inputs.select("uwi", (F.col(STEP) + 1).alias(STEP), *labels)
    return _errors(predicted(inputs, models_of_other_folds(inputs)),
                   inputs.select("uwi", "fold", STEP, *fitting.LABELS).join(last, ["uwi", STEP]))


def _errors(scored: DataFrame, naive: DataFrame) -> DataFrame:
    wells = scored.groupBy("uwi", "fold").agg(F.count(F.lit(1)).alias("examples"))
    own = error_report(scored.where(F.col(STEP) > 0), "uwi").select("uwi", "rate_mse", "speed_mse")
    plain = error_report(naive, "uwi").select(
        "uwi", F.col("rate_mse").alias("naive_rate_mse"), F.col("speed_mse").alias("naive_speed_mse"))
    return wells.join(own, "uwi").join(plain, "uwi")
