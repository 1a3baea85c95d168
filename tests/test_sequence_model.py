"""A caller's sequence model: predictions over whole histories, and the search that starts from its state."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from liftwise.operators import caller_model
from liftwise.plans import recommend
from liftwise.plans.prepare import examples_of
from liftwise.schema import EXAMPLE_FEATURES


def running_totals() -> caller_model.SequenceModel:
    class Total:
        """Rate is the sum of all shut-in times so far, and speed the number of examples."""

        def run(self, state, inputs):
            total, count = state or (0.0, 0)
            totals = total + np.cumsum(inputs[:, EXAMPLE_FEATURES.index("shutin_length")])
            counts = count + np.arange(1, len(inputs) + 1)
            return totals, counts.astype(float), (float(totals[-1]), int(counts[-1]))

    return Total()


@pytest.fixture(scope="module")
def histories(spark, sf001) -> dict[str, list]:
    """Every well's examples in order, as 79 values each."""
    found = {}
    rows = examples_of(spark, sf001).select("uwi", "step", F.concat("f", F.array("next_close", "next_open"))).collect()
    for uwi, _, values in sorted(rows):
        found.setdefault(uwi, []).append(values)
    return found


def plain_means(values: list[float]) -> list[float]:
    means = [values[0]]
    for v in values[1:]:
        means.append(0.999 * means[-1] + 0.001 * v)
    return means


def test_scores_equal_one_pass_over_the_history(spark, sf001, histories):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {(r["uwi"], r["step"]): r for r in recommend.sequence_model_scores(spark, sf001).collect()}
        totals = {(r["uwi"], r["step"]): r for r in recommend.sequence_model_scores(spark, sf001, running_totals()).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(totals) == sum(map(len, histories.values()))
    places = [EXAMPLE_FEATURES.index(c) for c in ("gas_per_cycle", "plunger_speed", "next_close", "next_open")]
    for uwi, rows in histories.items():
        gas, speed, close, opening = ([row[p] for row in rows] for p in places)
        means = zip(*map(plain_means, (gas, speed, close, opening)))
        for step, (g, s, c, o) in enumerate(means):
            c, o = close[step] - c, opening[step] - o
            want = [10 * g + 0.05 * c - 0.0025 * c * c + 0.1 * o - 0.0025 * o * o, s + o - 2 * c]
            assert np.allclose([got[uwi, step]["pred_rate"], got[uwi, step]["pred_speed"]], want, rtol=1e-9, atol=1e-9)
            assert totals[uwi, step]["pred_speed"] == step + 1


def test_search_starts_from_the_whole_history(spark, sf001, histories):
    got = recommend.sequence_model_policy_search(spark, sf001, min_steps=1).orderBy("uwi", "iteration").collect()
    floors = {r["uwi"]: r["speed_floor"] for r in recommend.ws.well_tails(examples_of(spark, sf001), 1).collect()}
    assert len(got) == 5 * len(floors)
    model, place = caller_model.RunningMeansModel(), caller_model.CONTROLS
    for first, second in zip(got[::5], got[1::5]):
        rows = np.array(histories[first["uwi"]], float)

        def loss(close: float, opening: float) -> float:
            rows[-1, place] = close, opening
            rate, speed, _ = model.run(None, rows)
            return min(speed[-1] - floors[first["uwi"]], 0) ** 2 - rate[-1]

        at = tuple(rows[-1, place])
        assert (first["close"], first["open"]) == at and np.isclose(first["loss"], loss(*at))
        slope = [(loss(at[0] + d, at[1] + e) - loss(at[0] - d, at[1] - e)) / 2e-3 for d, e in ((1e-3, 0), (0, 1e-3))]
        assert np.allclose([second["close"], second["open"]], np.array(at) - np.clip(100 * np.array(slope), -2, 2), atol=1e-3)
