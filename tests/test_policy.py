"""Masked errors, the policy search with fixed coefficients, and its derivatives."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from liftwise.operators import policy
from liftwise.operators import value_model as vm
from liftwise.operators.caller_model import TermsModel
from liftwise.schema import FEATURES


def test_masked_errors(spark):
    scored = spark.createDataFrame(
        [(96.0, 740.0, 100.0, 750.0), (0.0, 2000.0, 50.0, 1990.0), (2000.0, 760.0, 1990.0, 760.0)],
        "rate double, speed double, pred_rate double, pred_speed double")
    r = vm.error_report(scored).collect()[0]
    assert math.isclose(r["rate_mse"], 58.0)
    assert math.isclose(r["speed_mse"], 200.0 / 3)
    assert math.isclose(r["pooled_mse"], 63.2)
    zeros = scored.withColumn("rate", F.lit(0.0)).withColumn("speed", F.lit(0.0))
    z = vm.error_report(zeros).collect()[0]
    assert (z["rate_mse"], z["speed_mse"], z["pooled_mse"]) == (0.0, 0.0, 0.0)


def linear_model(s0: float) -> vm.PolyModel:
    """rate = 100 + 0.01 dclose + 0.05 dopen and speed = s0 - 2 dclose + dopen around (100, 50)."""
    return vm.PolyModel(0, {
        "rate": [((), 100.0 - 0.01 * 100 - 0.05 * 50), (("next_close",), 0.01), (("next_open",), 0.05)],
        "speed": [((), s0 + 2 * 100 - 50), (("next_close",), -2.0), (("next_open",), 1.0)],
    })


def start_state(spark, floor=700.0):
    features = [45000.0 if c == "fdt" else 0.0 for c in FEATURES]
    return spark.createDataFrame(
        [("w", floor, 0.0, 0.0, 0.0, 0.0, 0.0, (100.0, 50.0, features))],
        "uwi string, speed_floor double, mean_rate double, mean_speed double, avg_excess_off_time double,"
        " si_time_std double, avg_vent_seconds double,"
        " last struct<next_close:double, next_open:double, f:array<double>>")


def test_search_worked_cases(spark):
    for s0, path, rate, speed in (
            (760.0, [(101, 52), (102, 54), (103, 56), (104, 58)], 100.44, 760.0),
            (690.0, [(98, 52), (96, 54), (97, 56), (98, 58)], 100.38, 702.0)):
        its = policy.search_from(start_state(spark), linear_model(s0))
        rows = policy.policy_search(its).orderBy("iteration").collect()
        assert [(r["close"], r["open"]) for r in rows[1:]] == [tuple(map(float, p)) for p in path]
        assert math.isclose(rows[-1]["pred_rate"], rate) and math.isclose(rows[-1]["pred_speed"], speed)
        report = policy.recommendations(its).collect()[0]
        assert math.isclose(report["policy_loss"], -rate)
        assert math.isclose(report["diff_cr_pct_end_flow"], path[-1][0] - 100)
        assert abs(report["diff_csg_minus_line"]) <= 8


def test_gradient_matches_finite_differences(spark):
    model = vm.PolyModel(0, {
        "rate": [((), 10.0), (("next_close", "next_close"), -0.004), (("next_close", "next_open"), 0.001),
                 (("fdt",), -0.0008), (("next_open", "fdt"), 0.00001)],
        "speed": [((), 900.0), (("next_close",), -2.0), (("next_open", "next_open"), -0.001)],
    })
    its = policy.search_from(start_state(spark, floor=800.0), model)
    row = its.collect()[0]
    h = 1e-4

    def loss_at(c, o, t):
        env = {"next_close": c, "next_open": o, "fdt": t}

        def ev(target):
            total = 0.0
            for fs, coef in model.terms[target]:
                v = coef
                for f in fs:
                    v *= env[f]
                total += v
            return total
        r, s = ev("rate"), ev("speed")
        return -r + min(s - 800.0, 0.0) ** 2

    c, o, t = 100.0, 50.0, 45000.0
    assert math.isclose(row["gc0"], (loss_at(c + h, o, t) - loss_at(c - h, o, t)) / (2 * h), rel_tol=1e-5)
    assert math.isclose(row["go0"], (loss_at(c, o + h, t) - loss_at(c, o - h, t)) / (2 * h), rel_tol=1e-5)
    assert math.isclose(row["gt0"], (loss_at(c, o, t + h) - loss_at(c, o, t - h)) / (2 * h), rel_tol=1e-4)


def test_unknown_term_is_an_error(spark):
    terms = spark.createDataFrame(
        [(1, "rate", "no_such_column", 1.0)], "model_id long, target string, term string, coefficient double"
    ).withColumn("saved_at", F.current_timestamp())
    try:
        vm.load_model(terms)
    except ValueError as e:
        assert "no_such_column" in str(e)
    else:
        raise AssertionError("an unknown column must be rejected")


def test_sequence_model_search_agrees_with_polynomial_search(spark, sf001):
    from liftwise.plans import recommend
    closed = {(r["uwi"], r["iteration"]): r for r in recommend.policy_search(spark, sf001).collect()}
    model = TermsModel(recommend.stored_model(spark, sf001).terms)
    numeric = recommend.sequence_model_policy_search(spark, sf001, model).collect()
    assert len(numeric) == len(closed) > 0
    for r in numeric:
        c = closed[(r["uwi"], r["iteration"])]
        for col in ("close", "open", "pred_rate", "pred_speed", "loss"):
            assert math.isclose(r[col], c[col], rel_tol=1e-6, abs_tol=1e-6), (col, r[col], c[col])


def test_search_trace_totals_the_search(spark):
    from liftwise.plans import recommend
    from tests.conftest import tables_dir
    root = tables_dir("sf0.1")
    rows = recommend.policy_search(spark, root).collect()
    base = {r["uwi"]: r["pred_rate"] for r in rows if r["iteration"] == 0}
    want = {}
    for r in rows:
        w = want.setdefault(r["iteration"], [0, 0.0, 0.0])
        w[0] += 1
        w[1] += r["loss"]
        w[2] += r["pred_rate"] - base[r["uwi"]]
    got = {r["iteration"]: r for r in recommend.search_trace(spark, root).collect()}
    assert sorted(got) == sorted(want) == [0, 1, 2, 3, 4]
    for i, (wells, loss, gain) in want.items():
        assert got[i]["wells"] == wells
        assert math.isclose(got[i]["total_loss"], loss, rel_tol=1e-9)
        assert math.isclose(got[i]["total_rate_gain"], gain, rel_tol=1e-9, abs_tol=1e-9)
    assert got[0]["total_rate_gain"] == 0.0
