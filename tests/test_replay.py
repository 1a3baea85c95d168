"""The replayed search against the search over a history that ends at the replayed step."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from liftwise.operators import policy, replay
from liftwise.operators.examples import BACK, EXAMPLES
from liftwise.plans.prepare import examples_of
from liftwise.plans.recommend import stored_model


def test_replayed_steps_match_a_search_at_that_time(spark, odd):
    wide, model = examples_of(spark, odd).persist(), stored_model(spark, odd)
    shortest = 60
    past = {(r["uwi"], r["step"]): r for r in replay.past_searches(wide, model, shortest, block_size=64).collect()}
    lengths = {r["uwi"]: r[EXAMPLES] for r in wide.select("uwi", EXAMPLES).distinct().collect()}
    assert len(past) == sum(max(0, n - shortest) for n in lengths.values())
    well = max(lengths, key=lengths.get)
    for step in (shortest - 1, 64, lengths[well] - 2):
        then = wide.filter((F.col("uwi") == well) & (F.col("step") <= step)).withColumns(
            {EXAMPLES: F.lit(step + 1), BACK: step - F.col("step")})
        want = policy.search_iterates(then, model, min_steps=1).first()
        assert all(math.isclose(past[well, step][c], want[c], rel_tol=1e-9) for c in ("speed_floor", "c4", "o4", "l4"))


def test_outcomes_count_followed_and_opposed_steps(spark):
    rows = [("a", 100.0, 110.0, 50.0, 54.0, 53.0, 7.0, 7.0, 7.0),   # closed later, as suggested: gain 10
            ("a", 100.0, 96.0, 50.0, 54.0, 49.0, 7.0, 7.0, 7.0),    # moved the other way: gain -4
            ("a", 100.0, 130.0, 50.0, 54.0, 50.0, 7.0, 7.0, 7.0),   # not moved
            ("a", 0.0, 130.0, 50.0, 54.0, 60.0, 7.0, 9.0, 9.0)]     # masked rate
    searches = spark.createDataFrame(rows, "uwi string, rate double, rate_after double, c0 double, c4 double,"
                                           " close_after double, o0 double, o4 double, open_after double")
    got = {r["control"]: tuple(r)[2:] for r in replay.suggestion_outcomes(searches).collect()}
    assert got == {"close": (1, 1, 1, 10.0, -4.0), "open": (0, 0, 0, None, None)}
