"""Top wells and fleet histograms on a small made-up report."""

from __future__ import annotations

import math

from liftwise.operators.policy import REPORT_COLUMNS, fleet_histograms, top_uplift


def report(spark, rows):
    """Report rows from (uwi, dmcfd, open trigger suggested); other values are fixed."""
    data = []
    for uwi, gain, open_ in rows:
        values = {c: 1.0 for c in REPORT_COLUMNS[1:]}
        values.update(dmcfd=gain, suggested_csg_minus_line=open_, pred_ps_suggested=700.0)
        data.append((uwi, *[values[c] for c in REPORT_COLUMNS[1:]]))
    schema = ", ".join(["uwi string"] + [f"{c} double" for c in REPORT_COLUMNS[1:]])
    return spark.createDataFrame(data, schema)


def test_top_uplift_orders_and_breaks_ties(spark):
    df = report(spark, [("b", 5.0, 1.0), ("a", 5.0, 1.0), ("c", -2.0, 1.0), ("d", 9.0, 1.0)])
    got = [(r["rank"], r["uwi"]) for r in top_uplift(df, 3).orderBy("rank").collect()]
    assert got == [(1, "d"), (2, "a"), (3, "b")]
    assert [r["rank"] for r in top_uplift(df, 10).collect()] == [1, 2, 3, 4]


def test_histogram_bins_and_total(spark):
    rows = [(f"w{i}", float(i), 250.0 if i == 9 else float(i)) for i in range(10)]
    got = fleet_histograms(report(spark, rows)).collect()
    gains = {r["bin"]: r for r in got if r["series"] == "dmcfd"}
    # 0..9 over 100 bins: value v falls in bin floor(v / 9 * 100) + 1, the maximum in bin 100.
    assert sorted(gains) == sorted({min(math.floor(v / 9 * 100) + 1, 100) for v in range(10)})
    assert gains[100]["wells"] == 1 and math.isclose(gains[100]["hi_edge"], 9.0)
    assert all(math.isclose(r["total_dmcfd"], 45.0) for r in got)
    # A constant series is one bin; the open trigger is clamped to [0, 200] first.
    assert [(r["bin"], r["wells"]) for r in got if r["series"] == "pred_ps_suggested"] == [(1, 10)]
    opens = [r for r in got if r["series"] == "suggested_csg_minus_line"]
    assert max(r["hi_edge"] for r in opens) == 200.0
