"""Approximate aggregates against exact answers within their stated error."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from liftwise.plans import quality
from liftwise.sources.tables import read_table
from tests.conftest import tables_dir


def _values_by_well(spark, root):
    cycles = read_table(spark, root, "cycle_calc").filter(
        (F.col("is_partial_cycle") == 0) & F.col("gas_per_day").isNotNull() & ~F.isnan("gas_per_day")
        & (F.abs(F.col("gas_per_day")) != float("inf")))
    pdf = cycles.select("wellbore_id", "gas_per_day").toPandas()
    return {k: np.sort(g["gas_per_day"].to_numpy()) for k, g in pdf.groupby("wellbore_id")}


def test_rate_quantiles_within_rank_error(spark):
    for folder in ("sf0.01", "odd"):
        root = tables_dir(folder)
        exact = _values_by_well(spark, root)
        got = quality.approx_rate_quantiles(spark, root).collect()
        assert {r["wellbore_id"] for r in got} == set(exact)
        for r in got:
            vals = exact[r["wellbore_id"]]
            n = len(vals)
            assert r["n"] == n
            for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
                want_rank = math.ceil(q * n)
                v = r[col]
                # Ties share ranks: the value covers ranks first..last.
                first = int(np.searchsorted(vals, v, side="left")) + 1
                last = int(np.searchsorted(vals, v, side="right"))
                assert last >= first, (folder, r["wellbore_id"], col, v)
                gap = 0 if first <= want_rank <= last else min(abs(want_rank - first), abs(want_rank - last))
                assert gap <= 0.01 * n, (folder, r["wellbore_id"], col, gap, n)


def test_active_wells_within_five_percent(spark):
    for folder in ("sf0.01", "odd"):
        root = tables_dir(folder)
        cycles = read_table(spark, root, "cycle_calc")
        exact = {r["day"]: (r["c"], r["w"]) for r in cycles.groupBy(F.to_date("start_time").alias("day")).agg(
            F.count(F.lit(1)).alias("c"), F.countDistinct("wellbore_id").alias("w")).collect()}
        got = quality.approx_active_wells_daily(spark, root).collect()
        assert {r["day"] for r in got} == set(exact)
        for r in got:
            c, w = exact[r["day"]]
            assert r["cycles"] == c
            assert abs(r["active_wells"] - w) <= 0.05 * w
