"""Nearest-neighbour fills against a brute-force computation."""

from __future__ import annotations

import math
import random

from liftwise.operators.knn import knn_impute
from tests.helpers import cycle, extract_rows

FEATURES = ["gas_per_day", "plunger_speed", "flow_length", "shutin_length"]


def brute_force(rows, features, k=2):
    """Direct nearest-neighbour fill of each well's rows, given in time order."""
    out = {}
    by_well = {}
    for r in rows:
        by_well.setdefault(r["uwi"], []).append(r)
    for uwi, rs in by_well.items():
        rs = sorted(rs, key=lambda r: (r["starttime"], r["cycle_index"]))
        vals = [[r.get(f) for f in features] for r in rs]
        vals = [[None if (v is None or (isinstance(v, float) and math.isnan(v))) else v for v in row] for row in vals]
        for j in range(len(features)):
            if all(row[j] is None for row in vals):
                for row in vals:
                    row[j] = 100.0
        n_all = 77
        for i, row in enumerate(vals):
            filled = list(row)
            for f, v in enumerate(row):
                if v is not None:
                    continue
                cands = []
                for j, other in enumerate(vals):
                    if j == i or other[f] is None:
                        continue
                    shared = [(a, b) for a, b, in zip(row, other) if a is not None and b is not None]
                    # Features beyond the test's four are missing everywhere (filled with 100).
                    m = len(shared) + (n_all - len(features))
                    sq = sum((a - b) ** 2 for a, b in shared)
                    cands.append((math.sqrt(n_all / m * sq), j, other[f]))
                cands.sort()
                near = cands[:k]
                filled[f] = sum(c[2] for c in near) / len(near) if near else None
            out[(uwi, rs[i]["cycle_index"])] = filled
    return out


def test_knn_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for uwi, n in (("w1", 23), ("w2", 9), ("w3", 1)):
        for i in range(n):
            values = {f: (None if rnd.random() < 0.25 else float(rnd.randint(0, 50))) for f in FEATURES}
            if rnd.random() < 0.1:
                values["plunger_speed"] = float("nan")
            rows.append(cycle(uwi, i, **values))
    # Equal start times break ties by cycle index.
    rows.append(cycle("w1", 100, gas_per_day=1.0, starttime=rows[0]["starttime"]))
    df = extract_rows(spark, rows)
    want = brute_force(rows, FEATURES)
    for block_rows in (4, 1024):
        got = knn_impute(df, block_rows=block_rows).select("uwi", "cycle_index", *FEATURES).collect()
        assert len(got) == len(rows)
        for r in got:
            exp = want[(r["uwi"], r["cycle_index"])]
            for f, e in zip(FEATURES, exp):
                v = r[f]
                if e is None:
                    assert v is None, (r["uwi"], r["cycle_index"], f)
                else:
                    assert math.isclose(v, e, rel_tol=1e-9), (r["uwi"], r["cycle_index"], f, v, e)
