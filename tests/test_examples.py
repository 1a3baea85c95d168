"""Training examples on hand-worked cases, and independence from partitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from liftwise.operators import examples as ex
from liftwise.operators import sequences as sq
from liftwise.operators import well_state as ws
from liftwise.plans import prepare
from liftwise.schema import FEATURES
from liftwise.sources.tables import read_table
from tests.helpers import cycle, extract_rows

# Six cycles of one well: cycle 3 stops the plunger (speed 0) and is dropped,
# cycle 4 misses its gas reading, cycle 5 reads an implausible speed and gas.
WORKED = [
    (1, 3600, 1800, 700, 5, 0, 50, 90),
    (2, 3000, 1200, 720, 6, None, 55, 95),
    (3, 3300, 1500, 0, 7, 0, 58, 97),
    (4, 4200, 2400, 740, None, 0, 60, 100),
    (5, 4800, 1800, 2500, 500, 0, 65, 105),
    (6, 3600, 1800, 760, 8, 0, 70, 110),
]


def worked_rows(spark, uwi="0000000001"):
    return extract_rows(spark, [
        cycle(uwi, i, shutin_length=float(si), flow_length=float(fl), plunger_speed=float(sp),
              gas_per_cycle=None if g is None else float(g), leaking_valve=None if lv is None else float(lv),
              csg_line_diff_max_si=float(op), percent_cl_end_flow=float(cl))
        for i, si, fl, sp, g, lv, op, cl in WORKED])


def test_worked_examples(spark):
    got = {r["cycle_index"]: r for r in ex.build_examples(worked_rows(spark)).collect()}
    assert sorted(got) == [1, 2, 4]
    want = {1: (95, 60, 96, 740), 2: (100, 65, 0, 2000), 4: (105, 70, 2000, 760)}
    for i, (nc, no, rate, speed) in want.items():
        r = got[i]
        assert (r["next_close"], r["next_open"]) == (nc, no)
        assert math.isclose(r["rate"], rate) and math.isclose(r["speed"], speed)
    assert [got[i]["step"] for i in (1, 2, 4)] == [0, 1, 2]
    assert {r["examples"] for r in got.values()} == {3}


def test_short_wells_have_no_examples(spark):
    rows = []
    for n, uwi in ((0, "a"), (2, "b"), (3, "c")):
        rows += [cycle(uwi, i, shutin_length=100.0, flow_length=100.0, plunger_speed=700.0,
                       csg_line_diff_max_si=50.0, percent_cl_end_flow=90.0, gas_per_cycle=1.0)
                 for i in range(n)]
    got = ex.build_examples(extract_rows(spark, rows)).groupBy("uwi").count().collect()
    assert {r["uwi"]: r["count"] for r in got} == {"c": 1}


def test_non_finite_inputs(spark):
    inf = float("inf")
    rows = [cycle("w", i, shutin_length=100.0, flow_length=100.0, plunger_speed=700.0,
                  csg_line_diff_max_si=50.0, percent_cl_end_flow=90.0, gas_per_cycle=1.0)
            for i in range(4)]
    rows[0]["gas_per_day"] = inf          # clamped to 1e6 before the NaN test
    rows[0]["afterflow_mins"] = float("nan")  # NaN features become -1
    rows[1]["shutin_length"] = float("nan")   # NaN fails the plausibility test
    got = ex.with_named_features(ex.build_examples(extract_rows(spark, rows))).orderBy("step").collect()
    assert len(got) == 1
    assert got[0]["gas_per_day"] == 1e6 and got[0]["afterflow_mins"] == -1.0
    assert got[0]["cycle_index"] == 0


def test_partitioning_does_not_change_examples(spark, sf001):
    extract = read_table(spark, sf001, "extract_rows")
    base = ex.examples_as_arrays(ex.build_examples(extract)).collect()
    small = ex.examples_as_arrays(ex.build_examples(extract.repartition(13), block_size=7,
                                                    partitions=5)).collect()

    def key(r):
        return (r["uwi"], r["step"])
    assert sorted(map(tuple, base), key=lambda t: (t[0], t[1])) == sorted(map(tuple, small), key=lambda t: (t[0], t[1]))
    assert len(base) == len({key(r) for r in base})


def test_frames_and_floor(spark):
    # Labels and diagnostics 0..299 over 300 examples of one well.
    n = 300
    ramp = F.col("id").cast("double")
    wide = spark.range(n).select(
        F.lit("w").alias("uwi"), F.col("id").alias("step"), F.lit(n).alias("examples"),
        (F.lit(n - 1) - F.col("id")).alias("back"),
        F.array(*[ramp if c in ("fall_est_diff_mins", "shutin_length", "well_vent_sec", "fdt")
                  else F.lit(0.0) for c in FEATURES]).alias("f"),
        *[ramp.alias(c) for c in ("rate", "speed", "next_close", "next_open")])
    t = ws.well_tails(wide, min_steps=1).collect()[0]
    assert math.isclose(t["mean_rate"], 287.5)
    assert math.isclose(t["avg_excess_off_time"], 198.5)
    assert math.isclose(t["si_time_std"], 57.156948, rel_tol=1e-7)
    assert t["last"]["step"] == n - 1
    floors = spark.createDataFrame([(600.0,), (700.0,), (900.0,)], "m double").select(
        ws.speed_floor(F.col("m")).alias("f")).collect()
    assert [round(r["f"], 6) for r in floors] == [650.0, 693.0, 800.0]


def test_history_uses_only_earlier_examples(spark, sf001):
    wide = prepare.examples_of(spark, sf001)
    small = ws.history_features(wide, block_size=25).orderBy("uwi", "step").collect()
    base = ws.history_features(wide).orderBy("uwi", "step").collect()
    assert [tuple(r) for r in small] == [tuple(r) for r in base]
    first = [r for r in base if r["step"] == 0]
    assert all(r["gas_per_cycle_lag1"] is None and r["gas_per_cycle_mean20"] is None for r in first)


def test_sequences_round_trip(spark, sf001):
    wide = prepare.examples_of(spark, sf001)
    chunks = sq.chunk_examples(wide, chunk_steps=100)
    seqs = sq.assemble(chunks.drop("finite"))
    back = sq.unpack_sequences(seqs).orderBy("uwi", "step").collect()
    direct = sq.unpack_chunks(chunks, chunk_steps=100).orderBy("uwi", "step").collect()
    want = ex.examples_as_arrays(wide).orderBy("uwi", "step").collect()
    assert len(back) == len(want) == len(direct)
    for b, d, w in zip(back, direct, want):
        assert (b["uwi"], b["step"]) == (w["uwi"], w["step"]) == (d["uwi"], d["step"])
        assert all(math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6) for x, y in zip(b["features"], w["features"]))
        assert math.isclose(b["rate"], w["rate"], rel_tol=1e-6, abs_tol=1e-6)
    lengths = {r["uwi"]: r["num_time_steps"] for r in seqs.collect()}
    assert all(len(r["x"]) == lengths[r["uwi"]] for r in seqs.collect())


def test_left_pad_batches(spark):
    x = [[1.0] * 79]
    seqs = spark.createDataFrame(
        [("a", x * 2, [[1.0, 2.0]] * 2, 2), ("b", x * 3, [[1.0, 2.0]] * 3, 3), ("c", x, [[1.0, 2.0]], 1)],
        "uwi string, x array<array<float>>, y array<array<float>>, num_time_steps long")
    got = {r["uwi"]: r for r in sq.left_pad_batches(seqs, batch_size=2).collect()}
    assert (got["a"]["batch_id"], got["b"]["batch_id"], got["c"]["batch_id"]) == (0, 0, 1)
    assert got["a"]["padded_length"] == 3 and len(got["a"]["x"]) == 3
    assert got["a"]["x"][0] == [0.0] * 79 and got["a"]["y"][0] == [0.0, 0.0]
    assert got["a"]["num_time_steps"] == 2 and got["c"]["padded_length"] == 1


def test_well_split_laws(spark):
    from liftwise.operators import value_model as vm
    from tests.conftest import tables_dir
    wide = prepare.examples_of(spark, tables_dir("sf0.1"))
    a = {r["uwi"]: r["split"] for r in vm.split_wells(wide).collect()}
    b = {r["uwi"]: r["split"] for r in vm.split_wells(wide.repartition(7)).collect()}
    assert a == b
    n = len(a)
    assert sum(s == "train" for s in a.values()) == math.floor(0.9 * n)
    c = {r["uwi"]: r["split"] for r in vm.split_wells(wide, seed=7).collect()}
    assert set(c) == set(a)
