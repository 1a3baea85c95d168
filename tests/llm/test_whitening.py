"""Whitening against NumPy on exactly known vectors."""

from __future__ import annotations

import numpy as np

from liftwise.llm.whitening import refined_eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_whitened_vectors_equal_a_plain_computation(spark, scratch):
    rng = np.random.default_rng(0)
    points = (rng.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0] + [1000, 0, -7, 0, 0, 2]).astype(np.float32)
    rows = [(i, p.tolist(), "") for i, p in enumerate(points)] + [(i, points[0].tolist(), "") for i in (900, 900, 901)]
    odd = [(910, None, ""), (911, [], ""), (912, [None] * 6, ""), (913, [float("nan")] * 6, ""),
           (914, [float("inf")] * 6, ""), (915, [1.0, 2.0], ""), (916, [3e38] * 6, "")]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), scratch).collect()
    steps = np.floor(64 * points.astype(float)).astype(int) + 1_000_000
    n, total = len(points), steps.sum(axis=0)
    apart = n * steps - total
    values, vectors = np.linalg.eigh((apart / n).T @ (apart / n) / n)
    want = apart / n @ vectors[:, :0:-1] / np.sqrt(values[:0:-1])
    assert len(got) == 5 * len(rows)  # the last dimension is constant
    signs = {r["component"]: np.sign(r["whitened"] * want[0, r["component"] - 1]) for r in got if r["vec_id"] == 0}
    for r in got:
        i, c = r["vec_id"] if r["vec_id"] < 900 else 0, r["component"] - 1
        assert abs(r["whitened"] * signs[c + 1] - want[i, c]) < 1e-9
        assert r["n"] == n and int(r["deviation"]) == (apart[i] ** 2).sum()
        assert abs(r["explained"] - values[::-1][c] / values.sum()) < 1e-12 and r["identity_error"] < 1e-9


def test_deviation_is_exact_beyond_64_bits(spark, scratch):
    rows = [(1, [1e12, 0.0], ""), (2, [-1e12, 1.0], "")]
    got = whiten(spark.createDataFrame(rows, SCHEMA), scratch).collect()
    first = [int(64 * float(np.float32(x))) for x in (1e12, -1e12)]
    assert {int(r["deviation"]) for r in got} == {(first[0] - first[1]) ** 2 + 64 ** 2}


def test_tables_without_two_vectors_give_no_rows(spark, scratch):
    for number, rows in enumerate([[], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], [(1, None, "")]]):
        assert whiten(spark.createDataFrame(rows, SCHEMA), f"{scratch}/{number}").count() == 0


def test_clustered_eigenvalues_are_told_apart():
    rng = np.random.default_rng(0)
    for spectrum in ([5] * 5 + [3, 3 + 1e-9, 3 - 1e-9, *np.linspace(1, 2, 30), 0, 0], [1] * 20, [1e6, 1e6, *rng.random(60)]):
        spectrum = np.sort(np.array(spectrum, float))[::-1]
        turn = np.linalg.qr(rng.normal(size=(len(spectrum),) * 2))[0]
        matrix = turn @ np.diag(spectrum) @ turn.T
        matrix = (matrix + matrix.T) / 2
        values, vectors = refined_eigenvectors(matrix)
        assert np.abs(vectors.T @ vectors - np.eye(len(spectrum))).max() < 1e-13
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-14 * len(spectrum) * spectrum[0]
        assert np.abs(values - spectrum).max() < 1e-14 * len(spectrum) * spectrum[0]
