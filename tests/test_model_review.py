"""The review of a new value model against its parts, and against itself with the models exchanged."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from liftwise.plans import recommend
from liftwise.sources.tables import read_table


def root_with(spark, sf001, folder: str, terms) -> str:
    """The tables of ``sf001`` that the review reads, with other model terms."""
    os.makedirs(folder)
    shutil.copy(os.path.join(sf001, "extract_rows.parquet"), folder)
    terms.write.parquet(os.path.join(folder, "model_terms.parquet"))
    return folder


def test_review_compares_the_last_two_models(spark, sf001, scratch):
    terms = read_table(spark, sf001, "model_terms")
    order = [r["model_id"] for r in terms.groupBy("model_id").agg(F.max("saved_at").alias("at")).orderBy(
        F.desc("at"), F.desc("model_id")).collect()]
    got = {r["uwi"]: r for r in recommend.model_change_review_job(spark, sf001).collect()}
    assert got
    for prefix, model_id in zip(("new_", "old_"), order):
        errors = {r["uwi"]: r for r in recommend.well_error_breakdown(spark, sf001, model_id).collect()}
        report = {r["uwi"]: r for r in recommend.recommendation_report(spark, sf001, model_id).collect()}
        assert set(got) == set(report)
        for uwi, r in got.items():
            assert [r[prefix + n] for n in ("rate_mse", "speed_mse")] == pytest.approx(
                [errors[uwi]["rate_mse"], errors[uwi]["speed_mse"]])
            assert [r[prefix + n] for n in ("dmcfd", "diff_close", "diff_open")] == pytest.approx(
                [report[uwi][n] for n in ("dmcfd", "diff_cr_pct_end_flow", "diff_csg_minus_line")])

    two = terms.where(F.col("model_id").isin(order[:2])).withColumn("saved_at", F.current_timestamp())
    exchanged = two.withColumn("model_id", F.lit(sum(order[:2])) - F.col("model_id"))
    first, second = ({r["uwi"]: r for r in recommend.model_change_review_job(
        spark, root_with(spark, sf001, os.path.join(scratch, name), t)).collect()}
        for name, t in (("a", two), ("b", exchanged)))
    for uwi, r in first.items():
        assert r["old_dmcfd"] == second[uwi]["new_dmcfd"] and r["reversed"] == second[uwi]["reversed"]


def test_a_single_model_has_no_review(spark, sf001, scratch):
    terms = read_table(spark, sf001, "model_terms")
    one = terms.where(F.col("model_id") == terms.first()["model_id"])
    assert recommend.model_change_review_job(spark, root_with(spark, sf001, os.path.join(scratch, "one"), one)).count() == 0
