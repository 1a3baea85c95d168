"""Jobs that score examples with a stored value model and search controller settings."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftwise.operators import caller_model, fitting, policy, replay
from liftwise.operators import examples as ex
from liftwise.operators import value_model as vm
from liftwise.operators import well_state as ws
from liftwise.plans.prepare import EXAMPLES_CTE_SQL, examples_of
from liftwise.plans.training import value_model_training_job
from liftwise.schema import EXAMPLE_FEATURES
from liftwise.session import job_folder
from liftwise.sources.extract_files import CSV_OPTIONS, CSV_READ_OPTIONS, exact_text
from liftwise.sources.tables import read_table


def stored_model(spark: SparkSession, root: str, model_id: int | None = None) -> vm.PolyModel:
    return vm.load_model(read_table(spark, root, "model_terms"), model_id)


def score_cycles(spark: SparkSession, root: str, model_id: int | None = None,
                 last_only: bool = False) -> DataFrame:
    """Predicted next-cycle rate and speed for every example, with a stored polynomial model."""
    return vm.score_examples(examples_of(spark, root), stored_model(spark, root, model_id), last_only)


def _scored(spark, root, model_id):
    wide = examples_of(spark, root)
    model = stored_model(spark, root, model_id)
    return wide, wide.select("uwi", "step", "rate", "speed", "examples", "back",
                             model.predict("rate").alias("pred_rate"),
                             model.predict("speed").alias("pred_speed"))


def model_error_report(spark: SparkSession, root: str, model_id: int | None = None,
                       split: DataFrame | None = None) -> DataFrame:
    """Masked errors of a stored model, overall ('all') or per split of a well split."""
    _, scored = _scored(spark, root, model_id)
    if split is None:
        return vm.error_report(scored.withColumn("split", F.lit("all")), "split")
    # A split has one row per well; the planner broadcasts it when its size allows.
    return vm.error_report(scored.join(split.select("uwi", "split"), "uwi"), "split")


def well_error_breakdown(spark: SparkSession, root: str, model_id: int | None = None) -> DataFrame:
    """Masked errors per well, to find wells the model fits badly."""
    _, scored = _scored(spark, root, model_id)
    return vm.error_report(scored, "uwi")


def iterates_of(spark: SparkSession, root: str, model_id: int | None = None,
                steps: int = policy.STEPS, min_steps: int = ws.DEFAULT_MIN_STEPS) -> DataFrame:
    model = stored_model(spark, root, model_id)
    return policy.search_iterates(examples_of(spark, root), model, steps, min_steps)


def loss_sensitivity(spark: SparkSession, root: str, model_id: int | None = None) -> DataFrame:
    """Policy loss and its derivatives in the controls and time at each well's last settings."""
    return policy.loss_sensitivity(iterates_of(spark, root, model_id))


def policy_search(spark: SparkSession, root: str, model_id: int | None = None,
                  steps: int = policy.STEPS) -> DataFrame:
    """Every iterate of the per-well controller-setting search."""
    return policy.policy_search(iterates_of(spark, root, model_id, steps), steps)


def search_trace(spark: SparkSession, root: str, model_id: int | None = None) -> DataFrame:
    """Fleet totals of loss and rate gain per search iteration."""
    return policy.search_trace(iterates_of(spark, root, model_id))


def suggestion_replay_job(spark: SparkSession, root: str, model_id: int | None = None,
                          min_steps: int = ws.DEFAULT_MIN_STEPS) -> DataFrame:
    """Per well and control, whether gas rate rose more when settings then moved the way the search suggests.

    The search is run from every past example with ``min_steps - 1`` before it.
    """
    model = stored_model(spark, root, model_id)
    return replay.suggestion_outcomes(replay.past_searches(examples_of(spark, root), model, min_steps))


def recommendation_report(spark: SparkSession, root: str, model_id: int | None = None) -> DataFrame:
    """The 19-column report, computed but not written."""
    return policy.recommendations(iterates_of(spark, root, model_id))


REPORT_SCHEMA = T.StructType(
    [T.StructField("uwi", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in policy.REPORT_COLUMNS[1:]])


# What the review of a new model compares, and the report's column for it.
REVIEWED = {"rate_mse": "rate_mse", "speed_mse": "speed_mse", "dmcfd": "dmcfd", "diff_close": "diff_cr_pct_end_flow",
            "diff_open": "diff_csg_minus_line"}
REVIEW_SCHEMA = T.StructType(
    [T.StructField("uwi", T.StringType())]
    + [T.StructField(prefix + name, T.DoubleType()) for name in REVIEWED for prefix in ("old_", "new_")]
    + [T.StructField("reversed", T.BooleanType())])
LEAST_MOVE = 1e-6  # of a control, to have a direction


def publish_report(report: DataFrame, folder: str, run_date: dt.date, show: int = 0) -> DataFrame:
    """Write the report as CSV under ``folder``, named by run date, and return it read back.

    ``show`` wells with the largest gain are printed from the published file.
    An existing report of that date in the folder is an error.
    """
    target = os.path.join(folder, "reports", f"run_date={run_date.isoformat()}")
    report.write.mode("errorifexists").options(**CSV_OPTIONS).csv(target)
    published = exact_text(report.sparkSession.read.schema(REPORT_SCHEMA).options(**CSV_READ_OPTIONS).csv(target))
    if show:
        policy.top_uplift(published, show).show(show, truncate=False)
    return published


def recommendation_job(spark: SparkSession, root: str, out_dir: str | None = None,
                       run_date: dt.date | None = None, model_id: int | None = None,
                       show: int = 20) -> DataFrame:
    """Search settings for every well, publish the report as CSV named by run date, print the top wells."""
    folder = job_folder(spark, "recommendations", out_dir)
    return publish_report(recommendation_report(spark, root, model_id), folder, run_date or dt.date.today(), show)


def fitted_recommendation_job(spark: SparkSession, root: str, out_dir: str | None = None,
                              run_date: dt.date | None = None, run_id: int = 1,
                              min_steps: int = ws.DEFAULT_MIN_STEPS) -> DataFrame:
    """Fit value models on the stored wells, then search every well's settings with the best one saved.

    Models and log are kept under ``out_dir`` as by ``value_model_training_job``,
    so a later run there goes on from them. Without a training well there is
    no model and the report is empty.
    """
    folder = job_folder(spark, "fitted_recommendations", out_dir)
    value_model_training_job(spark, root, folder, run_id, min_steps=min_steps)
    best = fitting.saved_model(spark, folder, "best")
    if best is None:
        report = spark.createDataFrame([], REPORT_SCHEMA)
    else:
        wide = fitting.with_model_history(examples_of(spark, root))
        report = policy.recommendations(policy.search_iterates(wide, fitting.as_terms(best), min_steps=min_steps))
    return publish_report(report, folder, run_date or dt.date.today())


def model_change_review_job(spark: SparkSession, root: str, min_steps: int = ws.DEFAULT_MIN_STEPS) -> DataFrame:
    """Per well the errors and suggested settings of the newest value model beside those of the one before it.

    ``reversed`` tells wells in which the two models move a control in opposite
    directions. Wells need ``min_steps`` examples; with fewer than two models there are no rows.
    """
    terms = read_table(spark, root, "model_terms")
    newest = (terms.groupBy("model_id").agg(F.max("saved_at").alias("saved"))
              .orderBy(F.desc("saved"), F.desc("model_id")).limit(2).collect())
    if len(newest) < 2:
        return spark.createDataFrame([], REVIEW_SCHEMA)
    wide = ex.wells_with_examples(examples_of(spark, root), min_steps)
    sides = []
    for prefix, row in zip(("new_", "old_"), newest):
        model = vm.load_model(terms, row["model_id"])
        predicted = wide.select("uwi", "rate", "speed", model.predict("rate").alias("pred_rate"),
                                model.predict("speed").alias("pred_speed"))
        errors = vm.error_report(predicted, "uwi")
        report = policy.recommendations(policy.search_iterates(wide, model, min_steps=min_steps))
        sides.append(errors.join(report, "uwi").select(
            "uwi", *(F.col(column).alias(prefix + name) for name, column in REVIEWED.items())))

    def opposite(name: str) -> F.Column:
        old, new = F.col(f"old_{name}"), F.col(f"new_{name}")
        moved = (F.abs(old) > LEAST_MOVE) & (F.abs(new) > LEAST_MOVE)
        return F.coalesce(moved & (F.signum(old) != F.signum(new)), F.lit(False))

    both = sides[0].join(sides[1], "uwi").withColumn("reversed", opposite("diff_close") | opposite("diff_open"))
    return both.select(REVIEW_SCHEMA.names)


def top_uplift(spark: SparkSession, root: str, k: int = 20, model_id: int | None = None) -> DataFrame:
    """The k wells with the largest predicted gain from the suggested settings."""
    return policy.top_uplift(recommendation_report(spark, root, model_id), k)


def fleet_histograms(spark: SparkSession, root: str, model_id: int | None = None) -> DataFrame:
    """Hundred-bin well counts of gain, speeds and settings, with the fleet's total gain."""
    return policy.fleet_histograms(recommendation_report(spark, root, model_id))


# Reference SQL (DuckDB, tables registered as views under their names). The
# model is evaluated in long form: each term's factors are looked up by column
# name and multiplied, so this checks the compiled column expressions.

SCORE_CYCLES_SQL = EXAMPLES_CTE_SQL + f"""
, m AS (SELECT model_id FROM model_terms GROUP BY model_id ORDER BY max(saved_at) DESC, model_id DESC LIMIT 1),
t AS (SELECT row_number() OVER () AS tid, target, term, coalesce(coefficient, 0) AS c
      FROM model_terms WHERE model_id = (SELECT model_id FROM m)),
f AS (SELECT tid, trim(unnest(string_split(term, '*'))) AS factor FROM t WHERE term <> 'intercept'),
lng AS (UNPIVOT (SELECT uwi, step, {", ".join(EXAMPLE_FEATURES)} FROM ex)
        ON {", ".join(EXAMPLE_FEATURES)} INTO NAME name VALUE v),
tv AS (SELECT lng.uwi, lng.step, f.tid, product(lng.v) AS p FROM f JOIN lng ON lng.name = f.factor
       GROUP BY lng.uwi, lng.step, f.tid),
pred AS (SELECT e.uwi, e.step, t.target,
                sum(t.c * CASE WHEN t.term = 'intercept' THEN 1 ELSE tv.p END) AS y
         FROM (SELECT uwi, step FROM ex) e CROSS JOIN t
         LEFT JOIN tv ON tv.uwi = e.uwi AND tv.step = e.step AND tv.tid = t.tid
         GROUP BY e.uwi, e.step, t.target),
scored AS (SELECT p.uwi, p.step,
                  coalesce(max(y) FILTER (WHERE target = 'rate'), 0) AS pred_rate,
                  coalesce(max(y) FILTER (WHERE target = 'speed'), 0) AS pred_speed
           FROM pred p GROUP BY p.uwi, p.step)
"""

_ERRORS_SQL = """
count(*) AS examples,
coalesce(avg(power(rate - pred_rate, 2)) FILTER (WHERE rate <> 0 AND NOT isnan(rate)), 0) AS rate_mse,
coalesce(avg(power(speed - pred_speed, 2)) FILTER (WHERE speed <> 0 AND NOT isnan(speed)), 0) AS speed_mse,
coalesce((coalesce(sum(power(rate - pred_rate, 2)) FILTER (WHERE rate <> 0 AND NOT isnan(rate)), 0)
          + coalesce(sum(power(speed - pred_speed, 2)) FILTER (WHERE speed <> 0 AND NOT isnan(speed)), 0))
         / nullif(count(*) FILTER (WHERE rate <> 0 AND NOT isnan(rate))
                  + count(*) FILTER (WHERE speed <> 0 AND NOT isnan(speed)), 0), 0) AS pooled_mse
"""

SCORE_CYCLES_SELECT_SQL = SCORE_CYCLES_SQL + "SELECT uwi, step, pred_rate, pred_speed FROM scored"

WELL_ERROR_BREAKDOWN_SQL = SCORE_CYCLES_SQL + f"""
SELECT ex.uwi, {_ERRORS_SQL}
FROM ex JOIN scored ON ex.uwi = scored.uwi AND ex.step = scored.step GROUP BY ex.uwi
"""

MODEL_ERROR_REPORT_SQL = SCORE_CYCLES_SQL + f"""
SELECT 'all' AS split, {_ERRORS_SQL}
FROM ex JOIN scored ON ex.uwi = scored.uwi AND ex.step = scored.step
"""


def sequence_model_scores(spark: SparkSession, root: str,
                          model: caller_model.SequenceModel | None = None) -> DataFrame:
    """Predicted rate and speed at every example by a caller's model that reads the well's whole history.

    The default model expects what is usual in the well, corrected for its next controls.
    """
    return caller_model.score_with_model(examples_of(spark, root), model or caller_model.RunningMeansModel())


def sequence_model_policy_search(spark: SparkSession, root: str, model: caller_model.SequenceModel | None = None,
                                 steps: int = policy.STEPS, min_steps: int = ws.DEFAULT_MIN_STEPS) -> DataFrame:
    """The per-well search run through a caller's value model, which has read each well's whole history.

    The default model is that of ``sequence_model_scores``.
    """
    wide = examples_of(spark, root).filter(F.col("examples") >= min_steps)
    return caller_model.search_with_model(wide, ws.well_tails(wide, min_steps), model or caller_model.RunningMeansModel(),
                                          steps)
