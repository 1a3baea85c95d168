"""Polynomial value models of the next cycle: scoring, derivatives and errors.

A stored model is a list of terms per target ('rate', 'speed'): 'intercept', an
example column, or a product of columns joined by '*', each with a coefficient.
The model is small and fixed in size, so its terms are read once and compiled
into a column expression; scoring then runs inside whole-stage code
generation, and derivatives with respect to any column are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftwise.operators.examples import BACK, EXAMPLES, FEATURE_ARRAY, STEP, example_sql
from liftwise.schema import EXAMPLE_FEATURES, FEATURES

INTERCEPT = "intercept"

# Maps a column name used by a model term to the SQL text that reads it.
Env = Callable[[str], str]


def default_env(name: str) -> str:
    return example_sql(name)


def _double(value: float) -> str:
    """A double literal in SQL text."""
    if math.isfinite(value):
        return f"{value!r}D"
    return f"CAST('{value}' AS DOUBLE)"


def _product(coef: float, names, env: Env) -> str:
    return " * ".join([_double(coef), *[f"({env(n)})" for n in names]])


@dataclass
class PolyModel:
    """Terms of one stored model: target -> list of (factor names, coefficient).

    Predictions and derivatives are written as one SQL expression each, so a
    model of any size costs one expression to build and compiles like any
    other projection.
    """

    model_id: int | None
    terms: dict[str, list[tuple[tuple[str, ...], float]]] = field(default_factory=dict)

    def names(self) -> set[str]:
        return {n for ts in self.terms.values() for fs, _ in ts for n in fs}

    def check_names(self, allowed=EXAMPLE_FEATURES) -> None:
        unknown = sorted(self.names() - set(allowed))
        if unknown:
            raise ValueError(f"model terms name columns that examples do not have: {unknown}")

    def predict_sql(self, target: str, env: Env = default_env) -> str:
        parts = [_product(coef, factors, env) for factors, coef in self.terms.get(target, [])]
        return " + ".join(["0.0D", *parts])

    def derivative_sql(self, target: str, var: str, env: Env = default_env) -> str:
        parts = []
        for factors, coef in self.terms.get(target, []):
            for i, name in enumerate(factors):
                if name == var:
                    parts.append(_product(coef, factors[:i] + factors[i + 1:], env))
        return " + ".join(["0.0D", *parts])

    def predict(self, target: str, env: Env = default_env) -> Column:
        """Sum of coefficient x product of factors; an empty model predicts 0."""
        return F.expr(self.predict_sql(target, env))

    def derivative(self, target: str, var: str, env: Env = default_env) -> Column:
        """Exact partial derivative of the prediction with respect to column ``var``."""
        return F.expr(self.derivative_sql(target, var, env))


def parse_term(term: str) -> tuple[str, ...]:
    term = term.strip()
    if term == INTERCEPT:
        return ()
    return tuple(part.strip() for part in term.split("*"))


def choose_model_id(model_terms: DataFrame) -> DataFrame:
    """The model saved last (ties: larger model_id), as a one-row DataFrame."""
    return model_terms.select("model_id", "saved_at").distinct().orderBy(
        F.desc("saved_at"), F.desc("model_id")).limit(1)


def load_model(model_terms: DataFrame, model_id: int | None = None) -> PolyModel:
    """Read one model's terms; the default is the model saved last.

    Every term row adds, and a NULL coefficient counts as 0.
    """
    if model_id is None:
        first = choose_model_id(model_terms).collect()
        if not first:
            return PolyModel(None, {})
        model_id = first[0]["model_id"]
    rows = (model_terms.filter(F.col("model_id") == F.lit(model_id))
            .select("target", "term", F.coalesce("coefficient", F.lit(0.0)).alias("coefficient"))
            .collect())
    terms: dict[str, list] = {}
    for r in rows:
        terms.setdefault(r["target"], []).append((parse_term(r["term"]), float(r["coefficient"])))
    model = PolyModel(int(model_id), terms)
    model.check_names()
    return model


def score_examples(wide: DataFrame, model: PolyModel, last_only: bool = False) -> DataFrame:
    """Predicted rate and speed for every example (or each well's last)."""
    src = wide.filter(F.col(BACK) == 0) if last_only else wide
    return src.select("uwi", STEP, model.predict("rate").alias("pred_rate"),
                      model.predict("speed").alias("pred_speed"))


def _masked(label: str) -> Column:
    c = F.col(label)
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(0.0))


def masked_error_aggs() -> list[Column]:
    """Aggregates of the masked errors: labels that are 0 or NaN are ignored."""
    out = [F.count(F.lit(1)).cast("long").alias("examples")]
    for label, pred in (("rate", "pred_rate"), ("speed", "pred_speed")):
        err = F.pow(F.col(label) - F.col(pred), 2)
        out.append(F.sum(F.when(_masked(label), err)).alias(f"_{label}_sse"))
        out.append(F.count(F.when(_masked(label), F.lit(1))).alias(f"_{label}_n"))
    return out


def masked_error_columns() -> list[Column]:
    def mse(sse, n):
        return F.coalesce(F.try_divide(F.col(sse), F.col(n).cast("double")), F.lit(0.0))

    pooled = F.try_divide(F.coalesce(F.col("_rate_sse"), F.lit(0.0)) + F.coalesce(F.col("_speed_sse"), F.lit(0.0)),
                          (F.col("_rate_n") + F.col("_speed_n")).cast("double"))
    return [
        "examples",
        mse("_rate_sse", "_rate_n").alias("rate_mse"),
        mse("_speed_sse", "_speed_n").alias("speed_mse"),
        F.coalesce(pooled, F.lit(0.0)).alias("pooled_mse"),
    ]


def error_report(scored: DataFrame, by: str | None = None) -> DataFrame:
    """Masked mean squared errors of rate, speed and both pooled, overall or per ``by``."""
    grouped = scored.groupBy(by) if by else scored.groupBy()
    agg = grouped.agg(*masked_error_aggs())
    keys = [by] if by else []
    return agg.select(*keys, *masked_error_columns())


def split_wells(wide: DataFrame, min_steps: int = 1000, seed: int = 42,
                validation_split: float = 0.1) -> DataFrame:
    """Split whole wells into 'train' and 'validation' in a repeatable shuffled order.

    The order is by a hash of (seed, uwi), so it does not depend on input order
    or partitioning. The first n - floor(0.9 n) wells are validation.
    """
    wells = wide.filter((F.col(EXAMPLES) >= F.lit(min_steps)) & (F.col(BACK) == 0)).select(
        "uwi", F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("uwi")), 256).alias("_order"))
    n = wells.count()
    n_val = n - int((1.0 - validation_split) * n + 1e-9)
    # The validation wells are a top-k of the shuffled order.
    val = wells.orderBy("_order", "uwi").limit(n_val).select("uwi", F.lit(True).alias("_val"))
    return wells.join(val, "uwi", "left").select(
        "uwi", F.when(F.col("_val"), F.lit("validation")).otherwise(F.lit("train")).alias("split"))


def feature_statistics(wide: DataFrame, features=EXAMPLE_FEATURES) -> DataFrame:
    """Mean, population standard deviation and count of each example feature.

    Each example is unpivoted into (feature, value) pairs and aggregated per
    feature; map-side partial aggregation leaves one small row per feature and
    task to shuffle.
    """
    values = F.concat(F.col(FEATURE_ARRAY), F.array(*[F.col(c) for c in features[len(FEATURES):]]))
    long = wide.select(F.posexplode(values).alias("i", "v"))
    stats = long.groupBy("i").agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("stddev"),
                                  F.count("v").cast("long").alias("examples"))
    names = F.array(*[F.lit(c) for c in features])
    return stats.select(names[F.col("i")].alias("feature"), "mean", "stddev", "examples")
