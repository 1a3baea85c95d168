"""Training examples: cleaned cycle features, next controls and next-cycle labels.

For one well, order the stored cycles by start time, then cycle index. Missing
values become -1 and every value is clamped to [-1e6, 1e6]; then only physically
plausible cycles are kept. Over the kept cycles r0..r(n-1), example t (t in
0..n-3) holds the features of rt, the close trigger of r(t+1), the open trigger
of r(t+2), the corrected gas rate of the next cycle and the plunger speed of the
one after. Leads are taken after filtering, so "next" may skip dropped cycles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftwise.functions.clean import fill_missing, greater_than, less_than, replace_non_finite
from liftwise.operators.sequence import (
    BLOCK, DEFAULT_BLOCK_SIZE, OWN, POS, SEQ_LEN, block_window, with_positions)
from liftwise.schema import (
    CLOSE_TRIGGER, FEATURES, NEXT_CLOSE, NEXT_OPEN, OPEN_TRIGGER)

STORE_PREFIX = "store/"
LANDING_PREFIX = "landing/"

# Input clamp, plausibility thresholds and output clamps of the examples.
INPUT_RANGE = (-1e6, 1e6)
FEATURE_RANGE = (-100.0, 1e6)
LABEL_RANGE = (0.0, 2000.0)
MIN_LENGTH = 1.0          # shut-in, flow, speed and open trigger must exceed this
MAX_LEAK = 0.5            # leaking_valve must stay below this
SECONDS_PER_DAY = 86400.0

ORDER = ("starttime", "cycle_index")

STEP = "step"
EXAMPLES = "examples"
BACK = "back"
# Start time of the last cycle that an example's labels use.
LAST_START = "last_starttime"


# Position of each feature in the example's feature array.
FEATURE_INDEX = {name: i for i, name in enumerate(FEATURES)}
FEATURE_ARRAY = "f"


def feature(name: str, array: str = FEATURE_ARRAY) -> Column:
    """One feature of a row's feature array, by name."""
    return F.col(array)[FEATURE_INDEX[name]]


def rows_under(extract: DataFrame, prefix: str) -> DataFrame:
    """Extract rows of the files under ``prefix`` (pushed to the scan as a prefix filter)."""
    return extract.filter(F.col("object_key").startswith(prefix))


def _clean_value(v: Column) -> Column:
    lo, hi = INPUT_RANGE
    x = fill_missing(v)
    return F.when(F.isnan(x), x).otherwise(F.greatest(F.least(x, F.lit(hi)), F.lit(lo)))


def _publish_value(v: Column, lo: float, hi: float) -> Column:
    x = replace_non_finite(v)
    return F.greatest(F.least(x, F.lit(hi)), F.lit(lo))


def cleaned_feature_array(df: DataFrame) -> DataFrame:
    """The 77 features as one array ``f``: NULL becomes -1, then values are clamped to
    [-1e6, 1e6]; NaN stays NaN. One array expression keeps the generated code small."""
    keep = [c for c in df.columns if c not in FEATURES]
    return df.select(*keep, F.transform(F.array(*[F.col(c) for c in FEATURES]), _clean_value).alias(FEATURE_ARRAY))


def plausibility_tests(value=feature) -> dict[str, Column]:
    """Name of each plausibility test and the condition a row must meet to pass it."""
    return {
        "shutin": greater_than(value("shutin_length"), MIN_LENGTH),
        "flow": greater_than(value("flow_length"), MIN_LENGTH),
        "speed": greater_than(value("plunger_speed"), MIN_LENGTH),
        "open": greater_than(value(OPEN_TRIGGER), MIN_LENGTH),
        "leak": less_than(value("leaking_valve"), MAX_LEAK),
    }


def plausible(df: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for test in plausibility_tests().values():
        cond = cond & test
    return df.filter(cond)


def example_counts(extract: DataFrame) -> DataFrame:
    """uwi, ``examples`` and ``back`` (0) of every stored well with an example.

    The last two plausible rows of a well only complete earlier examples, so
    counting rows is enough: nothing is sorted and five features are read.
    """
    kept = F.lit(True)
    for test in plausibility_tests(lambda name: _clean_value(F.col(name))).values():
        kept = kept & test
    counts = rows_under(extract, STORE_PREFIX).filter(kept).groupBy("uwi").agg((F.count(F.lit(1)) - 2).alias(EXAMPLES))
    return counts.filter(F.col(EXAMPLES) > 0).withColumn(BACK, F.lit(0))


def build_examples(extract: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE,
                   partitions: int | None = None) -> DataFrame:
    """Wide examples of the stored wells.

    Columns: uwi, cycle_index, starttime, last_starttime (start of the last
    cycle that the labels use), step, ``f`` (the 77 features in
    order), next_close, next_open, rate, speed, and ``examples`` (the well's
    example count) and ``back`` (examples after this one), which let later
    stages select a well's last examples without a per-well window.
    """
    return examples_from(ordered_cycles(extract, partitions), block_size).drop(BLOCK)


def ordered_cycles(extract: DataFrame, partitions: int | None = None) -> DataFrame:
    """The plausible cycles of the stored wells with their positions, written once for all that read them."""
    kept = plausible(cleaned_feature_array(rows_under(extract, STORE_PREFIX).select(
        "uwi", "cycle_index", "starttime", *FEATURES)))
    return with_positions(kept, "uwi", list(ORDER), partitions=partitions)


def last_cycles(ordered: DataFrame, back: int) -> DataFrame:
    """Those of ``ordered_cycles`` that a well's last examples need, up to ``back`` examples before the last."""
    return ordered.where(F.col(SEQ_LEN) - F.col(POS) <= back + 3)


def examples_from(ordered: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """The examples of ``build_examples`` from ``ordered_cycles``, each with its block of ``block_size`` steps."""
    spread, w = block_window(ordered, "uwi", ahead=2, block_size=block_size)

    def lead1(name):
        return F.lead(feature(name), 1).over(w)

    def lead2(name):
        return F.lead(feature(name), 2).over(w)

    rate = F.try_divide(lead1("gas_per_cycle") * F.lit(SECONDS_PER_DAY),
                        lead1("flow_length") + lead2("shutin_length"))
    with_leads = spread.select(
        "uwi", BLOCK, "cycle_index", "starttime", POS, SEQ_LEN, OWN, FEATURE_ARRAY,
        lead1(CLOSE_TRIGGER).alias(NEXT_CLOSE),
        lead2(OPEN_TRIGGER).alias(NEXT_OPEN),
        rate.alias("rate"),
        lead2("plunger_speed").alias("speed"),
        F.lead("starttime", 2).over(w).alias(LAST_START),
    ).filter(F.col(OWN) & (F.col(POS) < F.col(SEQ_LEN) - 2))
    flo, fhi = FEATURE_RANGE
    llo, lhi = LABEL_RANGE
    n_examples = F.col(SEQ_LEN) - 2
    return with_leads.select(
        "uwi", "cycle_index", "starttime", LAST_START,
        F.col(POS).alias(STEP),
        F.transform(FEATURE_ARRAY, lambda v: _publish_value(v, flo, fhi)).alias(FEATURE_ARRAY),
        *[_publish_value(F.col(c), flo, fhi).alias(c) for c in (NEXT_CLOSE, NEXT_OPEN)],
        *[_publish_value(F.col(c), llo, lhi).alias(c) for c in ("rate", "speed")],
        n_examples.alias(EXAMPLES),
        (n_examples - 1 - F.col(POS)).alias(BACK), BLOCK,
    )


def example_value(name: str, prefix: str = "") -> Column:
    """An example column by name: a feature from the array, or a named column."""
    if name in FEATURE_INDEX:
        return F.col(f"{prefix}{FEATURE_ARRAY}")[FEATURE_INDEX[name]]
    return F.col(f"{prefix}{name}")


def example_sql(name: str, prefix: str = "") -> str:
    """SQL text reading an example column by name: a feature from the array, or a named column."""
    if name in FEATURE_INDEX:
        return f"{prefix}`{FEATURE_ARRAY}`[{FEATURE_INDEX[name]}]"
    return f"{prefix}`{name}`"


def with_named_features(wide: DataFrame, names=FEATURES) -> DataFrame:
    """The examples with the given features also as named columns."""
    return wide.select("*", *[feature(c).alias(c) for c in names])


def examples_as_arrays(wide: DataFrame) -> DataFrame:
    """The published form: uwi, step, features (77 values), next_close, next_open, rate, speed."""
    return wide.select("uwi", STEP, F.col(FEATURE_ARRAY).alias("features"),
                       NEXT_CLOSE, NEXT_OPEN, "rate", "speed")


def wells_with_examples(wide: DataFrame, min_steps: int) -> DataFrame:
    """Examples of wells holding at least ``min_steps`` examples (a row-local test)."""
    return wide.filter(F.col(EXAMPLES) >= F.lit(min_steps))
