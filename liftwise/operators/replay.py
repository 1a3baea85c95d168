"""The settings search replayed over each well's past.

Each past example takes the place of the well's last one: the search starts
from it, with the speed floor known then, and its suggestion is compared with
what the settings and the gas rate did next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftwise.operators.examples import EXAMPLES, FEATURE_ARRAY, STEP
from liftwise.operators.policy import STEPS, search_from
from liftwise.operators.sequence import DEFAULT_BLOCK_SIZE, OWN, POS, block_window
from liftwise.operators.value_model import PolyModel
from liftwise.operators.well_state import DEFAULT_MIN_STEPS, RECENT_FRAME, speed_floor
from liftwise.schema import NEXT_CLOSE, NEXT_OPEN

# A suggested change up to this size counts as none.
NO_CHANGE = 1e-6


def past_searches(wide: DataFrame, model: PolyModel, min_steps: int = DEFAULT_MIN_STEPS, steps: int = STEPS,
                  block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """The search from every example that has ``min_steps - 1`` before it and one after it.

    Columns of ``search_from`` plus step, rate and, of the following example,
    rate_after, close_after and open_after.
    """
    newest, oldest = RECENT_FRAME
    # The first searched example looks ``oldest`` examples back; earlier ones are not needed.
    rows = wide.filter((F.col(EXAMPLES) > min_steps) & (F.col(STEP) >= min_steps - 1 - oldest))
    spread, w = block_window(rows.withColumn(POS, F.col(STEP)), "uwi", back=oldest, ahead=1, block_size=block_size)
    recent = F.avg("speed").over(w.rowsBetween(-oldest, -newest))
    starts = spread.select(
        "uwi", STEP, EXAMPLES, OWN, "rate", speed_floor(recent).alias("speed_floor"),
        F.struct(FEATURE_ARRAY, NEXT_CLOSE, NEXT_OPEN).alias("last"),
        F.lead("rate").over(w).alias("rate_after"), F.lead(NEXT_CLOSE).over(w).alias("close_after"),
        F.lead(NEXT_OPEN).over(w).alias("open_after"))
    searched = F.col(OWN) & F.col(STEP).between(F.lit(min_steps - 1), F.col(EXAMPLES) - 2)
    return search_from(starts.filter(searched).drop(OWN, EXAMPLES), model, steps)


def _outcome(control: str, first: str, last: str, after: str) -> Column:
    """Counts and mean gains of one control's suggestions, as a struct aggregated over a well's steps."""
    suggested, actual = F.col(last) - F.col(first), F.col(after) - F.col(first)
    gain = F.col("rate_after") - F.col("rate")
    counted = (F.col("rate") != 0) & (F.col("rate_after") != 0) & (F.abs(suggested) > NO_CHANGE)
    unmoved = counted & (actual == 0)
    followed = counted & (actual != 0) & (F.signum(actual) == F.signum(suggested))
    opposed = counted & (actual != 0) & (F.signum(actual) != F.signum(suggested))
    return F.struct(F.lit(control).alias("control"), F.count_if(followed).alias("followed"),
                    F.count_if(opposed).alias("opposed"), F.count_if(unmoved).alias("unmoved"),
                    F.avg(F.when(followed, gain)).alias("followed_gain"),
                    F.avg(F.when(opposed, gain)).alias("opposed_gain"))


def suggestion_outcomes(searches: DataFrame, steps: int = STEPS) -> DataFrame:
    """Per well and control: how often settings moved the suggested way, and the mean gain in rate when they did.

    Steps with a masked rate (0) or without a suggested change are left out.
    """
    per_well = searches.groupBy("uwi").agg(
        _outcome("close", "c0", f"c{steps}", "close_after").alias("close"),
        _outcome("open", "o0", f"o{steps}", "open_after").alias("open"))
    return per_well.select("uwi", F.explode(F.array("close", "open")).alias("o")).select("uwi", "o.*")
