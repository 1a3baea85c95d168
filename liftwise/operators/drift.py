"""How far the readings of newly landed cycles differ from those of the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftwise.operators.examples import LANDING_PREFIX, STORE_PREFIX, rows_under
from liftwise.operators.merge import KEY
from liftwise.schema import FEATURES
from liftwise.sources.tables import saved


def value_counts(extract: DataFrame) -> DataFrame:
    """feature (its position), v, and how many stored and new rows hold that value.

    New rows are landed rows whose (uwi, cycle_index) is not stored.
    """
    store, landed = rows_under(extract, STORE_PREFIX), rows_under(extract, LANDING_PREFIX)
    new = landed.join(store.select(*KEY).distinct(), list(KEY), "left_anti")
    readings = F.array(*FEATURES).alias("readings")
    rows = store.select(F.lit(1).alias("stored"), readings).unionByName(new.select(F.lit(0).alias("stored"), readings))
    return (rows.select("stored", F.posexplode("readings").alias("feature", "v")).groupBy("feature", "v")
            .agg(F.sum("stored").alias("stored"), F.sum(1 - F.col("stored")).alias("new")))


def feature_drift(extract: DataFrame, folder: str) -> DataFrame:
    """Per feature: rows and share of missing readings on each side, and the distance between the distributions.

    ``shift`` is the largest difference between the shares of stored and new
    readings up to any value; it is NULL when either side has no reading. A
    feature has very many values, so they are range-partitioned and summed
    within each range; a small table of range totals gives the sums before it.
    The ranges are written to ``folder``, because a second shuffle would cut them elsewhere.
    """
    missing = F.col("v").isNull() | F.isnan("v")
    ranged = value_counts(extract).repartitionByRange("feature", "v").withColumn("range", F.spark_partition_id())
    counts = saved(ranged, f"{folder}/value_counts")
    readings = counts.filter(~missing)
    totals = counts.groupBy("feature").agg(
        F.sum("stored").alias("stored_rows"), F.sum("new").alias("new_rows"),
        *(F.coalesce(F.sum(F.when(missing, F.col(side))), F.lit(0)).alias(f"{side}_without") for side in ("stored", "new")))
    before = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = readings.groupBy("feature", "range").agg(F.sum("stored").alias("s"), F.sum("new").alias("n")).select(
        "feature", "range", F.coalesce(F.sum("s").over(before), F.lit(0)).alias("stored_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("new_before"))
    up_to = Window.partitionBy("feature", "range").orderBy("v")
    summed = readings.select("feature", "range", F.sum("stored").over(up_to).alias("stored_to"),
                             F.sum("new").over(up_to).alias("new_to"))

    def share(side: str):
        return F.try_divide(F.col(f"{side}_before") + F.col(f"{side}_to"), F.col(f"{side}_rows") - F.col(f"{side}_without"))

    shifts = (summed.join(starts, ["feature", "range"]).join(totals, "feature").groupBy("feature")
              .agg(F.max(F.abs(share("stored") - share("new"))).alias("shift")))
    every = extract.sparkSession.range(len(FEATURES)).select(F.col("id").cast("int").alias("feature"))
    names = F.array(*map(F.lit, FEATURES))
    return every.join(totals, "feature", "left").join(shifts, "feature", "left").select(
        names[F.col("feature")].alias("feature"),
        *(F.coalesce(f"{side}_rows", F.lit(0)).alias(f"{side}_rows") for side in ("stored", "new")),
        *(F.try_divide(f"{side}_without", f"{side}_rows").alias(f"{side}_missing") for side in ("stored", "new")),
        "shift")
