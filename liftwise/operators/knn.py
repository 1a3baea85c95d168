"""Filling a well's missing readings from its two most similar cycles.

Within a well, a row's missing feature is the mean of that feature over the two
nearest other rows that have it. Distance between two rows uses only the
features present in both, scaled up for the missing ones:
sqrt(n_features / m x sum of squared differences) over the m shared features;
rows sharing no feature are not neighbours. Equal distances go to the earlier
row (start time, then cycle index). Before that, a feature a well never
reports becomes 100 in all its rows.

Exact nearest neighbours compare every row needing a fill with every row of
its well. To keep tasks bounded however large a well is, each well is cut into
blocks of ``BLOCK_ROWS`` consecutive rows; one task compares one block of rows
needing fills with one block of candidate donors and keeps only the two
nearest donors per (row, feature). A final aggregation keeps the two nearest
over all donor blocks, which is exact. A well of at most ``BLOCK_ROWS`` rows is
one task, as before; a well of n rows costs (n / BLOCK_ROWS)^2 bounded tasks.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftwise.operators.examples import ORDER
from liftwise.operators.impute import fill_empty_columns
from liftwise.operators.sequence import POS, SEQ_LEN, with_positions
from liftwise.schema import FEATURES

BLOCK_ROWS = 1024
NEIGHBOURS = 2

# The per-block function runs in Python workers, which need only NumPy and
# pandas: it is shipped by value rather than imported from this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CANDIDATES = T.StructType([
    T.StructField("uwi", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("dist", T.DoubleType()),
    T.StructField("donor", T.LongType()),
    T.StructField("value", T.DoubleType()),
])


def _nearest_in_block(features: int, k: int):
    """Per (receiver block, donor block) group: the k nearest donors of each missing value."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        rec = pdf[pdf["_role"] == "r"]
        don = pdf[pdf["_role"] == "d"]
        if rec.empty or don.empty:
            return pd.DataFrame({f.name: pd.Series(dtype=_np_type(f)) for f in _CANDIDATES.fields})
        xr = np.vstack(rec["_x"].to_numpy()).astype(float)
        xd = np.vstack(don["_x"].to_numpy()).astype(float)
        mr, md = ~np.isnan(xr), ~np.isnan(xd)
        # Finite readings enter the sums; a shared infinite reading makes the
        # distance infinite, which still ranks (ties go to the earlier row).
        fin_r, fin_d = np.isfinite(xr), np.isfinite(xd)
        ar, ad = np.where(fin_r, xr, 0.0), np.where(fin_d, xd, 0.0)
        fr, fd = fin_r.astype(float), fin_d.astype(float)
        shared = mr.astype(float) @ md.T.astype(float)
        sq = (ar * ar) @ fd.T + fr @ (ad * ad).T - 2.0 * (ar @ ad.T)
        infinite = ((mr & ~fin_r).astype(float) @ md.T.astype(float)
                    + mr.astype(float) @ (md & ~fin_d).T.astype(float)) > 0
        with np.errstate(divide="ignore", invalid="ignore"):
            dist = np.sqrt(np.maximum(sq, 0.0) * features / shared)
        dist[infinite] = np.inf
        rpos, dpos = rec["pos"].to_numpy(), don["pos"].to_numpy()
        invalid = (shared == 0) | (rpos[:, None] == dpos[None, :])
        out = []
        for f in range(xr.shape[1]):
            need = np.nonzero(~mr[:, f])[0]
            if need.size == 0:
                continue
            have = np.nonzero(md[:, f])[0]
            if have.size == 0:
                continue
            sub = dist[np.ix_(need, have)]
            bad = invalid[np.ix_(need, have)]
            # Valid donors first, then by distance, then by position.
            order = np.lexsort((np.broadcast_to(dpos[have], sub.shape), sub, bad), axis=1)[:, :k]
            chosen_d = np.take_along_axis(sub, order, axis=1)
            chosen_bad = np.take_along_axis(bad, order, axis=1)
            for i, row in enumerate(need):
                for j in range(order.shape[1]):
                    if not chosen_bad[i, j]:
                        donor = have[order[i, j]]
                        out.append((rec["uwi"].iat[row], int(rpos[row]), f, float(chosen_d[i, j]),
                                    int(dpos[donor]), float(xd[donor, f])))
        return pd.DataFrame(out, columns=[f.name for f in _CANDIDATES.fields])
    return run


def _np_type(field):
    return {"StringType()": object, "LongType()": "int64", "IntegerType()": "int32"}.get(
        str(field.dataType), "float64")


def knn_impute(rows: DataFrame, key: str = "uwi", features=FEATURES, k: int = NEIGHBOURS,
               block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows with missing (NULL or NaN) features filled from the k nearest rows of the same well."""
    filled = fill_empty_columns(rows, key, features)
    vec = F.transform(F.array(*[F.col(c).cast("double") for c in features]),
                      lambda v: F.when(F.isnan(v), F.lit(None)).otherwise(v))
    positioned = with_positions(filled.withColumn("_x", vec), key, list(ORDER))
    blocks = F.ceil(F.col(SEQ_LEN) / F.lit(block_rows)).cast("int")
    own_block = F.floor(F.col(POS) / F.lit(block_rows)).cast("int")
    missing = F.exists("_x", lambda v: v.isNull())
    narrow = positioned.select(key, POS, "_x", own_block.alias("_own"), blocks.alias("_blocks"), missing.alias("_miss"))
    others = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    receivers = narrow.filter("_miss").select(
        key, POS, "_x", F.col("_own").alias("_rb"), others.alias("_db"), F.lit("r").alias("_role"))
    donors = narrow.select(
        key, POS, "_x", others.alias("_rb"), F.col("_own").alias("_db"), F.lit("d").alias("_role"))
    pairs = receivers.unionByName(donors)
    # The pandas side sees nulls as NaN, which marks a missing reading.
    cands = pairs.groupBy(key, "_rb", "_db").applyInPandas(
        _nearest_in_block(len(features), k), _CANDIDATES)
    best = cands.groupBy(key, "pos", "feature").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("dist", "donor", "value"))), 1, k).alias("near"))
    fills = best.select(key, F.col("pos").alias(POS), "feature",
                        F.aggregate(F.transform("near", lambda s: s["value"]), F.lit(0.0),
                                    lambda a, b: a + b).alias("_sum"),
                        F.size("near").alias("_n"))
    per_row = fills.groupBy(key, POS).agg(
        F.map_from_entries(F.collect_list(F.struct("feature", (F.col("_sum") / F.col("_n")).alias("v")))).alias("_fill"))
    joined = positioned.join(per_row, [key, POS], "left")
    keep = [c for c in rows.columns if c not in features]
    return joined.select(*keep, *[
        F.when(F.col(c).isNull() | F.isnan(F.col(c)), F.element_at(F.col("_fill"), F.lit(i))).otherwise(F.col(c)).alias(c)
        for i, c in enumerate(features)])
