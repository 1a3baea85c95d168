"""Value models judged on wells that they have not seen."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from liftwise.operators.unseen_wells import  well_folds
from liftwise.plans.prepare import examples_of


def test_folds_are_even_and_depend_on_seed_and_well_only(spark):
    wells = spark.range(37).select(F.format_string("w%02d", "id").alias("uwi"), F.lit(1000).alias("examples"), F.lit(0).alias("back"))
    dealt = {r["uwi"]: r["fold"] for r in well_folds(wells).collect()}
    assert len(dealt) == 37 and sorted(np.bincount(list(dealt.values()))) == [3, 3, 3, 4, 4, 4, 4, 4, 4, 4]
    assert dealt == {r["uwi"]: r["fold"] for r in well_folds(wells.orderBy(F.desc("uwi")).repartition(5)).collect()}
    assert dealt != {r["uwi"]: r["fold"] for r in well_folds(wells, seed=7).collect()}
    assert well_folds(wells.limit(1)).count() == 0
    assert sorted(r["fold"] for r in well_folds(wells.limit(3)).collect()) == [0, 1, 2]
