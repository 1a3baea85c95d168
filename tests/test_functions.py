"""Column functions: spud dates, days since 1900, clamps with NaN."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from liftwise.functions.clean import clip, greater_than
from liftwise.functions.dates import days_since_1900, parse_dd_mon_rr


def test_spud_dates(spark):
    rows = [("15-MAR-85",), ("01-jan-49",), ("01-Jan-50",), ("31-FEB-10",), ("7-AUG-09",), ("07-AUG-09 ",), (None,)]
    df = spark.createDataFrame(rows, "t string").select("t", parse_dd_mon_rr(F.col("t")).alias("d"))
    got = {r["t"]: r["d"] for r in df.collect()}
    assert got["15-MAR-85"] == dt.date(1985, 3, 15)
    assert got["01-jan-49"] == dt.date(2049, 1, 1)
    assert got["01-Jan-50"] == dt.date(1950, 1, 1)
    assert got["31-FEB-10"] is None and got["7-AUG-09"] is None and got["07-AUG-09 "] is None
    assert got[None] is None


def test_days_since_1900(spark):
    df = spark.createDataFrame([(dt.datetime(1900, 1, 2, 12, 0, 0),)], "ts timestamp_ntz")
    assert math.isclose(df.select(days_since_1900(F.col("ts"))).first()[0], 1.5)


def test_clip_and_tests_keep_nan_apart(spark):
    df = spark.createDataFrame([(float("nan"),), (5.0,), (-5.0,), (None,)], "v double")
    got = df.select(clip(F.col("v"), -1.0, 1.0).alias("c"), greater_than(F.col("v"), 1.0).alias("g")).collect()
    assert math.isnan(got[0]["c"]) and got[0]["g"] is False
    assert (got[1]["c"], got[1]["g"]) == (1.0, True)
    assert (got[2]["c"], got[2]["g"]) == (-1.0, False)
    assert got[3]["c"] is None and got[3]["g"] is False
