"""Jobs that write: landed extract files, the merged store, snapshots and the report."""

from __future__ import annotations

import datetime as dt
import glob
import os
import re

from pyspark.sql import functions as F
from liftwise.plans import recommend, sequences
from liftwise.sources import snapshots


def test_snapshot_replaces_its_date_and_writes_the_manifest(spark, sf001, scratch):
    day = dt.date(2024, 7, 1)
    first = sequences.training_snapshot_job(spark, sf001, out_dir=scratch, snapshot_date=day, min_steps=1).count()
    second = sequences.training_snapshot_job(spark, sf001, out_dir=scratch, snapshot_date=day, min_steps=1)
    assert first == second.count() >= 1
    folder = os.path.join(scratch, "snapshots")
    published = snapshots.published_dates(spark, folder).collect()
    assert [r["snapshot_date"] for r in published] == [day]
    assert published[0]["records"] == second.count()
    # Both publications stay on disk; readers see only the newer one.
    pubs = {r["publication"] for r in spark.read.parquet(os.path.join(folder, "data")).select("publication").distinct().collect()}
    assert len(pubs) == 2 and published[0]["publication"] in pubs
    assert snapshots.latest_date(spark, folder) == day
    chunks = snapshots.read_snapshot_chunks(spark, folder, [day])
    assert chunks.filter(F.col("chunk") == 0).count() == second.count()


def test_report_is_published_as_csv(spark, sf001, scratch):
    day = dt.date(2024, 7, 1)
    report = recommend.recommendation_job(spark, sf001, out_dir=scratch, run_date=day, show=0)
    files = glob.glob(os.path.join(scratch, "reports", "run_date=2024-07-01", "*.csv"))
    assert len(files) == 1
    direct = recommend.recommendation_report(spark, sf001).collect()
    assert report.count() == len(direct)
    assert report.columns[0] == "uwi" and len(report.columns) == 19
