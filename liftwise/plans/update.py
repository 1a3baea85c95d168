"""The whole update of the fleet in one job: from new source cycles to suggested settings."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from liftwise.operators import policy
from liftwise.operators import sequences as sq
from liftwise.operators.examples import (
    STORE_PREFIX, examples_from, last_cycles, ordered_cycles, rows_under, wells_with_examples)
from liftwise.operators.extract import latest_versions
from liftwise.operators.merge import store_object_key
from liftwise.operators.well_state import DEFAULT_MIN_STEPS, DIAGNOSTIC_FRAME
from liftwise.plans.extract import cycle_extract, default_as_of
from liftwise.plans.recommend import publish_report, stored_model
from liftwise.session import job_folder
from liftwise.sources import snapshots
from liftwise.sources.extract_files import read_extract_files, write_per_well_csv
from liftwise.sources.tables import read_table
from liftwise.streaming import landing
from liftwise.streaming.files import read_state


def update_and_recommend_job(spark: SparkSession, root: str, out_dir: str | None = None,
                             as_of: dt.date | None = None, model_id: int | None = None,
                             min_steps: int = DEFAULT_MIN_STEPS) -> DataFrame:
    """Pull new source cycles, merge them into the store, and publish examples and suggested settings.

    ``out_dir`` keeps the store, which only gains rows; every run adds a folder
    under ``runs`` with the landed files and the report, and a training
    snapshot. A second run at the same ``as_of`` finds nothing new and gives
    the same report.
    """
    as_of = as_of or default_as_of(spark, root)
    folder = job_folder(spark, "update", out_dir)
    run, store = os.path.join(folder, "runs", uuid.uuid4().hex), os.path.join(folder, "store")
    if not landing.store_ready(spark, store):
        landing.initialize_store(rows_under(read_table(spark, root, "extract_rows"), STORE_PREFIX), store)
    wells = write_per_well_csv(latest_versions(cycle_extract(spark, root, as_of)), os.path.join(run, "landing"),
                               order=["start_time", "cycle_index"])
    if wells:
        landed = read_extract_files(spark, os.path.join(run, "landing", "*.csv"))
        landing.merge_batch(store, unique=True)(landed, landing.next_batch(spark, store))
    stored = read_state(spark, store, landing.STORE_SCHEMA)
    cycles = ordered_cycles(stored.withColumn("object_key", store_object_key(stored["uwi"])))
    examples = examples_from(cycles, block_size=sq.CHUNK_STEPS)
    snapshots.write_snapshot(sq.chunk_blocks(wells_with_examples(examples, min_steps)),
                             os.path.join(folder, "snapshots"), as_of)
    # The search starts from a well's last examples, so the others need not be built again for it.
    recent = examples_from(last_cycles(cycles, DIAGNOSTIC_FRAME[1]))
    report = policy.recommendations(policy.search_iterates(recent, stored_model(spark, root, model_id),
                                                           min_steps=min_steps))
    return publish_report(report, run, as_of)
