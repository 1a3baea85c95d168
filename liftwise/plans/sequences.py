"""Jobs that publish training snapshots and read them back."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from liftwise.operators import sequences as sq
from liftwise.operators.examples import wells_with_examples
from liftwise.operators.well_state import DEFAULT_MIN_STEPS
from liftwise.plans.prepare import EXAMPLES_CTE_SQL, examples_of
from liftwise.schema import EXAMPLE_FEATURES
from liftwise.session import job_folder
from liftwise.sources import snapshots
from liftwise.sources.tables import saved


def sequence_chunks(spark: SparkSession, root: str, min_steps: int = DEFAULT_MIN_STEPS) -> DataFrame:
    return sq.chunk_examples(wells_with_examples(examples_of(spark, root), min_steps))


def sequence_rows(spark: SparkSession, root: str, min_steps: int = DEFAULT_MIN_STEPS) -> DataFrame:
    """One-row-per-well sequences of the stored wells, without publishing them."""
    return sq.assemble(sequence_chunks(spark, root, min_steps))


def training_snapshot_job(spark: SparkSession, root: str, out_dir: str | None = None,
                          snapshot_date: dt.date | None = None,
                          min_steps: int = DEFAULT_MIN_STEPS) -> DataFrame:
    """Publish the stored wells' sequences as the snapshot of ``snapshot_date`` (default: today).

    Returns the published sequences, one row per well: uwi, x, y, num_time_steps.
    """
    snapshot_date = snapshot_date or dt.date.today()
    folder = os.path.join(job_folder(spark, "snapshots", out_dir), "snapshots")
    snapshots.write_snapshot(sequence_chunks(spark, root, min_steps), folder, snapshot_date)
    return sq.assemble(snapshots.read_snapshot_chunks(spark, folder, [snapshot_date]).drop("snapshot_date"))


def unpack_snapshots(spark: SparkSession, folder: str, dates: list[dt.date] | None = None) -> DataFrame:
    """Published snapshots as one row per snapshot, well and step."""
    chunks = snapshots.read_snapshot_chunks(spark, folder, dates)
    out = sq.unpack_chunks(chunks, keys=("snapshot_date", "uwi"))
    return out


def unpack_sequences(spark: SparkSession, root: str, out_dir: str | None = None,
                     snapshot_date: dt.date | None = None) -> DataFrame:
    """Publish a snapshot of the stored wells, then read every published snapshot back per step."""
    folder_root = job_folder(spark, "snapshots", out_dir)
    training_snapshot_job(spark, root, folder_root, snapshot_date)
    return unpack_snapshots(spark, os.path.join(folder_root, "snapshots"))


def left_pad_batches(spark: SparkSession, root: str, batch_size: int = 4) -> DataFrame:
    """Well sequences in batches, padded at the front to the batch's longest well."""
    # The sequences feed both the ranking of wells and the padding, so they are built once.
    return sq.left_pad_batches(saved(sequence_rows(spark, root), job_folder(spark, "padded_batches")), batch_size)


def preview_sequences(spark: SparkSession, root: str, n: int = 5, steps: int = 100) -> DataFrame:
    """The first few well sequences, each cut to its first steps."""
    # The sequences feed both the choice of wells and the preview, so they are built once.
    return sq.preview_sequences(saved(sequence_rows(spark, root), job_folder(spark, "previews")), n, steps)


# Reference SQL (DuckDB, tables registered as views under their names): the
# sequences built from the examples written in SQL, in single precision.

SEQUENCES_CTE_SQL = EXAMPLES_CTE_SQL + f"""
, steps AS (SELECT uwi, step, CAST([{", ".join(EXAMPLE_FEATURES)}] AS FLOAT[]) AS x,
                   CAST([rate, speed] AS FLOAT[]) AS y
            FROM ex WHERE examples >= 1000),
seq AS (SELECT uwi, list(x ORDER BY step) AS x, list(y ORDER BY step) AS y, count(*) AS num_time_steps
        FROM steps GROUP BY uwi)
"""

TRAINING_SNAPSHOT_JOB_SQL = SEQUENCES_CTE_SQL + "SELECT uwi, x, y, num_time_steps FROM seq"

PREVIEW_SEQUENCES_SQL = SEQUENCES_CTE_SQL + """
SELECT uwi, x[1:100] AS x, y[1:100] AS y, num_time_steps FROM seq ORDER BY uwi LIMIT 5
"""

LEFT_PAD_BATCHES_SQL = SEQUENCES_CTE_SQL + """
, b AS (SELECT *, (row_number() OVER (ORDER BY uwi) - 1) // 4 AS batch_id FROM seq),
p AS (SELECT *, max(num_time_steps) OVER (PARTITION BY batch_id) AS padded_length FROM b)
SELECT batch_id, uwi,
       list_concat(list_transform(range(padded_length - num_time_steps),
                                  lambda i: list_transform(range(79), lambda j: CAST(0 AS FLOAT))), x) AS x,
       list_concat(list_transform(range(padded_length - num_time_steps),
                                  lambda i: [CAST(0 AS FLOAT), CAST(0 AS FLOAT)]), y) AS y,
       num_time_steps, padded_length
FROM p
"""

UNPACK_SEQUENCES_SQL = SEQUENCES_CTE_SQL + """
SELECT current_date AS snapshot_date, uwi, step, CAST(x[1:77] AS DOUBLE[]) AS features,
       CAST(x[78] AS DOUBLE) AS next_close, CAST(x[79] AS DOUBLE) AS next_open,
       CAST(y[1] AS DOUBLE) AS rate, CAST(y[2] AS DOUBLE) AS speed
FROM steps
"""
