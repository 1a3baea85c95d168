"""Jobs over the training history and the object listing of snapshots and models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from liftwise.operators import objects as obj
from liftwise.operators import training_log as tl
from liftwise.sources.tables import read_table


def best_epochs(spark: SparkSession, root: str) -> DataFrame:
    """Rounds whose validation loss beat every earlier round of the run."""
    return tl.best_epochs(read_table(spark, root, "training_log"))


def loss_curves(spark: SparkSession, root: str) -> DataFrame:
    """Train and validation error series by logged round, in long form."""
    return tl.loss_curves(read_table(spark, root, "training_log"))


def loss_monitor_job(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """Minutes since each run last logged, with its five latest rounds."""
    return tl.loss_monitor(read_table(spark, root, "training_log"), now)


def model_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Saved value models with date, parameter count, kind and newest copy."""
    return obj.model_catalog(read_table(spark, root, "bucket_objects"))


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest training snapshot by upload time and by name order."""
    return obj.latest_snapshot(read_table(spark, root, "bucket_objects"))


def records_from_names(spark: SparkSession, root: str) -> DataFrame:
    """Total of the record counts carried in snapshot file names."""
    return obj.records_from_names(obj.snapshot_keys(read_table(spark, root, "bucket_objects")))


# Reference SQL (DuckDB, tables registered as views under their names).

BEST_EPOCHS_SQL = """
WITH d AS (SELECT DISTINCT * FROM training_log),
     o AS (SELECT run_id, epoch, logged_at, val_loss,
                  min(CASE WHEN val_loss IS NOT NULL AND NOT isnan(val_loss) THEN val_loss END)
                    OVER (PARTITION BY run_id ORDER BY logged_at, epoch
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best
           FROM d)
SELECT run_id, epoch, logged_at, val_loss,
       coalesce(val_loss IS NOT NULL AND NOT isnan(val_loss) AND (prev_best IS NULL OR val_loss < prev_best),
                false) AS is_best
FROM o
"""

LOSS_CURVES_SQL = """
WITH d AS (SELECT DISTINCT * FROM training_log),
     p AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY logged_at, epoch) AS position FROM d)
SELECT run_id, position, epoch, metric, split, value FROM (
  SELECT run_id, position, epoch, 'loss' AS metric, 'train' AS split, loss AS value FROM p UNION ALL
  SELECT run_id, position, epoch, 'loss', 'validation', val_loss FROM p UNION ALL
  SELECT run_id, position, epoch, 'mcf_metric', 'train', mcf_metric FROM p UNION ALL
  SELECT run_id, position, epoch, 'mcf_metric', 'validation', val_mcf_metric FROM p UNION ALL
  SELECT run_id, position, epoch, 'plunger_speed_metric', 'train', plunger_speed_metric FROM p UNION ALL
  SELECT run_id, position, epoch, 'plunger_speed_metric', 'validation', val_plunger_speed_metric FROM p)
"""

MODEL_CATALOG_SQL = """
WITH m AS (
  SELECT object_key, substr(object_key, 8) AS name, modified FROM bucket_objects
  WHERE starts_with(object_key, 'models/') AND ends_with(object_key, '.h5')),
k AS (
  SELECT object_key, modified,
         TRY_CAST(nullif(regexp_extract(name, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE) AS model_date,
         TRY_CAST(nullif(regexp_extract(name, '^[^_]*_([0-9]+)-params', 1), '') AS BIGINT) AS params,
         CASE WHEN ends_with(name, '_best.h5') THEN 'best' ELSE 'latest' END AS kind
  FROM m)
SELECT object_key, model_date, params, kind, modified,
       row_number() OVER (PARTITION BY kind ORDER BY modified DESC, object_key DESC) = 1 AS is_newest
FROM k
"""

LATEST_SNAPSHOT_SQL = """
WITH s AS (SELECT object_key, modified FROM bucket_objects WHERE starts_with(object_key, 'snapshots/'))
SELECT * FROM (SELECT 'by_time' AS rule, object_key, modified FROM s ORDER BY modified DESC, object_key DESC LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'by_name' AS rule, object_key, modified FROM s ORDER BY object_key DESC LIMIT 1)
"""

RECORDS_FROM_NAMES_SQL = """
WITH s AS (SELECT object_key FROM bucket_objects WHERE starts_with(object_key, 'snapshots/'))
SELECT count(*) AS files,
       count(*) FILTER (WHERE regexp_matches(object_key, '-[0-9]+-Records\\.')) AS matched,
       coalesce(sum(CAST(regexp_extract(object_key, '.*-([0-9]+)-Records\\.', 1) AS BIGINT))
                FILTER (WHERE regexp_matches(object_key, '-[0-9]+-Records\\.')), 0) AS records
FROM s
"""
