"""Reading the corpus tables and keeping intermediate results in the cluster's shared folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from liftwise.session import checkpoint_root


def read_corpus(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``sf_dir``."""
    return spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))


def shared_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` that the driver and every executor can reach."""
    return "/".join([checkpoint_root(spark), "runs", job, uuid.uuid4().hex])


def stored(df: DataFrame, folder: str, name: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet under ``folder``, with the writer's ``options``, and return it read back.

    Later steps start from the files, so a lost executor costs a reread and not
    the whole computation.
    """
    path = f"{folder}/{name}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
