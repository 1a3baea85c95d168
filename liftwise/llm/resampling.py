"""Quality selection by importance resampling.

Two generative models of hashed words and word pairs are compared: one of
target text, one of the raw corpus. The ratio of their likelihoods is a
document's importance weight, and Gumbel noise turns "take the largest" into
sampling without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwise.llm.features import gram_totals, hashed_grams, with_labels
from liftwise.llm.tables import read_corpus, shared_folder, stored
from liftwise.llm.words import chunks

BUCKETS = 1 << 16
LONGEST = 2
AT_ONCE = 100_000


def kth_largest(values: DataFrame, k: int) -> float:
    """The ``k``-th largest of one column of numbers, found by narrowing its range.

    Each pass keeps the few hundredths of the rows strictly between two values
    around the wanted one, until the rest is small enough to sort in one place.
    Rows that equal either value are settled by counting, however many they are.
    """
    inside, wanted = values.toDF("value"), k
    value = F.col("value")
    while True:
        rows = inside.count()
        if rows <= AT_ONCE:
            return sorted((r[0] for r in inside.collect()), reverse=True)[wanted - 1]
        place = 1 - wanted / rows
        bounds = inside.agg(F.percentile_approx(
            "value", [max(place - 0.01, 0.0), min(place + 0.01, 1.0)], 1000)).first()[0]
        above_low, from_low, above_high, from_high = inside.agg(
            *(F.count_if(test) for bound in bounds for test in (value > bound, value >= bound))).first()
        low, high = bounds
        if above_high < wanted <= from_high:
            return high
        if above_low < wanted <= from_low:
            return low
        wanted -= from_high
        inside = inside.where((value > low) & (value < high))


def importance_weights(documents: DataFrame, target: DataFrame) -> DataFrame:
    """doc_id and log_weight: the log-likelihood ratio of each text under the models of ``target`` and of all texts."""
    raw = gram_totals(documents.select(F.lit("raw"), "text"), ["raw"], BUCKETS, LONGEST)[0] + 1
    wanted = gram_totals(target.select(F.lit("target"), "text"), ["target"], BUCKETS, LONGEST)[0]
    wanted += raw / raw.sum() * len(raw)  # buckets without a target word keep the corpus's rate
    ratio = documents.sparkSession.sparkContext.broadcast(np.log(wanted / wanted.sum()) - np.log(raw / raw.sum()))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = np.zeros(len(batch))
            for first, after, octets, offsets in chunks(batch.column(2)):
                codes, owners = hashed_grams(octets, offsets, BUCKETS, LONGEST)
                weight[first:after] = np.bincount(owners, ratio.value[codes], minlength=after - first)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(weight)],
                                             ["doc_id", "draw", "log_weight"])

    draw = (F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    source = documents.select("doc_id", draw.alias("draw"), "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(weighed, f"doc_id {kind}, draw double, log_weight double")


def resample(documents: DataFrame, target: DataFrame, share: float, folder: str) -> DataFrame:
    """doc_id, log_weight and kept: a sample of ``share`` of ``documents`` that resembles ``target``.

    ``target`` has the texts to imitate. The sample is drawn without
    replacement, in proportion to the importance weights, and is the same each
    time. A null or empty text weighs 0; repeated rows draw alike and stay or go
    together, so the sample may hold a few rows more; without rows there is no
    result, and without target texts all weigh about the same. Other columns are
    ignored. The weights are written to ``folder`` once.
    """
    weights = stored(importance_weights(documents, target), folder, "weights")
    rank = F.col("log_weight") - F.log(-F.log("draw"))
    wanted = round(share * weights.count())
    if not wanted:
        return weights.select("doc_id", "log_weight", F.lit(False).alias("kept"))
    return weights.select("doc_id", "log_weight", (rank >= kth_largest(weights.select(rank), wanted)).alias("kept"))


def document_sample(spark: SparkSession, sf_dir: str, labelled_rows: int = 20_000, share: float = 0.85) -> DataFrame:
    """Every document with its weight towards good text, and whether the sample of ``share`` of them keeps it.

    Good text is that of about ``labelled_rows`` labels of good quality that are not toxic.
    """
    documents, labels = read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "labels")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    target = with_labels(documents, labels.where(good).select("doc_id"), labelled_rows)
    return resample(documents, target, share, shared_folder(spark, "resampling"))
