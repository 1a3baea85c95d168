"""Hashed word counts of documents, and bounded samples of labelled rows to learn from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftwise.llm.words import chunks, mix, plain_words, windows, word_hashes


def hashed_grams(octets: np.ndarray, offsets: np.ndarray, buckets: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every run of one to ``longest`` words, and the text that each stands in.

    Words keep their case and punctuation, which tell shouting and junk from prose.
    """
    words, first_word = word_hashes(octets, offsets, plain_words())
    codes, owners = [], []
    for size in range(1, longest + 1):
        grams, first = (words, first_word) if size == 1 else windows(words, first_word, size)
        codes.append((mix(grams + np.uint64(size)) % np.uint64(buckets)).astype(np.int64))
        owners.append(np.repeat(np.arange(len(offsets) - 1), np.diff(first)))
    return np.concatenate(codes), np.concatenate(owners)


def gram_totals(texts: DataFrame, groups: list[str], buckets: int, longest: int) -> np.ndarray:
    """How often each bucket occurs in all of ``texts`` (group, text): a row per group."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(groups) * buckets, np.int64)
        for batch in batches:
            group = np.array([groups.index(name) for name in batch.column(0).to_pylist()], np.int64)
            for first, after, octets, offsets in chunks(batch.column(1)):
                codes, owners = hashed_grams(octets, offsets, buckets, longest)
                total += np.bincount(group[first:after][owners] * buckets + codes, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["cell", "count"])

    sums = (texts.mapInArrow(counted, "cell long, count long")
            .groupBy("cell").agg(F.sum("count").alias("count")).toArrow())
    result = np.zeros(len(groups) * buckets)
    result[sums.column("cell").to_numpy()] = sums.column("count").to_numpy()
    return result.reshape(len(groups), buckets)


def hash_sample(rows: DataFrame, key: Column, size: int) -> DataFrame:
    """About ``size`` of ``rows``, the same ones each time: those whose key hashes low."""
    share = min(1.0, size / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))


def with_labels(documents: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """The documents of about ``size`` rows of ``labels``, with its other columns.

    The sample's size is bounded, so it is sent to every executor and the texts stay where they are.
    Repeated labels and repeated documents count once, so that no number of copies exceeds the bound.
    """
    sample = hash_sample(labels.where(F.col("doc_id").isNotNull()), F.col("doc_id"), size).distinct()
    return documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").distinct()
