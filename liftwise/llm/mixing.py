"""Mixing documents so that expected tokens per domain match target weights.

A document belongs to several domains at once, with the probabilities that a
classifier learned from a labelled table gives it. The rates at which documents
enter the mixture solve a nonnegative least-squares problem: tokens times rate
times probability, summed over all documents, should equal each domain's target.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from liftwise.llm.features import gram_totals, hashed_grams, with_labels
from liftwise.llm.tables import read_corpus, shared_folder, stored
from liftwise.llm.words import chunks

BUCKETS = 1 << 16
# How much a rate's squared distance from one counts against the squared distance from the targets.
PULL = 1e-8
# Largest distance from the solution, as a share of all tokens.
TOLERANCE = 1e-6
HALVINGS = 12

# Share of the mixture's tokens that each kind of text should have.
TARGETS = {"good": 0.95, "poor": 0.04, "toxic": 0.01}


def word_evidence(column: pa.Array, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What a text's words say for each domain, as inputs of the classifier; and its number of words."""
    evidence, words = np.zeros((len(column), len(odds))), np.zeros(len(column), np.int64)
    for first, after, octets, offsets in chunks(column):
        codes, owners = hashed_grams(octets, offsets, BUCKETS, 1)
        words[first:after] = np.bincount(owners, minlength=after - first)
        for domain in range(len(odds)):
            evidence[first:after, domain] = np.bincount(owners, odds[domain][codes], minlength=after - first)
    some = np.maximum(words, 1)[:, None]
    return np.hstack([evidence / np.sqrt(some), 10 * evidence / some, np.ones(some.shape)]), words


def softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(axis=1, keepdims=True))
    return grown / grown.sum(axis=1, keepdims=True)


def fit_classifier(labelled: DataFrame, domains: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word log-odds per domain, and the softmax weights that turn a text's evidence into probabilities.

    Half of ``labelled`` (domain, text) gives the odds and the other half the
    weights, so that words seen in one text only are not trusted.
    """
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    counts = gram_totals(labelled.where(half == 0).select("domain", "text"), domains, BUCKETS, 1)
    rate = (counts.sum(axis=0) + 1) / (counts.sum() + BUCKETS)
    counts += rate * 20_000  # a bucket that a domain hardly saw keeps the common rate
    odds = np.log(counts / counts.sum(axis=1, keepdims=True) / rate)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = word_evidence(batch.column(1), odds)[0]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(inputs), pa.list_(pa.float64()))],
                                             ["domain", "inputs"])

    rows = (labelled.where(half == 1).select("domain", "text")
            .mapInArrow(weighed, "domain string, inputs array<double>").toArrow())
    weights = np.zeros((2 * len(domains) + 1, len(domains)))
    if len(rows):
        inputs = matrix(rows.column("inputs").combine_chunks(), len(weights))
        scale = np.maximum(np.abs(inputs).mean(axis=0), 1e-9)
        truth = np.array([[d == domain for domain in domains] for d in rows.column("domain").to_pylist()], float)
        moving = np.zeros_like(weights)
        for _ in range(1000):
            slope = (inputs / scale).T @ (softmax(inputs / scale @ weights) - truth) / len(rows) + 1e-4 * weights
            moving = 0.9 * moving - 0.1 * slope
            weights += moving
        weights /= scale[:, None]
        weights[-1, truth.sum(axis=0) == 0] = -1e9  # nothing tells such a domain apart
    return odds, weights


def domain_posteriors(documents: DataFrame, classifier: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """doc_id, n_words and posterior: each domain's probability."""
    model = documents.sparkSession.sparkContext.broadcast(classifier)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odds, weights = model.value
        for batch in batches:
            inputs, words = word_evidence(batch.column(1), odds)
            posterior = softmax(inputs @ weights)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words), pa.array(list(posterior), pa.list_(pa.float64()))],
                ["doc_id", "n_words", "posterior"])

    source = documents.select("doc_id", "text")
    schema = StructType([source.schema["doc_id"]]).add("n_words", "long").add("posterior", ArrayType(DoubleType()))
    return source.mapInArrow(predicted, schema)


def rates_at(posterior: np.ndarray, prices: np.ndarray) -> np.ndarray:
    """Each document's rate: one, less what its domains cost."""
    return np.maximum(1 - posterior @ prices, 0)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def mixture_sums(posteriors: DataFrame, prices: np.ndarray) -> np.ndarray:
    """For each row of ``prices`` the sums, weighted by tokens, that ``fit_rates`` needs.

    These are the squared rates, the expected tokens per domain, and the products
    of posteriors over the documents in use. All rows are summed in one pass.
    """
    width = prices.shape[1]
    shape = (len(prices), 1 + width + width * width)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            posterior, tokens = matrix(batch.column(0), width), batch.column(1).to_numpy()
            for row, price in zip(total, prices):
                rate = rates_at(posterior, price)
                row[0] += tokens @ rate ** 2
                row[1:width + 1] += (tokens * rate) @ posterior
                row[width + 1:] += (posterior.T @ (posterior * (tokens * (rate > 0))[:, None])).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())],
                                         ["cell", "total"])

    sums = (posteriors.select("posterior", "n_words").mapInArrow(summed, "cell int, total double")
            .groupBy("cell").agg(F.sum("total")).collect())
    found = np.zeros(shape)
    for cell, total in sums:
        found.flat[cell] = total
    return found


def fit_rates(sums: Callable[[np.ndarray], np.ndarray], targets: np.ndarray) -> np.ndarray:
    """A price per domain, at which the rates' expected tokens match ``targets`` (shares of all tokens).

    ``sums`` is ``mixture_sums`` of the documents. Of all rates that match, those
    closest to one are one less a price per domain, or zero. The prices minimise a
    convex function of as many variables as there are domains, so Newton's method
    needs few passes, however much the domains overlap. Each pass tries a step and
    its halves at once. The search ends at the solution, or where no step leads
    further down in floating-point numbers.
    """
    width = len(targets)
    prices = np.zeros(width)
    start = sums(prices[None])[0]
    tokens = start[0]
    if not tokens:
        return prices
    scale = np.where(start[1:width + 1] > 0, start[1:width + 1] / tokens, 1)
    shares = 0.5 ** np.arange(HALVINGS)

    def height(found: np.ndarray, at: np.ndarray, pull: float) -> np.ndarray:
        return found[..., 0] / 2 + at @ targets + pull / 2 * at ** 2 @ scale

    now = start / tokens
    for pull in np.geomspace(1e-2, PULL, 4):
        while True:
            slope = targets - now[1:width + 1] + pull * scale * prices
            if np.abs(slope).max() < TOLERANCE:
                break
            curve = now[width + 1:].reshape(width, width) + pull * np.diag(scale)
            tried = prices - shares[:, None] * np.linalg.solve(curve, slope)
            found = sums(tried) / tokens
            heights = height(found, tried, pull)
            best = heights.argmin()
            if not heights[best] < height(now, prices, pull):
                break
            prices, now = tried[best], found[best]
    return prices


def mix_to_targets(documents: DataFrame, labelled: DataFrame, targets: dict[str, float], folder: str) -> DataFrame:
    """doc_id, n_words, posterior and rate of every document.

    ``labelled`` has domain and text, a bounded sample to learn from; rows of
    other domains are ignored. ``targets`` are the domains' shares of the
    mixture's tokens (words), which together are as many as the corpus has. A
    rate is how often to use a document: 0.4 means in four of ten passes. Of all
    rates that match the targets, those closest to one are taken. If none match,
    the squares of the differences are least, each divided by the domain's size,
    with a slight pull (``PULL``) of all rates towards one. A domain without
    labelled rows has no documents. A null or empty text has no words, and the rate of its posterior;
    without labelled rows all domains are equally likely. Repeated rows each get
    a row; other columns are ignored. Posteriors are written to ``folder`` once.
    """
    domains = sorted(targets)
    classifier = fit_classifier(labelled.where(F.col("domain").isin(domains)), domains)
    posteriors = stored(domain_posteriors(documents, classifier), folder, "posteriors")
    prices = fit_rates(lambda tried: mixture_sums(posteriors, tried), np.array([targets[d] for d in domains]))

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rate = rates_at(matrix(batch.column(2), len(domains)), prices)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rate)], [*batch.schema.names, "rate"])

    return posteriors.mapInArrow(rated, StructType([*posteriors.schema]).add("rate", "double"))


def labelled_kinds(documents: DataFrame, labels: DataFrame, labelled_rows: int = 10_000) -> DataFrame:
    """domain and text of about ``labelled_rows`` labelled documents: toxic, else good or poor."""
    kind = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return with_labels(documents, labels.select("doc_id", kind.alias("domain")).dropna(), labelled_rows)


def document_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often to use each document so that good, poor and toxic text have their target shares."""
    documents = read_corpus(spark, sf_dir, "documents")
    return mix_to_targets(documents, labelled_kinds(documents, read_corpus(spark, sf_dir, "labels")), TARGETS,
                          shared_folder(spark, "mixing"))
