"""Language identification of texts that may mix languages.

Every language has a generative model of letter n-grams. A document is cut into
short stretches, and expectation-maximisation estimates which share of them
each language wrote. Sets of languages compete by penalised likelihood, so a few
odd stretches do not add a language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwise.llm.tables import read_corpus
from liftwise.llm.words import chunks

GRAM = 4
BUCKET_BITS = 16
STRETCH_BYTES = 64
ROUNDS = 12
# Neighbouring n-grams share letters, so their likelihoods are not independent.
TEMPER = 1 / GRAM
UNKNOWN = "und"

# A-Z count as a-z; digits, punctuation and white space all count as a space.
LETTERS = np.frombuffer(bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower()), np.uint8)


def gram_codes(octets: np.ndarray) -> np.ndarray:
    """The bucket of the n-gram that begins at each byte; the last ones are of no use."""
    folded = LETTERS[octets].astype(np.uint32)
    code = np.zeros(len(octets), np.uint32)
    for k in range(GRAM):
        code[:len(octets) - k] += folded[k:] * np.uint32(pow(1_000_003, k + 1, 1 << 32))
    return (code * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def count_grams(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in ``labelled`` (lang, text), and how often each n-gram bucket occurs in each."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(0).to_pylist()
            for first, after, octets, offsets in chunks(batch.column(1)):
                codes = gram_codes(octets)
                for k in range(after - first):
                    own = codes[offsets[k]:max(offsets[k], offsets[k + 1] - GRAM + 1)]
                    if names[first + k] not in totals:
                        totals[names[first + k]] = np.zeros(1 << BUCKET_BITS, np.int64)
                    totals[names[first + k]] += np.bincount(own, minlength=1 << BUCKET_BITS)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used),
                                              pa.array(total[used])], ["lang", "bucket", "count"])

    sums = (labelled.mapInArrow(counted, "lang string, bucket long, count long")
            .groupBy("lang", "bucket").agg(F.sum("count").alias("count")).toArrow())
    names = sorted(set(sums.column("lang").to_pylist()))
    counts = np.zeros((1 << BUCKET_BITS, len(names)))
    rows = np.searchsorted(names, sums.column("lang").to_numpy(zero_copy_only=False).astype(str))
    np.add.at(counts, (sums.column("bucket").to_numpy(), rows), sums.column("count").to_numpy())
    return names, counts


def language_shares(evidence: np.ndarray, owner: np.ndarray, documents: int) -> np.ndarray:
    """The share of each document's stretches that each language wrote.

    ``evidence`` has the log-likelihood of every stretch under every language
    and ``owner`` its document, in order. For one, two, ... languages the most
    plausible ones are fitted by expectation-maximisation; a further language
    stays only if it raises the log-likelihood by more than log(stretches) / 2 + 1.
    """
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    present = owner[starts]
    sizes = np.diff(np.append(starts, len(owner)))
    highest = evidence.max(axis=1, keepdims=True)
    likelihood = np.exp(evidence - highest)

    def fit(allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shares = allowed / allowed.sum(axis=1, keepdims=True)
        for _ in range(ROUNDS):
            part = likelihood * np.repeat(shares, sizes, axis=0)
            part /= np.maximum(part.sum(axis=1, keepdims=True), 1e-300)
            shares = np.add.reduceat(part, starts, axis=0) / sizes[:, None]
        total = (likelihood * np.repeat(shares, sizes, axis=0)).sum(axis=1)
        return shares, np.add.reduceat(np.log(np.maximum(total, 1e-300)), starts)

    languages = evidence.shape[1]
    free, _ = fit(np.ones((len(starts), languages)))
    alone = np.add.reduceat(evidence - highest, starts, axis=0)
    chosen = np.eye(languages)[alone.argmax(axis=1)]
    score = alone.max(axis=1)
    order = (free + chosen).argsort(axis=1)[:, ::-1]
    open_ones = np.flatnonzero((free * (1 - chosen)).sum(axis=1) * sizes > 0.5)
    allowed = chosen.copy()
    for k in range(1, languages):
        if not len(open_ones):
            break
        allowed[np.arange(len(starts)), order[:, k]] = 1
        shares, likely = fit(allowed)
        better = np.zeros(len(starts), bool)
        better[open_ones] = (likely - score > np.log(sizes) / 2 + 1)[open_ones]
        chosen[better], score[better] = shares[better], likely[better]
        open_ones = np.flatnonzero(better)
    result = np.zeros((documents, languages))
    result[present] = chosen
    return result


def identify_languages(documents: DataFrame, labelled: DataFrame, sample_per_language: int = 2000) -> DataFrame:
    """``documents`` (doc_id, text) with lang_pred, score and shares.

    The models learn from about ``sample_per_language`` different texts of each
    language in ``labelled`` (lang, text), chosen by their hash; copies and rows without a
    language do not count. lang_pred is the language that wrote the largest share
    of the whole text, score that share, and shares those of all languages found.
    A null text or one without a letter is ``und`` with score 0 and no shares, and
    so is every text if nothing is labelled. Repeated rows each get a row; other
    columns are ignored.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    distinct = labelled.select("lang", F.xxhash64("text").alias("text")).distinct()
    sizes = {row["lang"]: row["count"] for row in distinct.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, F.lit(sample_per_language / size)).otherwise(share)
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).distinct()
    names, counts = count_grams(chosen)
    smoothed = counts + 0.1
    table = (np.log(smoothed / smoothed.sum(axis=0)) * TEMPER).astype(np.float32)
    model = documents.sparkSession.sparkContext.broadcast((names, table))

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights = model.value
        for batch in batches:
            shares = np.zeros((len(batch), len(languages)))
            for first, after, octets, offsets in chunks(batch.column(1)) if languages else ():
                shares[first:after] = shares_of_texts(octets, offsets, weights)
            shares[~batch.column(2).to_numpy(zero_copy_only=False).astype(bool)] = 0
            best = shares.argmax(axis=1) if languages else np.zeros(len(batch), int)
            score = shares.max(axis=1, initial=0)
            found = [[(languages[k], float(row[k])) for k in np.flatnonzero(row > 0)] for row in shares]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([languages[k] if s > 0 else UNKNOWN for k, s in zip(best, score)]),
                 pa.array(np.minimum(score, 1.0)),
                 pa.array(found, pa.map_(pa.string(), pa.float64()))], ["doc_id", "lang_pred", "score", "shares"])

    source = documents.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letter"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(identified, f"doc_id {kind}, lang_pred string, score double, shares map<string, double>")


def shares_of_texts(octets: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Language shares of the texts in one chunk; texts without an n-gram get the evidence of a space."""
    sizes = np.diff(offsets)
    stretches = np.maximum(-(-sizes // STRETCH_BYTES), 0)
    owner = np.repeat(np.arange(len(sizes)), stretches)
    if not len(owner):
        return np.zeros((len(sizes), weights.shape[1]))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    starts = np.repeat(offsets[:-1], stretches) + place * STRETCH_BYTES
    codes = gram_codes(octets)
    across = (offsets[1:, None] - np.arange(1, GRAM)).ravel()
    whole = np.ones(len(octets), bool)
    whole[across[across >= 0]] = False
    evidence = np.empty((len(starts), weights.shape[1]))
    for k in range(weights.shape[1]):
        evidence[:, k] = np.add.reduceat(weights[:, k][codes] * whole, starts)
    return language_shares(evidence, owner, len(sizes))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = read_corpus(spark, sf_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    found = identify_languages(documents, documents.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "shares")
