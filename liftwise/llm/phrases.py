"""Collocations: short phrases whose words stand together more often than chance would have it.

Frequent phrases are found in two passes. In the first, hashes of all runs of
words are dealt to partitions, and each partition keeps a Misra-Gries summary.
Its capacity exceeds the partition's occurrences divided by the threshold, which
guarantees that every frequent run survives. The second pass counts the survivors exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftwise.llm.tables import read_corpus, shared_folder, stored
from liftwise.llm.words import chunks, mix, word_hashes

UNKNOWN = "und"
BREAKS = b".,;:!?\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Bytes by the word character they stand for; 0 ends a word.
WORD_BYTES = bytes(0 if b in BREAKS + b" \t" else b for b in bytes(range(256)).lower())
IS_BREAK = np.isin(np.arange(256), np.frombuffer(BREAKS, np.uint8))

COUNTERS = 1 << 17  # of a partition's summary
HELD_RUNS = 1 << 22  # that a task collects before it adds up equal ones
HELD_PHRASES = 1 << 19
FILTER_BITS = 1 << 27  # of the filter that tells survivors, 16 MB at any size of the corpus
RANKED_AT_ONCE = 200_000


@dataclass
class Runs:
    """Runs of one to several words in some texts: hash, text, and first and last byte."""

    hashes: np.ndarray
    text: np.ndarray
    begin: np.ndarray
    end: np.ndarray

    def where(self, keep: np.ndarray) -> Runs:
        return Runs(self.hashes[keep], self.text[keep], self.begin[keep], self.end[keep])


def word_runs(octets: np.ndarray, offsets: np.ndarray, salts: np.ndarray, longest: int) -> Runs:
    """All runs of up to ``longest`` words that no break interrupts; equal runs of texts with equal salt hash alike."""
    words, first_word = word_hashes(octets, offsets, WORD_BYTES)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first_word))
    inside = np.frombuffer(WORD_BYTES, np.uint8)[octets] > 0
    edges = np.zeros(len(octets) + 1, bool)
    edges[offsets] = True
    begin = np.flatnonzero(inside & ~np.append(False, inside[:-1] & ~edges[1:-1])[:len(octets)])
    end = np.flatnonzero(inside & ~np.append(inside[1:] & ~edges[1:-1], False)[:len(octets)]) + 1
    piece = np.cumsum(IS_BREAK[octets])[begin] + text
    total = salts[text].copy()
    found = []
    for size in range(1, longest + 1):
        count = max(0, len(words) - size + 1)
        total = total[:count] + words[size - 1:] * np.uint64(pow(0xA0761D6478BD642F, size, 1 << 64))
        whole = piece[:count] == piece[size - 1:]
        found.append(Runs(mix(total[whole]), text[:count][whole], begin[:count][whole], end[size - 1:][whole]))
    return Runs(*(np.concatenate([getattr(r, name) for r in found]) for name in ("hashes", "text", "begin", "end")))


def language_salts(langs: list[str]) -> np.ndarray:
    known = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in set(langs)}
    return np.array([known[lang] for lang in langs], np.uint64)


def word_totals(texts: DataFrame) -> DataFrame:
    """lang and n, the number of words in all its texts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros(len(batch), np.int64)
            for first, after, octets, offsets in chunks(batch.column(1)):
                inside = np.append(np.frombuffer(WORD_BYTES, np.uint8)[octets] > 0, False)
                starts = inside.copy()
                starts[1:] &= ~inside[:-1]
                starts[offsets] = inside[offsets]
                counts[first:after] = np.diff(np.append(0, np.cumsum(starts))[offsets])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts)], ["lang", "n"])

    return texts.mapInArrow(counted, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))


def added_up(hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes, sorted, and the sum of each one's counts."""
    values, count = np.concatenate(hashes), np.concatenate(counts)
    order = values.argsort()
    values, count = values[order], count[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else order
    return values[first], np.add.reduceat(count, first) if len(values) else count


class Summary:
    """A Misra-Gries summary that keeps every value which occurs at least ``threshold`` times.

    When there are more counters than ``capacity``, all are lowered by as much as
    the first one too many has. In total they are never lowered by ``threshold``, even
    if that takes more counters.
    """

    def __init__(self, capacity: int, threshold: int):
        self.capacity, self.left = capacity, threshold - 1
        self.threshold = threshold
        self.values, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, values: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((values, counts))
        self.size += len(values)
        if self.size > self.capacity:
            self.merge()

    def merge(self) -> None:
        values, counts = zip((self.values, self.counts), *self.waiting)
        self.values, self.counts = added_up(list(values), list(counts))
        self.waiting, self.size = [], 0
        if len(self.values) > self.capacity and self.left:
            lower = min(self.left, int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1]))
            keep = self.counts > lower
            self.values, self.counts = self.values[keep], self.counts[keep] - lower
            self.left -= lower

    def survivors(self) -> np.ndarray:
        """The values that may have reached the threshold."""
        self.merge()
        return self.values[self.counts + (self.threshold - 1 - self.left) >= self.threshold]


def surviving_hashes(texts: DataFrame, mass: int, longest: int, threshold: int) -> DataFrame:
    """The hashes of all runs that occur ``threshold`` times or more, and of some others."""
    parts = 1 + mass // (threshold * COUNTERS)
    capacity = 1 + mass // (threshold * parts)

    def packed(hashes: list[np.ndarray]) -> pa.RecordBatch:
        values = np.concatenate(hashes)
        hashes.clear()
        values.sort()
        new = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
        values, counts = values[new], np.diff(np.append(new, len(values)))
        part = (values >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        return pa.RecordBatch.from_arrays(
            [pa.array(part[first].astype(np.int64)),
             pa.array([v.tobytes() for v in np.split(values, first[1:])], pa.binary()),
             pa.array([c.tobytes() for c in np.split(counts.astype(np.uint32), first[1:])], pa.binary())],
            ["part", "hashes", "counts"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            salts = language_salts(batch.column(0).to_pylist())
            for first, after, octets, offsets in chunks(batch.column(1)):
                held.append(word_runs(octets, offsets, salts[first:after], longest).hashes)
                size += len(held[-1])
                if size > HELD_RUNS:
                    yield packed(held)
                    size = 0
        if size:
            yield packed(held)

    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = Summary(capacity, threshold)
        for batch in batches:
            for values, counts in zip(batch.column(1), batch.column(2)):
                summary.add(np.frombuffer(values.as_buffer(), np.uint64),
                            np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(summary.survivors().view(np.int64))], ["hash"])

    return (texts.mapInArrow(hashed, "part long, hashes binary, counts binary")
            .groupBy("part").applyInArrow(summarised, "hash long"))


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A bit for each value of a hash's lowest bits, set for those in ``hashes``."""
    bit = F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    found = (hashes.select(F.bitmap_bucket_number(bit).alias("block"), F.bitmap_bit_position(bit).alias("bit"))
             .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for block, own in found:
        start = (block - 1) * len(own)
        bits[start:start + len(own)] = np.frombuffer(own, np.uint8)
    return bits


def pick_texts(octets: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """The stretches of text from ``begin`` to ``end``."""
    sizes = end - begin
    limits = np.append(0, np.cumsum(sizes))
    own = octets[np.arange(limits[-1]) + np.repeat(begin - limits[:-1], sizes)]
    return pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(limits), pa.py_buffer(own)])


def counted_phrases(texts: DataFrame, bits: np.ndarray, longest: int, threshold: int) -> DataFrame:
    """lang, phrase and its exact count of all runs that occur ``threshold`` times or more."""
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    def merged(held: list[tuple]) -> pa.RecordBatch:
        hashes, counts, langs, phrases = zip(*held)
        values, first, place = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        total = np.zeros(len(values), np.int64)
        np.add.at(total, place, np.concatenate(counts))
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays(langs).take(pa.array(first)), pa.concat_arrays(phrases).take(pa.array(first)).cast(pa.string()),
             pa.array(total)], ["lang", "phrase", "count"])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            salts = language_salts(batch.column(0).to_pylist())
            held, size = [], 0
            for first, after, octets, offsets in chunks(batch.column(1)):
                runs = word_runs(octets, offsets, salts[first:after], longest)
                low = (runs.hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                runs = runs.where(known[low >> 3] >> (low & 7).astype(np.uint8) & 1 > 0)
                hashes, one, counts = np.unique(runs.hashes, return_index=True, return_counts=True)
                held.append((hashes, counts, batch.column(0).take(pa.array(first + runs.text[one])),
                             pick_texts(octets, runs.begin[one], runs.end[one])))
                size += len(hashes)
                if size > HELD_PHRASES:
                    yield merged(held)
                    held, size = [], 0
            if size:
                yield merged(held)

    plain = F.translate(F.regexp_replace("phrase", r"[ \t]+", " "), UPPER, LOWER)
    return (texts.mapInArrow(found, "lang string, phrase string, count long")
            .groupBy("lang", plain.alias("phrase")).agg(F.sum("count").alias("count"))
            .where(F.col("count") >= threshold))


def joined(words: Column | str, start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def scored(phrases: DataFrame) -> DataFrame:
    """lang, phrase, a, l, r and score of all phrases of two words or more, by their lowest-scoring cut."""
    size = F.size("words")
    cuts = (phrases.where(size > 1)
            .select("lang", "phrase", F.col("count").alias("a"), "words",
                    F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", joined("words", 1, F.col("k")).alias("left"),
                    joined("words", F.col("k") + 1, size).alias("right")))
    for side, name in (("left", "l"), ("right", "r")):
        part = phrases.select(F.col("lang").alias("part_lang"), F.col("phrase").alias("part"), F.col("count").alias(name))
        cuts = cuts.join(part, (F.col("lang") == F.col("part_lang")) & (F.col(side) == F.col("part"))).drop(
            "part_lang", "part")
    whole = {name: f"cast({name} as decimal(38,0))" for name in "alr"}
    score = F.expr(f"(1000000 * {whole['a']} * {whole['a']}) div ({whole['l']} * {whole['r']})")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def longer_counts(phrases: DataFrame) -> DataFrame:
    """For every phrase of two words or more inside a longer one the highest count of those."""
    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: joined("words", i, n))))
    return (phrases.where(size > 2).select(F.col("lang").alias("in_lang"), "count", F.explode(inner).alias("inner"))
            .groupBy("in_lang", "inner").agg(F.max("count").alias("longer")))


def collocations(documents: DataFrame, folder: str, longest: int = 3, threshold: int = 10, contained_percent: int = 50,
                 per_language: int = 2000) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of the best phrases of each language.

    ``documents`` has lang and text. Words are what spaces and tabs separate, with
    A-Z in lower case, and phrases don't reach across ``.,;:!?`` or line breaks. A
    phrase of 2 to ``longest`` words counts if it occurs ``threshold`` times or
    more in its language. Cut in two parts, which occur l and r times, it scores a
    million times a * a / (l * r), rounded down, where a counts the phrase; the cut with the lowest score
    decides, and of equal ones the first. Phrases are dropped that mostly (in
    ``contained_percent`` of their places or more) stand inside the same longer
    phrase. The first ``per_language`` remain, by score, count and then the phrase's bytes. n
    is the number of words in the language.

    A null language is ``und``, a null text has no words, repeated rows count
    each time, and other columns are ignored. Counted phrases are written to ``folder``.
    """
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    totals = stored(word_totals(texts), folder, "words")
    mass = longest * (totals.agg(F.sum("n")).first()[0] or 0)
    bits = hash_filter(surviving_hashes(texts, mass, longest, threshold))
    phrases = stored(counted_phrases(texts, bits, longest, threshold), folder, "phrases").withColumn(
        "words", F.split("phrase", " "))
    longer = longer_counts(phrases)
    same = (F.col("lang") == F.col("in_lang")) & (F.col("phrase") == F.col("inner"))
    inside = 100 * F.coalesce("longer", F.lit(0)) >= contained_percent * F.col("a")
    best = stored(scored(phrases).join(longer, same, "left").where(~inside).drop("in_lang", "inner", "longer"),
                  folder, "scored")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The first of every share are ranked among each other, so no task sorts a whole language.
    shares = 1 + best.count() // RANKED_AT_ONCE
    share = F.pmod(F.xxhash64("phrase"), F.lit(shares))
    first = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order)))
    ranked = first.where(F.col("rank") <= per_language).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return (ranked.where(F.col("rank") <= per_language).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The collocations of every language in the documents."""
    return collocations(read_corpus(spark, sf_dir, "documents"), shared_folder(spark, "phrases"))
