"""Near-duplicate texts: a Jaccard self-join on word n-grams by chosen paths.

Every text is a set of five-word runs. A run of the search splits all sets on a
sampled token that similar sets probably share, splits again on further ones
where many sets remain together, and compares the sets of each small bucket
directly. A similar pair may part on the way, so independent runs are repeated
until the target recall is reached, and more of them for the sets of buckets that
were split further. Equal texts are joined first and count as
one, and only bucket members with company are ever fetched and compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwise.llm.tables import read_corpus, shared_folder, stored
from liftwise.llm.words import chunks, mix, plain_words, windows, word_hashes

NGRAM = 5
LEVELS = 3
TOKENS = LEVELS + 1  # that a run samples
# A bucket is split further above this size, and compared in blocks of BLOCK sets.
SPLIT_ABOVE = 5_000
BLOCK = 400
BLOCK_TOKENS = 2_000_000


def runs_for(similarity: float, recall: float, tokens: int = 2) -> int:
    """Runs after which a pair of the given similarity has met with the target recall.

    The first bucket of a run needs two sampled tokens in common, the last one ``TOKENS``.
    """
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** tokens))


def sampled_tokens(shingles: np.ndarray, first: np.ndarray, run: int) -> np.ndarray:
    """For each text the run's own ``TOKENS`` tokens of its set.

    Two sets agree in each with a probability equal to their similarity.
    """
    tokens = np.empty((len(first) - 1, TOKENS), np.uint32)
    for k in range(TOKENS):
        number = run * TOKENS + k
        factor = np.uint64((2 * number + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        scrambled = ((shingles * factor) ^ np.uint64(number * 0x5851F42D)) * np.uint64(0xD6E8FEB86659FD93)
        tokens[:, k] = np.minimum.reduceat((scrambled >> np.uint64(32)).astype(np.uint32), first[:-1])
    return tokens


def bucket_paths(shingles: np.ndarray, first: np.ndarray, runs: range) -> np.ndarray:
    """The buckets of each text: one path of ``LEVELS`` nested keys for every run.

    The token on which a bucket is split depends on the bucket, so all its
    members use the same one. No token is used twice.
    """
    paths = np.empty((len(first) - 1, len(runs), LEVELS), np.int64)
    row = np.arange(len(paths))
    for place, run in enumerate(runs):
        tokens = sampled_tokens(shingles, first, run)
        key = np.full(len(tokens), mix(np.array([run + 1], np.uint64))[0])
        for step in range(TOKENS):
            choice = step + (key % np.uint64(TOKENS - step)).astype(np.int64)
            key = mix(key * np.uint64(31) + tokens[row, choice])
            tokens[row, choice] = tokens[:, step]
            if step:
                paths[:, place, step - 1] = key.view(np.int64)
    return paths


def sketch_texts(texts: DataFrame, runs: range) -> DataFrame:
    """text_id, n_tokens and the bucket paths of every text with a word."""
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, after, octets, offsets in chunks(batch.column(1)):
                shingles, first = windows(*word_hashes(octets, offsets, plain_words()), NGRAM)
                sizes = np.diff(first)
                full = np.flatnonzero(sizes)
                if not len(full):
                    continue
                paths = bucket_paths(shingles, np.append(first[full], len(shingles)), runs)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(paths.ravel()), len(runs) * LEVELS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first_row, after - first_row).take(pa.array(full)),
                     pa.array(sizes[full]), lists.cast(pa.list_(pa.int64()))], ["text_id", "n_tokens", "paths"])

    return texts.select("text_id", "text").mapInArrow(
        sketched, "text_id binary, n_tokens long, paths array<long>")


def placed_texts(sketches: DataFrame, runs: range, folder: str) -> tuple[DataFrame, DataFrame]:
    """Where each text ends up in each run, if not alone; and the text_id of all texts whose bucket was split."""
    waiting = sketches.select("text_id", "n_tokens", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(len(runs) - 1)), lambda r: F.slice("paths", r * LEVELS + 1, LEVELS))).alias("run", "path"))
    waiting = waiting.withColumn("run", F.col("run") + runs.start)
    final = split = None
    for level in range(LEVELS):
        key = F.col("path")[level]
        sizes = (waiting.groupBy(key.alias("bucket")).agg(
            F.count("*").alias("members"), F.sum("n_tokens").alias("tokens"), F.min("run").alias("first_run"),
            F.sum(F.xxhash64("text_id").cast("decimal(20,0)")).alias("who"), F.bit_xor(F.xxhash64("text_id")).alias("also"))
            .where(F.col("members") > 1))
        placed = stored(waiting.join(sizes, key == F.col("bucket")), folder, f"level-{level}")
        ready = placed if level == LEVELS - 1 else placed.where(F.col("members") <= SPLIT_ABOVE)
        final = ready if final is None else final.unionByName(ready)
        waiting = placed.where(F.col("members") > SPLIT_ABOVE).select("text_id", "n_tokens", "run", "path")
        split = waiting.select("text_id").distinct() if split is None else split
    return final, split


def final_buckets(texts: DataFrame, similarity: float, recall: float, folder: str) -> DataFrame:
    """text_id, run, bucket, members and tokens: where each text ends up in each run, if not alone.

    Similar texts part more easily in a bucket that is split further. Those texts
    go through as many runs again as reach the target recall at the deepest split.
    A bucket whose members all met in an earlier run's bucket of the same members is left out.
    """
    runs = range(runs_for(similarity, recall))
    final, split = placed_texts(sketch_texts(texts, runs).dropDuplicates(["text_id"]), runs, folder)
    if not split.isEmpty():
        more = range(len(runs), len(runs) + runs_for(similarity, recall, TOKENS))
        sketches = sketch_texts(texts, more).join(split, "text_id", "left_semi").dropDuplicates(["text_id"])
        final = final.unionByName(placed_texts(sketches, more, f"{folder}/more")[0])
    earliest = (final.select("who", "also", "members", "run", "bucket").distinct()
                .groupBy("who", "also", "members").agg(F.min(F.struct("run", "bucket")).alias("kept"))
                .select(F.col("kept.bucket").alias("kept_bucket")))
    return (final.join(earliest, F.col("bucket") == F.col("kept_bucket"))
            .select("text_id", "run", "bucket", "members", "tokens"))


def text_sets(texts: DataFrame) -> DataFrame:
    """text_id and the sorted 32-bit hashes of each text's distinct five-word runs."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, after, octets, offsets in chunks(batch.column(1)):
                shingles, first = windows(*word_hashes(octets, offsets, plain_words()), NGRAM)
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                sets = [np.unique(short[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first_row, after - first_row), pa.array(sets, pa.binary())],
                    ["text_id", "shingles"])

    return texts.select("text_id", "text").mapInArrow(hashed, "text_id binary, shingles binary")


def similar_sets(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of sets have a Jaccard similarity of at least ``similarity``, as a symmetric matrix."""
    sizes = np.array([len(s) for s in sets])
    member = np.repeat(np.arange(len(sets)), sizes)
    tokens = np.concatenate(sets)
    order = np.argsort(tokens, kind="stable")
    tokens, member = tokens[order], member[order]
    new = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
    count = np.diff(np.append(new, len(tokens)))
    column = np.repeat(np.arange(len(new)), count)
    common = np.zeros((len(sets), len(sets)), np.float32)
    everywhere = count == len(sets)
    common += everywhere.sum()
    shared = (count > 1) & ~everywhere
    number = np.cumsum(shared) - 1
    keep = shared[column]
    member, column = member[keep], number[column[keep]]
    for low in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[member[a:b], column[a:b] - low] = 1
        common += part @ part.T
    similar = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-4
    np.fill_diagonal(similar, False)
    return similar


def local_groups(similar: np.ndarray) -> np.ndarray:
    """For each row of a similarity matrix the lowest row of its connected group."""
    group = np.arange(len(similar))
    while True:
        lowest = np.where(similar, group[None, :], len(group)).min(axis=1, initial=len(group))
        new = np.minimum(group, lowest)
        new = new[new]
        if (new == group).all():
            return group
        group = new


def compare_buckets(buckets: DataFrame, texts: DataFrame, similarity: float, runs: int) -> DataFrame:
    """text_id, links and partner: per bucket, a text's similar texts (weighted by copies) and one of its group.

    Every pair is counted in the first run in which it met, so adding links over
    all buckets counts each pair once. Buckets beyond ``BLOCK`` sets are compared
    block by block.
    """
    where = buckets.groupBy("text_id").agg(F.collect_list(F.struct("run", "bucket", "members", "tokens")).alias("places"))
    members = texts.join(where, "text_id")
    sets = text_sets(members.select("text_id", "text"))
    met = F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.coalesce(
        F.get(F.filter("places", lambda p: p.run == r), F.lit(0)).bucket, F.lit(0)))
    placed = (sets.join(members.select("text_id", "copies", "places", met.alias("met")), "text_id")
              .select("text_id", "copies", "shingles", "met", F.inline("places")))
    blocks = F.greatest(F.ceil(F.col("members") / BLOCK), F.ceil(F.col("tokens") / BLOCK_TOKENS)).cast("int")
    own = F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int")
    spread = (placed.withColumn("blocks", blocks).withColumn("block", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("text_id", "copies", "shingles", "met", "run", "bucket", "block",
                      F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))

    def compared(key: tuple, table: pa.Table) -> pa.Table:
        ids = table.column("text_id").to_pylist()
        block = table.column("block").to_numpy()
        if len(ids) > 1:
            similar = similar_sets([np.frombuffer(s, np.uint32) for s in table.column("shingles").to_pylist()], similarity)
            if key[1].as_py() != key[2].as_py():
                similar &= block[:, None] != block[None, :]
            partner = local_groups(similar)
            run = table.column("run")[0].as_py()
            met = np.array(table.column("met").to_pylist(), np.int64)
            for earlier in range(run):
                column = met[:, earlier]
                similar &= (column[:, None] != column[None, :]) | (column == 0)[:, None]
            links = similar @ table.column("copies").to_numpy()
            rows = np.flatnonzero((links > 0) | (partner != np.arange(len(ids))))
        else:
            rows = []
        return pa.table({"text_id": pa.array([ids[r] for r in rows], pa.binary()),
                         "links": pa.array([int(links[r]) for r in rows], pa.int64()),
                         "partner": pa.array([ids[partner[r]] for r in rows], pa.binary())})

    return spread.groupBy("bucket", "low", "high").applyInArrow(
        compared, "text_id binary, links long, partner binary")


def connected_groups(edges: DataFrame, folder: str) -> DataFrame:
    """text_id and root: the lowest text of each connected group, by rounds of star contraction.

    Each round links every text's neighbours to its lowest neighbour, first the
    higher ones and then the lower ones, until only stars remain.
    """
    edges = edges.toDF("a", "b").where(F.col("a") != F.col("b"))
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), folder, "edges-0")
    before, step = None, 0
    while True:
        step += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
        large = (both.join(lowest, "a").where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(lowest, "a")
        small = (joined.where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        edges = stored(small, folder, f"edges-{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("text_id"), F.col("b").alias("root"))
        before = now


def near_duplicates(documents: DataFrame, folder: str, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """doc_id, class_id and n_links of every document (doc_id, text).

    Two documents are linked if the sets of their five-word runs have a Jaccard
    similarity of at least ``similarity``; texts of fewer words are one run, and
    words are what white space separates. class_id is the smallest doc_id that
    links lead to, and n_links the number of other documents linked directly,
    equal texts included. Each link between different texts is found with a
    probability of at least ``recall``, however many texts are alike; nothing is
    lost for equal texts. A null text, or one without a word,
    has no links and a class of its own. Repeated rows count as documents; other
    columns are ignored. Intermediate tables are written to ``folder``.
    """
    worded = F.col("text").rlike(r"[^ \t\n\x0B\f\r]")
    named = documents.select("doc_id", F.when(worded, F.unhex(F.md5("text"))).alias("text_id"), "text")
    ids = stored(named.select("doc_id", "text_id"), folder, "ids")
    copies = ids.dropna(subset=["text_id"]).groupBy("text_id").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    buckets = stored(final_buckets(named.where(worded), similarity, recall, folder), folder, "buckets")
    runs = 1 + (buckets.agg(F.max("run")).first()[0] or 0)
    wanted = copies.join(buckets.select("text_id").distinct(), "text_id")
    texts = (named.join(wanted.withColumnRenamed("text_id", "wanted_id"), F.col("doc_id").eqNullSafe(F.col("first_id"))
                        & (F.col("text_id") == F.col("wanted_id")))
             .select("text_id", "text", "copies").dropDuplicates(["text_id"]))
    texts = stored(texts, folder, "texts")
    found = stored(compare_buckets(buckets, texts, similarity, runs), folder, "links")
    roots = connected_groups(found.select("text_id", "partner"), folder)
    links = found.groupBy("text_id").agg(F.sum("links").alias("links"))
    grouped = (copies.join(roots, "text_id", "left").join(links, "text_id", "left")
               .select("text_id", F.coalesce("root", "text_id").alias("root"), "first_id",
                       (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links")))
    classes = grouped.groupBy("root").agg(F.min("first_id").alias("class_id"))
    known = grouped.join(classes, "root").select("text_id", "class_id", "links")
    return (ids.join(known, "text_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("links", F.lit(0)).alias("n_links")))


def document_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class and number of similar documents of every document."""
    return near_duplicates(read_corpus(spark, sf_dir, "documents"), shared_folder(spark, "jaccard_join"))
