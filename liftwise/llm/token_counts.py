"""Token counts of whole texts without making token ids.

A byte-level BPE tokenizer first cuts a text into pre-tokens and never merges
across them, so a text's token count is the sum of its pre-tokens' piece
counts. The pieces of each distinct pre-token are counted once, the counts are
joined to how often each document has it, and summed per document. Most
occurrences are those of a limited number of frequent pre-tokens, whose counts
every task has at hand; only the others are shuffled for the join.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftwise.llm.tables import read_corpus, shared_folder, stored

# Frequent pre-tokens are looked for in about this many documents. They decide what is
# shuffled, not what is counted. Number and length bound the broadcast to about 10 MB.
SAMPLED_DOCUMENTS = 20_000
FREQUENT = 200_000
FREQUENT_BYTES = 48
WORD_SPACE = re.compile(r" (?=\S)")
ODD_SPACE = re.compile(r" (?:\s|$)")
TEXTS_AT_ONCE = 200
LONG_TEXT = 1_000_000


class Pieces:
    """Cuts texts into pre-tokens and counts the pieces of a pre-token."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.whole_texts = any(t.lstrip or t.rstrip or t.single_word or t.normalized for t in added)
        contents = sorted((re.escape(t.content) for t in added), key=len, reverse=True)
        self.added = re.compile("|".join(contents)) if contents else None

    def counts(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def frequencies(self, text: str) -> tuple[int, Counter]:
        """Tokens that are no pre-token's pieces, and how often the text has each pre-token."""
        if self.added is None or not self.added.search(text):
            found: Counter = Counter()
            for stretch in stretches(text):
                found.update(cut_at_words(stretch))
            return 0, found
        if self.whole_texts:
            return self.counts([text])[0], Counter()
        return (len(self.added.findall(text)),
                Counter(part for between in self.added.split(text) for part in cut_at_words(between)))


def stretches(text: str) -> Iterator[str]:
    """The text in stretches of bounded size, cut where a pre-token begins."""
    first = 0
    while first < len(text):
        cut = WORD_SPACE.search(text, first + LONG_TEXT) if len(text) > LONG_TEXT else None
        after = cut.start() if cut else len(text)
        yield text[first:after]
        first = after


def cut_at_words(text: str) -> list[str]:
    """Cut before each space that stands before a visible character.

    Such a space always begins a pre-token; runs of white space stay in one piece.
    """
    if ODD_SPACE.search(text):
        first, *rest = WORD_SPACE.split(text)
    else:
        first, *rest = text.split(" ")
    return [first, *[" " + part for part in rest]]


def piece_counts(pre_tokens: DataFrame, definition: str) -> DataFrame:
    """pre_token and its number of pieces, for every row of ``pre_tokens``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(definition)
        for batch in batches:
            found = pieces.counts(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["pre_token", "pieces"])

    return pre_tokens.select("pre_token").mapInArrow(counted, "pre_token string, pieces long")


def frequent_pieces(texts: DataFrame, definition: str) -> dict[str, int]:
    """Piece counts of the pre-tokens that most of the sampled documents have."""
    share = min(1.0, SAMPLED_DOCUMENTS / max(texts.count(), 1))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, documents = Pieces(definition), Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(documents.keys(), pa.string()), pa.array(documents.values(), pa.int64())],
                ["pre_token", "documents"])

        for batch in batches:
            for text in batch.column(0):
                documents.update(pieces.frequencies(text.as_py())[1].keys())
                if len(documents) > FREQUENT:
                    yield counted()
                    documents.clear()
        yield counted()

    often = (texts.select("text").sample(share, seed=1).mapInArrow(cut, "pre_token string, documents long")
             .where(F.octet_length("pre_token") <= FREQUENT_BYTES)
             .groupBy("pre_token").agg(F.sum("documents").alias("documents")).where("documents > 1")
             .orderBy(F.desc("documents"), "pre_token").limit(FREQUENT))
    found = piece_counts(often, definition).toArrow()
    return dict(zip(found.column(0).to_pylist(), found.column(1).to_pylist()))


def rare_tokens(rare: DataFrame, definition: str) -> DataFrame:
    """row and tokens: the pieces of each rare pre-token times how often the row has it.

    Equal pre-tokens meet in one task and follow each other, so each is counted
    once (again where a batch ends) and its count joined to its rows. Long ones
    are never among the frequent ones, however common, so they are spread by row.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(definition)
        for batch in batches:
            distinct = batch.column("pre_token").dictionary_encode()
            found = np.array(pieces.counts(distinct.dictionary.to_pylist()), np.int64)
            tokens = found[distinct.indices.to_numpy()] * batch.column("n").to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(tokens, pa.int64())], ["row", "tokens"])

    spread = F.when(F.octet_length("pre_token") > FREQUENT_BYTES, F.pmod("row", F.lit(64)))
    return (rare.repartition("pre_token", spread).sortWithinPartitions("pre_token")
            .mapInArrow(joined, "row long, tokens long"))


def count_tokens(documents: DataFrame, tokenizer_file: str, folder: str, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every document.

    ``tokenizer_file`` is a byte-level BPE definition in the ``tokenizers`` JSON
    format without a prefix space. The counts are those of its library without
    begin or end tokens, truncation or padding; the strings of added tokens
    inside a text count as one token. A null or empty text has no bytes and no
    tokens; repeated rows each get a row; other columns are ignored. The rarer
    pre-tokens of each document are written to ``folder``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_pieces(texts, definition))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, known = Pieces(definition), frequent.value
        for batch in batches:
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                tokens, ends, rare, times = [], [0], [], []
                for text in part.column(2).to_pylist():
                    total, found = pieces.frequencies(text)
                    for pre_token, n in found.items():
                        if pre_token in known:
                            total += n * known[pre_token]
                        else:
                            rare.append(pre_token)
                            times.append(n)
                    tokens.append(total)
                    ends.append(len(rare))
                pairs = pa.StructArray.from_arrays([pa.array(rare, pa.string()), pa.array(times, pa.int64())],
                                                   ["pre_token", "n"])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(tokens, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(np.array(ends, np.int32)), pairs)],
                    ["doc_id", "n_bytes", "known_tokens", "rare"])

    schema = T.StructType([*texts.schema.fields[:2], T.StructField("known_tokens", T.LongType()), T.StructField(
        "rare", T.ArrayType(T.StructType([T.StructField("pre_token", T.StringType()), T.StructField("n", T.LongType())])))])
    # Once written, the row numbers stay, so they tell repeated documents apart.
    rows = stored(texts.mapInArrow(cut, schema).withColumn("row", F.monotonically_increasing_id()), folder, "pre_tokens",
                  compression="zstd")
    sums = rare_tokens(rows.select("row", F.inline("rare")), definition).groupBy("row").agg(
        F.sum("tokens").alias("rare_tokens"))
    total = F.col("known_tokens") + F.coalesce("rare_tokens", F.lit(0))
    return (rows.drop("rare").join(sums, "row", "left")
            .select("doc_id", "n_bytes", total.alias("n_tokens"), (total > limit).alias("over_limit")))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document under the 50,000-piece byte-level vocabulary."""
    return count_tokens(read_corpus(spark, sf_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), shared_folder(spark, "token_counts"))
