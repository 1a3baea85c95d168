"""Find test items of benchmarks in training text.

The items form an inverted index with BM25 impacts. Every passage of every
document is a query that asks for all items above a threshold. As in block-max
WAND, items stand in blocks with the largest impact of each term, and a block is
opened only for passages whose terms could reach the threshold in it. What the
search returns is then verified: the passage must repeat most of the item's
question and of its answer in runs of five words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwise.llm.tables import read_corpus
from liftwise.llm.words import chunks, folded_words, windows, word_hashes

K1, B = 1.2, 0.75
NGRAM = 5
ENTRY_WORDS = 100
BLOCK_ENTRIES = 8
MOST_BLOCKS = 64
ITEMS_AT_ONCE = 5_000
KEYS_AT_ONCE = 50_000


@dataclass
class Item:
    """A test item: the hashes of its words, question first, and of its runs of ``NGRAM`` words, or fewer if it is shorter."""

    number: int
    words: np.ndarray
    question_words: int

    @property
    def run(self) -> int:
        return min(NGRAM, len(self.words))

    @cached_property
    def runs(self) -> np.ndarray:
        return windows(self.words, np.array([0, len(self.words)]), self.run)[0]

    def overlap(self, passage: np.ndarray) -> tuple[float, float]:
        """The shares of the question's and the answer's words that lie in runs shared with a passage (its words)."""
        covered = np.zeros(len(self.words), bool)
        if len(passage) >= self.run:
            shared = np.isin(self.runs, windows(passage, np.array([0, len(passage)]), self.run)[0])
            for start in np.flatnonzero(shared):
                covered[start:start + self.run] = True
        question, answer = covered[:self.question_words], covered[self.question_words:]
        return float(question.mean()) if len(question) else 1.0, float(answer.mean()) if len(answer) else 1.0


@dataclass
class Entry:
    """A stretch of an item of at most ``ENTRY_WORDS`` words."""

    item: Item
    words: np.ndarray


def hashed_words(text: str) -> np.ndarray:
    octets = np.frombuffer(text.encode(), np.uint8)
    return word_hashes(octets, np.array([0, len(octets)]), folded_words())[0]


def entries_of(number: int, question: str, answer: str) -> list[Entry]:
    """An item's entries; a single word is no item."""
    asked = hashed_words(question)
    item = Item(number, np.concatenate([asked, hashed_words(answer)]), len(asked))
    if len(item.words) < 2:
        return []
    return [Entry(item, part) for part in np.array_split(item.words, -(-len(item.words) // ENTRY_WORDS))]


class ItemIndex:
    """Postings of the entries' terms with BM25 impacts as shares of the score an entry gives itself."""

    def __init__(self, entries: list[Entry]):
        self.entries = entries
        self.stride = max(len(e.words) for e in entries)
        self.terms, term = np.unique(np.concatenate([e.words for e in entries]), return_inverse=True)
        owner = np.repeat(np.arange(len(entries)), [len(e.words) for e in entries])
        self.place, frequency = np.unique(term * len(entries) + owner, return_counts=True)
        term, owner = self.place // len(entries), self.place % len(entries)
        length = np.array([len(e.words) for e in entries])
        held = np.bincount(term)
        rarity = np.log(1 + (len(entries) - held + 0.5) / (held + 0.5))
        impact = rarity[term] * frequency * (K1 + 1) / (frequency + K1 * (1 - B + B * length[owner] / length.mean()))
        self.impact = impact / np.bincount(owner, impact)[owner]
        self.block_size = max(BLOCK_ENTRIES, -(-len(entries) // MOST_BLOCKS))
        self.block_most = np.zeros((len(self.terms), -(-len(entries) // self.block_size)), np.float32)
        np.maximum.at(self.block_most, (term, owner // self.block_size), self.impact)
        self.most = self.block_most.max(axis=1)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.terms & np.uint64(0xFFFF)] = True

    def term_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are terms of the index, and their numbers."""
        likely = np.flatnonzero(self.maybe[words & np.uint64(0xFFFF)])
        number = np.minimum(np.searchsorted(self.terms, words[likely]), len(self.terms) - 1)
        right = self.terms[number] == words[likely]
        return likely[right], number[right]

    def search(self, passage: np.ndarray, term: np.ndarray, threshold: float) -> Iterator[tuple[int, int, float]]:
        """All (passage, entry, score) with a score of at least ``threshold``, from distinct sorted passage terms."""
        starts = np.flatnonzero(np.diff(passage, prepend=-1))
        ends = np.append(starts[1:], len(passage))
        open_ones = np.add.reduceat(self.most[term], starts) >= threshold
        starts, ends = starts[open_ones], ends[open_ones]
        low = 0
        while low < len(starts):
            high = max(low + 1, int(np.searchsorted(np.cumsum((ends - starts)[low:]), KEYS_AT_ONCE)) + low)
            sizes = (ends - starts)[low:high]
            offset = np.cumsum(sizes) - sizes
            rows = np.arange(sizes.sum()) - np.repeat(offset - starts[low:high], sizes)
            bound = np.add.reduceat(self.block_most[term[rows]], offset, axis=0)
            opened, block = np.nonzero(bound >= threshold - 1e-4)
            yield from self.score(passage, term, starts[low:high][opened], ends[low:high][opened], block, threshold)
            low = high

    def score(self, passage, term, starts, ends, block, threshold) -> Iterator[tuple[int, int, float]]:
        """Exact scores of the entries in one opened block for each passage."""
        at_once = 2_000
        for low in range(0, len(starts), at_once):
            first, own_block = starts[low:low + at_once], block[low:low + at_once]
            sizes = ends[low:low + at_once] - first
            pair = np.repeat(np.arange(len(first)), sizes)
            rows = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes - first, sizes)
            base = term[rows] * len(self.entries) + own_block[pair] * self.block_size
            limit = np.minimum(base + self.block_size, (term[rows] + 1) * len(self.entries))
            begin, end = np.searchsorted(self.place, base), np.searchsorted(self.place, limit)
            count = end - begin
            posting = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - begin, count)
            cell = np.repeat(pair, count) * self.block_size + self.place[posting] - np.repeat(base, count)
            total = np.bincount(cell, self.impact[posting], minlength=len(first) * self.block_size)
            for found in np.flatnonzero(total >= threshold):
                k = found // self.block_size
                yield (int(passage[first[k]]), int(own_block[k] * self.block_size + found % self.block_size),
                       float(total[found]))

    def find(self, octets: np.ndarray, offsets: np.ndarray, threshold: float, overlap: float) -> list[tuple]:
        """(text, item, score, question overlap, answer overlap) of every verified item in some texts."""
        words, first = word_hashes(octets, offsets, folded_words())
        hit, term = self.term_of(words)
        if not len(hit):
            return []
        counts = np.diff(first)
        text = np.repeat(np.arange(len(counts)), counts)[hit]
        steps = -(-counts // self.stride)
        base = np.cumsum(steps) - steps
        step = (hit - first[text]) // self.stride
        passage = base[text] + step
        # A passage is two steps long, so every run of one step's length lies in one whole.
        second = step > 0
        keys = np.unique(np.concatenate([passage * len(self.terms) + term,
                                         (passage[second] - 1) * len(self.terms) + term[second]]))
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for at, entry, score in self.search(keys // len(self.terms), keys % len(self.terms), threshold):
            owner = int(np.searchsorted(base + steps, at, side="right"))
            item = self.entries[entry].item
            # One stretch leads to the passage; the whole item is judged, so its other stretches must be near.
            rest = len(item.words) - len(self.entries[entry].words)
            begin = first[owner] + (at - base[owner]) * self.stride
            asked, answered = item.overlap(words[max(begin - rest, first[owner]):
                                                 min(begin + 2 * self.stride + rest, first[owner + 1])])
            if min(asked, answered) >= overlap:
                key = (owner, item.number)
                best[key] = max(best.get(key, (0.0, 0.0, 0.0)), (score, asked, answered))
        return [(*key, *value) for key, value in sorted(best.items())]


def split_item(text: str | None) -> tuple[str, str]:
    """Question and answer of an item given as one text: the last line, or else the last sentence, is the answer."""
    text = (text or "").strip()
    cut = max(text.rfind("\n"), -1)
    if cut < 0:
        ends = [m.end() for m in re.finditer(r"[.?!]\s+", text)]
        cut = ends[-1] if ends else len(text)
    return text[:cut], text[cut:]


def contaminated(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.8) -> DataFrame:
    """doc_id, item_id, score, question_overlap and answer_overlap for each test item found in a document.

    ``benchmark`` has item_id and text, or question and answer instead of text.
    score is the BM25 score of the item for the best passage, as a share of what
    the whole item would score; items below ``threshold`` are not looked at. An item of
    more than 100 words is searched by stretches, and score is that of the best one. Of
    the words of the whole question and answer at least ``overlap`` each must lie in
    five-word runs that the passage repeats. Case and punctuation do not count.
    An item of two to four words must be repeated as it stands. Items of one word and null texts are never found; repeated rows
    each have results; other columns are ignored. The items are searched in
    blocks of ``ITEMS_AT_ONCE``, which bounds the index sent to the executors.
    """
    spark = documents.sparkSession
    whole = "question" not in benchmark.columns
    items = benchmark.select("item_id", *(["text"] if whole else ["question", "answer"])).dropna(subset=["item_id"])
    kind = items.schema["item_id"].dataType.simpleString()
    source = documents.select("doc_id", "text")
    schema = (f"doc_id {source.schema['doc_id'].dataType.simpleString()}, item_id {kind}, score double, "
              "question_overlap double, answer_overlap double")
    found = spark.createDataFrame([], schema)
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).collect()
        names = [row[0] for row in rows]
        parts = [split_item(row[1]) if whole else (row[1] or "", row[2] or "") for row in rows]
        entries = [entry for k, (question, answer) in enumerate(parts) for entry in entries_of(k, question, answer)]
        if entries:
            index = spark.sparkContext.broadcast((ItemIndex(entries), names))
            found = found.unionByName(source.mapInArrow(searcher(index, threshold, overlap), schema))
    return found


def searcher(index, threshold: float, overlap: float):
    """The function that searches batches of doc_id and text in a broadcast index."""
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, names = index.value
        for batch in batches:
            found = [(first + text, *rest) for first, _, octets, offsets in chunks(batch.column(1))
                     for text, *rest in items.find(octets, offsets, threshold, overlap)]
            if found:
                text, item, *numbers = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text)), pa.array([names[k] for k in item]), *map(pa.array, numbers)],
                    ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
    return searched


def documents_with_test_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the item and how much of it."""
    return contaminated(read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "benchmark"))
