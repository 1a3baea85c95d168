"""Collocations against plain counts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from liftwise.llm import phrases


def plain_collocations(rows: list[tuple], threshold: int, most: int) -> list[tuple]:
    """lang, rank, phrase, a, l, r, n and score, by counting everything."""
    total, count, longer = Counter(), Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            count.update((lang or "und", tuple(words[i:i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for (lang, phrase), a in count.items():
        if len(phrase) == 3 and a >= threshold:
            for part in (phrase[:2], phrase[1:]):
                longer[lang, part] = max(longer[lang, part], a)
    found = defaultdict(list)
    for (lang, phrase), a in count.items():
        if len(phrase) > 1 and a >= threshold and 2 * longer[lang, phrase] < a:
            cuts = [(count[lang, phrase[:k]], count[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((10 ** 6 * a * a // (left * right), k, left, right)
                                        for k, (left, right) in enumerate(cuts))
            found[lang].append((-score, -a, " ".join(phrase).encode(), left, right))
    return sorted((lang, rank, phrase.decode(), -a, left, right, total[lang], -score) for lang, own in found.items()
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(own)[:most], 1))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts of few words, with breaks, odd spaces, capitals, nulls and copies."""
    rng = np.random.default_rng(0)
    words = [*"abcdefgh", "Éa", "ÉA", "A", "B ", "\tc", "d.", "e,", "\n", "\x0b", "\x00", " ", "漢字"]
    texts = [" ".join(rng.choice(words, rng.integers(0, 60))) for _ in range(300)]
    return [*((str(rng.choice(["en", "de", "und"])), t) for t in texts), *[("en", texts[0])] * 40, (None, "a b c " * 30),
            (None, None), ("en", None), ("fr", ""), ("xx", "a b"), ("en", "z" * 50_000)]


def test_collocations_equal_plain_counts(spark, rows, scratch):
    frame = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n long").repartition(3)
    got = phrases.collocations(frame, scratch, per_language=50)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 10, 50)


def test_small_summaries_keep_every_frequent_phrase(spark, rows, scratch, monkeypatch):
    monkeypatch.setattr(phrases, "COUNTERS", 20)
    monkeypatch.setattr(phrases, "HELD_RUNS", 100)
    monkeypatch.setattr(phrases, "HELD_PHRASES", 100)
    monkeypatch.setattr(phrases, "RANKED_AT_ONCE", 10)
    got = phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), scratch, per_language=50)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 10, 50)


def test_summary_of_many_rare_values_stays_small():
    rng = np.random.default_rng(1)
    summary = phrases.Summary(capacity=2_000, threshold=10)
    values = rng.permutation(np.concatenate([np.arange(10_000), np.repeat(np.arange(10_000, 10_100), 10)])).astype(np.uint64)
    for part in np.split(values, 100):
        summary.add(*np.unique(part, return_counts=True))
    kept = summary.survivors()
    assert set(range(10_000, 10_100)) <= set(kept.tolist()) and len(kept) <= 2_000


def test_empty_table_gives_no_rows(spark, scratch):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string"), scratch).count() == 0
