"""Text operators on small made-up tables with odd rows, against brute-force answers."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from liftwise.llm import (chat, decontamination, jaccard_join, languages, mixing, quality_rules, resampling,
                          token_counts, url_rules, warc)
from liftwise.llm.tables import read_corpus

DOCUMENT = "doc_id long, text string, lang string, source string, document string"
WORDS = [f"w{i}" for i in range(400)]


def prose(seed: int, size: int = 120) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, size))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: prose, near and exact copies, and odd rows."""
    base = prose(1)
    near = base.replace(base.split()[60], "changed", 1)
    return [base, near, base, prose(2), prose(3), None, "", " \n\t ", "one two", "one two", "1 2 3!", base + " " + base,
            "a b c d e f\n" * 4, "x" * 30_000, prose(4, 20_000), "##$$ " * 20]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts with a column name that clashes with one the rules use, a null id and null labels."""
    rows = [(None if i == 4 else i, t, None if i % 5 == 4 else "en", None if i % 7 == 6 else "s", "other")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT).repartition(3).cache()


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(spark, documents, texts, scratch):
    got = {r["doc_id"]: r for r in jaccard_join.near_duplicates(documents, scratch).collect()}
    sets = [shingles(t) for t in texts]
    for i, own in enumerate(sets):
        alike = [j for j, s in enumerate(sets) if j != i and own and len(own & s) >= 0.8 * len(own | s)]
        found = got[None if i == 4 else i]
        assert found["n_links"] == len(alike)
        assert found["class_id"] == (None if i == 4 else min([i, *alike]))


def test_large_bucket_is_compared_in_blocks(spark, scratch, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 5)
    words = prose(7).split()
    rows = [(i, " ".join(words[:i] + ["new"] + words[i + 1:])) for i in range(1, 41)]
    got = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), scratch).collect()
    assert {r["class_id"] for r in got} == {1}
    sets = {i: shingles(t) for i, t in rows}
    for r in got:
        own = sets[r["doc_id"]]
        assert r["n_links"] == sum(len(own & s) >= 0.8 * len(own | s) for s in sets.values()) - 1


def test_pairs_in_split_buckets_are_found(spark, scratch, monkeypatch):
    """Pairs of similarity 0.81, all of whose buckets are split to the end."""
    monkeypatch.setattr(jaccard_join, "SPLIT_ABOVE", 1)
    rows = []
    for i in range(1500):
        words = prose(i, 99).split()
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join([*words[:30], "new", *words[31:60], "new", *words[61:]]))]
    got = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), scratch)
    assert got.where("n_links = 0").count() <= 2 * 5


def test_quality_measures_equal_plain_counts(spark, documents, texts, scratch):
    judged = quality_rules.apply_quality_rules(documents, scratch)
    assert judged.select("document.*").columns == documents.columns
    for row in judged.collect():
        text = texts[4 if row["document"]["doc_id"] is None else row["document"]["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(grams)
        repeated = len({j for i, g in enumerate(grams) if often[g] > 1 for j in range(i, i + 5)})
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert (row["n_dup_lines"], row["n_repeat_words"]) == (len(lines) - len(set(lines)), repeated)
        assert row["base_failed"] == (len(words) < 10 or 100 * repeated > 20 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_thresholds_follow_the_source(spark, scratch):
    """Symbols are usual in one source and reject a document in the other."""
    rows = [(i, prose(i, 100).replace(" ", "# " if i % 2 or i == 0 else " "), "en", "code" if i % 2 else "news")
            for i in range(60)]
    judged = quality_rules.apply_quality_rules(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), scratch, min_documents=10)
    assert {r["document"]["doc_id"] for r in judged.where("not kept").collect()} == {0}


def test_much_junk_does_not_widen_the_usual_range(spark, scratch):
    """Made-up source in which 15 of 100 documents consist of symbols."""
    rows = [(i, prose(i, 100).replace(" ", " ## " if i < 15 else " "), "en", "web") for i in range(100)]
    judged = quality_rules.apply_quality_rules(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), scratch, min_documents=10)
    rejected = {r["document"]["doc_id"] for r in judged.where("not kept and not base_failed").collect()}
    failed = {r["document"]["doc_id"] for r in judged.where("base_failed").collect()}
    assert rejected == set(range(15)) and not failed


def test_test_items_are_found_in_whole_texts(spark):
    item = "Which well lifts its plunger first in spring?\nThe seventh well of the northern field does so."
    items = spark.createDataFrame([(7, item), (8, prose(9, 30)), (9, None), (None, "a b c d e f g")],
                                  "item_id long, text string")
    docs = [(1, prose(1, 3000) + " " + item.upper().replace("?", " ") + " " + prose(2, 500)), (2, prose(3, 3000)),
            (3, item.split("\n")[0] + " " + prose(4, 50)), (4, None), (5, ""), (None, item), (6, prose(9, 30))]
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), items)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1, 7), (None, 7), (6, 8)}


@pytest.mark.parametrize("frequent", [0, 50, 200_000])
def test_token_counts_equal_the_library(spark, documents, texts, scratch, monkeypatch, frequent):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_counts, "FREQUENT", frequent)
    monkeypatch.setattr(token_counts, "LONG_TEXT", 1_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = ["a  b", " \n x", "x <|endoftext|>  y", "don't　stop \x1c", "é 漢字 😀 ", "tab\t end "]
    rows = [(i, t) for i, t in enumerate([*texts, *odd])]
    library = Tokenizer.from_file(path)
    got = token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), path, scratch).collect()
    want = {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in rows}
    assert {r["doc_id"]: r["n_tokens"] for r in got} == want
    assert all(r["over_limit"] == (r["n_tokens"] > 512) and r["n_bytes"] == len((rows[r["doc_id"]][1] or "").encode())
               for r in got)


def test_languages_of_held_out_and_mixed_texts(spark):
    def text(alphabet: str, seed: int) -> str:
        rng = np.random.default_rng(seed)
        return " ".join("".join(rng.choice(list(alphabet), 4)) for _ in range(60))

    known = spark.createDataFrame([(lang, text(a, i)) for i in range(40) for lang, a in (("aa", "abcde"), ("zz", "vwxyz"))]
                                  + [(None, "abc"), ("aa", None)], "lang string, text string")
    rows = [(1, text("abcde", 99)), (2, text("vwxyz", 98)), (3, text("abcde", 97) + text("vwxyz", 96) * 2), (4, None),
            (5, ""), (6, "12 34!"), (None, text("abcde", 95))]
    got = {r["doc_id"]: r for r in languages.identify_languages(
        spark.createDataFrame(rows, "doc_id long, text string"), known).collect()}
    assert [got[i]["lang_pred"] for i in (1, 2, 3, 4, 5, 6, None)] == ["aa", "zz", "zz", "und", "und", "und", "aa"]
    assert set(got[3]["shares"]) == {"aa", "zz"} and abs(got[3]["score"] - 2 / 3) < 0.05
    assert set(got[1]["shares"]) == {"aa"}


def test_resampling_prefers_target_text(spark, scratch):
    rows = [(i, prose(i) if i % 2 else " ".join(np.random.default_rng(i).choice(["bad", "worse", "junk"], 80)))
            for i in range(200)] + [(500, None), (501, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = resampling.resample(docs, docs.where("doc_id % 4 = 1"), 0.5, scratch).where("kept").collect()
    assert len(got) == 101 and sum(r["doc_id"] % 2 for r in got) >= 99


def test_kth_largest_with_ties(spark, monkeypatch):
    monkeypatch.setattr(resampling, "AT_ONCE", 10)
    values = [float(i % 37) for i in range(1000)]
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 30, 500, 1000):
        assert resampling.kth_largest(frame, k) == sorted(values, reverse=True)[k - 1]


def test_kth_largest_ends_next_to_a_value_that_most_rows_share(spark, monkeypatch):
    monkeypatch.setattr(resampling, "AT_ONCE", 10)
    shared = [5.0] * 3000
    values = [*(i / 100 for i in range(12)), *shared, *(9.0 + i for i in range(12))]
    table = spark.createDataFrame([(v,) for v in values], "v double").cache()
    ordered = sorted(values, reverse=True)
    for k in (1, 12, 13, 3012, 3013, 3024):
        assert resampling.kth_largest(table, k) == ordered[k - 1]


def test_mixture_meets_its_targets(spark, scratch):
    rows = [(i, " ".join(np.random.default_rng(i).choice(WORDS[:200] if i % 4 else WORDS[200:], 50))) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    labelled = docs.where("doc_id < 200").select(F.when(F.col("doc_id") % 4 == 0, "b").otherwise("a").alias("domain"), "text")
    got = mixing.mix_to_targets(docs, labelled, {"a": 0.5, "b": 0.5}, scratch).collect()
    tokens = sum(np.array(r["posterior"]) * r["rate"] * r["n_words"] for r in got)
    assert len(got) == 401 and min(r["rate"] for r in got) >= 0
    assert np.allclose(tokens / sum(r["n_words"] for r in got), [0.5, 0.5], atol=0.01)


def test_mixture_of_domains_that_overlap_meets_its_targets(spark, scratch):
    """Two of three domains differ in few words only, and the rarer one should become rarer still."""
    def text(i: int) -> str:
        rng = np.random.default_rng(i)
        special = rng.random(40) < (0.5, 0.05, 0.12)[kinds[i]]
        return " ".join(np.where(special, rng.choice(WORDS[:50] if kinds[i] == 0 else WORDS[50:60], 40),
                                 rng.choice(WORDS[60:], 40)))

    kinds = np.random.default_rng(0).choice(3, 3000, p=[0.1, 0.8, 0.1])
    docs = spark.createDataFrame([(i, text(i), "abc"[kinds[i]]) for i in range(3000)],
                                 "doc_id long, text string, domain string")
    targets = {"a": 0.04, "b": 0.95, "c": 0.01}
    got = mixing.mix_to_targets(docs.drop("domain"), docs.select("domain", "text"), targets, scratch).collect()
    tokens = sum(np.array(r["posterior"]) * r["rate"] * r["n_words"] for r in got)
    assert np.allclose(tokens / sum(r["n_words"] for r in got), list(targets.values()), atol=0.001)


def test_stages_reject_single_documents_under_shared_ids(spark, sf001, scratch):
    """Made-up documents, several of them without an id and several with the same one."""
    item = read_corpus(spark, sf001, "benchmark").where("length(text) > 60").first()["text"]
    clean = [(None, prose(1)), (None, prose(2)), (7, prose(3)), (7, prose(4))]

    def left(stage, *more):
        docs = spark.createDataFrame([(*row, "en") for row in [*clean, *more]], "doc_id long, text string, lang string")
        return Counter((r["doc_id"], r["text"]) for r in stage(spark, docs, sf001).collect())

    assert left(corpus_pipeline.known_language, (None, "1 2 3"), (7, "4 5 6")) == Counter(clean)
    assert left(corpus_pipeline.without_test_items, (None, item), (7, item)) == Counter(clean)
    assert left(corpus_pipeline.without_copies, (None, prose(3)), (7, prose(5)), (1, prose(5))) == Counter(
        [*clean, (1, prose(5))])


def test_url_rules(spark):
    urls = {1: "https://WWW.Example.com/en/1?x=://", 2: "http://a.example.com/en/", 3: "http://example.com", 4: None,
            5: "no scheme", 6: "http://x.net/es/a/b#c", 7: "http://notexample.com/en/1", 8: "http://x.net/esp"}
    pages = spark.createDataFrame([*urls.items(), (1, urls[1])], "page_id long, url string")
    rules = spark.createDataFrame([*url_rules.SITE_RULES, ("net", "/esp", "block"), ("net", None, "block")],
                                  "host string, path string, verdict string")
    got = Counter((r["page_id"], r["host"], r["path"], r["rule"], r["verdict"])
                  for r in url_rules.judge_urls(pages, rules).collect())
    assert got == Counter([
        (1, "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        (1, "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        (2, "a.example.com", "/en/", "example.com/en/", "block"), (3, "example.com", "", None, "allow"),
        (4, "", "", None, "allow"), (5, "", "", None, "allow"), (6, "x.net", "/es/a/b", "net/es/", "block"),
        (7, "notexample.com", "/en/1", "com/", "allow"), (8, "x.net", "/esp", "net/esp", "block")])


def test_archives_round_trip(spark, scratch):
    """Made-up pages with equal, empty and missing payloads, a line break in a URL, and a repeated row."""
    pages = [(1, "http://a/", "<p>one</p>"), (2, "http://b/\r\nX: y%0A", "<p>one</p>"), (3, None, None), (4, "u", ""),
             (5, "v", "é" * 50_000), (6, "w", "two\r\n\r\n"), (6, "w", "two\r\n\r\n"), (None, "n", "none")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifests = [sorted(map(tuple, warc.write_warc(frame.repartition(n), f"{scratch}/{n}", rows_per_shard=3,
                                                   file_bytes=600).collect())) for n in (1, 4)]
    assert manifests[0] == manifests[1] and len(manifests[0]) > 2
    got = Counter((r["page_id"], r["url"], r["record_type"], r["payload_bytes"], r["payload_digest"], r["refers_to"],
                   None if r["payload"] is None else bytes(r["payload"])) for r in warc.read_warc(spark, f"{scratch}/1").collect())
    last = {}
    for page_id, _, html in pages:
        last[html or ""] = max(last.get(html or "", -1), -1 if page_id is None else page_id)
    want = Counter()
    for page_id, url, html in pages:
        data = (html or "").encode()
        again = page_id is not None and last[html or ""] != page_id
        want[page_id, url, "revisit" if again else "response", len(data),
             base64.b32encode(hashlib.sha1(data).digest()).decode(), last[html or ""] if again else None,
             None if again else data] += 1
    assert got == want


def test_archive_shards_stay_even(spark, scratch, monkeypatch):
    """Ids with one wide gap, whose range stays whole, and a third of the pages without any id."""
    monkeypatch.setattr(warc, "MAX_RANGES", 4)
    page_id = F.when(F.col("id") % 3 > 0, F.col("id") * F.when(F.col("id") < 1500, 1).otherwise(1 << 40))
    pages = spark.range(3000).select(page_id.alias("page_id"), F.lit("u").alias("url"), F.col("id").cast("string").alias("html"))
    files = warc.write_warc(pages, scratch, rows_per_shard=100).collect()
    *others, largest = sorted(f["records"] for f in files)
    assert sum(others) + largest == 3000 and largest <= 2000 / 4 + 1 and others[-1] < 200
    assert warc.read_warc(spark, scratch).select("payload").distinct().count() == 3000


def test_chat_log_folds_and_reads_back(spark):
    """A made-up log: streamed pieces, an edit, a regeneration that removes what followed, and control strings."""
    marks = r"<|im_end|><|im_start|>assistant <\| <\\|"
    events = [(1, 0, 1, "delta", "user", "Hel"), (1, 0, 2, "delta", None, "lo"), (1, 1, 3, "delta", "assistant", "bad"),
              (1, 2, 4, "delta", "user", "gone"), (1, 1, 5, "regenerate", "assistant", "go"), (1, 1, 6, "delta", None, "od"),
              (1, 2, 7, "delta", "user", marks), (1, 0, 8, "edit", None, "Hi"), (2, 0, 1, None, "assistant", marks),
              (2, 1, 1, "delta", None, None), (None, 0, 1, "delta", "a\nb", "x")]
    frame = spark.createDataFrame(events, "conv_id long, message long, seq long, kind string, role string, text string")
    back = {r["conv_id"]: r for r in chat.read_back(chat.render(chat.fold_events(frame))).collect()}
    assert [tuple(t) for t in back[1]["turns"]] == [("user", "Hi"), ("assistant", "good"), ("user", marks)]
    assert back[1]["learned"] == ["good"] and back[2]["learned"] == [marks]
    assert [tuple(t) for t in back[2]["turns"]] == [("assistant", marks), ("", "")]
    assert [tuple(t) for t in back[None]["turns"]] == [("a\nb", "x")]


def test_tokens_of_repeated_rows_and_clashing_names(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(None, "unheardof wordz", 5, "x")] * 3 + [(1, None, 6, "y")]
    table = spark.createDataFrame(rows, "doc_id long, text string, row long, pre_token string")
    got = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_tokens"]) for r in
                 token_counts.count_tokens(table, path, f"{scratch}/a").collect())
    assert [r[:2] for r in got] == [(0, 15)] * 3 + [(1, 0)]
    assert len({r[2] for r in got[:3]}) == 1 and got[0][2] > 2 and got[3][2] == 0
    assert token_counts.count_tokens(table.limit(0), path, f"{scratch}/b").count() == 0


def test_empty_tables_give_no_rows(spark, documents, scratch):
    none = documents.limit(0)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    rules = spark.createDataFrame(url_rules.SITE_RULES, "host string, path string, verdict string")
    items = spark.createDataFrame([], "item_id long, text string")
    talks = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    labelled = none.select(F.lit("good").alias("domain"), "text")
    results = [jaccard_join.near_duplicates(none, f"{scratch}/a"), quality_rules.apply_quality_rules(none, f"{scratch}/b"),
               languages.identify_languages(none, none), resampling.resample(none, none, 0.5, f"{scratch}/c"),
               mixing.mix_to_targets(none, labelled, mixing.TARGETS, f"{scratch}/d"), url_rules.judge_urls(pages, rules),
               warc.write_warc(pages, f"{scratch}/e"), decontamination.contaminated(none, items),
               decontamination.contaminated(documents, items), chat.conversation_digests(talks)]
    assert [r.count() for r in results] == [0] * len(results)


def test_languages_are_learned_from_distinct_texts(spark):
    """Made-up copies of one text outnumber a language's other texts a thousand to one."""
    rng = np.random.default_rng(0)
    texts = {lang: ["".join(rng.choice([*letters, " "], 300)) for _ in range(60)]
             for lang, letters in (("aa", "abcdefghij"), ("zz", "ghijklmnop"))}
    rows = [(lang, t) for lang, own in texts.items() for t in own[:50]] + [("aa", texts["aa"][0])] * 50_000
    known = spark.createDataFrame(rows, "lang string, text string")
    asked = spark.createDataFrame([(lang, t) for lang, own in texts.items() for t in own[50:]], "doc_id string, text string")
    found = languages.identify_languages(asked, known, sample_per_language=50).collect()
    assert all(r["lang_pred"] == r["doc_id"] for r in found)


def test_whole_pipeline_keeps_texts_and_single_documents(spark, sf001):
    """Made-up documents with repeated rows, missing ids and column names that the stages use themselves."""
    rows = [(i, prose(i), "en", "s", "x") for i in range(30)] + [(None, prose(40), None, None, None), (None, prose(41), "en", "s", "x")]
    rows += [rows[3], rows[3], (2, prose(43), "en", "s", "x"), (50, None, "en", "s", "x"), (51, prose(5), "en", "s", "x"), (52, "1 2", None, "s", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, rejected_id string")
    docs = docs.withColumn("rate", F.lit(1)).withColumn("bits", F.lit(2))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == ["doc_id", "text", "lang", "source", "rejected_id", "rate", "bits"]
    docs = corpus_pipeline.mixed(spark, docs, sf001)
    assert docs.columns == ["doc_id", "text", "lang", "source", "rejected_id", "bits", "n_words", "posterior", "rate"]
    assert Counter((r["doc_id"], r["text"]) for r in docs.collect()) == Counter({(r[0], r[1]) for r in rows[:35]})


def test_pipeline_of_an_empty_table(spark, sf001, documents):
    docs = documents.drop("document").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001)
    assert docs.count() == 0


def test_test_items_of_any_length_equal_plain_overlaps(spark):
    """Made-up items of 1 to 500 words, repeated whole, without their answer, in half, and with changed words."""
    items, docs = [], []
    for k, size in enumerate([1, 2, 3, 4, 5, 6, 20, 99, 100, 101, 150, 250, 500]):
        words = [f"{WORDS[i]}x{k}" for i in np.random.default_rng(k).integers(0, 400, size)]
        cut = 3 * size // 4
        items.append((k, " ".join(words[:cut]), " ".join(words[cut:])))
        changed = [w if i % 60 else "other" for i, w in enumerate(words)]
        for part in (words, words[:cut], words[cut:], words[size // 2:], changed):
            docs.append((len(docs), f"{prose(len(docs), 130)} {' '.join(part)} {prose(900 + len(docs), 250)}"))
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                                         spark.createDataFrame(items, "item_id long, question string, answer string"))
    want = set()
    for k, question, answer in items:
        words = (question + " " + answer).split()
        size, asked = min(5, len(words)), len(question.split())
        for i, text in docs:
            own = text.split()
            runs = {tuple(own[j:j + size]) for j in range(len(own) - size + 1)}
            covered = {p for j in range(len(words) - size + 1) if tuple(words[j:j + size]) in runs for p in range(j, j + size)}
            shares = [sum(p in covered for p in part) / len(part) for part in (range(asked), range(asked, len(words))) if part]
            if len(words) > 1 and min(shares) >= 0.8:
                want.add((i, k))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == want and len(want) > 15


def test_long_urls_take_no_longer(spark):
    rules = spark.createDataFrame([*url_rules.SITE_RULES, ("net", "/a/b/c", "block"), ("net", "x", "block")],
                                  "host string, path string, verdict string")
    urls = ["http://x.net/es/" + "a/" * 200_000, "http://" + "a." * 100_000 + "example.com/en/", "http://x.net/a/b/cd/e",
            "http://x.net/a/b/d", "http://x.net" + "/" * 100_000]
    got = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules)
    assert [r["rule"] for r in got.orderBy("page_id").collect()] == ["net/es/", "example.com/en/", "net/a/b/c", None, None]
