"""Personal data extraction against a plain search, on made-up addresses, numbers and names."""

from __future__ import annotations

import re

import numpy as np

from liftwise.llm.personal_data import KINDS, find_personal_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain_search(text: str | None) -> list[str]:
    return [f"{kind}:{m.start()}:{m.end()}" for kind, form in FORMS.items()
            for m in re.finditer(form, text or "") if valid(kind, m.group())]


def test_known_forms_equal_a_plain_search(spark, scratch):
    rng = np.random.default_rng(0)
    alphabets = ["a1.@_ -", "0123456789 -", "12.5 ", "+1() .-5", "é4@b.\n", "111111111111111111 "]
    texts = ["".join(rng.choice(list(a), rng.integers(1, 120))) for a in alphabets for _ in range(150)]
    texts += [None, "", "4111 1111 1111 1111", "😀 jo@x.org,ann@y.org_bob@z.org", "001.2.3.255 1.2.3.256 1.2.3.4.5.6.7.8",
              "x" * 2_000, "1" * 2_000, "a@" + "b." * 2_000 + "c", "+1" + " " * 2_000, "4111111111111111 " * 100]
    rows = [*enumerate(texts), (None, "jo@x.org"), (0, texts[0])]
    frame = spark.createDataFrame([(i, t, "other") for i, t in rows], "doc_id long, text string, row string")
    got = find_personal_data(frame, scratch).collect()
    assert len(got) == len(rows)
    for row in got:
        want = plain_search("jo@x.org" if row["doc_id"] is None else texts[row["doc_id"]])
        assert row["base_spans"] == ",".join(want)
        assert [row[f"n_{k}"] for k in KINDS] == [sum(w.startswith(k) for w in want) for k in KINDS]


def test_very_long_texts_take_linear_time(spark, scratch):
    texts = ["x" * 1_000_000, "1" * 1_000_000, "a@" + "b." * 500_000 + "c", "+1" + " " * 1_000_000, "1.2.3.4 " * 50_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in find_personal_data(frame, scratch).collect()}
    assert [got[i]["n_email"] for i in range(5)] == [0, 0, 1, 0, 0] and got[4]["n_ip"] == 50_000
    assert got[2]["spans"] == "email:0:1000003"


def test_identifiers_in_the_place_of_known_data_are_discovered(spark, scratch):
    """Made-up contact lines: after "write to" stand addresses, one of them in another form, which leads to a further one."""
    lines = [f"number {i} here, write to jo{i}@x.org today" for i in range(20)]
    lines += ["please write to (jo77[at]x.org). Or call at desk jo77[at]x.org always"]
    lines += [f"call at desk jo{i}@x.org always" for i in range(10)] + ["call at desk ann_5!x always"]
    lines += [f"chapter {i} of {i + 3} in all" for i in range(30)]
    frame = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in find_personal_data(frame, scratch).collect()}
    found = {i: [lines[i][int(a):int(b)] for _, a, b in (s.split(":") for s in r["spans"].split(",") if s)]
             for i, r in got.items()}
    assert found[20] == ["jo77[at]x.org"] * 2 and found[31] == ["ann_5!x"]
    assert got[31]["spans"].startswith("email:") and got[31]["n_email"] == 0 and got[31]["base_spans"] == ""
    assert all(found[i] == [f"jo{i}@x.org"] for i in range(20)) and not any(found[i] for i in range(32, 62))


def test_empty_table_gives_no_rows(spark, scratch):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string"), scratch).count() == 0
