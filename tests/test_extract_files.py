"""Headers of extract files are read without the lines below them."""

from __future__ import annotations

import gzip
import os

from liftwise.schema import EXTRACT_IDENTITY, FEATURES
from liftwise.sources.extract_files import first_lines, header_positions


def test_first_lines_of_odd_files(spark, scratch):
    """Made-up files: long, with Windows line ends, compressed, without a line break, and empty."""
    long_header = "x" * 40_000
    files = {"a b.csv": b"one,two\r\n3,4\r\n", "long%20.csv": (long_header + "\n" + "5\n" * 100_000).encode(),
             "packed.csv.gz": gzip.compress(b"six\n7\n"), "single.csv": "\u00e9".encode(), "empty.csv": b""}
    for name, content in files.items():
        with open(os.path.join(scratch, name), "wb") as file:
            file.write(content)
    got = {os.path.basename(r["path"]): r["header"] for r in first_lines(spark, scratch).collect()}
    assert got == {"a b.csv": "one,two", "long%20.csv": long_header, "packed.csv.gz": "six", "single.csv": "\u00e9"}


def test_positions_follow_each_header(spark, scratch):
    for name, features in (("a", FEATURES), ("b", FEATURES[::-1])):
        with open(os.path.join(scratch, f"{name}.csv"), "w") as file:
            file.write(",".join([*EXTRACT_IDENTITY, *features]) + "\n")
    got = {(os.path.basename(r["path"]), r["feature"]): r["position"] for r in header_positions(spark, scratch).collect()}
    assert got == {(f"{n}.csv", f): i for n, names in (("a", FEATURES), ("b", FEATURES[::-1])) for i, f in enumerate(names)}
