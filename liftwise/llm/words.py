"""Word hashes of whole Arrow text columns, computed with NumPy on the UTF-8 bytes.

Texts stay in Arrow's buffers: no Python string is made for a word. A word is a
run of bytes that the caller's byte table maps to a value above zero, and its
hash depends on those values alone, so tables that fold case or drop
punctuation need no second copy of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
SPACES = b" \t\n\x0b\x0c\r"
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=4)
def _byte_values(byte_classes: bytes) -> np.ndarray:
    """A random 64-bit value for each byte class; class 0 separates words and counts as nothing."""
    values = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * STEP)
    values[0] = 0
    return values[np.frombuffer(byte_classes, np.uint8)]


@lru_cache(maxsize=1)
def plain_words() -> bytes:
    """Words are everything between white space, as written."""
    return bytes(0 if b in SPACES else b for b in range(256))


@lru_cache(maxsize=1)
def folded_words() -> bytes:
    """Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z."""
    return bytes(b if b >= 128 or chr(b).isalnum() else 0 for b in bytes(range(256)).lower())


_powers = np.ones(1, np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """Powers of an odd base modulo 2**64, at least ``n`` of them."""
    global _powers
    while len(_powers) < n:
        base = np.uint64(pow(0xD6E8FEB86659FD93, len(_powers), 1 << 64))
        _powers = np.concatenate([_powers, _powers * base])
    return _powers


def chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``CHUNK_BYTES``; a longer text is a run of its own.

    Yields first row, row after the last, the run's bytes, and the texts' byte
    offsets in them. A null text counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64, n + 1, column.offset * 8)
    octets = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        after = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        after = min(max(after, first + 1), n)
        yield first, after, octets[offsets[first]:offsets[after]], offsets[first:after + 1] - offsets[first]
        first = after


def word_hashes(octets: np.ndarray, offsets: np.ndarray, byte_classes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, in order, and where each text's words begin (with the total at the end)."""
    texts = len(offsets) - 1
    if not len(octets):
        return np.zeros(0, np.uint64), np.zeros(texts + 1, np.int64)
    inside = np.frombuffer(byte_classes, np.uint8)[octets] > 0
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(octets)]] = False
    starts = np.flatnonzero(inside & ~before)
    hashes = np.zeros(len(starts), np.uint64)
    values = _byte_values(byte_classes)
    edges = np.append(starts, len(octets))
    low = 0
    while low < len(starts):  # blocks of whole words keep the temporary arrays small
        high = max(low + 1, int(np.searchsorted(edges, edges[low] + CHUNK_BYTES // 8, side="right")) - 1)
        begin, end = edges[low], edges[high]
        own = edges[low:high + 1] - begin
        place = np.arange(end - begin) - np.repeat(own[:-1], np.diff(own))
        weighted = values[octets[begin:end]] * _powers_to(int(place.max()) + 1)[place]
        hashes[low:high] = np.add.reduceat(weighted, own[:-1])
        low = high
    return mix(hashes), np.searchsorted(starts, offsets)


def windows(words: np.ndarray, first_word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``size`` words within a text, and where each text's runs begin.

    A text of fewer words has one run, of all its words; a text without words has none.
    """
    counts = np.diff(first_word)
    n = len(words)
    left = np.repeat(first_word[1:], counts) - np.arange(n)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        factor = np.uint64(pow(0xA0761D6478BD642F, k + 1, 1 << 64))
        total[:n - k] += np.where(left[:n - k] > k, words[k:], np.uint64(0)) * factor
    keep = left >= size
    keep[first_word[:-1][counts > 0]] = True
    per_text = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    return mix(total[keep]), np.concatenate([[0], np.cumsum(per_text)])
