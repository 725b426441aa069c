"""Words and their hashes for a whole column of texts at once.

Texts arrive as Arrow columns, whose UTF-8 bytes lie in one buffer. The functions
here cut that buffer into words and hash words and word n-grams with array
operations, so no Python code runs for a single word or document. Hashes have
64 bits and are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_GRAM = 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table


def byte_class(excluded: str) -> np.ndarray:
    """Lookup table that is true for all bytes but the given ASCII characters."""
    table = np.ones(256, dtype=bool)
    table[list(excluded.encode("ascii"))] = False
    return table


NOT_SPACE = byte_class(" \t\n\v\f\r")
LETTER_OR_DIGIT = byte_class("".join(chr(c) for c in range(128) if not chr(c).isalnum()))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


class Texts(NamedTuple):
    """Bytes of consecutive texts; text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def lowered(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return self._replace(data=_LOWER[self.data])


class Words(NamedTuple):
    """Word ``k`` spans bytes ``start[k]:end[k]`` and belongs to text ``text[k]``."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray

    def per_text(self, texts: Texts) -> np.ndarray:
        return np.bincount(self.text, minlength=len(texts.offsets) - 1)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of texts of about ``limit`` bytes (null counts as empty)."""
    column = column.fill_null("") if column.null_count else column
    if not len(column):
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Texts(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def find_spans(texts: Texts, inside: np.ndarray) -> Words:
    """Maximal runs of marked bytes; no run crosses from one text into the next."""
    size = len(texts.data)
    before = np.zeros(size + 1, dtype=bool)
    before[1:] = inside
    before[texts.offsets] = False
    after = np.zeros(size + 1, dtype=bool)
    after[:-1] = inside
    after[texts.offsets] = False
    start = np.flatnonzero(inside & ~before[:-1])
    end = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(start, end, np.searchsorted(texts.offsets, start, "right") - 1)


def find_words(texts: Texts, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Words are maximal runs of the given bytes."""
    return find_spans(texts, word_bytes[texts.data])


def span_hashes(texts: Texts, spans: Words) -> np.ndarray:
    """Hash of each span's bytes."""
    size = len(texts.data)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[texts.data] * _power_table(_STEP, size + 1)[:size], out=sums[1:])
    return mix((sums[spans.end] - sums[spans.start]) * _power_table(_BACK, size + 1)[spans.start])


def gram_hashes(hashes: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``n`` words within one text, and the index of each run's first word."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        total = total * np.uint64(_GRAM) + hashes[k : k + count]
    at = np.flatnonzero(text[:count] == text[n - 1 : n - 1 + count]) if count else np.zeros(0, dtype=np.int64)
    return mix(total[at]), at


def shingle_sets(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``n``-word shingles of each text, in lower case and sorted by hash.

    A text of fewer words has its whole sequence as its one shingle; a text
    without words has none. Returns the hashes and their bounds per text.
    """
    texts = texts.lowered()
    words = find_words(texts)
    hashes = span_hashes(texts, words)
    grams, at = gram_hashes(hashes, words.text, n)
    owner = words.text[at]
    counts = words.per_text(texts)
    if (short := np.flatnonzero((counts > 0) & (counts < n))).size:
        first = np.cumsum(counts) - counts
        whole = np.zeros(len(short), dtype=np.uint64)
        for k in range(n - 1):
            longer = counts[short] > k
            whole[longer] = mix(whole[longer] * np.uint64(_GRAM) + hashes[first[short[longer]] + k] + np.uint64(k + 1))
        grams, owner = np.concatenate([grams, whole]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        grams, owner = grams[order], owner[order]
    bounds = np.searchsorted(owner, np.arange(len(counts) + 1))
    for i in range(len(counts)):
        grams[bounds[i] : bounds[i + 1]].sort()
    fresh = np.ones(len(grams), dtype=bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[fresh], np.searchsorted(owner[fresh], np.arange(len(counts) + 1))
