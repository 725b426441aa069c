"""Find and remove benchmark text in training documents with a suffix automaton.

One automaton holds all runs of words of all test items. Streaming a document's
words through it gives, at each word, the longest run ending there that some item
contains. A run as long as a window marks its words as hit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlewick.llm.common import ready, saved
from candlewick.llm.text_arrays import LETTER_OR_DIGIT, Texts, Words, find_words, gram_hashes, slices, span_hashes

ITEM_CHARS = 2_000_000


class ItemAutomaton:
    """Generalised suffix automaton over the items' words.

    ``window`` words in a row make a hit; an item of fewer words is one window.
    """

    def __init__(self, ids: list[str], hashes: list[np.ndarray], window: int) -> None:
        kept = [(i, h) for i, h in zip(ids, hashes, strict=True) if len(h)]
        self.ids, self.window = [i for i, _ in kept], window
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(h for _, h in kept)]))
        self.shortest = min([window, *(len(h) for _, h in kept)])
        self.gram = min(self.shortest, 4)
        self.grams = np.unique(np.concatenate([np.zeros(0, np.uint64), *(gram_hashes(h, np.zeros(len(h)), self.gram)[0] for _, h in kept)]))
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        words = [np.searchsorted(self.vocabulary, h).tolist() for _, h in kept]
        for item in words:
            last = 0
            for word in item:
                last = self._extend(last, word)
        self.windows: dict[int, dict[int, set[int]]] = {}
        for k, item in enumerate(words):
            size = min(window, len(item))
            for state, length in self.walk(item):
                if length >= size:
                    self.windows.setdefault(self._shrink(state, size), {}).setdefault(size, set()).add(k)
        self.marks: dict[int, list[tuple[int, set[int]]]] = {}

    def _extend(self, last: int, word: int) -> int:
        """Add one word after state ``last``, reusing what other items have put there."""
        if (old := self.next[last].get(word)) is not None:
            return old if self.length[old] == self.length[last] + 1 else self._split(last, word, old)
        state = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            old = self.next[last][word]
            self.link[state] = old if self.length[old] == self.length[last] + 1 else self._split(last, word, old)
        return state

    def _new(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, last: int, word: int, old: int) -> int:
        """Give the shorter runs of ``old`` a state of their own."""
        state = self._new(self.length[last] + 1, dict(self.next[old]), self.link[old])
        self.link[old] = state
        while last >= 0 and self.next[last].get(word) == old:
            self.next[last][word] = state
            last = self.link[last]
        return state

    def _shrink(self, state: int, length: int) -> int:
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def walk(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """State and length of the longest match ending at each word."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length

    def _marked(self, state: int) -> list[tuple[int, set[int]]]:
        """Windows that end wherever ``state`` does: their size and items."""
        if state not in self.marks:
            found, at = [], state
            while at > 0:
                found += self.windows.get(at, {}).items()
                at = self.link[at]
            self.marks[state] = found
        return self.marks[state]

    def hits(self, words: list[int]) -> tuple[list[tuple[int, int]], set[int]]:
        """Spans of words inside windows, and the items whose windows occur."""
        spans: list[tuple[int, int]] = []
        items: set[int] = set()
        for at, (state, length) in enumerate(self.walk(words), 1):
            if length >= self.shortest:
                for size, owners in self._marked(state):
                    if size <= length:
                        spans.append((at - size, at))
                        items |= owners
        return spans, items

    def runs(self, hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where a document shares enough short n-grams in a row with the items to hold a window."""
        grams, at = gram_hashes(hashes, text, self.gram)
        place = np.searchsorted(self.grams, grams)
        place[place == len(self.grams)] = 0
        at = at[self.grams[place] == grams] if len(self.grams) else at[:0]
        if not len(at):
            return at, at
        breaks = np.flatnonzero((np.diff(at) > 1) | (np.diff(text[at]) > 0)) + 1
        first, last = at[np.concatenate([[0], breaks])], at[np.concatenate([breaks - 1, [len(at) - 1]])]
        enough = last - first + self.gram >= self.shortest
        return first[enough], last[enough] + self.gram


def _item_hashes(column: pa.Array) -> list[np.ndarray]:
    """Word hashes of each text, in lower case."""
    out = []
    for texts in slices(column):
        words, hashes = _hashed(texts)
        out += np.split(hashes, np.cumsum(words.per_text(texts))[:-1])
    return out


def _hashed(texts: Texts) -> tuple[Words, np.ndarray]:
    texts = texts.lowered()
    words = find_words(texts, LETTER_OR_DIGIT)
    return words, span_hashes(texts, words)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for low, high in sorted(spans):
        if out and low <= out[-1][1]:
            out[-1] = (out[-1][0], max(high, out[-1][1]))
        else:
            out.append((low, high))
    return out


def _scan(shared: object) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add each document's hit spans and items to those that earlier automata found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton: ItemAutomaton = shared.value
        for batch in batches:
            counts = np.zeros(len(batch), dtype=np.int64)
            spans, items = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            for texts in slices(batch.column(1)):
                words, hashes = _hashed(texts)
                per_text = words.per_text(texts)
                counts[texts.first : texts.first + len(per_text)] = per_text
                first = np.cumsum(per_text) - per_text
                for low, high in zip(*automaton.runs(hashes, words.text), strict=True):
                    found, owners = automaton.hits(np.searchsorted(automaton.vocabulary, hashes[low:high]).tolist())
                    if found:
                        at, shift = texts.first + words.text[low], int(low - first[words.text[low]])
                        spans[at] = [*spans[at], *({"start": a + shift, "end": b + shift} for a, b in _merged(found))]
                        items[at] = [*items[at], *(automaton.ids[k] for k in owners)]
            for at in (k for k, found in enumerate(items) if found):
                spans[at] = [{"start": a, "end": b} for a, b in _merged([(x["start"], x["end"]) for x in spans[at]])]
                items[at] = sorted(set(items[at]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(spans, batch.schema.field(2).type), pa.array(items, pa.list_(pa.string())), pa.array(counts)], ["row", "text", "spans", "items", "n_words"])

    return run


def _last_scan(docs: DataFrame, columns: list[str], items: DataFrame, window: int, text_column: str, item_id: str, item_text: str) -> tuple[DataFrame, Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]]:
    """Some columns of documents with what all lots of items but the last have found, and the scan for the last one."""
    docs = ready(docs)
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("string").alias("text")).where("id is not null and text is not null")
    lots = items.agg(F.ceil(F.sum(F.length("text")) / ITEM_CHARS)).first()[0] or 1
    spans, owners = F.expr("cast(array() as array<struct<start: long, end: long>>)"), F.expr("cast(array() as array<string>)")
    found = docs.select(F.struct(*columns).alias("row"), F.col(text_column).cast("string").alias("text"), spans.alias("spans"), owners.alias("items"))
    for lot in range(lots):
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(lots)) == lot).toArrow().combine_chunks()
        texts = own.column("text")
        hashes = [h for chunk in texts.chunks for h in _item_hashes(chunk)]
        scan = _scan(docs.sparkSession.sparkContext.broadcast(ItemAutomaton(own.column("id").to_pylist(), hashes, window)))
        if lot + 1 < lots:
            found = saved(found.mapInArrow(scan, _scanned(found))).drop("n_words")
    return found, scan


def _scanned(found: DataFrame) -> StructType:
    return found.withColumn("n_words", F.lit(0).cast("long")).schema


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10, text_column: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Words of each document that lie in a run of ``window`` words of a test item.

    Returns ``(row, text, spans, items, n_words)``: ``row`` holds all columns of
    ``docs``, ``spans`` the hit words as disjoint ``(start, end)`` word numbers, and
    ``items`` the ids, as text, of the items whose windows occur. Words are runs of
    letters and digits, in lower case. Null texts have no words; items without words
    or without an id hit nothing. Items are read by the driver in lots of about
    two million characters, and each lot is one pass over the documents.
    """
    found, scan = _last_scan(docs, docs.columns, items, window, text_column, item_id, item_text)
    return found.mapInArrow(scan, _scanned(found))


def _cut(scan: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], max_percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scan the texts, drop those with too many hits, and remove the hit spans from the others.

    One function does it all, as each further one would keep a Python worker of its own in every task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in scan(batches):
            out, spans = batch.column(1).to_pylist(), batch.column(2)
            kept = np.ones(len(batch), dtype=bool)
            for at in np.flatnonzero(np.diff(spans.offsets.to_numpy())):
                hits = spans[int(at)].as_py()
                kept[at] = 100 * sum(span["end"] - span["start"] for span in hits) <= max_percent * batch.column(4)[int(at)].as_py()
                if kept[at]:
                    out[at] = _without(batch.column(1).slice(int(at), 1), hits)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.string())], ["row", "text"]).filter(pa.array(kept))

    return run


def _without(text: pa.Array, spans: list[dict[str, int]]) -> str:
    """One text without some spans of its words."""
    (texts,) = slices(text)
    words, data = find_words(texts, LETTER_OR_DIGIT), texts.data.tobytes()
    kept, last = [], 0
    for span in spans:
        kept.append(data[last : words.start[span["start"]]])
        last = words.end[span["end"] - 1]
    return b"".join([*kept, data[last:]]).decode()


def remove_contamination(docs: DataFrame, items: DataFrame, window: int = 10, max_percent: int = 50, text_column: str = "text") -> DataFrame:
    """Documents with hit spans cut out of their text; those hit in over ``max_percent`` of their words go.

    The columns of ``docs`` stay as they are. Clean documents come back unchanged.
    """
    others = [c for c in docs.columns if c != text_column] or docs.columns
    found, scan = _last_scan(docs, others, items, window, text_column, "item_id", "text")
    cut = found.mapInArrow(_cut(scan, max_percent), found.select("row", "text").schema)
    return cut.select(*(F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns))
