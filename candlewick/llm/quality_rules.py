"""Judge documents by rules that vote or abstain, weighed by their estimated accuracy.

No rule has to be right. Expectation-maximisation finds from the rules' agreement
how often each is right, and a document's probability of being good follows from
its votes. Only counts of vote patterns reach the driver: at most three to the
power of the number of rules, however many documents there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import ready, rows_with_text
from candlewick.llm.text_arrays import Words, find_spans, find_words, gram_hashes, mix, slices, span_hashes

WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letter_words")
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_LETTER = np.array([chr(c).isalpha() or c > 127 for c in range(256)])
_NOT_NEWLINE = np.arange(256) != ord("\n")


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _repeated(key: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Rows whose key occurs in the same text before (1) or only later (2)."""
    key = mix(key ^ (text.astype(np.uint64) << np.uint64(32)))
    order = np.argsort(key, kind="stable")
    key = key[order]
    same = np.zeros(len(key) + 1, dtype=bool)
    same[1:-1] = key[1:] == key[:-1]
    out = np.zeros(len(key), dtype=np.int8)
    out[order] = np.where(same[:-1], 1, np.where(same[1:], 2, 0))
    return out


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The figures in ``MEASURES`` for each text of a column."""
    out = {name: np.zeros(len(column), dtype=np.int64) for name in MEASURES}
    for texts in slices(column):
        words = find_words(texts)
        count = len(texts.offsets) - 1
        at = slice(texts.first, texts.first + count)
        covered = np.zeros(len(texts.data) + 1, dtype=np.int8)
        covered[words.start] += 1
        covered[words.end] -= 1
        in_word = np.cumsum(covered[:-1]).astype(bool)
        out["n_words"][at] = words.per_text(texts)
        out["word_chars"][at] = _per_text(in_word & (texts.data & 0xC0 != 0x80), texts.offsets)
        out["n_symbols"][at] = _per_text(_SYMBOL[texts.data], texts.offsets)
        letters = np.concatenate([[0], np.cumsum(_LETTER[texts.data])])
        out["n_letter_words"][at] = np.bincount(words.text[letters[words.end] > letters[words.start]], minlength=count)

        lines = find_spans(texts, _NOT_NEWLINE[texts.data])
        place = np.searchsorted(words.start, lines.start)
        full = (place < len(words.start)) & (words.start[np.minimum(place, len(words.start) - 1)] < lines.end) if len(words.start) else np.zeros(len(lines.start), dtype=bool)
        lines = Words(lines.start[full], lines.end[full], lines.text[full])
        out["n_lines"][at] = lines.per_text(texts)
        out["n_dup_lines"][at] = np.bincount(lines.text[_repeated(span_hashes(texts, lines), lines.text) == 1], minlength=count)

        grams, first = gram_hashes(span_hashes(texts, words), words.text, WINDOW)
        twice = first[_repeated(grams, words.text[first]) > 0]
        covered = np.zeros(len(words.start) + 1, dtype=np.int32)
        covered[twice] += 1
        np.subtract.at(covered, twice + WINDOW, 1)
        out["n_repeat_words"][at] = np.bincount(words.text[np.cumsum(covered[:-1]) > 0], minlength=count)
    return out


def _measured(text_of: Callable[[pa.RecordBatch], pa.Array]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measure(text_of(batch))
            measures = pa.StructArray.from_arrays([pa.array(found[name]) for name in MEASURES], list(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), measures], ["row", "measures"])

    return run


def rule_votes(m: Column) -> dict[str, Column]:
    """Each rule's vote on a document's measures: 1 good, -1 bad, 0 abstains."""

    def vote(good: Column, bad: Column) -> Column:
        return F.when(m["n_words"] == 0, -1).when(bad, -1).when(good, 1).otherwise(0)

    words, chars = m["n_words"], m["word_chars"]
    return {
        "length": vote(words >= 50, words < 20),
        "word_length": vote((chars >= 3 * words) & (chars <= 10 * words), (chars < 2 * words) | (chars > 15 * words)),
        "symbols": vote(50 * m["n_symbols"] <= words, 5 * m["n_symbols"] > words),
        "duplicate_lines": vote(m["n_dup_lines"] == 0, 10 * m["n_dup_lines"] > 3 * m["n_lines"]),
        "repeated_words": vote(20 * m["n_repeat_words"] <= words, 5 * m["n_repeat_words"] > words),
        "letters": vote(10 * m["n_letter_words"] >= 9 * words, 10 * m["n_letter_words"] < 7 * words),
    }


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability of a good document for each vote pattern, by expectation-maximisation.

    ``patterns`` has a row per pattern and a vote per rule; an abstention tells
    nothing. The estimate says how often each rule is right on good and on bad
    documents. Rules look for one fault each, so they start as nearly always right on
    good documents and often wrong on bad ones. The start counts as a hundred
    documents of either class, so a rule that hardly votes stays near it.
    """
    good_votes, bad_votes = (patterns > 0).astype(float), (patterns < 0).astype(float)
    start = (0.005, 0.4)
    bad_rate = np.repeat(np.array(start)[:, None], patterns.shape[1], axis=1)
    good, chance = 0.8, np.full(len(patterns), 0.5)
    for _ in range(rounds):
        odds = np.log(good / (1 - good)) + good_votes @ np.log((1 - bad_rate[0]) / (1 - bad_rate[1])) + bad_votes @ np.log(bad_rate[0] / bad_rate[1])
        before, chance = chance, 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        good = float((counts @ chance + 80) / (counts.sum() + 100))
        for k, weight in enumerate((counts * chance, counts * (1 - chance))):
            bad_rate[k] = (weight @ bad_votes + 100 * start[k]) / (weight @ (bad_votes + good_votes) + 100)
        bad_rate[0] = np.minimum(bad_rate[0], start[0])
        if np.abs(chance - before).max() < 1e-9:
            break
    return chance


def judge_quality(docs: DataFrame, least: float = 0.5, text_column: str = "text") -> DataFrame:
    """Measures, probability of being good, and verdict for each document.

    Returns ``(row, measures, base_failed, probability, kept)``; ``row`` holds all columns
    of ``docs``. A text of fewer than 20 words, or with over 30 % of its words in
    repeated windows, fails outright; the others are kept from a probability of
    ``least`` on. Null texts count as empty, so they fail.
    """
    docs = ready(docs)

    def voted(frame: DataFrame, text_of: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
        schema = frame.select("row", F.struct(*(F.lit(0).cast("long").alias(c) for c in MEASURES)).alias("measures")).schema
        frame = frame.mapInArrow(_measured(text_of), schema)
        return frame.withColumn("votes", F.concat_ws(",", *(v.cast("string") for v in rule_votes(F.col("measures")).values())))

    found = voted(docs.select(F.lit(0).alias("row"), F.col(text_column).cast("string").alias("text")), lambda batch: batch.column(1)).groupBy("votes").count().collect()
    patterns = np.array([[int(v) for v in r["votes"].split(",")] for r in found])
    chance = posteriors(patterns, np.array([r["count"] for r in found], dtype=float)) if found else []
    table = {r["votes"]: float(p) for r, p in zip(found, chance, strict=True)}
    lookup = F.create_map(*(F.lit(x) for pair in table.items() for x in pair)) if table else F.lit(None).cast("map<string,double>")
    m = F.col("measures")
    judged = voted(*rows_with_text(docs, text_column)).select("row", "measures", ((m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])).alias("base_failed"), lookup[F.col("votes")].alias("probability"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= least))


def keep_good(docs: DataFrame, least: float = 0.5, text_column: str = "text") -> DataFrame:
    """The documents that ``judge_quality`` keeps, with their own columns."""
    return judge_quality(docs, least, text_column).where("kept").select("row.*")
