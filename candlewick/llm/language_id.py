"""Predict the language of texts: first its family, then the language within the family.

Closely related languages are told apart by one linear support vector machine for
each pair, which can rest on small differences that a single model for all
languages would drown out. Features are counts of letter triples over whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import ready
from candlewick.llm.text_arrays import LETTER_OR_DIGIT, slices

FEATURES = 2048
SAMPLE = 500
#: Families of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}
_PLAIN = np.where(LETTER_OR_DIGIT, np.arange(256), 32).astype(np.uint32)
_PLAIN[ord("0") : ord("9") + 1] = 32
_PLAIN[ord("A") : ord("Z") + 1] += 32


def triple_counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Position of the first text and a matrix of features, for some texts at a time."""
    for texts in slices(column):
        for low in range(0, len(texts.offsets) - 1, 1000):
            offsets = texts.offsets[low : low + 1001]
            code = np.concatenate([_PLAIN[texts.data[offsets[0] : offsets[-1]]], np.full(2, 32, np.uint32)])
            triple = (code[:-2] * np.uint32(0x9E3779B1) ^ code[1:-1] * np.uint32(0x85EBCA6B) ^ code[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(21)
            row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            counts = np.sqrt(np.bincount(row * FEATURES + triple, minlength=(len(offsets) - 1) * FEATURES)).reshape(-1, FEATURES)
            yield texts.first + low, (counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, rounds: int = 300) -> np.ndarray:
    """Weights, the last of them the bias, of a linear SVM with squared hinge loss; ``y`` is 1 or -1."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)]).astype(np.float64)
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    step = 1 / (4 + penalty)
    weights = ahead = np.zeros(x.shape[1])
    for k in range(rounds):
        slope = penalty * ahead - 2 * x.T @ (share * y * np.maximum(0, 1 - y * (x @ ahead)))
        last, weights = weights, ahead - step * slope
        ahead = weights + k / (k + 3) * (weights - last)
    return weights


class LanguageModel:
    """Families told apart one against the rest, and languages within one pair by pair."""

    def __init__(self, x: np.ndarray, languages: np.ndarray) -> None:
        families = np.array([_FAMILY_OF.get(lang, lang) for lang in languages])
        self.families = sorted(set(families))
        self.members = {f: sorted(set(languages[families == f])) for f in self.families}
        self.between = np.stack([fit_svm(x, np.where(families == f, 1, -1)) for f in self.families])
        self.within = {}
        for f, members in self.members.items():
            for a, b in combinations(members, 2):
                rows = (languages == a) | (languages == b)
                self.within[a, b] = fit_svm(x[rows], np.where(languages[rows] == a, 1, -1))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each row; the score falls with the narrowest margin that decided."""
        margins = x @ self.between[:, :-1].T + self.between[:, -1]
        chosen = margins.argmax(axis=1)
        margin = np.sort(margins, axis=1)
        margin = margin[:, -1] - margin[:, -2] if len(self.families) > 1 else np.full(len(x), 4.0)
        languages = np.empty(len(x), dtype=object)
        for k, family in enumerate(self.families):
            rows, members = np.flatnonzero(chosen == k), self.members[family]
            votes = np.zeros((len(rows), len(members)))
            least = np.full((len(rows), len(members)), np.inf)
            for (i, a), (j, b) in combinations(enumerate(members), 2):
                won = 2 * (x[rows] @ self.within[a, b][:-1] + self.within[a, b][-1])
                votes[:, i] += (won >= 0) + 1e-3 * np.tanh(won)
                votes[:, j] += (won < 0) - 1e-3 * np.tanh(won)
                least[:, i], least[:, j] = np.minimum(least[:, i], won), np.minimum(least[:, j], -won)
            best = votes.argmax(axis=1)
            languages[rows] = np.array(members, dtype=object)[best]
            margin[rows] = np.minimum(margin[rows], least[np.arange(len(rows)), best])
        return languages, 1 / (1 + np.exp(-2 * margin))


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [row.tobytes() for _, x in triple_counts(batch.column(1)) for row in x]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["lang", "features"])


def fit_languages(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", sample: int = SAMPLE) -> LanguageModel | None:
    """Learn from about ``sample`` different texts of each language, drawn by their hash.

    The bound keeps the driver's share small, whatever the number of documents. Copies
    of a text count once, and every language has at least one text in the sample.
    Null texts and languages are left out; without any document there is no model.
    """
    docs = ready(docs).select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).cast("string").alias("text")).where("lang is not null and text is not null")
    docs = docs.withColumn("hash", F.xxhash64("text"))
    counts = docs.select("lang", "hash").distinct().groupBy("lang").agg(F.count("*").alias("texts"), F.min("hash").alias("least")).collect()
    if not counts:
        return None
    parts = F.create_map(*(F.lit(v) for r in counts for v in (r["lang"], -(-r["texts"] // sample))))
    least = F.create_map(*(F.lit(v) for r in counts for v in (r["lang"], r["least"])))
    drawn = docs.where((F.pmod("hash", parts[F.col("lang")]) == 0) | (F.col("hash") == least[F.col("lang")]))
    drawn = drawn.groupBy("lang", "hash").agg(F.min("text").alias("text")).select("lang", "text")
    table = drawn.mapInArrow(_featured, "lang string, features binary").toArrow()
    if not len(table):
        return None
    x = np.frombuffer(b"".join(table.column("features").to_pylist()), dtype=np.float32).reshape(len(table), FEATURES)
    return LanguageModel(x, np.array(table.column("lang").to_pylist()))


def _predicted(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(x) for _, x in triple_counts(batch.column(1))]
            lang, score = (np.concatenate(v) for v in zip(*found, strict=True)) if found else ([], [])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["row", "letters", "lang_pred", "score"])

    return run


def predict_languages(docs: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """``(row, lang_pred, score)``: ``row`` holds all columns of ``docs``.

    A text that is null or has no letter is ``und`` with score 0, as are all texts without a model.
    """
    text = F.col(text_column).cast("string")
    frame = ready(docs).select(F.struct(*docs.columns).alias("row"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters"))

    def known(column: str, other: Column) -> Column:
        return F.when(F.col("letters"), F.col(column)).otherwise(other).alias(column)

    if model is None:
        return frame.select("row", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    schema = frame.select("row", "letters", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return frame.mapInArrow(_predicted(model), schema).select("row", known("lang_pred", F.lit("und")), known("score", F.lit(0.0)))
