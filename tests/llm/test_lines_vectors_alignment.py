"""Line dedup, vector codes and tokenizer alignment against plain brute-force versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from candlewick.llm.common import connected_components
from candlewick.llm.line_dedup import BUCKETS, LineRuns, drop_repeated_lines
from candlewick.llm.token_alignment import Aligner, align_tokenizers, byte_letters
from candlewick.llm.vector_codes import encode_vectors

DOCS = "doc_id long, text string"


def test_components_equal_union_find(spark):
    rng = np.random.default_rng(5)
    edges = [(i, i + 1) for i in range(400)] + [(1000, 1001 + i) for i in range(500)] + [tuple(map(int, e)) for e in rng.integers(5000, 5400, (260, 2))]
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        if a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    frame = spark.createDataFrame(edges, "a long, b long").repartition(16)
    assert {r.vertex: r.component for r in connected_components(frame).collect()} == {v: find(v) for v in root}
    assert connected_components(frame.limit(0)).count() == 0


def kept_lines(rows: list[tuple], least_documents: int) -> dict:
    """What each document keeps, by comparing all lines with all others."""
    def key(line: str) -> str:
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))

    count, last = Counter(), {}
    for one, text in rows:
        for line in {key(x) for x in (text or "").split("\n")}:
            count[line] += 1
            last[line] = max(one, last.get(line, one))
    return {
        one: "\n".join(x for x in (text or "").split("\n") if len(key(x)) < 40 or count[key(x)] < least_documents or last[key(x)] == one)
        for one, text in rows
    }


def test_repeated_lines_stay_in_the_last_document_only(spark):
    random.seed(1)
    footers = [f"Made-up footer {k} that very many documents repeat" for k in range(4)] + ["é" * 39, "É" * 40, " " * 50]
    forms = (str, str.upper, lambda s: f"\t{s}  ", lambda s: s + "\r")
    texts = ["\n".join(random.choice(forms)(random.choice([*footers, "short", f"own line {i} " * 5])) for _ in range(random.randint(0, 6))) for i in range(300)]
    rows = [*enumerate(texts), (300, None), (301, ""), (302, "\n\n"), (303, (footers[0] + "\n") * 20_000)]
    docs = spark.createDataFrame(rows, DOCS).withColumns({"row": F.lit(1), "kept": F.lit("own"), "n_lines": F.lit(None)})
    found = drop_repeated_lines(docs, batches=5).select("row.doc_id", "row.kept", F.col("kept").alias("text"), "n_lines", "n_dropped").collect()
    assert {r.doc_id: r.text for r in found} == kept_lines(rows, 5) and len(found) == len(rows)
    assert all(r.kept == "own" and r.n_lines == len((dict(rows)[r.doc_id] or "").split("\n")) for r in found)
    assert sum(r.n_dropped for r in found) > 100
    assert drop_repeated_lines(docs.limit(0), batches=2).count() == 0


def test_each_bucket_of_a_run_is_one_file_however_many_tasks_there_are(spark, monkeypatch):
    lines = spark.range(3000).select(F.col("id").cast("string").cast("binary").alias("line"), "id")
    deal = type(lines).repartition
    monkeypatch.setattr(type(lines), "repartition", lambda self, count, *columns: deal(self, 3 * count + 1, *columns))
    runs = LineRuns(spark)
    runs.add(lines)
    assert len(runs.lines().inputFiles()) == BUCKETS
    assert runs.lines().count() == 3000


def coded(vectors: list[list[int]], parts: int, entries: int, rounds: int) -> list[tuple[str, int]]:
    """Codes and errors by Lloyd's algorithm in plain Python; vectors come in the order of their ids."""
    cut = [[v[p * len(v) // parts : (p + 1) * len(v) // parts] for p in range(parts)] for v in vectors]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(part: list[int], book: list[list[int]]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in cut:
                members[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(c) for c in zip(*members[k], strict=True)] if k in members else entry for k, entry in enumerate(book)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    return [("".join(f"{k:02x}" for _, k in v), sum(d for d, _ in v)) for v in found]


def test_vector_codes_equal_plain_lloyd(spark):
    rng = np.random.default_rng(2)
    vectors = [[float(x) for x in rng.normal(size=8)] for _ in range(150)] + [[0.5] * 8] * 100  # a hot entry, and ties
    broken = [None, [], [None] * 8, [math.nan] * 8, [math.inf] + [0.0] * 7, [1e30] * 8, [1.0] * 5]
    rows = [(i, v, i % 3 or None) for i, v in enumerate(vectors)] + [(1000 + i, v, 1) for i, v in enumerate(broken)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(7)
    found = encode_vectors(frame, parts=4, entries=9, rounds=3)
    want = coded([[math.floor(256 * x) for x in v] for v in vectors], 4, 9, 3)
    assert sorted((r.id, r.code, r.error, r.label) for r in found.rows.collect()) == [(i, *w, i % 3 or None) for i, w in enumerate(want)]
    assert encode_vectors(frame.limit(0)).rows.count() == 0


def test_alignment_equals_whole_text_encoding(spark):
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    one, two, letters = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1]), byte_letters()
    one.encode_special_tokens = True
    random.seed(3)
    parts = ["a", "word", " ", "  ", "\n", " \n", "é", "😀", "ꙮ", "\x85", "'s", "12", "...", "▁", "<s>", "<|endoftext|>", "the ", " a", "中文", "<0x41>"]
    rows = [(i, "".join(random.choices(parts, [20] * 13 + [1] + [20] * 6, k=random.randint(0, 12)))) for i in range(800)] + [(800, None), (801, " "), (802, "x" * 50_000)]

    def ends(tokens: list[bytes]) -> list[int]:
        return np.cumsum([len(t) for t in tokens]).tolist()

    def written(a: list[int], a_ends: list[int], b: list[int], b_ends: list[int]) -> str:
        cuts = [0, *sorted({*a_ends} & {*b_ends})]
        groups = [[",".join(str(t) for t, e in zip(ids, own, strict=True) if low < e <= high) for ids, own in ((a, a_ends), (b, b_ends))] for low, high in pairwise(cuts)]
        return hashlib.sha256(";".join(map("|".join, groups)).encode()).hexdigest() if groups else ""

    sizes, links, groups = {}, {}, {}
    for i, text in rows:
        a, b = (one.encode(" " + text, add_special_tokens=False).ids, two.encode(text)) if text else ([], [])
        a_bytes = [bytes(letters[c] for c in one.id_to_token(t)) for t in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if two.is_byte(t) else p.replace("▁", " ").encode() for t in b for p in [two.id_to_piece(t)]]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            a, b, a_bytes, b_bytes = [], [], [], []
        at = dict(zip(ends(b_bytes), b, strict=True))
        groups[i] = written(a, ends(a_bytes), b, ends(b_bytes)) if i < 802 else None
        sizes[i], links[i] = (len(a), len(b)), [(t, at[e]) for t, e in zip(a, ends(a_bytes), strict=True) if e in at]
    count = Counter(link for own in links.values() for link in own)
    most = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    want = {i: (*sizes[i], len(own), sum(count[x] == most[x[1]] for x in own), sum(count[x] for x in own)) for i, own in links.items()}
    found = align_tokenizers(spark.createDataFrame(rows, DOCS), *paths)
    assert {r.id: (r.n_a, r.n_b, r.n_links, r.n_best, r.count_sum) for r in found.texts.collect()} == want
    assert {r.id: r.groups_sha256 if r.id < 802 else None for r in found.texts.collect()} == groups
    assert {(r.a, r.b): r.links for r in found.links.collect()} == count
    assert align_tokenizers(spark.createDataFrame([], DOCS), *paths).texts.count() == 0


def test_new_words_are_encoded_many_at_once():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as one, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as two:
        aligner = Aligner(one.read(), two.read())
    sent = []

    class Counted:
        def __init__(self, tokenizer: Tokenizer) -> None:
            self.tokenizer = tokenizer

        def __getattr__(self, name: str):
            return lambda texts, **options: sent.extend(texts) or getattr(self.tokenizer, name)(texts, **options)

    aligner.one = Counted(aligner.one)
    _, counts = aligner.places([" ".join(f"word{k}" for k in range(5000))])
    assert counts.tolist() == [5000] and 0 < len(sent) <= 10
