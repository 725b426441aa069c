"""Align the tokens of two tokenizers: which tokens of one end where tokens of the other do.

A text is cut before each space that follows a word. No token of either tokenizer crosses
such a cut, so each distinct piece of text is encoded and aligned once, however often it
comes. The tokenizers' own spans say where tokens end; where characters of several bytes
are split over tokens, the tokens' decoded bytes say it exactly.

How often two ids are linked in the whole corpus is counted first and then sent to all
tasks. Linked tokens end with the same bytes, so the shorter one is an ending of the longer: an id
has at most one partner for each of its endings, two where a byte also has an id of its own.
The counts therefore never outgrow the two vocabularies' sizes in bytes.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from candlewick.llm.common import ready, stored
from candlewick.llm.piece_cuts import JOINED, flattened, gathered, is_plain, piece_counts, piece_ids, run_sums, text_pieces, token_bytes

KNOWN_PIECES = 150_000
KNOWN_CHARS = 30_000_000
AT_ONCE = 2000
TEXTS = 100
WEIGHED_TEXTS = 1000
SIZES = ("n_a", "n_b", "links", "first_pair", "first_sign", "unsound")
WEIGHED = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
ALIGNED = StructType([*(StructField(name, LongType()) for name in WEIGHED[:5]), StructField("groups_sha256", StringType()), StructField("pairs", BinaryType())])


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the others for code points from 256 on.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def joined(names: pa.Array, ids: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The names of some ids, one after the other, and where each ends."""
    found = names.take(pa.array(ids))
    ends = np.frombuffer(found.buffers()[1], dtype=np.int64)[1 : len(ids) + 1]
    return memoryview(found.buffers()[2] or b"").cast("B")[: ends[-1] if len(ids) else 0], ends


class AlignedTokens(NamedTuple):
    """``texts``: a row for each text; ``links``: how often all texts link two ids, ``(a, b, links)``."""

    texts: DataFrame
    links: DataFrame


class Aligner:
    """Remembers the alignment of each piece of text; starts afresh when it knows too many."""

    def __init__(self, tokenizer: str, model: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.one = Tokenizer.from_str(tokenizer)
        self.one.encode_special_tokens = True
        self.two = SentencePieceProcessor(model_proto=model)
        letters = byte_letters()
        names = (self.one.id_to_token(i) for i in range(self.one.get_vocab_size()))
        self.one_bytes = [bytes(letters[c] for c in name) if all(c in letters for c in name) else name.encode() for name in names]
        self.two_bytes = token_bytes(self.two)
        self.one_size, self.two_size = (np.array([len(b) for b in own]) for own in (self.one_bytes, self.two_bytes))
        self.one_bytes, self.two_bytes = (pa.array(own, pa.large_binary()) for own in (self.one_bytes, self.two_bytes))
        # Written groups consist of signs: an id and what follows it, for A "," or "|", then for B "," or ";".
        marks = (len(self.one_size), ",|"), (len(self.two_size), ",;")
        self.written = pa.array([f"{i}{mark}".encode() for size, own in marks for mark in own for i in range(size)], pa.large_binary())
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.chars = 0
        self.signs = np.zeros(0, dtype=np.int32)
        self.pairs = np.zeros(0, dtype=np.int64)
        self.sizes = np.zeros((0, len(SIZES)), dtype=np.int64)

    def places(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all texts' pieces, which index ``sizes``, and how many pieces each text has."""
        if len(self.place) > KNOWN_PIECES or self.chars > KNOWN_CHARS:
            self._forget()
        found = [text_pieces(text) if text else [] for text in texts]
        fresh = list({piece for pieces in found for piece in pieces}.difference(self.place))
        for low in range(0, len(fresh), AT_ONCE):
            self._learn(fresh[low : low + AT_ONCE])
        counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        return np.fromiter(map(self.place.__getitem__, chain.from_iterable(found)), dtype=np.int64, count=int(counts.sum())), counts

    def _one_ids(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return flattened([encoding.ids for encoding in self.one.encode_batch_fast([" " + piece for piece in pieces], add_special_tokens=False)])

    def _learn(self, pieces: list[str]) -> None:
        plain = [piece for piece in pieces if is_plain(piece)]
        if plain:
            a = np.concatenate([self._one_ids([" ".join(plain[k : k + JOINED])])[0] for k in range(0, len(plain), JOINED)])
            a_count = piece_counts(a, self.one_size, plain)
            self._align(plain, *(self._one_ids(plain) if a_count is None else (a, a_count)), *piece_ids(self.two, self.two_size, plain))
        if odd := list(set(pieces).difference(plain)):
            self._align(odd, *self._one_ids(odd), *flattened(self.two.encode(odd, num_threads=1)))

    def _align(self, pieces: list[str], a: np.ndarray, a_count: np.ndarray, b: np.ndarray, b_count: np.ndarray) -> None:
        """Link the tokens that end at the same byte, for many pieces at once."""
        sound = np.ones(len(pieces), dtype=bool)
        whole = " ".join(["", *pieces]).encode()
        for ids, count, names in ((a, a_count, self.one_bytes), (b, b_count, self.two_bytes)):
            if joined(names, ids)[0] != whole:
                last = np.cumsum(count)
                for k, (low, high) in enumerate(zip((last - count).tolist(), last.tolist(), strict=True)):
                    sound[k] &= joined(names, ids[low:high])[0] == (" " + pieces[k]).encode()
        a, b = a[np.repeat(sound, a_count)], b[np.repeat(sound, b_count)]
        a_count, b_count = a_count * sound, b_count * sound
        a_end, b_end = np.cumsum(self.one_size[a]), np.cumsum(self.two_size[b])
        at = np.searchsorted(b_end, a_end)
        a_last = b_end[at] == a_end
        x = np.flatnonzero(a_last)
        y = at[x]
        links = np.diff(np.searchsorted(x, np.cumsum(a_count)), prepend=0)

        # In writing, the tokens of A in a group come before those of B.
        b_last = np.zeros(len(b), dtype=bool)
        b_last[y] = True
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        signs = np.empty(len(a) + len(b), dtype=np.int32)
        signs[np.arange(len(a)) + np.concatenate([[0], y + 1])[a_group]] = a + a_last * len(self.one_size)
        signs[np.arange(len(b)) + (x + 1)[b_group]] = b + 2 * len(self.one_size) + b_last * len(self.two_size)

        self.place.update(zip(pieces, range(len(self.place), len(self.place) + len(pieces)), strict=True))
        self.chars += sum(map(len, pieces))
        tokens = a_count + b_count
        firsts = (len(own) + np.cumsum(count) - count for own, count in ((self.pairs, links), (self.signs, tokens)))
        self.sizes = np.concatenate([self.sizes, np.stack([a_count, b_count, links, *firsts, ~sound], axis=1)])
        self.pairs = np.concatenate([self.pairs, a[x] << 32 | b[y]])
        self.signs = np.concatenate([self.signs, signs])


@lru_cache(maxsize=1)
def worker_aligner(tokenizer: str, model: bytes) -> Aligner:
    """What a worker has learnt stays with it from task to task."""
    return Aligner(tokenizer, model)


def _aligned(tokenizer: str, model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Tokens, groups and linked ids of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_aligner(tokenizer, model)
        for whole in batches:
            for low in range(0, len(whole), TEXTS):
                batch = whole.slice(low, TEXTS)
                places, counts = aligner.places(batch.column(1).to_pylist())
                sound = run_sums(aligner.sizes[places, 5], counts) == 0
                places, counts = places[np.repeat(sound, counts)], counts * sound
                sizes = aligner.sizes[places]
                totals = run_sums(sizes[:, :3], counts)
                pairs = gathered(aligner.pairs, sizes[:, 3], sizes[:, 2])
                ends = np.concatenate([[0], np.cumsum(totals[:, 2])]) * 8
                packed = pa.Array.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(ends), pa.py_buffer(pairs)]).cast(pa.binary())
                groups, stops = joined(aligner.written, gathered(aligner.signs, sizes[:, 4], sizes[:, 0] + sizes[:, 1]))
                stops = np.concatenate([[0], stops])[np.concatenate([[0], np.cumsum(totals[:, 0] + totals[:, 1])])].tolist()
                digests = [hashlib.sha256(groups[low : high - 1]).hexdigest() if high > low else "" for low, high in pairwise(stops)]
                columns = [batch.column(0), *(pa.array(totals[:, k]) for k in (0, 1, 2, 2)), pa.array(digests, pa.string()), packed]
                yield pa.RecordBatch.from_arrays(columns, ALIGNED.names)

    return run


def _lots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fewer texts at a time, because the arrays made from their links are many times as large."""
    for batch in batches:
        for low in range(0, len(batch), WEIGHED_TEXTS):
            yield batch.slice(low, WEIGHED_TEXTS)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the texts of one partition link each pair of ids."""
    worker_aligner.cache_clear()  # all texts are aligned by now
    total, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in _lots(batches):
        pairs, times = np.unique(_pairs(batch.column(0))[0], return_counts=True)
        total, back = np.unique(np.concatenate([total, pairs]), return_inverse=True)
        counts = np.bincount(back, np.concatenate([counts, times]), len(total)).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(total), pa.array(counts)], ["pair", "links"])


def _pairs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of ids in a column, and how many each row has."""
    packed = column.to_pylist()
    return np.frombuffer(b"".join(packed), dtype=np.int64), np.fromiter(map(len, packed), dtype=np.int64, count=len(packed)) // 8


def _weighed(shared: object) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add up how often all texts link the ids that a text links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_aligner.cache_clear()
        known, links, best = shared.value
        for batch in _lots(batches):
            pairs, counts = _pairs(batch.column("pairs"))
            at = np.searchsorted(known, pairs)
            sums = [pa.array(run_sums(values[at], counts)) for values in (best, links)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *sums, batch.column("groups_sha256")], WEIGHED)

    return run


def align_tokenizers(docs: DataFrame, tokenizer_path: str, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> AlignedTokens:
    """Align a byte-level BPE tokenizer (A) with a SentencePiece BPE model (B) on each text.

    A encodes the text after a space, B the text itself, to which it adds that space. Where a token of
    each ends at the same byte, the two are linked, and the text is cut into groups. ``texts`` has, for
    each row of ``docs``, its id; ``n_a`` and ``n_b`` tokens; ``n_groups``; ``n_links``; ``n_best``, the
    links whose ids are linked most often in all texts among those of their B id (ties included);
    ``count_sum``, over links, how often all texts link the ids; and the digest of the groups, written
    like ``a1,a2|b1;a3|b2,b3``. ``links`` has how often all texts link each pair of ids, a table that
    translates one vocabulary into the other.

    Texts that are null or empty have no tokens, nor have those that the tokens do not give back,
    such as one that holds the model's own sign for a space. Ids are whole numbers and may repeat.
    The model must keep texts as they are (no normalisation) and hold no piece with a space behind
    another character.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    with open(model_path, "rb") as file:
        model = file.read()
    texts = ready(docs).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    aligned = stored(texts.mapInArrow(_aligned(tokenizer, model), ALIGNED))
    links = aligned.select("pairs").mapInArrow(_counted, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))
    table = links.toArrow().sort_by("pair")
    known, counts = (table.column(k).to_numpy() for k in (0, 1))
    two, back = np.unique(known & 0xFFFFFFFF, return_inverse=True)
    most = np.zeros(len(two), dtype=np.int64)
    np.maximum.at(most, back, counts)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((known, counts, (counts == most[back]).astype(np.int64)))
    schema = ", ".join(f"{name} {'string' if name == 'groups_sha256' else 'long'}" for name in WEIGHED)
    pairs = spark.createDataFrame(table).select(F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"), "links")
    return AlignedTokens(aligned.mapInArrow(_weighed(shared), schema), pairs)
