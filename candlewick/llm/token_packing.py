"""Pack documents' token ids into rows of one length, ready to train on.

Best-fit decreasing: the longest pieces go first, each into the fullest row that
still has room. A segment tree over the room left finds that row in as many
steps as the length has bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from candlewick.llm.common import ready
from candlewick.llm.piece_cuts import SPACE, flattened, gathered, piece_ids, run_sums, text_pieces, token_bytes

LOT = 5000
_BLANK = r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
# Texts that are not simply cut at each space, and pieces whose tokens may depend on what follows
SPECIAL_TEXT = rf"{_BLANK} |\A | \z|\A\z|{SPACE}"
ODD_PIECE = rf"{_BLANK}\z|\A\z|{SPACE}"
SCHEMA = "input_ids binary, position_ids binary, cu_seqlens array<int>, segments array<struct<id: long, start: long, length: int>>, n_tokens int"


class RoomTree:
    """Open rows by the room left in them; finds the least room that is enough."""

    def __init__(self, size: int) -> None:
        self.half = 1 << size.bit_length()
        self.open = [0] * (2 * self.half)
        self.rows: dict[int, list[int]] = {}

    def add(self, room: int, row: int) -> None:
        self.rows.setdefault(room, []).append(row)
        self._count(room, 1)

    def _count(self, room: int, change: int) -> None:
        at = room + self.half
        while at:
            self.open[at] += change
            at >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the room and number of the fullest row with room for ``need``."""
        at = need + self.half
        while not self.open[at]:
            while at & 1:
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.half:
            at = 2 * at if self.open[2 * at] else 2 * at + 1
        room = at - self.half
        self._count(room, -1)
        return room, self.rows[room].pop()


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, int]:
    """Row for each piece, none longer than ``size``, and the number of rows."""
    tree, rows = RoomTree(size), np.zeros(len(lengths), dtype=np.int64)
    count = 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[piece])
        room, row = tree.take(need) or (size, count)
        count += row == count
        rows[piece] = row
        if room > need:
            tree.add(room - need, row)
    return rows, count


@lru_cache(maxsize=2)
def worker_processor(model: bytes) -> tuple[SentencePieceProcessor, np.ndarray]:
    """Loaded models, with the bytes in each of their ids, stay in their worker from task to task."""
    processor = SentencePieceProcessor(model_proto=model)
    return processor, np.array([len(b) for b in token_bytes(processor)])


def token_ids(processor: SentencePieceProcessor, sizes: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array, and how many each text has. Each distinct piece of text is encoded once."""
    special = pc.match_substring_regex(texts, SPECIAL_TEXT)
    simple = pc.split_pattern(texts.filter(pc.invert(special)), " ")
    others = pa.array([text_pieces(text) if text else [] for text in texts.filter(special).to_pylist()], simple.type)
    found = pa.concat_arrays([simple.flatten(), others.flatten()]).dictionary_encode()
    odd = pc.match_substring_regex(found.dictionary, ODD_PIECE).to_numpy(zero_copy_only=False)
    order = np.argsort(~odd, kind="stable")
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    odd_pieces, plain = (found.dictionary.filter(pa.array(some)).to_pylist() for some in (odd, ~odd))
    (odd_ids, odd_counts), (ids, counts) = flattened(processor.encode(odd_pieces, num_threads=1)), piece_ids(processor, sizes, plain)
    ids, counts = np.concatenate([odd_ids, ids]), np.concatenate([odd_counts, counts])

    per_text = np.concatenate([part.value_lengths().to_numpy(zero_copy_only=False) for part in (simple, others)]).astype(np.int64)
    back = np.argsort(np.argsort(special.to_numpy(zero_copy_only=False), kind="stable"))
    at = gathered(place[found.indices.to_numpy(zero_copy_only=False)], (np.cumsum(per_text) - per_text)[back], per_text[back])
    return gathered(ids, (np.cumsum(counts) - counts)[at], counts[at]).astype("<u2"), run_sums(counts[at], per_text[back])


def _packed(model: bytes, size: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor, sizes = worker_processor(model)
        for batch in batches:
            owners, texts = batch.column(0).to_pylist(), batch.column(1)
            found = [token_ids(processor, sizes, texts.slice(k, LOT)) for k in range(0, len(texts), LOT)]
            if not found:
                continue
            ids, counts = (np.concatenate(part) for part in zip(*found, strict=True))
            begin = np.cumsum(counts) - counts
            total = counts + (counts > 0)  # each document ends with its end id
            pieces = -(-total // size)
            doc = np.repeat(np.arange(len(counts)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
            length = np.minimum(total[doc] - start, size)
            row, rows = best_fit_decreasing(length, size)
            matrix, places = np.zeros((rows, size), dtype="<u2"), np.zeros((rows, size), dtype="<u2")
            bounds: list[list[int]] = [[0] for _ in range(rows)]
            segments: list[list[dict]] = [[] for _ in range(rows)]
            steps = np.arange(size, dtype="<u2")
            for d, s, n, r in zip(doc.tolist(), start.tolist(), length.tolist(), row.tolist(), strict=True):
                at = bounds[r][-1]
                own = ids[begin[d] + s : begin[d] + min(s + n, counts[d])]
                matrix[r, at : at + len(own)] = own
                matrix[r, at + len(own) : at + n] = end_id
                places[r, at : at + n] = steps[:n]
                bounds[r].append(at + n)
                segments[r].append({"id": owners[d], "start": s, "length": n})
            kind = pa.list_(pa.struct([("id", pa.int64()), ("start", pa.int64()), ("length", pa.int32())]))
            columns = [pa.array([r.tobytes() for r in m], pa.binary()) for m in (matrix, places)]
            columns += [pa.array(bounds, pa.list_(pa.int32())), pa.array(segments, kind), pa.array([b[-1] for b in bounds], pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["input_ids", "position_ids", "cu_seqlens", "segments", "n_tokens"])

    return run


def pack_tokens(docs: DataFrame, model_path: str, size: int = 2048, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows of ``size`` token ids that hold all documents, none cut short.

    Returns ``input_ids`` and ``position_ids`` (``size`` little-endian 16-bit numbers
    each, zero after the last token), ``cu_seqlens`` (where segments begin and end),
    ``segments`` (the document of each, where in its ids it starts, and its length)
    and ``n_tokens``. Positions count from 0 in each segment. A document ends with
    ``end_id``; one longer than ``size`` goes on in further segments. Null and empty
    texts have no segment. Documents are packed with those of their batch, so
    nothing is shuffled. The model may have up to 65,536 pieces, must keep texts
    as they are (no normalisation), and hold no piece with a space behind another character.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    texts = ready(docs).select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(_packed(model, size, end_id), SCHEMA)
