"""Cut texts where no token crosses, so that a tokenizer sees each distinct piece of text once.

A SentencePiece BPE model whose pieces hold a space only in front never merges across the
border between a word and the space after it. Texts repeat most of their words, so encoding
the distinct ones costs a fraction of encoding everything, with the same ids.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
JOINED = 1000
_UNUSUAL_SPACE = re.compile(r" (?:\Z|(?<!\S ))")
_CUT = re.compile(r"(?<=\S) (?! *\Z)")


def text_pieces(text: str) -> list[str]:
    """Cut a text before each space that follows a word; the pieces come without that space.

    A text that holds the model's own sign for a space stays whole.
    """
    if SPACE in text:
        return [text]
    return _CUT.split(text) if _UNUSUAL_SPACE.search(text) else text.split(" ")


def token_bytes(processor: SentencePieceProcessor) -> list[bytes]:
    """The bytes that each id of a model stands for."""
    names = map(processor.id_to_piece, range(processor.get_piece_size()))
    return [bytes([int(name[3:5], 16)]) if processor.is_byte(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]


def flattened(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in one array, and how many each list has."""
    counts = np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))
    return np.fromiter(chain.from_iterable(lists), dtype=np.int64, count=int(counts.sum())), counts


def is_plain(piece: str) -> bool:
    """Whether a piece has the same tokens when others follow it."""
    return bool(piece) and not piece[-1].isspace() and SPACE not in piece


def piece_counts(ids: np.ndarray, sizes: np.ndarray, pieces: list[str]) -> np.ndarray | None:
    """How many ids each piece has, if they are those of all pieces in turn, each behind a space.

    ``sizes`` has the number of bytes of each id. ``None`` if a token crosses a border.
    """
    ends = np.cumsum([len(piece.encode()) + 1 for piece in pieces])
    last = np.searchsorted(own := np.cumsum(sizes[ids]), ends)
    return np.diff(last, prepend=-1) if own[-1] == ends[-1] and (own[last] == ends).all() else None


def piece_ids(processor: SentencePieceProcessor, sizes: np.ndarray, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of plain pieces, each behind a space, and how many each has.

    ``sizes`` has the number of bytes of each id. Pieces are joined by spaces to a text
    with the same tokens, so that many take one call.
    """
    if pieces:
        lots = [" ".join(pieces[k : k + JOINED]) for k in range(0, len(pieces), JOINED)]
        ids = np.concatenate(processor.encode(lots, return_type="numpy", num_threads=1)).astype(np.int64)
        if (counts := piece_counts(ids, sizes, pieces)) is not None:
            return ids, counts
    return flattened(processor.encode(pieces, num_threads=1))


def gathered(values: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Runs of ``values``, one after the other: ``counts`` of them from each ``first`` on."""
    return values[np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())]


def run_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of values, as many in each as ``counts`` says."""
    sums = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0)])
    ends = np.cumsum(counts)
    return sums[ends] - sums[ends - counts]
