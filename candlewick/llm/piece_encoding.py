"""Encode texts into the ids of a SentencePiece BPE model, and decode them again.

Merging pairs over and over is not needed: each prefix of a word has one last token
that BPE can leave there. An automaton finds the pieces that end at each character;
the longest one that can stand after the last token of the prefix before it is the
prefix's last token. The ids follow by stepping back from the word's end.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import ready, rows_with_text

SPACE = "▁"
LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
NEVER = 1 << 60
KNOWN_WORDS = 300_000
WORDS_AT_ONCE = 50_000
KNOWN_PAIRS = 100_000
PAIR_SLOTS = 1 << 21
LONG_WORD = 500
LOT = 500


class _Known(dict):
    """Remembers results; starts afresh when full, so its memory is bounded."""

    def __init__(self, find: Callable, limit: int) -> None:
        self.find, self.limit = find, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        self[key] = value = self.find(key)
        return value


class PieceEncoder:
    """BPE with byte fallback, for models without text normalisation.

    No piece may hold a space after another character, and merged pieces must rank
    behind their parts; both hold for models trained in the usual way.
    """

    def __init__(self, model: bytes) -> None:
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [own.id_to_piece(i) for i in range(own.get_piece_size())]
        plain = [i for i in range(len(pieces)) if not (own.is_control(i) or own.is_unknown(i) or own.is_byte(i) or own.is_unused(i))]
        self.pieces = pieces
        self.bytes = {int(pieces[i][3:5], 16): i for i in range(len(pieces)) if own.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.runs = {len(pieces[i]): i for i in plain if not pieces[i].strip(SPACE)}
        if any(SPACE in pieces[i].lstrip(SPACE) or pieces[i].startswith(SPACE * 2) and len(pieces[i]) not in self.runs for i in plain):
            raise ValueError("a piece of this model holds a space between other characters")
        plain = [i for i in plain if pieces[i].strip(SPACE) or len(pieces[i]) == 1]
        by_rank = sorted(plain, key=lambda i: (len(pieces[i]) > 1, -own.get_score(i)))
        self.rank = {pieces[i]: k for k, i in enumerate(by_rank)}
        self.ids = by_rank
        self.names = [pieces[i] for i in by_rank]
        # For each token, the tokens that stood at its left and right edge, and the rank of the merge that took each.
        self.left: list[list[tuple[str, int]]] = []
        self.right: list[list[tuple[str, int]]] = []
        automaton = ahocorasick.Automaton()
        for k, name in enumerate(self.names):
            edges = self._edges(k, name)
            self.left.append(edges[0])
            self.right.append(edges[1])
            if edges[0]:
                automaton.add_word(name, (k, len(name)))
        automaton.make_automaton()
        self.automaton = automaton
        self._build_steps()
        merged = "\0".join(n for n in self.names if len(n) > 1)
        self.apart = "".join(c for c in "\n\r\t" if c not in merged)
        # A word may also be cut between a letter and a mark that follows no letter in any piece.
        marks = "".join(c for c in ".,;:!?)|%$&*#" if not re.search(LETTER + re.escape(c), merged))
        cut = f" *{LETTER}+(?=[ {re.escape(marks)}{self.apart}]|\\Z)"
        self.units = re.compile(f"{cut}| +[^ {self.apart}]*|[^ {self.apart}]+" + (f"|[{self.apart}]" if self.apart else ""))
        self.stands = _Known(lambda pair: self._apart(self.right[pair >> 32], self.left[pair & 0xFFFFFFFF], NEVER), KNOWN_PAIRS)
        self.pair_keys, self.pair_stands = np.full(PAIR_SLOTS, -1, dtype=np.int64), np.zeros(PAIR_SLOTS, dtype=bool)
        self.id_text = [str(i) for i in self.ids]
        self.piece_of = {str(i): piece.replace(SPACE, " ") for i, piece in enumerate(pieces) if i not in self.byte_of}
        self.known = _Known(lambda unit: self._with_text([str(i) for i in self.encode_unit(unit)]), KNOWN_WORDS)

    def _edges(self, k: int, name: str) -> tuple[list[tuple[str, int]], list[tuple[str, int]]]:
        """The edge tokens of piece ``k``; none if merging never makes it."""
        if len(name) == 1:
            return [(name, NEVER)], [(name, NEVER)]
        for cut in range(1, len(name)):
            a, b = self.rank.get(name[:cut], NEVER), self.rank.get(name[cut:], NEVER)
            if max(a, b) < k and self.left[a] and self.left[b] and self._apart(self.right[a], self.left[b], k):
                return [(name, NEVER), *((x, min(r, k)) for x, r in self.left[a])], [(name, NEVER), *((x, min(r, k)) for x, r in self.right[b])]
        return [], []

    def _apart(self, before: list[tuple[str, int]], after: list[tuple[str, int]], until: int) -> bool:
        """Whether no merge before rank ``until`` joins two neighbours across their border.

        Of two equal merges the left one comes first.
        """
        for x, x_gone in before:
            for y, y_gone in after:
                if (joint := self.rank.get(x + y)) is not None and joint < until and joint < x_gone and joint <= y_gone:
                    return False
        return True

    def encode_unit(self, unit: str) -> list[int]:
        """Ids of a run of spaces and the word after it."""
        word = unit.lstrip(" ")
        spaces = len(unit) - len(word)
        body = self._encode_word((SPACE if spaces else "") + word) if word else []
        if spaces and body and body[0] == self.runs.get(1):
            body = body[1:]
        else:
            spaces -= bool(spaces and word)
        return self._spaces(spaces) + body

    def _spaces(self, count: int) -> list[int]:
        """Merge a run of spaces: all its pieces rank alike, so the leftmost pair goes first."""
        size, after = [1] * count, list(range(1, count + 1))
        before = [k - 1 for k in range(count + 1)]
        pairs = [(k, 2) for k in range(count - 1)]
        while pairs:
            at, joint = heappop(pairs)
            other = after[at]
            if not size[at] or other >= count or size[at] + size[other] != joint or joint not in self.runs:
                continue
            size[at], size[other], after[at] = joint, 0, after[other]
            before[after[at]] = at
            for a in (before[at], at):
                if a >= 0 and after[a] < count:
                    heappush(pairs, (a, size[a] + size[after[a]]))
        return [self.runs[n] for n in size if n]

    def _encode_word(self, word: str) -> list[int]:
        last = [-1] * (len(word) + 1)
        stands = self.stands
        for at, (token, size) in self.automaton.iter(word):
            if last[at + 1] < 0:
                before = last[at + 1 - size]
                if before < 0 or stands[before << 32 | token]:
                    last[at + 1] = token
        out: list[int] = []
        at = len(word)
        while at:
            if last[at] < 0:
                out += [self.bytes[b] for b in reversed(word[at - 1].encode())]
                at -= 1
            else:
                out.append(self.ids[last[at]])
                at -= len(self.names[last[at]])
        return out[::-1]

    def _build_steps(self) -> None:
        """Automaton steps as sorted arrays, so that many words can take one step at once."""
        nodes: dict[tuple[int, str], int] = {}
        token = [-1]
        for k, name in enumerate(self.names):
            at = 0
            for char in name if self.left[k] else "":
                if (at, char) not in nodes:
                    nodes[at, char] = len(token)
                    token.append(-1)
                at = nodes[at, char]
            token[at] = k if at else -1
        keys = np.array([node << 21 | ord(char) for node, char in nodes], dtype=np.int64)
        order = np.argsort(keys)
        self.steps, self.step_to = keys[order], np.array(list(nodes.values()))[order]
        self.token_at, self.sizes = np.array(token), np.array([len(n) for n in self.names])

    def _matches(self, chars: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pieces in a text: where each begins, and its token. ``room`` is how far each place is from its word's end."""
        begin, node = np.arange(len(chars)), np.zeros(len(chars), dtype=np.int64)
        begins, tokens, size = [], [], 0
        while len(begin):
            key = node << 21 | chars[begin + size]
            place = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            on = self.steps[place] == key
            begin, node, size = begin[on], self.step_to[place[on]], size + 1
            token = self.token_at[node]
            begins.append(begin[token >= 0])
            tokens.append(token[token >= 0])
            on = room[begin] > size
            begin, node = begin[on], node[on]
        return np.concatenate(begins), np.concatenate(tokens)

    def _pairs_stand(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """``stands`` for many pairs, through a table with one slot per hash."""
        pairs = before << 32 | after
        slots = (pairs * 0x9E3779B1 >> 13) % PAIR_SLOTS
        if (missing := self.pair_keys[slots] != pairs).any():
            out = self.pair_stands[slots]
            fresh, back = np.unique(pairs[missing], return_inverse=True)
            found = np.array([self._apart(self.right[p >> 32], self.left[p & 0xFFFFFFFF], NEVER) for p in fresh.tolist()])
            out[missing] = found[back]
            slots = (fresh * 0x9E3779B1 >> 13) % PAIR_SLOTS
            self.pair_keys[slots] = fresh
            self.pair_stands[slots] = found
            clash = self.pair_keys[slots] != fresh
            self.pair_stands[slots[~clash]] = found[~clash]
            return out
        return self.pair_stands[slots]

    def learn(self, units: list[str]) -> None:
        """Encode new words together: the prefix tables of all of them grow in step."""
        units = [u for u in units if len(u) <= LONG_WORD and u[1:2] != " "]
        if len(units) > WORDS_AT_ONCE:
            self.learn(units[: len(units) // 2])
            units = units[len(units) // 2 :]
        if not units:
            return
        chars = np.frombuffer("".join(units).replace(" ", SPACE).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, units), dtype=np.int64, count=len(units))
        ends = np.cumsum(lengths)
        word = np.repeat(np.arange(len(units)), lengths)
        inside = np.arange(len(chars)) - (ends - lengths)[word]
        begin, token = self._matches(chars, lengths[word] - inside)
        size = self.sizes[token]
        order = np.argsort(((inside[begin] + size) * 64 + 63 - np.minimum(size, 63)).astype(np.uint16), kind="stable")
        begin, token, size = begin[order], token[order], size[order]
        end = begin + size - 1
        step = (inside[end] * 64 + 63 - np.minimum(size, 63)).astype(np.int64)
        bounds = np.flatnonzero(np.concatenate([[True], step[1:] != step[:-1], [True]]))
        last = np.full(len(chars), -1, dtype=np.int64)
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            at = np.flatnonzero(last[end[low:high]] < 0) + low
            first = inside[begin[at]] == 0
            before = np.where(first, -1, last[begin[at] - 1])
            fits = before < 0
            if not fits.all():
                fits[~fits] = self._pairs_stand(before[~fits], token[at][~fits])
            last[end[at[fits]]] = token[at[fits]]
        table, stop = last.tolist(), 0
        sizes, texts, known = self.sizes.tolist(), self.id_text, self.known
        if len(known) + len(units) > KNOWN_WORDS:
            known.clear()
        for unit in units:
            start, stop = stop, stop + len(unit)
            at, ids = stop - 1, []
            while at >= start:
                if (token_here := table[at]) < 0:
                    ids += [str(self.bytes[b]) for b in reversed(unit[at - start].encode())]
                    at -= 1
                else:
                    ids.append(texts[token_here])
                    at -= sizes[token_here]
            ids.reverse()
            known[unit] = self._with_text(ids)

    def _with_text(self, ids: list[str]) -> tuple[str, str]:
        """Ids as one string, and the text that they decode to."""
        try:
            return ",".join(ids), "".join([self.piece_of[i] for i in ids])
        except KeyError:
            return ",".join(ids), b"".join(self.piece_of[i].encode() if i in self.piece_of else bytes([self.byte_of[int(i)]]) for i in ids).decode(errors="replace")

    def encode_words(self, texts: list[str]) -> Iterator[list[tuple[str, str]]]:
        """For each text its words: their ids, joined by commas, and the text decoded from them."""
        parts = [self.units.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        known = self.known
        self.learn(list(set().union(*parts).difference(known)))
        for units in parts:
            yield [known[u] for u in units]

    def encode(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """For each text its ids, joined by commas, and the text decoded from them."""
        for words in self.encode_words(texts):
            yield ",".join([ids for ids, _ in words]), "".join([text for _, text in words])[1:]


@lru_cache(maxsize=2)
def worker_encoder(model: bytes) -> PieceEncoder:
    """Encoders stay in their worker from task to task."""
    return PieceEncoder(model)


def _encode_column(model: bytes, with_ids: bool, text_of: Callable[[pa.RecordBatch], pa.Array]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(model)
        for batch in batches:
            for low in range(0, len(batch), LOT):
                part = batch.slice(low, LOT)
                joined, counts, digests, decoded = [], [], [], []
                for ids, text in encoder.encode(text_of(part).fill_null("").to_pylist()):
                    counts.append(ids.count(",") + 1 if ids else 0)
                    digests.append(hashlib.sha256(ids.encode()).hexdigest())
                    decoded.append(hashlib.sha256(text.encode()).hexdigest())
                    if with_ids and ids:
                        joined.append(ids)
                arrays = [pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())]
                names = ["n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    values = np.fromstring(",".join(joined), dtype=np.int32, sep=",") if joined else np.zeros(0, np.int32)
                    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                    arrays, names = [pa.ListArray.from_arrays(offsets, values), *arrays], ["ids", *names]
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays], ["row", *names])
        encoder.known.clear()  # the worker may stay idle while others need the memory

    return run


def encode_pieces(docs: DataFrame, model_path: str, text_column: str = "text", with_ids: bool = True) -> DataFrame:
    """Encode each text with the SentencePiece BPE model at ``model_path`` and decode it again.

    Returns ``(row, ids, n_tokens, ids_sha256, decoded_sha256)``: ``row`` holds all
    columns of ``docs``, and the digests cover the comma-joined ids and the decoded
    text. ``with_ids=False`` leaves out ``ids``. Null texts count as empty and have no
    ids. The driver reads the model and ships it with the job.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    frame, text_of = rows_with_text(ready(docs), text_column)
    out = frame.select("row", F.expr("cast(null as array<int>)").alias("ids"), F.lit(0).cast("long").alias("n_tokens"), F.lit("").alias("ids_sha256"), F.lit("").alias("decoded_sha256"))
    return frame.mapInArrow(_encode_column(model, with_ids, text_of), (out if with_ids else out.drop("ids")).schema)
