"""Compress vectors into short codes: each part of a vector becomes its nearest codebook entry.

The codebooks come from Lloyd's algorithm. Parts live with the entry that they belong
to: rows are dealt by part position, entry and a salt, so an entry that holds a third of all
parts is spread over many tasks. Each round, owners add up their resident parts, the sums
make new codebooks, and only the parts whose nearest entry has changed move to new owners.
All arithmetic is on whole numbers, so results do not depend on how rows are dealt.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from candlewick.llm.common import ready, stored

STEPS = 256
LARGEST = 1 << 24
ROWS = 4096
OWNER = ("position", "entry", "salt")


class VectorCodes(NamedTuple):
    """``rows``: ``(id, label, code, error)`` per vector; ``codebooks``: whole numbers by part, entry and place."""

    rows: DataFrame
    codebooks: list[np.ndarray]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part (of equal ones the first) and its squared distance."""
    best, least = np.zeros(len(parts), dtype=np.int64), np.full(len(parts), np.iinfo(np.int64).max)
    for k, entry in enumerate(entries):
        distance = ((parts - entry) ** 2).sum(axis=1)
        closer = distance < least
        best[closer], least[closer] = k, distance[closer]
    return best, least


def _vectors(column: pa.Array) -> np.ndarray:
    """Vectors of one length as a matrix of whole numbers."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * STEPS).astype(np.int64).reshape(len(column), -1)


def _parts(column: pa.Array) -> np.ndarray:
    """The parts of rows that share a position."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<i4").astype(np.int64).reshape(len(column), -1)


def _settled(codebooks: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut vectors into parts, each with its first entry. Only a vector's first part carries its id and label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = TaskContext.get().partitionId() << 40
        for whole in batches:
            for low in range(0, len(whole), ROWS):
                batch = whole.slice(low, ROWS)
                row = pa.array(np.arange(count, count + len(batch)))
                count += len(batch)
                matrix = _vectors(batch.column(2))
                cuts = np.cumsum([0] + [entries.shape[1] for entries in codebooks])
                for position, entries in enumerate(codebooks):
                    parts = np.ascontiguousarray(matrix[:, cuts[position] : cuts[position + 1]])
                    entry, _ = nearest(parts, entries)
                    named = [c if position == 0 else pa.nulls(len(batch), c.type) for c in batch.columns[:2]]
                    packed = pa.array([p.tobytes() for p in parts.astype("<i4")], pa.binary())
                    columns = [row, *named, pa.array(np.full(len(batch), position, dtype=np.int32)), pa.array(entry.astype(np.int32)), packed]
                    yield pa.RecordBatch.from_arrays(columns, ["row", "id", "label", "position", "entry", "part"])

    return run


def _by_position(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    positions = batch.column("position").to_numpy(zero_copy_only=False)
    for position in np.unique(positions).tolist():
        yield position, batch.take(pa.array(np.flatnonzero(positions == position)))


def _sums(codebooks: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What the owners in one partition add up: the members of each entry, and their sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = [np.zeros(len(entries), dtype=np.int64) for entries in codebooks]
        total = [np.zeros(entries.shape, dtype=np.int64) for entries in codebooks]
        for whole in batches:
            for position, batch in _by_position(whole):
                entry = batch.column("entry").to_numpy()
                count[position] += np.bincount(entry, minlength=len(count[position]))
                np.add.at(total[position], entry, _parts(batch.column("part")))
        for position, members in enumerate(count):
            used = np.flatnonzero(members)
            sums = pa.array(total[position][used].tolist(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), position)), pa.array(used), pa.array(members[used]), sums], ["position", "entry", "members", "sums"])

    return run


def _updated(members: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks whose entries are their members' means, rounded down; unused ones stay."""
    found = members.select("position", "entry", "part").mapInArrow(_sums(codebooks), "position long, entry long, members long, sums array<long>")
    places = found.select("position", "entry", "members", F.posexplode("sums").alias("place", "total"))
    means = places.groupBy("position", "entry", "place").agg(F.sum("members").alias("members"), F.sum("total").alias("total"))
    new = [entries.copy() for entries in codebooks]
    for position, entry, place, count, total in means.collect():  # as many rows as the codebooks have numbers
        new[position][entry, place] = total // count
    return new


def _moved(codebooks: list[np.ndarray], move: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Members that change their entry, with the new one, or else those that stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for position, batch in _by_position(whole):
                entry, _ = nearest(_parts(batch.column("part")), codebooks[position])
                wanted = (entry != batch.column("entry").to_numpy()) == move
                batch = batch.set_column(batch.schema.get_field_index("entry"), "entry", pa.array(entry.astype(np.int32)))
                yield batch.filter(pa.array(wanted))

    return run


def _coded(codebooks: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each part's final entry and its squared distance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for position, batch in _by_position(whole):
                entry, distance = nearest(_parts(batch.column("part")), codebooks[position])
                columns = [*(batch.column(name) for name in ("row", "id", "label", "position")), pa.array(entry.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "id", "label", "position", "entry", "distance"])

    return run


def encode_vectors(rows: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> VectorCodes:
    """Codebooks for ``parts`` equal parts of the vectors, and each vector's code.

    Components are counted in steps of 1/256, rounded down. A part's codebook starts as that part of
    the ``entries`` vectors with the smallest ids. A code has two hex digits for each part: the number
    of its nearest entry. ``error`` is the squared distance between a vector and what its code says.

    Vectors that are null, empty, or hold a null, non-finite or very large component (65,536 or more, whose
    squares would not fit the sums) have no row, nor have those that are not as long as the
    one with the smallest id. Each row is coded for itself, also if several share an id. ``parts`` may
    not exceed the vectors' length; if it does not divide it, some parts are longer by one.
    """
    fits = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / STEPS))
    kept = ready(rows).where(F.size(vector_column) > 0).where(fits).select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"))

    def smallest() -> list[list[float]]:
        return [r.vector for r in kept.where("id is not null").orderBy("id", "vector").limit(entries).collect()]

    seeds = smallest()
    length = len(seeds[0]) if seeds else parts
    kept = kept.where(F.size("vector") == length)
    if any(len(seed) != length for seed in seeds):
        seeds = smallest()
    matrix = np.floor(np.array(seeds, dtype=np.float64).reshape(-1, length) * STEPS).astype(np.int64)
    codebooks = np.split(matrix, [k * length // parts for k in range(1, parts)], axis=1)

    whole = StructField("row", LongType()), StructField("id", LongType()), StructField("label", kept.schema["label"].dataType)
    place = StructField("position", IntegerType()), StructField("entry", IntegerType())
    state = StructType([*whole, *place, StructField("part", BinaryType())])
    salt = F.pmod(F.xxhash64("row"), F.lit(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))).alias("salt")

    def dealt(frame: DataFrame) -> DataFrame:
        return frame.select("*", salt).repartition(*OWNER).drop("salt")

    members = stored(dealt(kept.mapInArrow(_settled(codebooks), state)))
    for left in reversed(range(rounds)):
        codebooks = _updated(members, codebooks)
        if left:
            members = stored(members.mapInArrow(_moved(codebooks, False), state).unionByName(dealt(members.mapInArrow(_moved(codebooks, True), state))))
    coded = members.mapInArrow(_coded(codebooks), StructType([*whole, *place, StructField("distance", LongType())]))
    digits = F.transform(F.array_sort(F.collect_list(F.struct("position", "entry"))), lambda p: F.lower(F.lpad(F.hex(p["entry"]), 2, "0")))
    found = coded.groupBy("row").agg(F.max("id").alias("id"), F.max("label").alias("label"), F.concat_ws("", digits).alias("code"), F.sum("distance").alias("error"))
    return VectorCodes(found.drop("row"), codebooks)
