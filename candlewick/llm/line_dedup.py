"""Drop lines that many documents repeat, with levelled sorted runs of line hashes.

Licence texts, menus and footers come back in very many documents. Each batch of
documents adds a run: its long lines' hashes, sorted, with the number of documents that
have the line and the last of them. Two runs of one level are merged into one of the next,
so few are left however many batches came. What the runs know of a line then decides which
documents lose it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from xxhash import xxh3_128_digest

from candlewick.llm.common import discard, ready, shared_folder, stored

BLANK = " \t\n\v\f\r"
BUCKETS = 32
KEYS_AT_ONCE = 100_000


def line_hashes(text: str, least_chars: int) -> list[bytes | None]:
    """A hash for each line, without blanks at its ends and A-Z in lower case; none for short lines."""
    keys = (line.strip(BLANK) for line in text.split("\n"))
    return [xxh3_128_digest(key.encode().lower()) if len(key) >= least_chars else None for key in keys]


def _keyed(least_chars: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row for each long line that a document has."""

    def rows(keys: list[bytes], ids: list[int | None]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(ids, pa.int64())], ["line", "id"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[bytes] = []
        ids: list[int | None] = []
        for batch in batches:
            for one, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = set(line_hashes(text.as_py() or "", least_chars)) - {None}
                keys += own
                ids += [one] * len(own)
                if len(keys) >= KEYS_AT_ONCE:
                    yield rows(keys, ids)
                    keys, ids = [], []
        yield rows(keys, ids)

    return run


class LineRuns:
    """Sorted runs of line hashes, as tables that are bucketed and sorted by the hash.

    Runs of one level hold equally many batches, and two of them make one of the next
    level. Their buckets match, so merging them shuffles nothing.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.levels: dict[int, str] = {}

    def add(self, lines: DataFrame) -> None:
        """Add a batch's ``(line, id)`` rows as a run, and merge runs where a level has two."""
        run = lines.groupBy("line").agg(F.count("*").alias("documents"), F.max("id").alias("last"))
        # Each bucket goes to one task whole, so it becomes one file
        name, level = self._write(run.repartitionById(BUCKETS, F.pmod(F.hash("line"), F.lit(BUCKETS)))), 0
        while level in self.levels:
            name = self._merge(self.levels.pop(level), name)
            level += 1
        self.levels[level] = name

    def _write(self, run: DataFrame) -> str:
        name = f"line_run_{uuid4().hex}"
        run.write.bucketBy(BUCKETS, "line").sortBy("line").option("path", self._path(name)).saveAsTable(name)
        return name

    def _path(self, name: str) -> str:
        return f"{shared_folder(self.spark)}/{name}"

    def _merge(self, one: str, two: str) -> str:
        a, b = (self.spark.table(name).toDF("line", f"documents_{k}", f"last_{k}") for k, name in enumerate((one, two)))
        documents = F.coalesce("documents_0", F.lit(0)) + F.coalesce("documents_1", F.lit(0))
        merged = a.join(b, "line", "full_outer").select("line", documents.alias("documents"), F.greatest("last_0", "last_1").alias("last"))
        name = self._write(merged)
        for old in (one, two):
            self.spark.sql(f"DROP TABLE {old}")
            discard(self.spark, self._path(old))
        return name

    def lines(self) -> DataFrame:
        """All lines added so far: ``(line, documents, last)``. Merges what runs are left."""
        top = max(self.levels)
        self.levels = {top: reduce(self._merge, (self.levels[level] for level in sorted(self.levels)))}
        return self.spark.table(self.levels[top])


def _cleaned(least_chars: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document without the lines whose hashes it was given."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, total, dropped = [], [], []
            for value, marks in zip(batch.column(1), batch.column(2), strict=True):
                text = value.as_py() or ""
                count = total_lines = text.count("\n") + 1
                if marks.is_valid:
                    repeated = set(marks.as_py())
                    kept = [line for line, key in zip(text.split("\n"), line_hashes(text, least_chars), strict=True) if key not in repeated]
                    text, count = "\n".join(kept), len(kept)
                texts.append(text)
                total.append(total_lines)
                dropped.append(total_lines - count)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(total, pa.int64()), pa.array(dropped, pa.int64())], ["row", "kept", "n_lines", "n_dropped"])

    return run


def drop_repeated_lines(docs: DataFrame, least_chars: int = 40, least_documents: int = 5, batches: int = 8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep lines that ``least_documents`` or more share only in the document with the largest id.

    Lines count as equal without the blanks at their ends and with A-Z in lower case; those
    of fewer than ``least_chars`` characters always stay. Returns ``(row, kept, n_lines,
    n_dropped)``, one row for each row of ``docs``: ``row`` holds all its columns, whatever
    their names, ``kept`` the lines that stay, and ``n_lines`` counts those before. A null text
    is one empty line. Ids are whole numbers. Each row counts as a document; if several
    share the largest id, all of them keep the line. A row without an id loses no line.

    The documents go through the runs in ``batches``. Only hashes are stored and sorted; the
    texts are shuffled once, to meet the hashes that they lose.
    """
    texts = ready(docs).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    keyed = texts.where("text is not null").mapInArrow(_keyed(least_chars), "line binary, id long")
    keyed = stored(keyed.withColumn("lot", F.pmod(F.xxhash64("id"), F.lit(batches)).cast("int")), "lot")
    runs = LineRuns(docs.sparkSession)
    for lot in range(batches):
        runs.add(keyed.where(F.col("lot") == lot))
    repeated = stored(runs.lines().where(F.col("documents") >= least_documents).select("line", "last"))
    losing = keyed.join(repeated, "line").where("id <> last").groupBy("id").agg(F.collect_set("line").alias("losing"))

    whole = docs.select(F.struct("*").alias("row"), F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    marked = whole.join(losing, "id", "left").select("row", "text", "losing")
    fields = [marked.schema["row"], StructField("kept", StringType()), StructField("n_lines", LongType()), StructField("n_dropped", LongType())]
    return marked.mapInArrow(_cleaned(least_chars), StructType(fields))
