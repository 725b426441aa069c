"""What several operators share: saved frames, workers that find this package, and connected components."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

FOREST_ROWS = 1 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ready(frame: DataFrame) -> DataFrame:
    """The same frame, once its Python workers can import this package.

    Workers on this machine, or on a cluster where the package lies at the same
    path, find it through ``PYTHONPATH``; elsewhere ship it with ``--py-files``.
    """
    home, environment = str(Path(__file__).parents[2]), frame.sparkSession.sparkContext.environment
    if home not in (paths := environment.get("PYTHONPATH", "")).split(":"):
        environment["PYTHONPATH"] = f"{home}:{paths}".rstrip(":")
    return frame


def rows_with_text(docs: DataFrame, text_column: str) -> tuple[DataFrame, Callable[[pa.RecordBatch], pa.Array]]:
    """All columns of a frame as one, ``row``, and how a Python worker finds the texts in a batch of them.

    Texts are the most of a batch, so they are sent once, within their rows. Only texts
    that must be cast first come beside them as well.
    """
    row = F.struct(*docs.columns).alias("row")
    if text_column in docs.columns and docs.schema[text_column].dataType == StringType():
        place = docs.columns.index(text_column)
        return docs.select(row), lambda batch: batch.column(0).field(place)
    return docs.select(row, F.col(text_column).cast("string").alias("text")), lambda batch: batch.column(1)


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share.

    It comes from ``spark.checkpoint.dir``; a local session without one gets a folder
    of its own.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoint-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def saved(frame: DataFrame) -> DataFrame:
    """Write a frame to the checkpoint folder and go on from the copy; Spark removes it once unused."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove what is shuffled for a step once it ends, so the disk holds the shuffles of one at a time."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Write a frame as Parquet under the checkpoint folder and read it back."""
    spark = frame.sparkSession
    path = f"{shared_folder(spark)}/{uuid4().hex}"
    with _shuffles_removed(spark):
        frame.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(frame.schema).parquet(path)


def stored_by(frame: DataFrame, column: str) -> DataFrame:
    """Write a frame in buckets of a column, as a table, so that joins by it never shuffle the frame again."""
    spark = frame.sparkSession
    name, buckets = f"stored_{uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = frame.repartition(buckets, column).write.bucketBy(buckets, column)
    with _shuffles_removed(spark):
        writer.option("compression", "zstd").option("path", f"{shared_folder(spark)}/{name}").saveAsTable(name)
    return spark.table(name)


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run wrote and nothing reads any more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All vertices of some edges, and the smallest vertex that each reaches through them."""
    vertices, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, two = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(vertices))
    while len(one):
        least = np.minimum(root[one], root[two])
        np.minimum.at(root, root[one], least)
        np.minimum.at(root, root[two], least)
        while (root[root] != root).any():
            root = root[root]
        open_ = root[one] != root[two]
        one, two = one[open_], two[open_]
    return vertices, vertices[root]


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of one partition by stars: each vertex with the smallest one it reaches.

    Edges are reduced as they come in, so memory follows the vertices of the partition.
    """
    a = b = np.zeros(0, dtype=np.int64)
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    rows = 0

    def reduced() -> tuple[np.ndarray, np.ndarray]:
        vertices, roots = _roots(*(np.concatenate(side) for side in zip((a, b), *waiting, strict=True)))
        apart = vertices != roots
        return vertices[apart], roots[apart]

    for batch in batches:
        waiting.append(tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns))
        rows += len(batch)
        if rows > max(FOREST_ROWS, len(a)):
            a, b = reduced()
            waiting, rows = [], 0
    a, b = reduced()
    for low in range(0, len(a), FOREST_ROWS):
        yield pa.RecordBatch.from_arrays([pa.array(a[low : low + FOREST_ROWS]), pa.array(b[low : low + FOREST_ROWS])], ["a", "b"])


def connected_components(edges: DataFrame, find: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] | None = None) -> DataFrame:
    """Smallest vertex reachable from each vertex: ``(vertex, component)``.

    ``edges`` has two columns of whole numbers; with ``find``, they are what it yields from
    each partition of ``edges``, in the same Python worker that reduces them. Each partition turns its edges into stars
    around their smallest vertices before anything is shuffled. A round then deals the
    stars by their outer vertex, joins those that meet in a partition, and lets each vertex
    skip from its centre to that centre's own. It ends when no centre has one and no vertex
    has two. Stars are dealt by their outer ends, so a hub with very many neighbours is spread over all
    partitions, and neighbours are never gathered in one row.
    """
    kind = "a long, b long"
    if find is None:
        stars = ready(edges.toDF("a", "b").where("a <> b")).mapInArrow(_forest, kind)
    else:
        stars = ready(edges).mapInArrow(lambda batches: _forest(find(batches)), kind)
    while True:
        met = stored(stars.repartition("a").mapInArrow(_forest, kind))
        centres = met.groupBy("a").agg(F.min("b").alias("onward"), F.max("b").alias("last")).toDF("b", "onward", "last")
        moved = saved(met.join(centres, "b", "left").select("a", F.coalesce("onward", "b").alias("b"), F.col("onward").isNotNull().alias("skipped")))
        if moved.where("skipped").isEmpty() and centres.where("onward <> last").isEmpty():
            break
        stars = moved.select("a", "b")
    found = moved.groupBy("a").agg(F.min("b").alias("component"))
    return found.unionByName(moved.select(F.col("b").alias("a"), F.col("b").alias("component")).distinct()).toDF("vertex", "component")
