"""Join documents whose sets of word n-grams overlap, by a blocked sparse matrix product.

Documents are the rows and n-grams the columns of a 0/1 matrix; the product of
the matrix with its transpose counts the n-grams that two documents share. Two
documents link when that count reaches the bound that their sizes set. Only small
blocks of the product can hold such counts, and only those are computed:

1. Equal sets are collapsed to the one with the smallest id.
2. If two sets of sizes ``a`` and ``b`` link, they differ in at most
   ``(a + b) (100 - p) / (100 + p)`` n-grams. Cut the range of n-gram hashes into
   more pieces than that, and one piece at least is the same in both. So each set
   is filed under the hash of each piece, and sets that share a file form a family.
   A few of the files tie near copies to groups first. In the others a group counts as
   one set, so near copies do not report each other again from every partition.
3. For each family, overlap counts are accumulated over blocks of columns, and
   pairs below their bound are dropped. A large family is cut into parts; after
   the product within parts, the first document of each component found meets the other
   parts. Of the rest, only those outside the family's largest component still have to.

No pair of documents is ever a row of a table. From a similarity of 90 % on, no link
is lost. Below, pieces would be so many and small that documents with a common passage
meet. There, sets of 60 n-grams or more are filed under bands of min-hashes instead, and
a link of two such sets is lost with a chance of less than one in a million.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import connected_components, ready, saved, stored
from candlewick.llm.text_arrays import mix, shingle_sets, slices

PART_ROWS = 2048
PART_GRAMS = 2_000_000
COLUMNS = 2048
FEW = 8
EXACT_PERCENT = 90
BANDED_GRAMS = 60
EARLY = 8
_SALT = np.uint64(0xA0761D6478BD642F)


def _set_rows(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Size of each document's n-gram set and two hashes that name the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, one, two = (np.zeros(len(batch), dtype=kind) for kind in (np.int64, np.uint64, np.uint64))
            for texts in slices(batch.column(1)):
                grams, bounds = shingle_sets(texts, n)
                at = slice(texts.first, texts.first + len(bounds) - 1)
                size[at] = np.diff(bounds)
                for out, salt in ((one, _SALT), (two, ~_SALT)):
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams ^ salt))])
                    out[at] = sums[bounds[1:]] - sums[bounds[:-1]]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size), pa.array(one.view(np.int64)), pa.array(two.view(np.int64))], ["id", "n_shingles", "one", "two"])

    return run


def size_classes(percent: int, largest: int) -> list[tuple[int, int, int, int]]:
    """``(smallest, largest, pieces, spare)`` per size class.

    Every linked pair lies together in the class of its smaller set. Pieces of one
    n-gram or none say little, so ``spare`` more pieces are cut than needed, and a
    set with no more than ``spare`` such pieces is not filed under them.
    """
    classes, low = [], 1
    while low <= largest:
        high = max(low, int(low * 1.25))
        top = high * 100 // percent
        pieces = (high + top) * (100 - percent) // (100 + percent) + 1
        if pieces > 1:
            rate = low / pieces
            spare = 1 + int(np.ceil(1.2 * pieces * np.exp(-rate) * (1 + rate))) if low >= 40 else 1
            classes.append((low, top, pieces + spare, spare))
        low = high + 1
    return classes


def _file_keys(grams: np.ndarray, classes: list[tuple[int, int, int, int]]) -> np.ndarray:
    """Hashes of the pieces under which one set is filed."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams ^ _SALT))])
    keys = []
    for low, top, pieces, spare in classes:
        if low <= len(grams) <= top:
            piece = ((grams >> np.uint64(32)) * np.uint64(pieces)) >> np.uint64(32)
            cuts = np.searchsorted(piece, np.arange(pieces + 1, dtype=np.uint64))
            key = mix(sums[cuts[1:]] - sums[cuts[:-1]] + np.arange(pieces, dtype=np.uint64) * _SALT + np.uint64(low))
            strong = np.diff(cuts) > (1 if low >= 40 else 0)
            keys.append(key[strong] if pieces - strong.sum() <= spare else key)
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def band_shape(percent: int) -> tuple[int, int]:
    """Number of bands and of min-hashes in each.

    Two sets agree on a min-hash as often as they are similar. Sets that are just similar
    enough to link agree on about every sixth band, and on none with a chance of less than
    one in a million.
    """
    depth = max(1, round(np.log(0.17) / np.log(percent / 100)))
    return int(np.ceil(14 / -np.log1p(-((percent / 100) ** depth)))), depth


def band_keys(grams: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the bands of min-hashes of some sets, none of them empty: one row per band, one column per set."""
    bands, depth = band_shape(percent)
    salts = mix(np.arange(1, 2 * bands * depth + 1, dtype=np.uint64) * _SALT).astype(np.uint32).reshape(bands, depth, 2)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    keys = np.repeat(np.arange(bands, dtype=np.uint64)[:, None], len(bounds) - 1, axis=1)
    for band in range(bands):
        for flip, factor in salts[band]:
            keys[band] = mix(keys[band] * _SALT + np.minimum.reduceat((short ^ flip) * (factor | np.uint32(1)), bounds[:-1]))
    return keys


def _first_of_run(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows sorted by key and id, whether each begins its key's run, and the run's first id."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    begins = np.ones(len(keys), dtype=bool)
    begins[1:] = keys[1:] != keys[:-1]
    return keys, ids, begins, ids[np.flatnonzero(begins)][np.cumsum(begins) - 1] if len(ids) else ids


def _stars(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Distinct pairs of an id and another id that leads its run."""
    apart = ids != first
    return np.unique(np.stack([ids[apart], first[apart]], axis=1), axis=0)


def _filed(n: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """File documents under their pieces; each batch sends one row per piece.

    Documents that meet within a batch are tied by a row each under their leader's
    own key, so a piece that very many documents share sends few rows. Such keys are
    among the early ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes: list[tuple[int, int, int, int]] = []
        reach = 0  # the largest set that has a class of its own
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for texts in slices(batch.column(1)):
                grams, bounds = shingle_sets(texts, n)
                if (largest := int(np.diff(bounds).max())) > reach:
                    reach = 2 * largest
                    classes = [c for c in size_classes(percent, reach) if percent >= EXACT_PERCENT or c[0] < BANDED_GRAMS]
                for i in range(len(bounds) - 1):
                    own = _file_keys(grams[bounds[i] : bounds[i + 1]], classes)
                    keys.append(own)
                    owners.append(np.full(len(own), ids[texts.first + i], dtype=np.int64))
                sizes = np.diff(bounds)
                if percent < EXACT_PERCENT and (large := sizes >= BANDED_GRAMS).any():
                    banded = band_keys(grams[np.repeat(large, sizes)], np.concatenate([[0], np.cumsum(sizes[large])]), percent)
                    keys.append(banded.reshape(-1))
                    owners.append(np.tile(ids[texts.first : texts.first + len(sizes)][large], len(banded)))
            key, owner, begins, first = _first_of_run(np.concatenate(keys), np.concatenate(owners))
            stars = _stars(owner, first)
            ties = np.concatenate([stars, np.stack([stars[:, 1]] * 2, axis=1)])
            key = np.concatenate([key[begins], mix(ties[:, 1].astype(np.uint64) * _SALT + np.uint64(1)) * np.uint64(EARLY)])
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(np.concatenate([owner[begins], ties[:, 0]]))], ["key", "id"])

    return run


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of each document and the smallest id under the same key, from rows sorted by both.

    Only the last key and its first id are carried from batch to batch.
    """
    last, leader = None, 0
    for batch in batches:
        key, ids = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        if not len(key):
            continue
        begins = np.concatenate([[key[0] != last], key[1:] != key[:-1]])
        leads = np.where(begins[0], ids[0], leader), ids[np.flatnonzero(begins[1:]) + 1]
        first = np.concatenate([[leads[0]], leads[1]])[np.cumsum(begins) - begins[0]]
        last, leader = key[-1], first[-1]
        stars = _stars(ids, first)
        yield pa.RecordBatch.from_arrays([pa.array(stars[:, 0]), pa.array(stars[:, 1])], ["a", "b"])


def _families(keys: DataFrame) -> DataFrame:
    """``(id, family)`` of the documents that keys (key, id) lead from one to another.

    Near copies share most of their keys. The early ones, an eighth of all, tie them to
    groups; under the other keys each document goes by its group's id, and only links
    between groups are left to report.
    """

    def met(rows: DataFrame) -> DataFrame:
        return connected_components(rows.repartition("key").sortWithinPartitions("key", "id"), _meetings)

    early = F.col("key") % EARLY == 0
    groups = met(keys.where(early)).toDF("id", "team")
    others = keys.where(~early).join(groups, "id", "left").select("key", F.coalesce("team", "id").alias("id"))
    wider = met(others).toDF("team", "family")
    grouped = groups.join(wider, "team", "left").select("id", F.coalesce("family", "team").alias("family"))
    return grouped.unionByName(wider.toDF("id", "family").join(groups, "id", "left_anti"))


def overlap_links(sets: list[np.ndarray], movers: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs between ``movers`` (row numbers) and all rows.

    Overlap counts add up over blocks of columns; pairs below the bound that
    their sizes set are dropped.
    """
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    place = np.full(len(sets), -1)
    place[movers] = np.arange(len(movers))
    overlap = np.zeros((len(movers), len(sets)), dtype=np.float32)

    # Columns with few entries: add up their pairs. Each shift pairs an entry with a later one of its column.
    few = count[column] <= FEW
    r, c = row[few], column[few]
    for shift in range(FEW):
        a, b = r[: len(r) - shift], r[shift:]
        same = c[: len(c) - shift] == c[shift:]
        for one, two in ((a[same], b[same]), (b[same], a[same]))[: 1 + (shift > 0)]:
            moves = place[one] >= 0
            np.add.at(overlap.reshape(-1), place[one[moves]] * len(sets) + two[moves], 1)

    # The others: multiply dense blocks of columns.
    row, column = row[~few], (np.cumsum(count > FEW) - 1)[column[~few]]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, (low, low + COLUMNS))
        block = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - low)), dtype=np.float32)
        block[row[a:b], column[a:b] - low] = 1
        overlap += block[movers] @ block.T
    bound = percent * (sizes[movers][:, None] + sizes[None, :])
    a, b = np.nonzero((100 + percent) * overlap.astype(np.int64) >= bound)
    return movers[a], b


def _product(n: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """Component of each document within one part of a family."""

    def run(part: pa.Table) -> pa.Table:
        part = part.combine_chunks()
        ids = part.column("id").to_numpy()
        sets: list[np.ndarray] = []
        for chunk in part.column("text").chunks:
            for texts in slices(chunk):
                grams, bounds = shingle_sets(texts, n)
                sets += [grams[bounds[i] : bounds[i + 1]] for i in range(len(bounds) - 1)]
        a, b = overlap_links(sets, np.flatnonzero(part.column("mover").to_numpy()), percent)
        root = ids.copy()
        while True:
            before = root.copy()
            np.minimum.at(root, a, before[b])
            np.minimum.at(root, b, before[a])
            if (root == before).all():
                return pa.table({"id": ids, "root": root})

    return run


def _meet(texts: DataFrame, residents: DataFrame, movers: DataFrame, product: Callable) -> DataFrame:
    """Links between ``movers`` (id, family, parts) and all ``residents`` (id, family, part) of their families."""
    lots = movers.groupBy("family").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("lots"))
    moving = (
        movers.join(lots, "family")
        .select("id", "family", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.pmod(F.xxhash64("id"), "lots").cast("int").alias("lot"), F.lit(True).alias("mover"))
    )
    staying = residents.join(lots, "family").select("id", "family", "part", F.explode(F.sequence(F.lit(0), F.col("lots") - 1)).alias("lot"), F.lit(False).alias("mover"))
    rows = texts.join(moving.unionByName(staying), "id")
    return rows.groupBy("family", "part", "lot").applyInArrow(product, "id long, root long")


def ngram_components(docs: DataFrame, n: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents whose n-gram sets overlap by ``percent`` or more (Jaccard).

    Returns ``(id, n_shingles, component)``, one row for each row of ``docs``:
    the set's size and the smallest id that links lead to, its own included. Ids
    are whole numbers. Texts that are null or have no word link with nothing; a
    text of fewer than ``n`` words has one n-gram, its whole sequence. Rows with
    the same id count as one document; a row without an id stays alone, with a null
    component.
    """
    texts = ready(docs).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sets = saved(texts.mapInArrow(_set_rows(n), "id long, n_shingles long, one long, two long"))
    name = ["n_shingles", "one", "two"]
    leaders = sets.where("n_shingles > 0 and id is not null").groupBy(*name).agg(F.min("id").alias("leader"))

    families = _families(stored(texts.where("id is not null and text is not null").mapInArrow(_filed(n, percent), "key long, id long")))
    members = leaders.groupBy(F.col("leader").alias("id")).agg(F.max("n_shingles").alias("size")).join(families, "id")
    widths = members.groupBy("family").agg(F.greatest(F.ceil(F.count("*") / PART_ROWS), F.ceil(F.sum("size") / PART_GRAMS)).cast("int").alias("parts"), F.count("*").alias("rows")).where("rows > 1")
    members = saved(members.join(widths, "family").select("id", "family", "parts", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part")))

    product = _product(n, percent)
    inside = stored(texts.join(members.select("id", "family", "part", F.lit(True).alias("mover")), "id"))
    texts = inside.select("id", "text")
    links = stored(inside.groupBy("family", "part").applyInArrow(product, "id long, root long"))
    if not (wide := members.where("parts > 1")).isEmpty():
        roots = saved(links.select(F.col("root").alias("id")).distinct())
        heads, others = wide.join(roots, "id"), wide.join(roots, "id", "left_anti")
        links = links.unionByName(stored(_meet(texts, wide, heads, product)))
        found = connected_components(links).toDF("id", "component")
        placed = saved(wide.join(found, "id", "left").withColumn("component", F.coalesce("component", "id")))
        largest = placed.groupBy("family", "component").count().groupBy("family").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
        apart = placed.join(largest, "family").where("component <> largest").join(roots, "id", "left_anti")
        links = connected_components(links.unionByName(stored(_meet(texts, others, apart, product)))).toDF("id", "root")
    labels = leaders.join(links.toDF("leader", "root"), "leader", "left").select(*name, F.coalesce("root", "leader").alias("component"))
    return sets.join(labels, name, "left").select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component"))


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each group that ``ngram_components`` finds."""
    found = ngram_components(docs, n, percent, id_column, text_column)
    return docs.join(found.where("component <> id").select(F.col("id").alias(id_column)).distinct(), id_column, "left_anti").select(*docs.columns)
