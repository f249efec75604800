"""Near-duplicate documents by bottom-k sketches, confirmed on their full shingle sets.

1. Every text becomes the set of its distinct word shingles, hashed with one function.
   Documents with equal sets form a class and go on as one.
2. The smallest hashes of a set are its sketch.  Inverted lists over runs of retained
   values bring together documents that share such a run.  Their similarity is estimated
   by the sketch of their union: every member of a list is compared with its first, and
   where that leaves a list in several groups, all its members with each other, in
   blocks.  What stays linked forms rough groups.
3. Inside a rough group all links are decided by the sizes of the intersections of the full
   sets.  A group too large for one task is cut into blocks: blocks are linked
   through a few central documents first, and only documents that this leaves apart are
   compared with all others.

Two sets that share 85 % of their union also share a run of retained values, and are
estimated as similar, with a probability above 0.999999 each; at 80 % it is above 0.99997.
Sets that fit in the sketch always share a run at these thresholds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.common import TEXT_ROWS, read_table, staged
from starmart.llm.components import connected_components

SHINGLE_WORDS = 5
# Smallest hashes kept of each set, and how many neighbours in their order form a run.
SKETCH = 34
RUN = 3
# Sets of so few shingles also have runs of two: one shingle more can part four others in
# the middle, at a similarity of 80 %.
FEW = 5
# Estimated similarity below which two sets are not looked at; the estimate falls this low
# for fewer than one pair in a million at 85 % and one in 40,000 at 80 %.
LEAST_ESTIMATE = 0.5
# Members of an inverted list are compared in pairs of blocks of this size.
LIST_BLOCK = 512
# Documents of a rough group that one task compares with each other.
BLOCK = 2048
CENTRAL = 16

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_RANDOM = np.random.default_rng(20)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACES = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word, with A to Z in lower case, in text order."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    letter = ~_SPACE[raw]
    if not letter.any():
        return np.zeros(0, np.uint64)
    first = letter & np.append(True, ~letter[:-1])
    starts = np.flatnonzero(first[letter])
    kept = raw[letter]
    place = np.arange(len(kept)) - np.repeat(starts, np.diff(np.append(starts, len(kept))))
    # Long words repeat the places, turned by how often they have been used.
    values = _BYTE_VALUES[kept] * _PLACES[place & 63]
    if place.max() > 63:
        values = _mixed(values + (place >> 6).astype(np.uint64))
    return _mixed(np.add.reduceat(values, starts))


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is one run."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    length = min(words, len(hashes))
    runs = np.full(len(hashes) - length + 1, length, np.uint64)
    for k in range(length):
        runs = runs + hashes[k : k + len(runs)] * _PLACES[k]
    return np.unique(_mixed(runs))


def _describe(texts: DataFrame, words: int) -> DataFrame:
    """Size, key and sketch of each document's shingle set."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, sketches = [], [], []
            for text in batch["text"]:
                found = shingle_set(text.as_py(), words)
                sizes.append(len(found))
                keys.append(hashlib.blake2b(found, digest_size=16).digest())
                sketches.append((found[:SKETCH] >> np.uint64(32)).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(sketches, pa.binary()),
                ],
                ["id", "size", "key", "sketch"],
            )

    return texts.mapInArrow(describe, "id long, size long, key binary, sketch binary")


def _inverted_lists(classes: DataFrame) -> DataFrame:
    """``run`` and ``id`` for each run of neighbours in a sketch."""

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = [np.zeros(0, np.uint64)], []
            for sketch in batch["sketch"]:
                values = np.frombuffer(sketch.as_py(), "<u4").astype(np.uint64)
                counts.append(0)
                for length in (2, RUN) if RUN <= len(values) <= FEW else (min(RUN, len(values)),):
                    run = np.full(len(values) - length + 1, length, np.uint64)
                    for k in range(length):
                        run = run + values[k : k + len(run)] * _PLACES[k]
                    keys.append(_mixed(run))
                    counts[-1] += len(run)
            owners = np.repeat(np.arange(batch.num_rows), counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), batch["id"].take(pa.array(owners))],
                ["run", "id"],
            )

    return classes.select("id", "sketch").mapInArrow(runs, "run long, id long")


def _padded(sketches: list[bytes]) -> np.ndarray:
    """One sketch a row, filled up with -1."""
    rows = np.full((len(sketches), SKETCH), -1, np.int64)
    for row, sketch in zip(rows, sketches, strict=True):
        row[: len(sketch) // 4] = np.frombuffer(sketch, "<u4")
    return rows


def estimated_similarity(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Share of common values in the sketch of the union of two sets, for each row."""
    kept = np.maximum((x >= 0).sum(axis=1), (y >= 0).sum(axis=1))
    both = np.sort(np.concatenate((x, y), axis=1), axis=1)
    again = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] >= 0)
    fresh = both >= 0
    fresh[:, 1:] &= ~again
    place = np.cumsum(fresh, axis=1)[:, 1:]
    return (again & (place <= kept[:, None])).sum(axis=1) / np.maximum(kept, 1)


def _rough_groups(classes: DataFrame) -> DataFrame:
    """``id`` and ``component`` of classes that their sketches link."""
    lists = staged(_inverted_lists(classes), "near-copies")
    first = lists.groupBy("run").agg(F.min("id").alias("other"), F.count("*").alias("n"))
    pairs = lists.join(first.where("n > 1").drop("n"), "run").select("id", "other")
    pairs = pairs.where("id <> other").distinct()
    sketches = classes.select("id", "sketch")
    sketched = pairs.join(sketches, "id").join(
        sketches.select(F.col("id").alias("other"), F.col("sketch").alias("other_sketch")), "other"
    )

    def similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (_padded(batch[name].to_pylist()) for name in ("sketch", "other_sketch"))
            keep = pa.array(estimated_similarity(x, y) >= LEAST_ESTIMATE)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["other"]], ["a", "b"]).filter(keep)

    found = staged(connected_components(sketched.mapInArrow(similar, "a long, b long")), "near-copies")
    edges = found.select(F.col("id").alias("a"), F.col("component").alias("b"))
    return connected_components(edges.union(_links_in_lists(lists, sketches, found)))


def _links_in_lists(lists: DataFrame, sketches: DataFrame, found: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between members of one list that ``found`` has in different groups."""
    members = lists.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    # Lists with the same members need one comparison; the two hashes tell them apart.
    same = [F.bit_xor(F.xxhash64("id", F.lit(k))).alias(f"members{k}") for k in range(2)]
    apart = (
        members.groupBy("run")
        .agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"), *same)
        .where("low < high")
        .groupBy("n", "members0", "members1")
        .agg(F.min("run").alias("run"))
        .select("run", F.ceil(F.col("n") / F.lit(LIST_BLOCK)).alias("blocks"))
    )
    # Each block of a long list meets every other block; a short list is one block.
    others = F.explode(F.expr("sequence(least(1, blocks - 1), blocks - 1)"))
    placed = (
        members.join(apart, "run")
        .withColumns({"block": F.pmod(F.xxhash64("id"), "blocks"), "step": others})
        .withColumn("other", F.pmod(F.col("block") + F.col("step"), "blocks"))
        .select(
            *["id", "component", "run"],
            F.least("block", "other").alias("one"),
            F.greatest("block", "other").alias("two"),
        )
    )

    def compare(members: pa.Table) -> pa.Table:
        sketches, groups = members["sketch"].to_pylist(), members["component"].to_numpy()
        rows = _padded(sketches)
        size = (rows >= 0).sum(axis=1)
        sets = [np.frombuffer(sketch, "<u4") for sketch in sketches]
        enough = common_values(sets, sets) >= LEAST_ESTIMATE * np.maximum(size[:, None], size)
        a, b = np.nonzero(np.triu(enough & (groups[:, None] != groups), 1))
        linked = np.zeros(enough.shape, bool)
        for at in range(0, len(a), 1 << 15):
            x, y = a[at : at + (1 << 15)], b[at : at + (1 << 15)]
            linked[x, y] = linked[y, x] = estimated_similarity(rows[x], rows[y]) >= LEAST_ESTIMATE
        roots = _clusters(linked)
        kept = np.flatnonzero(roots != np.arange(len(roots)))
        ids = members["id"]
        return pa.table([ids.take(pa.array(kept)), ids.take(pa.array(roots[kept]))], names=["a", "b"])

    return (
        placed.join(sketches, "id").groupBy("run", "one", "two").applyInArrow(compare, "a long, b long")
    )


def common_values(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """How many values each of ``sets`` has in common with each of ``others``."""
    own = np.array([len(s) for s in sets], np.int64)
    theirs = np.array([len(s) for s in others], np.int64)
    every = np.concatenate((*sets, *others))
    owner = np.repeat(np.arange(len(own) + len(theirs)), np.concatenate((own, theirs)))
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    fresh = np.append(True, every[1:] != every[:-1])
    column = np.cumsum(fresh) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], column[shared]
    column = np.cumsum(np.append(True, column[1:] != column[:-1])[: len(column)]) - 1
    common = np.zeros((len(own), len(theirs)), np.float64)
    columns = int(column[-1]) + 1 if len(column) else 0
    width = max(1, min(columns, (1 << 22) // (len(own) + len(theirs))))
    for low in range(0, columns, width):
        part = slice(*np.searchsorted(column, (low, low + width)))
        holds = np.zeros((len(own) + len(theirs), width), np.float32)
        holds[owner[part], column[part] - low] = 1
        common += holds[: len(own)] @ holds[len(own) :].T
    return common


def links(sets: list[np.ndarray], others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of ``sets`` and ``others`` have at least ``percent`` of their union in common."""
    own = np.array([len(s) for s in sets], np.int64)
    theirs = np.array([len(s) for s in others], np.int64)
    common = common_values(sets, others)
    return 100 * common >= percent * (own[:, None] + theirs - common)


def _clusters(linked: np.ndarray) -> np.ndarray:
    """The first member of each member's connected cluster in a symmetric matrix."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        if root[start] < 0:
            edge = np.zeros(len(linked), bool)
            edge[start] = True
            while edge.any():
                root[edge] = start
                edge = linked[edge].any(axis=0) & (root < 0)
    return root


def _sets(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(value.as_py(), "<u8") for value in column]


def _block_links(members: DataFrame, percent: int) -> DataFrame:
    """Clusters inside each block: ``id``, ``root`` and ``degree``, the links of the document."""

    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        sets = _sets(block["shingles"])
        linked = links(sets, sets, percent)
        roots = block["id"].take(pa.array(_clusters(linked)))
        degree = pa.array(linked.sum(axis=1), pa.int64())
        names = ["component", "block", "id", "root", "degree"]
        return pa.table([block["component"], block["block"], block["id"], roots, degree], names=names)

    return members.groupBy("component", "block").applyInArrow(
        compare, "component long, block long, id long, root long, degree long"
    )


def _cross_links(asked: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between ``asked`` documents and all members of their rough group.

    ``asked`` has ``part``, which cuts it into bounded parts; each part meets each block.
    """
    blocks = members.select("component", "block").distinct()
    left = asked.join(blocks, "component")
    parts = asked.select("component", "part").distinct()
    right = members.join(parts, "component")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = columns = np.zeros(0, np.int64)
        if left.num_rows and right.num_rows:
            found = links(_sets(left["shingles"]), _sets(right["shingles"]), percent)
            # One link for each document on either side joins the same clusters as all.
            rows, columns = np.nonzero(_spanning(found))
        a, b = left["id"].take(pa.array(rows)), right["id"].take(pa.array(columns))
        return pa.table([a, b], names=["a", "b"])

    key = ["component", "part", "block"]
    # Both sides come from the same table; new names tell their columns apart.
    left = left.toDF(*left.columns)
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(compare, "a long, b long")


def _spanning(linked: np.ndarray) -> np.ndarray:
    """A subset of the links, linear in the documents, with the same clusters."""
    rows, columns = linked.shape
    square = np.zeros((rows + columns, rows + columns), bool)
    square[:rows, rows:] = linked
    square[rows:, :rows] = linked.T
    kept, seen = np.zeros_like(linked), np.zeros(rows + columns, bool)
    for start in range(rows):
        waiting = [] if seen[start] else [start]
        seen[start] = True
        while waiting:
            node = waiting.pop()
            fresh = np.flatnonzero(square[node] & ~seen)
            seen[fresh] = True
            for other in fresh.tolist():
                kept[min(node, other), max(node, other) - rows] = True
            waiting.extend(fresh.tolist())
    return kept


def _confirmed(texts: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """``id`` and ``component`` of documents linked by their full shingle sets."""

    def shingled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), words).tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["component"], batch["block"], pa.array(sets, pa.binary())],
                ["id", "component", "block", "shingles"],
            )

    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / F.lit(BLOCK)).alias("blocks"))
    placed = groups.join(blocks, "component").select(
        "id", "component", F.pmod(F.xxhash64("id"), "blocks").alias("block"), "blocks"
    )
    placed = staged(placed, "near-copies")
    members = staged(
        texts.join(placed.hint("shuffle_hash"), "id")
        .select("id", "text", "component", "block")
        .mapInArrow(shingled, "id long, component long, block long, shingles binary"),
        "near-copies",
        TEXT_ROWS,
    )
    inside = staged(_block_links(members, percent), "near-copies")
    edges = inside.select(F.col("id").alias("a"), F.col("root").alias("b"))

    large = placed.where("blocks > 1").select("component").distinct()
    if large.isEmpty():
        return inside.select("id", F.col("root").alias("component"))
    spread = members.join(large, "component", "left_semi")
    # The documents with the most links of each large group tie its blocks together.
    order = Window.partitionBy("component").orderBy(F.desc("degree"), "id")
    central = (
        inside.join(large, "component", "left_semi")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= CENTRAL)
        .select("id", F.lit(0).cast("long").alias("part"))
    )
    asked = spread.drop("block").join(central, "id")
    edges = staged(edges.union(_cross_links(asked, spread, percent)), "near-copies")

    # Documents outside the largest cluster of their group meet all others.
    found = connected_components(edges).withColumnRenamed("component", "cluster")
    clustered = staged(
        spread.select("id", "component")
        .join(found, "id", "left")
        .select("id", "component", F.coalesce("cluster", "id").alias("cluster")),
        "near-copies",
    )
    main = (
        clustered.groupBy("component", "cluster")
        .count()
        .groupBy("component")
        .agg(F.max_by("cluster", F.struct("count", "cluster")).alias("main"), F.sum("count").alias("n"))
    )
    apart = clustered.join(main, "component").where("cluster <> main")
    parts = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / F.lit(BLOCK)))
    apart = staged(apart.select("id", parts.alias("part")), "near-copies")
    if not apart.isEmpty():
        asked = spread.drop("block").join(apart, "id")
        edges = edges.union(_cross_links(asked, spread, percent))
    return connected_components(edges)


def find_near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = SHINGLE_WORDS,
    percent: int = 80,
) -> DataFrame:
    """Components of documents whose shingle sets share at least ``percent`` of their union.

    Returns one row per document: ``id``, ``size`` of its set and ``component``, the
    smallest id that links lead to, its own included.  Texts without words have an empty
    set and are linked with nothing.  Ids must be unique and not null.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = staged(_describe(texts, words), "near-copies", TEXT_ROWS)
    filled = described.where("size > 0")
    classes = staged(
        filled.groupBy("key").agg(F.min("id").alias("id"), F.first("sketch").alias("sketch")),
        "near-copies",
    )
    groups = staged(_rough_groups(classes), "near-copies")
    linked = staged(_confirmed(texts, groups, words, percent), "near-copies")
    by_class = classes.join(linked, "id", "left").select(
        "key", F.coalesce("component", "id").alias("component")
    )
    found = filled.select("id", "size", "key").join(by_class, "key").select("id", "size", "component")
    alone = described.where("size = 0").select("id", "size", F.col("id").alias("component"))
    return found.union(alone)


def run_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of all documents at a similarity of 0.85 over runs of five words."""
    found = find_near_copies(read_table(spark, source_dir, "documents"), percent=85)
    return found.select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )
