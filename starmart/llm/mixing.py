"""Mixing of document sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots.  Slot i falls on a point of the golden-ratio sequence; the
cumulative shares of the sources map the point to a source, so every stretch of the mix
holds the sources in nearly their target shares.  The documents of a source, shuffled once
and laid end to end, are cut into blocks of equal size; the n-th slot of a source takes its
n-th block, starting over when the source is used up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import SPACE_CLASS, read_table, staged

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 4096

# The golden-ratio sequence in integers: i * STEP mod RANGE, with RANGE a prime and STEP
# its nearest whole part at the golden ratio.
RANGE = 2_147_483_647
STEP = 1_327_217_884

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class SourceTarget:
    """What the mix takes of one source: ``target`` of its ``size`` words."""

    source: str | None
    size: int
    weight: int
    target: float

    @property
    def words(self) -> int:
        return round(self.target)


def word_count(text_col: str) -> Column:
    """Words between ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(f"[^{SPACE_CLASS}]+")), F.lit(0)).cast(
        "long"
    )


def share_targets(sizes: dict[str | None, int]) -> list[SourceTarget]:
    """Share the words of all sources by weight, no source above its cap.

    Sources are taken in order of their code points, null last, and weigh 5, 2, 1 in turn.
    What a capped source cannot take is shared again among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-32-be")))
    weight = {s: WEIGHTS[k % len(WEIGHTS)] for k, s in enumerate(order)}
    target = dict.fromkeys(order, 0.0)
    free, left = list(order), float(sum(sizes.values()))
    while free:
        each = left / sum(weight[s] for s in free)
        over = [s for s in free if each * weight[s] > MOST_REPEATS * sizes[s]]
        for s in over or free:
            target[s] = float(MOST_REPEATS * sizes[s]) if over else each * weight[s]
        if not over:
            break
        left -= sum(target[s] for s in over)
        free = [s for s in free if s not in over]
    return [SourceTarget(s, sizes[s], weight[s], target[s]) for s in order]


def _running_totals(
    ordered: DataFrame, prepare: Callable[[Batches], Batches] = iter
) -> tuple[DataFrame, dict[str | None, int]]:
    """Add ``first``: the sum of ``size`` over the earlier rows of the same ``source``.

    Rows are taken in the order of their partitions.  Each task sums its own part; the
    totals of earlier parts, one row per task and source in it, are added afterwards.
    Also returns the total of each source.  ``prepare`` makes the columns ``id``, ``source``
    and ``size`` where ``ordered`` lacks them, so that a task needs one Python worker for both.
    """

    def add_up(batches: Batches) -> Iterator[pa.RecordBatch]:
        run, totals = TaskContext.get().partitionId(), {}
        for batch in prepare(batches):
            before = []
            rows = zip(batch["source"].to_pylist(), batch["size"].to_pylist(), strict=True)
            for source, size in rows:
                before.append(totals.get(source, 0))
                totals[source] = before[-1] + size
            runs = pa.array(np.full(batch.num_rows, run, np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["source"], batch["size"], runs, pa.array(before, pa.int64())],
                ["id", "source", "size", "run", "before"],
            )

    fields = "id long, source string, size long, run int, before long"
    summed = staged(ordered.mapInArrow(add_up, fields), "mixing")
    parts = summed.groupBy("source", "run").agg(F.sum("size").alias("size")).collect()
    offsets, totals = [], {}
    for source, run, size in sorted(parts, key=lambda part: part.run):
        offsets.append((source, run, totals.get(source, 0)))
        totals[source] = totals.get(source, 0) + size
    earlier = ordered.sparkSession.createDataFrame(
        offsets, "part_source string, part_run int, earlier long"
    )
    same = (F.col("run") == F.col("part_run")) & F.col("source").eqNullSafe(F.col("part_source"))
    placed = summed.join(F.broadcast(earlier), same)
    first = (F.col("before") + F.col("earlier")).alias("first")
    return placed.select("id", "source", "size", first), totals


def _slots(spark: SparkSession, targets: list[SourceTarget]) -> tuple[DataFrame, dict]:
    """The schedule: each slot's source and the rank of the slot in its source, ``first``."""
    total = sum(t.words for t in targets)
    upper = np.cumsum([t.words for t in targets], dtype=object)
    edges = np.array([int(u) * RANGE // total for u in upper], np.int64)
    names = pa.array([t.source for t in targets], pa.string())

    def assign(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch["id"].to_numpy(zero_copy_only=False)
            at = np.searchsorted(edges, slots % RANGE * STEP % RANGE, side="right")
            at = np.minimum(at, len(edges) - 1)
            ones = pa.array(np.ones(len(slots), np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], names.take(pa.array(at)), ones], ["id", "source", "size"]
            )

    ranked, counts = _running_totals(spark.range(-(-total // BLOCK_WORDS)), assign)
    # A source too small for any point still gets one slot, at the end of the mix.
    missed = [t.source for t in targets if t.words and t.source not in counts]
    counts.update(dict.fromkeys(missed, 1))
    last = -(-total // BLOCK_WORDS)
    extra = [(last + k, source, 1, 0) for k, source in enumerate(missed)]
    if extra:
        ranked = ranked.union(spark.createDataFrame(extra, ranked.schema))
    return ranked, counts


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    shuffle_by: tuple[str, ...] = (),
) -> DataFrame:
    """The mix as pieces of documents, in the order of ``slot``.

    Columns: ``id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words the
    mix takes of the source), ``first`` (the document's first word in its source's shuffled
    sequence), ``slot``, ``start`` (words of the document before the piece) and ``words``.
    A document taken several times has pieces in several slots; one that the mix leaves
    out, or without words, has one row with a null slot.  A null source is a source of its
    own.  The table of sources, one row each, must fit in the driver's memory.  Documents are
    shuffled by the hash of ``shuffle_by``, by default of their id.
    """
    spark = docs.sparkSession
    sized = staged(
        docs.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(source_col).cast("string").alias("source"),
            word_count(text_col).alias("size"),
            F.xxhash64(*(shuffle_by or (F.col(id_col).cast("long"),)), F.lit("mix")).alias("mixed"),
        ),
        "mixing",
    )
    sizes = {r[0]: r[1] for r in sized.groupBy("source").agg(F.sum("size")).collect()}
    targets = share_targets(sizes)
    shuffled = sized.repartitionByRange("source", "mixed", "id")
    ordered = shuffled.sortWithinPartitions("source", "mixed", "id")
    placed, _ = _running_totals(ordered.select("id", "source", "size"))

    if sum(t.words for t in targets):
        slots, counts = _slots(spark, targets)
    else:
        slots, counts = spark.createDataFrame([], placed.schema), {}
    shares = spark.createDataFrame(
        [
            (t.source, t.size, t.target, t.words, max(1, -(-t.words // counts.get(t.source, 1))))
            for t in targets
        ],
        "of string, source_size long, target double, taken long, block_words long",
    )
    known = placed.join(F.broadcast(shares), F.col("source").eqNullSafe(F.col("of")))

    # The words of pass p over the source lie at p * source_size in what the mix takes.
    begin = F.col("pass") * F.col("source_size") + F.col("first")
    end = F.least(begin + F.col("size"), F.col("taken"))
    passes = F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))
    taken = (
        known.where("size > 0")
        .withColumn("pass", F.explode(passes))
        .withColumns({"begin": begin, "end": end})
        .where("begin < end")
        .withColumn(
            "block", F.explode(F.expr("sequence(begin div block_words, (end - 1) div block_words)"))
        )
    )
    ranks = slots.select(
        F.col("id").alias("slot"),
        F.coalesce("source", F.lit("")).alias("slot_source"),
        F.col("source").isNull().alias("slot_unnamed"),
        F.col("first").alias("slot_block"),
    )
    same = (
        (F.col("block") == F.col("slot_block"))
        & (F.coalesce("source", F.lit("")) == F.col("slot_source"))
        & (F.col("source").isNull() == F.col("slot_unnamed"))
    )
    low = F.greatest("begin", F.col("block") * F.col("block_words"))
    high = F.least("end", (F.col("block") + 1) * F.col("block_words"))
    kept = ["id", "source", "size", "source_size", "target", "first"]
    pieces = taken.join(ranks, same).select(
        *kept, "slot", (low - F.col("begin")).alias("start"), (high - low).alias("words")
    )
    nothing = F.lit(None).cast("long")
    left_out = known.where("size = 0 or first >= taken").select(
        *kept, nothing.alias("slot"), nothing.alias("start"), F.lit(0).cast("long").alias("words")
    )
    return pieces.union(left_out)


def run_source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the mix takes of each document, with its source's target."""
    return (
        mix_sources(read_table(spark, source_dir, "documents"))
        .groupBy(F.col("id").alias("doc_id"), "source", "first", "size", "source_size", "target")
        .agg(F.sum("words").alias("taken"))
        .select("doc_id", "size", "source_size", "target", "taken", "source")
    )
