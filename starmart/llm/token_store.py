"""A compressed store of token ids with access to single documents.

Ids of each document are serialised as little-endian integers and compressed on their own
with a zstandard dictionary shared by all documents, so one short document can be read
without its neighbours.  Consecutive documents are gathered in blocks; a block carries the
hash of the dictionary it needs and an index of document ids and frame offsets.

A store is a folder of three Parquet tables, written by Spark's committers:

- ``dictionary``: one row with the dictionary and its sha256;
- ``blocks``: ``run``, ``run_start`` (ids of the run before the block), ``first_id``,
  ``last_id``, ``dictionary_sha256``, ``width`` (bytes per id), ``doc_ids``, ``counts``,
  ``offsets`` (one more than documents) and ``payload``;
- ``runs``: one row per written range of document ids, with the ids before it.

Document ids must be unique to be told apart; documents that share an id are all kept,
next to each other.  A null text counts as empty and an empty table gives an empty store.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.workdirs import new_run_dir
from starmart.llm.byte_pairs import fastest_encoder
from starmart.llm.common import bounded_sample, read_table, read_text, tokenizer_file

DICTIONARY_BYTES = 64 * 1024
# Documents whose ids train the dictionary, chosen by the hash of their id.
DICTIONARY_SAMPLE = 1000
BLOCK_BYTES = 256 * 1024
LEVEL = 3

_BLOCK_FIELDS = (
    "run int, run_start long, first_id long, last_id long, dictionary_sha256 string, "
    "width int, doc_ids array<long>, counts array<long>, offsets array<long>, payload binary"
)
_BLOCK_ARROW = pa.schema(
    [
        ("run", pa.int32()),
        ("run_start", pa.int64()),
        ("first_id", pa.int64()),
        ("last_id", pa.int64()),
        ("dictionary_sha256", pa.string()),
        ("width", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("counts", pa.list_(pa.int64())),
        ("offsets", pa.list_(pa.int64())),
        ("payload", pa.binary()),
    ]
)
_DOCUMENT_FIELDS = "doc_id long, start long, n_tokens long, ids binary"


def _train(samples: list[bytes]) -> bytes:
    """A dictionary from serialised id arrays; too few of them serve as its raw content."""
    samples = [s for s in samples if s]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _serialised(ids: bytes, end_id: int, width: int) -> bytes:
    """Ids of a document and its end id, at ``width`` bytes each."""
    whole = np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id))
    return whole.astype(f"<u{width}").tobytes()


class _Block:
    """Documents gathered for the next row of the ``blocks`` table."""

    def __init__(self, run: int, start: int):
        self.run, self.start = run, start
        self.ids: list[int] = []
        self.counts: list[int] = []
        self.offsets = [0]
        self.frames: list[bytes] = []

    def add(self, doc_id: int, count: int, frame: bytes) -> None:
        self.ids.append(doc_id)
        self.counts.append(count)
        self.frames.append(frame)
        self.offsets.append(self.offsets[-1] + len(frame))

    def row(self, sha: str, width: int) -> pa.RecordBatch:
        values = [self.run, self.start, self.ids[0], self.ids[-1], sha, width]
        values += [self.ids, self.counts, self.offsets, b"".join(self.frames)]
        columns = [pa.array([v], f.type) for v, f in zip(values, _BLOCK_ARROW, strict=True)]
        return pa.RecordBatch.from_arrays(columns, schema=_BLOCK_ARROW)


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every whole text, append ``end_id`` and store the ids in ascending id order."""
    spark = docs.sparkSession
    definition = read_text(tokenizer_path)
    width = 2 if max(fastest_encoder(definition).size, end_id + 1) <= 1 << 16 else 4
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    sample = bounded_sample(docs, "id", DICTIONARY_SAMPLE).select("text").toLocalIterator()
    encode = fastest_encoder(definition).encode
    dictionary = _train([_serialised(encode(r.text), end_id, width) for r in sample])
    sha = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(sha, dictionary)], "sha256 string, content binary").coalesce(
        1
    ).write.parquet(f"{path}/dictionary")

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = fastest_encoder(definition).encode
        shared = zstandard.ZstdCompressionDict(dictionary)
        compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared).compress
        total, block = 0, None
        for batch in batches:
            for doc_id, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                raw = _serialised(encode(text.as_py()), end_id, width)
                block = block or _Block(TaskContext.get().partitionId(), total)
                block.add(doc_id, len(raw) // width, compress(raw))
                total += len(raw) // width
                if block.offsets[-1] >= BLOCK_BYTES:
                    yield block.row(sha, width)
                    block = None
        if block:
            yield block.row(sha, width)

    ordered = docs.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(blocks, _BLOCK_FIELDS).write.option("compression", "none").parquet(
        f"{path}/blocks"
    )
    # One row per written range: as many as there were tasks.
    totals = (
        spark.read.parquet(f"{path}/blocks")
        .groupBy("run")
        .agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)))
        .collect()
    )
    runs, before = [], 0
    for run, count in sorted(totals):
        runs.append((run, before))
        before += count
    spark.createDataFrame(runs, "run int, before long").coalesce(1).write.parquet(f"{path}/runs")


def read_token_store(
    spark: SparkSession, path: str, doc_ids: list[int] | None = None
) -> DataFrame:
    """Documents of a store: ``doc_id``, ``start``, ``n_tokens``, ``ids``.

    ``start`` counts the ids of all documents before this one; ``ids`` holds unsigned
    32-bit little-endian integers.  With ``doc_ids`` only blocks whose range holds one of
    them are read, and only their frames are decompressed.
    """
    stored = spark.read.parquet(f"{path}/dictionary").first()
    dictionary, sha = bytes(stored.content), stored.sha256
    blocks = spark.read.parquet(f"{path}/blocks")
    wanted = None if doc_ids is None else frozenset(doc_ids)
    if wanted is not None:
        inside = F.lit(False)
        for one in wanted:
            inside = inside | ((F.col("first_id") <= one) & (F.col("last_id") >= one))
        blocks = blocks.where(inside)

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary)
        decompress = zstandard.ZstdDecompressor(dict_data=shared).decompress
        for batch in batches:
            for at in range(batch.num_rows):
                block = {name: batch[name][at].as_py() for name in batch.schema.names}
                if block["dictionary_sha256"] != sha:
                    raise ValueError("a block of the store was written with another dictionary")
                counts = np.array(block["counts"], np.int64)
                starts = block["start"] + np.cumsum(counts) - counts
                keep = [
                    k for k, one in enumerate(block["doc_ids"]) if wanted is None or one in wanted
                ]
                cuts, payload = block["offsets"], memoryview(block["payload"])
                ids = [
                    np.frombuffer(
                        decompress(payload[cuts[k] : cuts[k + 1]]), f"<u{block['width']}"
                    )
                    .astype("<u4")
                    .tobytes()
                    for k in keep
                ]
                columns = [
                    pa.array([block["doc_ids"][k] for k in keep], pa.int64()),
                    pa.array(starts[keep] if keep else [], pa.int64()),
                    pa.array(counts[keep] if keep else [], pa.int64()),
                    pa.array(ids, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    runs = F.broadcast(spark.read.parquet(f"{path}/runs"))
    located = blocks.join(runs, "run").select(
        (F.col("before") + F.col("run_start")).alias("start"),
        *["dictionary_sha256", "width", "doc_ids", "counts", "offsets", "payload"],
    )
    return located.mapInArrow(documents, _DOCUMENT_FIELDS)


def run_token_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the byte-level ids of all documents, read them back and digest them."""
    path = new_run_dir(spark, "token-store")
    write_token_store(
        read_table(spark, source_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), 0
    )
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
