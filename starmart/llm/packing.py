"""Packing of tokenised documents into fixed-length training sequences.

Each partition keeps a fixed number of open windows.  Whole windows are cut off long
documents at once; the rest of a document goes into the open window with the least room
that still holds it.  When none does, the fullest window is emitted and a new one opened.
What is still open at the end of a partition is merged with the leftovers of other
partitions, where pieces may be cut again to fill windows without gaps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import TEXT_ROWS, read_table, read_text, staged, tokenizer_file
from starmart.llm.tokens import encoder_for

WINDOW_TOKENS = 4096
OPEN_WINDOWS = 64
# Partitions whose leftovers meet in one merging task: at most this many times
# OPEN_WINDOWS windows.
MERGED_PARTITIONS = 32

_ID_BYTES = 4
_MERGED = 1 << 62

_PIECE_ARROW = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("sequence_tokens", pa.int64()),
        ("ids", pa.binary()),
        ("merge_group", pa.int32()),
    ]
)
_PIECE_FIELDS = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "sequence_tokens long, ids binary, merge_group int"
)

# (doc_id, start, doc_tokens, ids): a run of one document's ids.
Piece = tuple[int, int, int, bytes]


class _Window:
    """An open sequence and the pieces placed in it."""

    def __init__(self, room: int):
        self.room = room
        self.pieces: list[Piece] = []

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= len(piece[3]) // _ID_BYTES


class _Output:
    """Pieces of finished windows, handed on in batches of bounded size."""

    def __init__(self, first_sequence: int):
        self.next_sequence = first_sequence
        self.columns: list[list] = [[] for _ in _PIECE_ARROW]

    def emit(self, pieces: list[Piece], merge_group: int | None = None) -> None:
        offset, total = 0, sum(len(p[3]) for p in pieces) // _ID_BYTES
        for doc_id, start, doc_tokens, ids in pieces:
            length = len(ids) // _ID_BYTES
            row = (doc_id, start, length, doc_tokens, self.next_sequence, offset, total, ids)
            for column, value in zip(self.columns, (*row, merge_group), strict=True):
                column.append(value)
            offset += length
        self.next_sequence += 1

    def batches(self, least: int = 1) -> Iterator[pa.RecordBatch]:
        if len(self.columns[0]) >= least:
            arrays = [pa.array(c, f.type) for c, f in zip(self.columns, _PIECE_ARROW, strict=True)]
            self.columns = [[] for _ in _PIECE_ARROW]
            yield pa.RecordBatch.from_arrays(arrays, schema=_PIECE_ARROW)


def _place(piece: Piece, windows: list[_Window], out: _Output, size: int, limit: int) -> None:
    """Put a piece shorter than a window where the least room is left over."""
    need = len(piece[3]) // _ID_BYTES
    fitting = [w for w in windows if w.room >= need]
    if fitting:
        window = min(fitting, key=lambda w: w.room)
    else:
        if len(windows) >= limit:
            fullest = min(windows, key=lambda w: w.room)
            windows.remove(fullest)
            out.emit(fullest.pieces)
        window = _Window(size)
        windows.append(window)
    window.add(piece)
    if window.room == 0:
        windows.remove(window)
        out.emit(window.pieces)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window_tokens: int = WINDOW_TOKENS,
    open_windows: int = OPEN_WINDOWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack all documents into sequences of at most ``window_tokens`` ids.

    A document is the ids of its whole text (none for null or empty) and ``end_id``.  One
    row is returned per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence,
    ``sequence_tokens`` (filled length of the sequence), ``padded_tokens`` and ``ids``
    (unsigned 32-bit little-endian).  Every id lies in exactly one piece.  Rows that share
    a document id are packed as documents of their own; an empty table gives no rows.
    """
    definition = read_text(tokenizer_path)
    end = int(end_id).to_bytes(_ID_BYTES, "little")
    whole = window_tokens * _ID_BYTES

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder_for(definition).encode
        partition = TaskContext.get().partitionId()
        out, windows = _Output(partition << 32), []
        for batch in batches:
            for doc_id, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                ids = encode(text.as_py()) + end
                count, at = len(ids) // _ID_BYTES, 0
                while len(ids) - at >= whole:
                    out.emit([(doc_id, at // _ID_BYTES, count, ids[at : at + whole])])
                    at += whole
                if at < len(ids):
                    rest = (doc_id, at // _ID_BYTES, count, ids[at:])
                    _place(rest, windows, out, window_tokens, open_windows)
                yield from out.batches(1000)
        for window in windows:
            out.emit(window.pieces, partition // MERGED_PARTITIONS)
        yield from out.batches()

    def merge(key: tuple, leftovers: pa.Table) -> pa.Table:
        leftovers = leftovers.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        out, window = _Output(_MERGED + (key[0].as_py() << 32)), _Window(window_tokens)
        columns = [leftovers[name] for name in ("doc_id", "start", "doc_tokens", "ids")]
        for values in zip(*columns, strict=True):
            doc_id, start, doc_tokens, ids = (v.as_py() for v in values)
            while ids:
                part = ids[: window.room * _ID_BYTES]
                window.add((doc_id, start, doc_tokens, part))
                ids, start = ids[len(part) :], start + len(part) // _ID_BYTES
                if window.room == 0:
                    out.emit(window.pieces)
                    window = _Window(window_tokens)
        if window.pieces:
            out.emit(window.pieces)
        return pa.Table.from_batches(list(out.batches()), schema=_PIECE_ARROW)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    first = staged(texts.mapInArrow(pack, _PIECE_FIELDS), "packing", TEXT_ROWS)
    merged = (
        first.where("merge_group is not null")
        .groupBy("merge_group")
        .applyInArrow(merge, _PIECE_FIELDS)
    )
    filled = F.col("sequence_tokens")
    return (
        first.where("merge_group is null")
        .unionByName(merged)
        .withColumn(
            "padded_tokens",
            F.when(filled.bitwiseAND(filled - 1) == 0, filled).otherwise(window_tokens),
        )
        .drop("merge_group")
    )


def run_sequence_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 word-level ids and digest the pieces."""
    pieces = pack_documents(
        read_table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 2
    )
    return pieces.select(
        *["doc_id", "start", "length", F.crc32("ids").alias("ids_crc32")],
        *["doc_tokens", "sequence_id", "offset", "sequence_tokens", "padded_tokens"],
    )
