"""Byte-level pair encoding with forced boundaries, and decoding.

Two neighbouring bytes that stand together in no token of the vocabulary are never merged.
Every such place in a text is a certain cut: the fragments between cuts are encoded on their
own and their ids joined.  So are the borders between the units (words, numbers, runs of
signs) that the tokenizer tells apart beforehand.  Fragments are short and come back often,
so each worker keeps the ids of those seen lately.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.common import read_table, read_text, tokenizer_file
from starmart.llm.token_counts import (
    byte_alphabet,
    character_classes,
    chunks_of_units,
    special_pattern,
    unit_starts,
)
from starmart.llm.tokens import DocumentEncoder, PieceCache, encoder_for

_DECODED_IDS = 1 << 20


class BytePairCodec:
    """Encodes and decodes with the vocabulary of a byte-level tokenizer's .json text."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        if model["model"]["type"] != "BPE" or model["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("forced boundaries need a byte-level pair-merging tokenizer")
        specials = {t["content"]: t["id"] for t in model["added_tokens"]}
        self._specials = {text: np.uint32(i).tobytes() for text, i in specials.items()}
        self._pattern = special_pattern(list(specials))
        alphabet = byte_alphabet()
        self._letters = {byte: char for char, byte in alphabet.items()}
        self._bytes = {i: text.encode() for text, i in specials.items()}
        together = np.zeros(1 << 16, bool)
        for text, i in model["model"]["vocab"].items():
            if text in specials:
                continue
            raw = self._bytes[i] = bytes(map(alphabet.__getitem__, text))
            for one, other in zip(raw, raw[1:]):
                together[one << 8 | other] = True
        self._forced = ~together
        self.size = max(self._bytes) + 1
        self._merges = Tokenizer.from_str(definition).model
        self._cache = PieceCache(self._merged)

    def _merged(self, fragments: list[bytes]) -> Iterator[bytes]:
        for fragment in fragments:
            text = fragment.decode("latin-1").translate(self._letters)
            yield np.array([t.id for t in self._merges.tokenize(text)], "<u4").tobytes()

    def _encode_chunk(self, text: str) -> bytes:
        """Ids of a text without special strings."""
        if not text:
            return b""
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        units = unit_starts(codes, character_classes()[codes])
        whole = text.encode()
        raw = np.frombuffer(whole, np.uint8)
        cuts = np.zeros(len(raw), bool)
        # The first byte of each character that starts a unit.
        cuts[(raw & 0xC0) != 0x80] = units
        cuts[1:] |= self._forced[raw[:-1].astype(np.uint16) << 8 | raw[1:]]
        cuts[0] = True
        bounds = np.flatnonzero(cuts).tolist()
        bounds.append(len(raw))
        fragments = [whole[a:b] for a, b in zip(bounds, bounds[1:])]
        return b"".join(self._cache.ids_of(fragments))

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; special strings are one id each."""
        out = []
        for part in self._pattern.split(text or "") if self._pattern else [text or ""]:
            if part in self._specials:
                out.append(self._specials[part])
            else:
                out.extend(map(self._encode_chunk, chunks_of_units(part)))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of ids as :meth:`encode` gives them; broken characters become U+FFFD."""
        numbers = np.frombuffer(ids, "<u4")
        parts = (numbers[at : at + _DECODED_IDS].tolist() for at in range(0, len(numbers), _DECODED_IDS))
        whole = b"".join(b"".join(map(self._bytes.__getitem__, part)) for part in parts)
        return whole.decode("utf-8", errors="replace")


_CODECS: dict[str, BytePairCodec] = {}


def _codec_for(definition: str) -> BytePairCodec:
    """The worker's codec for a tokenizer definition."""
    if definition not in _CODECS:
        _CODECS[definition] = BytePairCodec(definition)
    return _CODECS[definition]


def fastest_encoder(definition: str) -> BytePairCodec | DocumentEncoder:
    """The worker's encoder for a tokenizer definition of any kind."""
    byte_level = json.loads(definition)["pre_tokenizer"]["type"] == "ByteLevel"
    return _codec_for(definition) if byte_level else encoder_for(definition)


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    decoded: bool = False,
) -> DataFrame:
    """``id``, ``n_tokens`` and ``ids`` of every whole text, without added special tokens.

    ``ids`` are little-endian unsigned 32-bit integers.  With ``decoded`` the column
    ``decoded`` holds the text that the ids stand for.  A null text counts as empty and has no
    ids; repeated rows and null document ids are kept, and an empty table gives no rows.
    """
    definition = read_text(tokenizer_path)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec_for(definition)
        for batch in batches:
            ids = [codec.encode(text.as_py()) for text in batch["text"]]
            columns = [batch["id"], pa.array([len(one) // 4 for one in ids], pa.int64())]
            columns.append(pa.array(ids, pa.binary()))
            names = ["id", "n_tokens", "ids"]
            if decoded:
                columns.append(pa.array(map(codec.decode, ids), pa.string()))
                names.append("decoded")
            yield pa.RecordBatch.from_arrays(columns, names)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, n_tokens long, ids binary" + (", decoded string" if decoded else "")
    return texts.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``id`` and ``text`` of documents stored as ``id`` and ``ids``; null ids give an empty text."""
    definition = read_text(tokenizer_path)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec_for(definition)
        for batch in batches:
            texts = [codec.decode(ids.as_py() or b"") for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(texts, pa.string())], ["id", "text"])

    return encoded.select("id", "ids").mapInArrow(decode, "id long, text string")


def run_byte_pair_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode all documents, decode the ids and digest both."""
    docs = read_table(spark, source_dir, "documents")
    return encode_documents(docs, tokenizer_file("byte_bpe_50k.json"), decoded=True).select(
        F.col("id").alias("doc_id"),
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
