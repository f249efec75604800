"""Token ids and their texts against the tokenizers library.  All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm import token_counts
from starmart.llm.byte_pairs import BytePairCodec, decode_documents, encode_documents
from starmart.llm.common import read_text, tokenizer_file
from starmart.llm.tokens import DocumentEncoder, PieceCache

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"
CHARACTERS = "aber'stll !\n 19é-THEin\t\x0b\x1c\x85\xa0é日本語🙂​﻿'\"<|.İǅß²Ⅷ\0"


def library_ids(name: str, texts: list[str]) -> list[bytes]:
    found = Tokenizer.from_file(tokenizer_file(name)).encode_batch(texts, add_special_tokens=False)
    return [np.array(one.ids, "<u4").tobytes() for one in found]


def odd_texts(count: int) -> list[str]:
    rng = random.Random(6)
    texts = ["".join(rng.choices(CHARACTERS, k=rng.randint(0, 60))) for _ in range(count)]
    return texts + ["a<|endoftext|>b", "<|endoftext|>", " <|endoftext|>\n\n<|endoftext|>", "w" * 3000]


def test_ids_and_texts_of_documents(spark):
    texts = odd_texts(300)
    rows = [(k, text, "x") for k, text in enumerate(texts)] + [(-1, None, "x"), (None, "one", "x"), (0, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    want = dict(enumerate(library_ids(BYTES, texts)))
    want |= {-1: b"", None: library_ids(BYTES, ["one"])[0]}
    encoded = encode_documents(docs, tokenizer_file(BYTES), decoded=True).cache()
    found = encoded.collect()
    assert len(found) == len(rows)
    assert all(bytes(r.ids) == want[r.id] and r.n_tokens == len(r.ids) // 4 for r in found)
    assert {r.id: r.decoded for r in found} == {k: text or "" for k, text, _ in rows}
    assert {r.id: r.text for r in decode_documents(encoded, tokenizer_file(BYTES)).collect()} == {
        k: text or "" for k, text, _ in rows
    }
    assert encode_documents(docs.limit(0), tokenizer_file(BYTES)).isEmpty()


def test_broken_characters_decode_as_the_library_does():
    codec, library = BytePairCodec(read_text(tokenizer_file(BYTES))), Tokenizer.from_file(tokenizer_file(BYTES))
    ids = np.random.default_rng(7).integers(0, 50257, (2000, 5)).astype("<u4")
    assert [codec.decode(row.tobytes()) for row in ids] == [
        library.decode(row.tolist(), skip_special_tokens=False) for row in ids
    ]


def test_long_texts_in_chunks():
    codec = BytePairCodec(read_text(tokenizer_file(BYTES)))
    machine = token_counts.CountingTransducer(read_text(tokenizer_file(BYTES)))
    texts = [t for t in odd_texts(2000) if "<|end" not in t]
    for text, ids in zip(texts, library_ids(BYTES, texts), strict=True):
        chunks = list(token_counts.chunks_of_units(text, 7))
        assert "".join(chunks) == text
        assert b"".join(map(codec.encode, chunks)) == ids
        assert sum(token_counts._counts(machine, chunks)) == len(ids) // 4


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_latin_letters_before_every_ascii_character(name):
    texts = [f"ab{chr(a)}{chr(b)}c {chr(a)}{chr(b)}" for a in range(0xC0, 0x250) for b in range(128)]
    texts += ["BELEDİYESİ.", "EVİ'nde", "EVİ: x"]
    encoder = DocumentEncoder(read_text(tokenizer_file(name)), cache_pieces=500)
    assert [encoder.encode(text) for text in texts] == library_ids(name, texts)


def test_a_word_is_encoded_once_whatever_its_case_and_spaces():
    encoder = DocumentEncoder(read_text(tokenizer_file(WORDS)))
    texts = ["The the\tTHE\n the, Über über", "it's IT'S ÜberTHE", "<|ENDOFTEXT|> the"]
    first = encoder.encode(texts[0])
    assert set(encoder._cache._younger) == {"the", ",", "über"}
    assert [first, *map(encoder.encode, texts[1:])] == library_ids(WORDS, texts)


def test_frequent_pieces_stay_in_the_cache():
    asked = []
    cache = PieceCache(lambda new: [asked.append(p) or p.encode() for p in new], pieces=10)
    for k in range(40):
        assert cache.ids_of(["often", str(k)]) == [b"often", str(k).encode()]
    assert asked.count("often") == 1 and len(asked) == 41
    assert cache.ids_of([str(k) for k in range(30)]) == [str(k).encode() for k in range(30)]
