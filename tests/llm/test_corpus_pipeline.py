"""The corpus pipeline from end to end, and columns of any name on the way."""

from __future__ import annotations

from tokenizers import Tokenizer

import corpus_pipeline
from starmart.llm.common import tokenizer_file


def test_columns_of_any_name_pass_every_stage(spark):
    # Texts made up for the test.
    rows = [(k, f"some words number{k} and {'x' * k} more", "en", "s", k, k, k, k) for k in range(8)]
    names = ["doc_id", "text", "lang", "source", "_row", "found", "a.b", "_slot"]
    docs = spark.createDataFrame(rows).toDF(*names)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == names
    assert sorted(map(tuple, docs.collect())) == rows


def test_whole_run_accounts_for_its_documents(spark, sf001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    pieces = corpus_pipeline.run(spark, sf001).collect()
    assert {p.doc_id for p in pieces} <= set(docs)
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    lengths: dict[int, int] = {}
    for piece in pieces:
        lengths[piece.doc_id] = lengths.get(piece.doc_id, 0) + piece.length
    for doc_id, length in lengths.items():
        # The mix can take a document up to three times.
        once = len(tokenizer.encode(docs[doc_id], add_special_tokens=False).ids) + 1
        assert length in (once, 2 * once, 3 * once)
    kept = {" ".join(docs[k].split()) for k in lengths}
    assert len(kept) == len(lengths)
    letters = {" ".join(t.split()) for t in docs.values() if t and any(map(str.isalpha, t))}
    assert len(kept) > 0.6 * len(letters)
