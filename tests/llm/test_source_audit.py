"""The source audit against plain counting in Python.  All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from starmart.llm.source_audit import audit_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        ascii_lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = TERM.findall(ascii_lower)
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = set()
    for lang in documents:
        kept = sorted(t for t, n in documents[lang].items() if n >= least)
        sources = sorted(s for other, s in counts if other == lang)

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(p[s][t] - q[t], t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, values, limit in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(values, key=lambda v: (-v[0], v[1].encode()))[:limit]
                found |= {(lang, s, part, item, value, k + 1) for k, (value, item) in enumerate(ordered)}
    return found


def test_equals_plain_counting(spark, monkeypatch):
    rng = random.Random(5)
    some = "The the naïve ÉTÉ été word_word x86 don't 日本 over OVER rare1 tie-a tie-b".split()
    rows = [
        (" ".join(rng.choices(some[: 5 + k % 9], k=rng.randint(0, 30))), rng.choice(["en", "de", None]), f"s{k % 5}")
        for k in range(300)
    ]
    rows += [(None, "en", "silent"), ("", None, None), ("12 !", "xx", "only"), ("alone", "yy", "a"), ("alone", "yy", "b")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(4)
    assert {tuple(r) for r in audit_sources(docs, least_documents=12, top_terms=3).collect()} == expected(rows, 12, 3)

    # Small blocks and matrices of one row change nothing.
    monkeypatch.setattr("starmart.llm.source_audit._BLOCK_COUNTS", 9)
    monkeypatch.setattr("starmart.llm.source_audit._MATRIX_CELLS", 1)
    again = audit_sources(docs, least_documents=12, top_terms=3)
    assert {tuple(r) for r in again.collect()} == expected(rows, 12, 3)


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], "text string, lang string, source string")).isEmpty()
