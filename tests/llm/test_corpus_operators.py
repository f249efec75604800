"""Corpus operators against brute force, round trips and held-out labels on small rows.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import random
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starmart.llm import mixing, near_copies, nearest, token_counts
from starmart.llm.common import read_text, tokenizer_file
from starmart.llm.exact_copies import find_exact_copies
from starmart.llm.language import fit_language_model, language_column
from starmart.llm.main_text import extract_main_text
from starmart.llm.mixing import mix_sources
from starmart.llm.near_copies import find_near_copies
from starmart.llm.nearest import search_neighbours
from starmart.llm.packing import pack_documents
from starmart.llm.token_store import read_token_store, write_token_store
from starmart.llm.toxicity import fit_toxicity_model, score_toxicity

SCHEMA = "doc_id long, text string, source string, id string, size string"
BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


def words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioubcdlmnrst", k=rng.randint(1, 9))) for _ in range(count))


TEXTS = [
    None, "", " ", "\n\t", "one", "One", "don't  it's 'll\n\n x", "a  b   c ", "日本語 text é🙂",
    "x <|endoftext|>  y", words(1, 12_000), words(2, 400), words(2, 400), words(2, 400) + " end",
    "w" * 3000, words(3, 7), words(3, 7) + "\r\n", "\x1c a​ b",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with columns whose names the operators use themselves."""
    rows = [(k, text, None if k % 5 == 0 else f"s{k % 3}", "x", "y") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def library_ids(name: str, end: int) -> list[bytes]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    found = tokenizer.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)
    return [np.array([*one.ids, end], "<u4").tobytes() for one in found]


def test_token_store_gives_back_every_id(spark, docs, tmp_path):
    write_token_store(docs, f"{tmp_path}/store", tokenizer_file(BYTES), 0)
    rows = sorted(read_token_store(spark, f"{tmp_path}/store").collect())
    want = library_ids(BYTES, 0)
    assert [bytes(r.ids) for r in rows] == want
    assert [r.start for r in rows] == [sum(map(len, want[:k])) // 4 for k in range(len(want))]
    one = read_token_store(spark, f"{tmp_path}/store", [11]).collect()
    assert [bytes(r.ids) for r in one] == [want[11]]


def test_packed_pieces_rebuild_the_documents(docs):
    rows = pack_documents(docs, tokenizer_file(WORDS), 2, window_tokens=256, open_windows=2).collect()
    texts, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(texts.get(r.doc_id, b"")) // 4
        texts[r.doc_id] = texts.get(r.doc_id, b"") + bytes(r.ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert [texts[k] for k in sorted(texts)] == library_ids(WORDS, 2)
    for pieces in sequences.values():
        ends = [0] + [offset + length for offset, length in sorted(pieces)]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 256


def test_compiled_counts_equal_the_library():
    machine = token_counts.CountingTransducer(read_text(tokenizer_file(BYTES)))
    rng = random.Random(4)
    texts = [t or "" for t in TEXTS]
    texts += ["".join(rng.choices("aber'stll !\n 19é-THEin", k=rng.randint(1, 60))) for _ in range(3000)]
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTES))
    want = [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert list(token_counts._counts(machine, texts)) == want


def test_exact_copies_by_digest_and_by_bytes(docs):
    def groups(found):
        return sorted((r.id, r.keep_id, r.group_size, r.kept) for r in found.collect())

    strong = groups(find_exact_copies(docs))
    by_id = {row[0]: row for row in strong}
    assert by_id[12] == (12, 11, 2, False) and by_id[1] == (1, 0, 2, False)
    assert by_id[3] == (3, 2, 2, False) and by_id[5] == (5, 5, 1, True)
    # With a digest that many texts share, the comparison of bytes gives the same groups.
    weak = find_exact_copies(docs, digest=lambda text: (F.length(text) % 2).cast("string"))
    assert groups(weak) == strong


def components_of_all_pairs(texts: dict[int, str | None], percent: int) -> dict[int, tuple[int, int]]:
    """Size and component of each text, from the comparison of every text with every other."""
    sets = {}
    for k, text in texts.items():
        w = (text or "").lower().split()
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {k: (len(sets[k]), root[k]) for k in sets}


def test_near_copies_whose_passages_all_occur_in_earlier_texts(spark, monkeypatch):
    # Lists of single values, in blocks of one member, stand for the long lists of large tables.
    monkeypatch.setattr(near_copies, "RUN", 1)
    monkeypatch.setattr(near_copies, "LIST_BLOCK", 1)
    whole = words(50, 154).split()
    texts = {k: " ".join(whole[25 * k : 25 * k + 29]) + " " + words(60 + k, 80) for k in range(6)}
    texts |= {10: " ".join(whole), 11: " ".join(whole) + " more"}
    rows = find_near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), percent=85)
    assert {r.id: (r.size, r.component) for r in rows.collect()} == components_of_all_pairs(texts, 85)


def test_near_copies_of_short_texts_with_a_word_more(spark):
    texts = {2 * k + more: words(3000 + k, 8) + " more" * more for k in range(40) for more in (0, 1)}
    rows = find_near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), percent=80)
    assert {r.id: (r.size, r.component) for r in rows.collect()} == components_of_all_pairs(texts, 80)


@pytest.mark.parametrize("block", [4, 2048])
def test_near_copies_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    rng, texts = random.Random(9), {0: None, 1: "", 2: "two words", 3: "Two  WORDS"}
    for group in range(3):
        base = words(20 + group, 120).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts[len(texts)] = " ".join(copy)
    sets = {}
    for k, text in texts.items():
        w = (text or "").lower().split()
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    rows = find_near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), percent=85)
    assert {r.id: (r.size, r.component) for r in rows.collect()} == {
        k: (len(sets[k]), root[k]) for k in sets
    }


def test_mix_meets_its_targets(docs):
    taken, target, size = {}, {}, {}
    for r in mix_sources(docs).collect():
        taken[r.source] = taken.get(r.source, 0) + r.words
        target[r.source] = r.target
        size[r.id] = (size.get(r.id, (0, 0))[0] + r.words, r["size"])
    assert len(size) == len(TEXTS) and None in taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert all(words <= 3 * own for words, own in size.values())


def test_language_and_toxicity_on_held_out_rows(spark):
    rows = []
    for k in range(400):
        rng = random.Random(k)
        lang = ("en", "de", "fr", "es")[k % 4]
        some = {"en": "the of and with", "de": "der und ist nicht", "fr": "les une est que", "es": "los una que del"}
        text = rng.choices(some[lang].split(), k=30) + (["idiot", "scum"] if k % 3 == 0 else ["friend"])
        rng.shuffle(text)
        rows.append((k, " ".join(text), lang, int(k % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    train, test = docs.where("doc_id % 4 <> doc_id div 4 % 4"), docs.where("doc_id % 4 = doc_id div 4 % 4")
    odd = spark.createDataFrame([(-1, None, None, None), (-2, "12 !", None, None)], docs.schema)
    found = test.union(odd).select(
        "doc_id", "lang", language_column(fit_language_model(train), F.col("text")).alias("f")
    ).collect()
    assert all(r.f.lang == (r.lang or "und") and 0 <= r.f.score <= 1 for r in found)
    model = fit_toxicity_model(docs, train)
    scores = {r.id: r.score for r in score_toxicity(test.union(odd), model).collect()}
    assert all((scores[r.doc_id] >= 0.3) == bool(r.toxic) for r in test.collect())
    assert 0 <= scores[-1] < 0.3


def test_training_texts_of_the_language_model_stay_out_of_the_driver(spark):
    some = {"en": "the of and with", "de": "der und ist nicht", "fr": "les une est que"}
    rows = [(k, f"{some[lang]} {k}", lang) for k in range(300) for lang in some]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    tracemalloc.start()
    try:
        model = fit_language_model(docs)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert model.family.names == ("germanic", "romance") and set(model.languages) == {"germanic", "romance"}
    # One row of features for each text alone takes 15 MB.
    assert peak < 5e6


def test_main_text_leaves_out_the_rest_of_the_page():
    page = """<html><body><header>Site</header><nav><a>Home</a></nav><div class="post"><h1>Title &amp; more</h1>
    <p>A first   paragraph<br>of some length, with words.</p><ul><li>one<li>two</ul><p>A last one, also long.</div>
    <div class="comments"><p>A comment that is quite long, longer than the rest.</p></div>
    <aside>Side</aside><script>var t = "</p>"</script><footer>End</footer></body></html>"""
    want = "Title & more\nA first paragraph of some length, with words.\none\ntwo\nA last one, also long."
    assert extract_main_text(page) == want
    assert extract_main_text(None) == extract_main_text("") == extract_main_text("<nav>a</nav>") == ""


def test_nearest_neighbours_against_all_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 8)).astype("f4")
    vectors[700:1000] = vectors[0]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(5000, None), (5100, [0.0] * 8), (5200, [float("nan")] * 8), (5300, [1.0, None] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in search_neighbours(table, lambda id: id % 100 == 0).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.distance, r.id)
    hits = 0
    for query in range(0, 1500, 100):
        distance = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        want = sorted((d, k) for k, d in enumerate(distance.tolist()) if k != query)[:10]
        hits += len({k for _, k in want} & {k for _, k in found[query].values()})
    assert sorted(found) == list(range(0, 1500, 100)) and hits >= 135


def test_a_query_in_a_small_cluster_has_all_its_neighbours(spark, monkeypatch):
    monkeypatch.setattr(nearest, "_calibrated_visits", lambda *_: 1)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(10, 8)) * 100
    vectors = np.concatenate([c + rng.normal(size=(200, 8)) for c in centres] + [1e5 + rng.normal(size=(4, 8))])
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = search_neighbours(table, lambda id: id % 20 == 0).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == dict.fromkeys(range(0, 2004, 20), 10)


def test_documents_stay_when_no_language_is_known(spark):
    rows = [(1, "some words", None), (2, "слова", None), (3, "12 !", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == rows[:2]


def test_stages_choose_rows_when_ids_are_repeated_or_null(spark):
    one, other, third = words(71, 40), words(72, 40), words(73, 40)
    rows = [(1, one, "s"), (1, one, "s"), (2, one, "s"), (3, other, "s"), (3, third, "s"), (None, words(74, 40), "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    want = sorted(rows[1:2] + rows[3:], key=str)
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        assert sorted(map(tuple, stage(spark, docs, "").collect()), key=str) == want
    unique = spark.createDataFrame(want, docs.schema)
    assert sorted(map(tuple, corpus_pipeline.mix_to_weights(spark, unique, "").collect()), key=str) == want


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    write_token_store(none, f"{tmp_path}/none", tokenizer_file(BYTES), 0)
    assert read_token_store(spark, f"{tmp_path}/none").isEmpty()
    assert pack_documents(none, tokenizer_file(WORDS), 2).isEmpty()
    assert find_exact_copies(none).isEmpty()
    assert find_near_copies(none).isEmpty()
    assert mix_sources(none).isEmpty()
    assert search_neighbours(
        spark.createDataFrame([], "vec_id long, embedding array<float>"), lambda id: id % 100 == 0
    ).isEmpty()


def test_a_task_of_the_mix_needs_one_python_worker(spark, monkeypatch):
    plans = []

    def noted(df, *rest):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return staged(df, *rest)

    staged = mixing.staged
    monkeypatch.setattr(mixing, "staged", noted)
    docs = spark.createDataFrame([(1, "a b", "web"), (2, "c", None)], "doc_id long, text string, source string")
    assert mix_sources(docs).where("slot is not null").count() > 0
    assert max(plan.count("MapInArrow") for plan in plans) == 1
