"""Toxicity scores from two character models with Kneser-Ney smoothing.

One model is estimated from toxic documents and one from ordinary ones.  Both discount
their own counts and give the freed share to the same lower-order model, which counts in
how many contexts a sequence occurs anywhere in the corpus, so an expression that is rare
in one class is judged by what all documents say about it.  A document is scored by the
difference of the two log-likelihoods per character, over the whole text and over its most
suspicious passage; a logistic curve turns both into a probability.

Characters are folded to 32 symbols, so the count tables have a fixed size of
:data:`CELLS` however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import bounded_sample, held_out, read_table, staged

SYMBOLS = 32
ORDER = 4
CELLS = SYMBOLS**ORDER
DISCOUNT = 0.75
# Characters of the passage that is judged on its own.
PASSAGE = 48
# Labelled documents per class that are counted as such, chosen by the hash of their id.
CLASS_DOCUMENTS = 100_000
# Documents per class that fit the logistic curve.
CURVE_DOCUMENTS = 4000
THRESHOLD = 0.3

_ORDINARY, _TOXIC, _UNLABELLED = 0, 1, 2


@cache
def _symbols() -> np.ndarray:
    """Symbol of each code point: 1 to 26 for a to z, 27 digits, 28 to 31 other letters."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        char = chr(code)
        if "a" <= char <= "z":
            table[code] = code - 96
        elif char.isdigit():
            table[code] = 27
        elif char.isalpha():
            table[code] = 28 + code % 4
    return table


def sequences(text: str | None) -> np.ndarray:
    """Cell of each run of :data:`ORDER` symbols; runs of separators count as one."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
    symbols = _symbols()[codes]
    if len(symbols):
        symbols = symbols[np.append(True, (symbols[1:] > 0) | (symbols[:-1] > 0))]
    padded = np.zeros(len(symbols) + ORDER, np.int32)
    padded[ORDER - 1 : -1] = symbols
    cells = padded[: len(symbols) + 1].copy()
    for shift in range(1, ORDER):
        cells = cells * SYMBOLS + padded[shift : shift + len(symbols) + 1]
    return cells


def count_sequences(labelled: DataFrame) -> np.ndarray:
    """Occurrences of each cell in ordinary, toxic and unlabelled texts, shape (3, CELLS).

    ``labelled`` has ``text`` and ``label`` (0, 1 or null).  Every whole text is counted in
    its own task; only the counts, at most :data:`CELLS` per task, are exchanged.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((3, CELLS), np.int64)
        for batch in batches:
            waiting: list[list[np.ndarray]] = [[], [], []]
            held = 0
            for text, label in zip(batch["text"], batch["label"].to_pylist(), strict=True):
                cells = sequences(text.as_py())
                waiting[_UNLABELLED if label is None else int(label > 0)].append(cells)
                held += len(cells)
                if held > 4 * CELLS:
                    _add(totals, waiting)
                    held = 0
            _add(totals, waiting)
        used = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *(pa.array(t[used]) for t in totals)], ["cell", "n0", "n1", "n2"]
        )

    per_task = labelled.select("text", "label").mapInArrow(
        count, "cell long, n0 long, n1 long, n2 long"
    )
    found = per_task.groupBy("cell").agg(*(F.sum(f"n{k}").alias(f"n{k}") for k in range(3)))
    counts, table = np.zeros((3, CELLS), np.int64), found.toArrow()
    for k in range(3):
        counts[k, table["cell"].to_numpy()] = table[f"n{k}"].to_numpy()
    return counts


def _add(totals: np.ndarray, waiting: list[list[np.ndarray]]) -> None:
    for total, cells in zip(totals, waiting, strict=True):
        if cells:
            total += np.bincount(np.concatenate(cells), minlength=CELLS)
            cells.clear()


def _smoothed(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Discounted shares of each row of ``counts``, the rest dealt out as ``lower`` says."""
    total = counts.sum(axis=1, keepdims=True)
    freed = DISCOUNT * (counts > 0).sum(axis=1, keepdims=True)
    own = np.maximum(counts - DISCOUNT, 0) + freed * lower
    return np.where(total > 0, own / np.maximum(total, 1), lower)


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """Log of toxic over ordinary probability of each cell's last symbol after the others."""
    seen = counts.sum(axis=0) > 0
    contexts = []
    for length in range(ORDER - 1, 0, -1):
        # How many different symbols precede each shorter sequence in the corpus.
        seen = seen.reshape(SYMBOLS, SYMBOLS**length)
        contexts.append(seen.sum(axis=0))
        seen = contexts[-1] > 0
    shared = np.full((1, SYMBOLS), 1 / SYMBOLS)
    for preceding in reversed(contexts):
        rows = preceding.reshape(-1, SYMBOLS)
        shared = _smoothed(rows, np.tile(shared, (len(rows) // len(shared), 1)))
    shared = np.tile(shared, (SYMBOLS, 1))
    toxic, ordinary = (
        _smoothed(counts[k].reshape(-1, SYMBOLS), shared) for k in (_TOXIC, _ORDINARY)
    )
    return np.log(toxic / ordinary).ravel().astype(np.float32)


def evidence(text: str | None, ratios: np.ndarray) -> tuple[float, float]:
    """Mean log ratio per character of the whole text and of its most toxic passage."""
    values = ratios[sequences(text)]
    sums = np.append(0, np.cumsum(values, dtype=np.float64))
    if len(values) <= PASSAGE:
        return sums[-1] / len(values), sums[-1] / PASSAGE
    return sums[-1] / len(values), (sums[PASSAGE:] - sums[:-PASSAGE]).max() / PASSAGE


@dataclass(frozen=True)
class ToxicityModel:
    ratios: np.ndarray
    curve: np.ndarray

    def score(self, text: str | None) -> float:
        """0 to 1; a text without letters and digits says nothing and scores 0."""
        if not any(map(str.isalnum, text or "")):
            return 0.0
        whole, passage = evidence(text, self.ratios)
        return float(1 / (1 + np.exp(-np.dot(self.curve, (whole, passage, 1)))))


def _fit_curve(x: np.ndarray, y: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a small penalty on the slopes."""
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = np.column_stack(((x - centre) / scale, np.ones(len(x))))
    beta, penalty = np.zeros(3), np.diag((1e-3, 1e-3, 1e-6))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ beta, -30, 30)))
        slope = z.T @ (share * (y - p)) - penalty @ beta
        bend = (z * (share * p * (1 - p))[:, None]).T @ z + penalty
        beta = beta + np.linalg.solve(bend, slope)
    slopes = beta[:2] / scale
    return np.append(slopes, beta[2] - slopes @ centre)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Learn from the labels of ``labels`` and the texts of all ``docs``.

    The counts cover every text.  At most about :data:`CLASS_DOCUMENTS` per class count as
    labelled, so their ids are sent to all tasks and no text is moved to find them.  One
    labelled document in four is counted as unlabelled and left to fit the curve, from at most
    about :data:`CURVE_DOCUMENTS` per class.  Without labels of both kinds every text scores 0.
    Null texts count as empty, null labels as none, and repeated rows count each time.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")
    )
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = staged(bounded_sample(known, "id", CLASS_DOCUMENTS, "label"), "toxicity-labels")
    joined = texts.join(F.broadcast(known), "id", "left")
    for_curve = F.xxhash64("id", F.lit("curve")) % 4 == 0
    counted = joined.withColumn("label", F.when(~for_curve, F.col("label")))
    ratios = log_ratios(count_sequences(counted))

    pool = known.where(for_curve)
    totals = dict(pool.groupBy("label").count().collect())
    chosen = bounded_sample(pool, "id", CURVE_DOCUMENTS, "label")
    rows = [(*evidence(r.text, ratios), r.label) for r in texts.join(F.broadcast(chosen), "id").toLocalIterator()]
    y = np.array([r[2] > 0 for r in rows], float)
    if not 0 < y.sum() < len(y):
        return ToxicityModel(ratios, np.array([0, 0, -50.0]))
    share = np.where(y > 0, totals.get(1, 0) / y.sum(), totals.get(0, 0) / (1 - y).sum())
    x = np.array([r[:2] for r in rows])
    return ToxicityModel(ratios, _fit_curve(x, y, share / share.sum()))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher is more toxic) of every whole text.

    A text that is null, empty or without letters and digits scores 0; repeated rows score alike.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(scores, pa.float64())], ["id", "score"]
            )

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(score, "id long, score double")


def run_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents, learned without the labels of the held-out quarter."""
    docs = read_table(spark, source_dir, "documents")
    labels = read_table(spark, source_dir, "labels").where(~held_out("doc_id"))
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels))
    return scored.select(
        F.col("id").alias("doc_id"),
        held_out("id").alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
