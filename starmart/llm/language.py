"""Language identification in two steps: the family first, then the language within it.

A text is described by how often hashed sequences of two and three letters occur in it.
Linear support vector machines, one for each pair of families, choose the family; closely
related languages are then told apart by one machine for each pair inside that family.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from starmart.llm.common import TEXT_ROWS, bounded_sample, held_out, read_table, staged

# Training documents over all languages together, and at most for one language.
SAMPLE_DOCUMENTS = 4000
SAMPLE_PER_LANGUAGE = 1000
FEATURES = 4096
# A feature that occurs in a text, as training examples are stored.
_ENTRY = np.dtype([("feature", "<u2"), ("value", "<f2")])
UNDETERMINED = "und"

# ISO 639-1 codes by language family; a code not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fo", "fy", "is", "lb", "nl", "nn", "no", "nb", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "rm", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "uralic": ("et", "fi", "hu", "se"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "ug", "uz"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "ku", "mr", "ne", "pa", "ps", "sd", "tg", "ur"),
    "semitic": ("am", "ar", "he", "mt"),
    "austronesian": ("id", "jv", "mg", "mi", "ms", "su", "tl"),
    "dravidian": ("kn", "ml", "ta", "te"),
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}


def family_of(lang: str) -> str:
    return _FAMILY_OF.get(lang, lang)


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_features(text: str | None) -> np.ndarray | None:
    """Unit vector of letter sequences over the whole text; None if it has no letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
    letter = _letters()[codes]
    if not letter.any():
        return None
    padded = np.zeros(len(codes) + 2, np.uint32)
    padded[1:-1] = np.where(letter, codes, 0)
    pairs = padded[:-1] * np.uint32(0x9E3779B1) + padded[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + padded[2:] * np.uint32(0x27D4EB2F)
    pairs = pairs[(padded[:-1] > 0) | (padded[1:] > 0)]
    triples = triples[padded[1:-1] > 0]
    counts = np.bincount(np.concatenate((pairs, triples)) >> np.uint32(20), minlength=FEATURES)
    vector = np.sqrt(counts).astype(np.float32)
    return vector / np.linalg.norm(vector)


def fit_machine(x: np.ndarray, y: np.ndarray, steps: int = 200, penalty: float = 1e-4) -> np.ndarray:
    """Weights and intercept of a linear support vector machine with squared hinge loss.

    ``y`` is +1 or -1; both classes weigh the same.  Accelerated gradient descent.
    """
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    share = share.astype(np.float32)
    weights = np.zeros(x.shape[1] + 1, np.float32)
    ahead, rate = weights.copy(), 1 / (4 + penalty)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead[:-1] + ahead[-1]))
        pull = 2 * share * slack * y
        slope = np.append(x.T @ pull - penalty * ahead[:-1], pull.sum()).astype(np.float32)
        following = ahead + rate * slope
        ahead = following + step / (step + 3) * (following - weights)
        weights = following
    return weights


@dataclass(frozen=True)
class PairwiseChoice:
    """One machine for each pair of names; the name with the largest total margin wins."""

    names: tuple[str, ...]
    machines: np.ndarray

    def choose(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the winners in ``names`` and how sure each choice is, 0 to 1."""
        margins = x @ self.machines[:, :-1].T + self.machines[:, -1]
        totals = np.zeros((len(x), len(self.names)))
        least = np.full((len(x), len(self.names)), np.inf)
        for k, (a, b) in enumerate(combinations(range(len(self.names)), 2)):
            for name, margin in ((a, margins[:, k]), (b, -margins[:, k])):
                totals[:, name] += np.clip(margin, -1, 1)
                least[:, name] = np.minimum(least[:, name], margin)
        best = totals.argmax(axis=1)
        return best, 1 / (1 + np.exp(-4 * least[np.arange(len(x)), best]))


@dataclass(frozen=True)
class LanguageModel:
    """The choice of a family and, for each family, of a language."""

    family: PairwiseChoice
    languages: dict[str, PairwiseChoice]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        families, sure = self.family.choose(x)
        found = np.empty(len(x), object)
        for k, name in enumerate(self.family.names):
            rows = np.flatnonzero(families == k)
            if len(rows):
                best, within = self.languages[name].choose(x[rows])
                found[rows] = np.array(self.languages[name].names, object)[best]
                sure[rows] *= within
        return found, sure


def _examples(sample: DataFrame) -> DataFrame:
    """``lang``, ``place`` and non-zero ``features`` of each text and of a passage from its middle."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, features = [], [], []
            for k, text in enumerate(batch["text"].to_pylist()):
                words = (text or "").split()
                middle = len(words) // 2
                for part, passage in enumerate((text, " ".join(words[middle : middle + 6]))):
                    vector = letter_features(passage)
                    if vector is not None:
                        entries = np.empty(np.count_nonzero(vector), _ENTRY)
                        entries["feature"] = np.flatnonzero(vector)
                        entries["value"] = vector[entries["feature"]]
                        rows.append(k)
                        places.append(2 * batch["place"][k].as_py() + part)
                        features.append(entries.tobytes())
            langs = batch["lang"].take(pa.array(rows, pa.int64()))
            columns = [langs, pa.array(places, pa.int64()), pa.array(features, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "place", "features"])

    placed = sample.withColumn("place", F.monotonically_increasing_id())
    return placed.mapInArrow(describe, "lang string, place long, features binary")


def _fit_in_task(examples: pa.Table) -> pa.Table:
    """The machine that tells the examples of side 1 from those of side -1."""
    examples = examples.sort_by("place")
    x = np.zeros((examples.num_rows, FEATURES), np.float32)
    for row, features in zip(x, examples["features"], strict=True):
        entries = np.frombuffer(features.as_py(), _ENTRY)
        row[entries["feature"]] = entries["value"]
    weights = fit_machine(x, examples["side"].to_numpy())
    return pa.table([examples["machine"][:1], pa.array([weights.tobytes()])], names=["machine", "weights"])


def fit_language_model(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel | None:
    """Learn from a bounded sample of ``labelled``; None if no text has a label and a letter.

    The sample has about :data:`SAMPLE_DOCUMENTS` documents in all, chosen by the hash of
    their id.  Each counts twice, as a whole and as a short passage from its middle, so
    short texts are recognised too.  Every machine is fitted by a task of its own, and only
    its weights come to the driver.
    """
    known = labelled.where(F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    )
    languages = max(1, known.select("lang").distinct().count())
    size = min(SAMPLE_PER_LANGUAGE, SAMPLE_DOCUMENTS // languages)
    sample = bounded_sample(known, "id", size, "lang").select("text", "lang")
    examples = staged(_examples(sample), "language", TEXT_ROWS)
    langs = sorted(row.lang for row in examples.select("lang").distinct().collect())
    if not langs:
        return None
    families = sorted({family_of(lang) for lang in langs})
    # The first choice is that of a family, the others are those within each family.
    choices = [families, *([lang for lang in langs if family_of(lang) == f] for f in families)]
    pairs = [(k, pair) for k, names in enumerate(choices) for pair in combinations(names, 2)]
    sides = []
    for machine, (k, pair) in enumerate(pairs):
        named = {lang: lang if k else family_of(lang) for lang in langs}
        sides += [(lang, machine, 1.0 if name == pair[0] else -1.0) for lang, name in named.items() if name in pair]
    roles = labelled.sparkSession.createDataFrame(sides, "lang string, machine int, side float")
    fitted = (
        examples.join(F.broadcast(roles), "lang")
        .groupBy("machine")
        .applyInArrow(_fit_in_task, "machine int, weights binary")
    )
    weights = {row.machine: np.frombuffer(row.weights, np.float32) for row in fitted.collect()}
    found = []
    for k, names in enumerate(choices):
        machines = [weights[machine] for machine, (choice, _) in enumerate(pairs) if choice == k]
        found.append(PairwiseChoice(tuple(names), np.array(machines, np.float32).reshape(-1, FEATURES + 1)))
    return LanguageModel(found[0], dict(zip(families, found[1:], strict=True)))


def language_column(model: LanguageModel | None, text: Column) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for every whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every text when
    nothing was learned.
    """

    @F.arrow_udf(StructType().add("lang", StringType()).add("score", DoubleType()))
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            langs = np.full(len(batch), UNDETERMINED, object)
            scores = np.zeros(len(batch))
            for at in range(0, len(batch) if model else 0, 256):
                vectors = [letter_features(text.as_py()) for text in batch[at : at + 256]]
                known = [k for k, vector in enumerate(vectors) if vector is not None]
                if known:
                    rows = np.array(known) + at
                    langs[rows], scores[rows] = model.predict(np.array([vectors[k] for k in known]))
            yield pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"]
            )

    return predict(text)


def run_language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of all documents, learned without the held-out quarter."""
    docs = read_table(spark, source_dir, "documents")
    model = fit_language_model(docs.where(~held_out("doc_id")))
    found = docs.select("doc_id", language_column(model, F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
    )
