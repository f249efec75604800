"""How far the sources of each language differ in their words.

Texts are cut into terms by one translation table: ``bytes.translate`` lowers A-Z and blanks
everything in ASCII that is no letter, ``bytes.split`` gives the terms and a ``Counter`` per
document their frequencies.  Tasks add up documents of the same language and source before
anything is shuffled, and only terms that occur are stored; what a term that a source lacks
adds to a sum is the same for all such terms.

The share of a term in a source is smoothed and rounded down to whole parts of ``SCALE``, so
all results are exact integers.  Two reports come out of one pass over the texts:

- ``pair``: for each two sources of a language, the sum over all kept terms of the difference
  between their shares;
- ``term``: for each source, the terms that it uses more than its language as a whole does.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.common import read_table, staged

LEAST_DOCUMENTS = 30
SMOOTHING = 5
SCALE = 1_000_000_000
TOP_TERMS = 50

# A task hands on its sums when it holds this many terms.
_HELD_TERMS = 300_000
# Counts of terms in sources that one task compares at once.
_BLOCK_COUNTS = 200_000
_MATRIX_CELLS = 1 << 20
_PART_BYTES = 1 << 20

_BLANKED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))

_COUNTS = "lang string, source string, term string, occurrences long, documents long"
_COUNTS_ARROW = pa.schema(
    [("lang", pa.string()), ("source", pa.string()), ("term", pa.string())]
    + [("occurrences", pa.int64()), ("documents", pa.int64())]
)


def term_counts(text: bytes) -> Counter:
    """Occurrences of each term: a run of ASCII letters (A-Z lower-cased) and characters beyond ASCII."""
    blanked, found, start = text.translate(_BLANKED), Counter(), 0
    while start < len(blanked):
        # A very long text goes in parts that end at a separator.
        stop = blanked.find(b" ", start + _PART_BYTES)
        stop = len(blanked) if stop < 0 else stop
        found.update(blanked[start:stop].split())
        start = stop
    return found


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term; the empty term counts documents."""
    # Documents that hold each term, and its occurrences beyond the first in each of them.
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows() -> pa.RecordBatch:
        tables = []
        for (lang, source), (documents, further) in groups.items():
            further[b""] = -documents[b""]
            counts = np.fromiter(documents.values(), np.int64, len(documents))
            more = np.fromiter((further.get(term, 0) for term in documents), np.int64, len(documents))
            columns = [pa.repeat(pa.scalar(name, pa.string()), len(documents)) for name in (lang, source)]
            columns.append(pa.array(documents, pa.binary()).cast(pa.string()))
            tables.append(pa.table([*columns, pa.array(counts + more), pa.array(counts)], schema=_COUNTS_ARROW))
        groups.clear()
        return pa.concat_tables(tables).combine_chunks().to_batches()[0]

    held = 0
    for batch in batches:
        langs, sources = batch["lang"].to_pylist(), batch["source"].to_pylist()
        for lang, source, text in zip(langs, sources, batch["text"], strict=True):
            documents, further = groups.setdefault((lang, source), (Counter(), Counter()))
            before = len(documents)
            found = term_counts(text.as_py())
            documents.update(found.keys())
            for term, count in found.items():
                if count > 1:
                    further[term] += count - 1
            documents[b""] += 1
            held += len(documents) - before
            if held >= _HELD_TERMS:
                yield rows()
                held = 0
    if groups:
        yield rows()


def _shares(counts: np.ndarray, below: np.ndarray) -> np.ndarray:
    """``1 + floor(SCALE * (count + SMOOTHING) / below)``, three digits at a time.

    So no product overflows.
    """
    whole, rest = np.divmod(counts + SMOOTHING, below)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, below)
        whole = whole * 1000 + more
    return whole + 1


def _compared(top_terms: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """Both reports over one block of terms of a language.

    Takes the counts of the block's terms and all sources of the language; returns the sums of
    differences for each two sources and the ``top_terms`` best terms of each source.
    """

    def compare(key: tuple, counts: pa.Table, sources: pa.Table) -> pa.Table:
        names = sources["source"].combine_chunks()
        smooth = SMOOTHING * sources["terms"].to_numpy()
        below = sources["total"].to_numpy() + smooth
        sums = np.zeros((len(names), len(names)), np.int64)
        one, other = np.triu_indices(len(names), 1)
        best = [names.slice(0, 0), pa.array([], pa.string()), np.zeros(0, np.int64)]
        if counts.num_rows:
            coded = counts["term"].combine_chunks().dictionary_encode()
            # Terms numbered in the order of their bytes.
            number = np.argsort(pc.sort_indices(coded.dictionary).to_numpy())[coded.indices.to_numpy()]
            order = np.argsort(number, kind="stable")
            row = number[order]
            column = pc.index_in(counts["source"], value_set=names).to_numpy()[order]
            share = _shares(counts["occurrences"].to_numpy()[order], below[column])

            above = share - _shares(
                counts["lang_count"].to_numpy()[order], (sources["lang_total"].to_numpy() + smooth)[column]
            )
            ranked = np.lexsort((row, -above, column))
            ranked = ranked[(counts["occurrences"].to_numpy()[order] > 0)[ranked] & (above[ranked] > 0)]
            place = np.arange(len(ranked)) - np.searchsorted(column[ranked], column[ranked])
            ranked = ranked[place < top_terms]
            best = [names.take(column[ranked]), counts["term"].take(order[ranked]).combine_chunks(), above[ranked]]

            absent = _shares(np.zeros(len(names), np.int64), below)
            step = max(1, _MATRIX_CELLS // len(names))
            for at in range(0, int(row[-1]) + 1, step):
                low, high = np.searchsorted(row, [at, at + step])
                shares = np.tile(absent, (int(row[high - 1]) + 1 - at, 1))
                shares[row[low:high] - at, column[low:high]] = share[low:high]
                for k in range(len(names) - 1):
                    sums[k, k + 1 :] += np.abs(shares[:, k + 1 :] - shares[:, k, None]).sum(axis=0)
        found = [(names.take(one), "pair", names.take(other), sums[one, other]), (best[0], "term", *best[1:])]
        return pa.concat_tables(
            pa.table(
                [pa.repeat(key[0].cast(pa.string()), len(source)), source, pa.repeat(part, len(source)), item, value],
                ["lang", "source", "part", "item", "value"],
            )
            for source, part, item, value in found
        )

    return compare


def audit_sources(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    least_documents: int = LEAST_DOCUMENTS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` of both reports.

    A language keeps the terms that occur in at least ``least_documents`` of its documents.
    Ranks count from 1 in each source and part, the largest value first, equal ones by the
    bytes of the item.  Null texts, languages and sources count as empty strings; repeated
    rows count each time; an empty table gives no rows.  A source without any kept term has
    pairs and no terms, and a language with one source has no pairs.
    """
    texts = docs.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"))],
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )
    # Dealt by term once, all sums by term need no further shuffle.  Both sums below read every
    # column, so that Spark sees one and the same shuffle and goes over the texts once.
    counted = texts.mapInArrow(_counted, _COUNTS).repartition("lang", "term")
    sums = [F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents")]
    by_lang = counted.groupBy("lang", "term").agg(*sums, F.count("source").alias("parts"))
    frequent = by_lang.where(
        ((F.col("documents") >= least_documents) | (F.col("term") == "")) & (F.col("parts") > 0)
    ).select("lang", "term", F.col("occurrences").alias("lang_count"))
    by_source = (
        counted.join(frequent.hint("shuffle_hash"), ["lang", "term"])
        .groupBy("lang", "term", "lang_count", "source")
        .agg(*sums)
    )
    stored = staged(by_source, "source-terms")
    kept = stored.where("term <> ''")

    # The empty term stands for the documents and so names every source.
    terms = stored.groupBy("lang", "term").agg(F.first("lang_count").alias("lang_count"))
    sizes = terms.groupBy("lang").agg(
        F.count_if(F.col("term") != "").alias("terms"), F.sum("lang_count").alias("lang_total")
    )
    totals = stored.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    groups = staged(totals.join(sizes, "lang"), "source-groups")

    blocks = 1 + kept.count() // _BLOCK_COUNTS
    dealt = kept.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)))
    everywhere = groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    compared = (
        dealt.groupBy("lang", "block")
        .cogroup(everywhere.groupBy("lang", "block"))
        .applyInArrow(_compared(top_terms), "lang string, source string, part string, item string, value long")
        .groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
    )
    # Each two sources were compared once; both have the sum.
    there = F.struct("source", "item")
    back = F.struct(F.col("item").alias("source"), F.col("source").alias("item"))
    both = F.when(F.col("part") == "pair", F.array(there, back)).otherwise(F.array(there))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return (
        compared.select("lang", "part", "value", F.inline(both))
        .select("lang", "source", "part", "item", "value", rank.alias("rank"))
        .where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
    )


def run_source_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the sources of all documents, language by language."""
    return audit_sources(read_table(spark, source_dir, "documents"))
