"""From raw documents to packed training sequences, one stored table per stage.

Each stage takes the documents that the stage before it kept and returns documents with
the same columns; the last one returns the pieces of the packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.workdirs import new_run_dir
from starmart.llm.common import TEXT_ROWS, read_table, staged, tokenizer_file
from starmart.llm.exact_copies import find_exact_copies
from starmart.llm.language import UNDETERMINED, fit_language_model, language_column
from starmart.llm.mixing import mix_sources
from starmart.llm.near_copies import find_near_copies
from starmart.llm.packing import pack_documents


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
USED = ("doc_id", "text", "lang", "source")


def keeping_columns(stage: Stage) -> Stage:
    """Give columns that no stage uses plain names while it runs, as theirs can be any."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = [name if name in USED else f"column{k}" for k, name in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), sf_dir).select(*names).toDF(*docs.columns)

    return run_stage


@keeping_columns
def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and fill in a missing language.

    When no document names its language there is nothing to learn from, and it stays missing.
    """
    model = fit_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("found", language_column(model, F.col("text")))
    known = staged(found, "corpus-languages", TEXT_ROWS).where(F.col("found.lang") != UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "found.lang"))


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``_row``, as document ids can be null or repeated.

    A row is known by its file and its place there, which stay the same however often the
    table is read.  Documents that do not come from files are stored first.
    """
    try:
        placed = docs.select("*", "_metadata.file_path", "_metadata.row_index")
    except AnalysisException:
        return with_row_keys(staged(docs, "corpus-rows"))
    # One row per file.
    paths = sorted(row[0] for row in placed.select("file_path").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(
        [(path, k << 36) for k, path in enumerate(paths)], "file_path string, first long"
    )
    key = (F.col("first") + F.col("row_index")).alias("_row")
    return placed.join(F.broadcast(numbers), "file_path").select(*docs.columns, key)


def first_of_each(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The row with the smallest document id of every group; ``groups`` has ``_row``, ``group``."""
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = (
        rows.select("_row", "doc_id").join(groups, "_row").groupBy("group").agg(F.min(order).alias("first"))
    )
    kept = first.select("first._row").hint("shuffle_hash")
    return rows.join(kept, "_row", "left_semi").drop("_row")


@keeping_columns
def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group with the same text."""
    rows = with_row_keys(docs)
    found = find_exact_copies(rows, id_col="_row")
    groups = found.select(F.col("id").alias("_row"), F.col("keep_id").alias("group"))
    return first_of_each(rows, groups)


@keeping_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    rows = with_row_keys(docs)
    found = find_near_copies(rows, id_col="_row")
    groups = found.select(F.col("id").alias("_row"), F.col("component").alias("group"))
    return first_of_each(rows, groups)


@keeping_columns
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents as the mix takes them, in the order of the mix.

    A document stays whole: each time the mix takes at least half of its words counts.
    """
    rows = with_row_keys(docs)
    share = F.round(F.sum("words") / F.first("size")).cast("int")
    taken = (
        mix_sources(rows, id_col="_row", shuffle_by=("doc_id", "text"))
        .where("slot is not null")
        .groupBy(F.col("id").alias("_row"))
        .agg(F.sort_array(F.collect_set("slot")).alias("_slots"), share.alias("_copies"))
        .where("_copies > 0")
    )
    # Copies start at evenly spaced slots among those that hold the document.
    turn = F.expr("_slots[cast(_turn * size(_slots) / _copies as int)]")
    turns = taken.withColumn("_turn", F.explode(F.expr("sequence(0, _copies - 1)"))).select(
        "_row", turn.alias("_slot")
    )
    mixed = rows.join(turns.hint("shuffle_hash"), "_row")
    return mixed.repartitionByRange("_slot", "doc_id").sortWithinPartitions("_slot", "doc_id")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4,096 word-level ids."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("language", identify_language),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``sf_dir``; each result is stored and read again."""
    path = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
