"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.workdirs import new_run_dir

# ASCII white space, the separators between words in every operator of this subpackage.
SPACE_CLASS = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``, a single file or a folder of part files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Frees the shuffle files of a write when it ends, not when the driver next collects garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows with whole texts that go to a Python worker at once.
TEXT_ROWS = 500


def staged(df: DataFrame, job: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` once to the shared folder and return the stored table.

    Later steps read the files instead of repeating the work, and a lost executor takes
    none of it along.  ``batch_rows`` bounds the rows that go to a Python worker at once, for
    tables with long texts.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    before = {name: spark.conf.get(name) for name in (_BATCH_ROWS, _FREE_SHUFFLES)}
    spark.conf.set(_FREE_SHUFFLES, "true")
    if batch_rows:
        spark.conf.set(_BATCH_ROWS, batch_rows)
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_text(path: str) -> str:
    """A small local file of the driver, such as a tokenizer definition."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def unit_hash(*cols: str) -> Column:
    """A repeatable value in [0, 1) from the row's own columns; rows keep it on every run."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 30)) / F.lit(float(1 << 30))


def held_out(id_col: str) -> Column:
    """True for the quarter of rows kept out of training, by the crc32 of the id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def bounded_sample(df: DataFrame, key: str, size: int, stratum: str | None = None) -> DataFrame:
    """About ``size`` rows (per value of ``stratum``), chosen by the hash of ``key``.

    The share to keep follows from the row counts, so the sample's expected size does not
    grow with the table, every row has the same chance, and reruns choose the same rows.
    ``stratum`` must have few distinct values.
    """
    if stratum is None:
        total = df.count()
        return df.where(unit_hash(key) < size / max(total, 1))
    counts = df.groupBy(stratum).count().collect()
    keep = F.lit(False)
    for row in counts:
        keep = keep | (
            F.col(stratum).eqNullSafe(F.lit(row[0])) & (unit_hash(key) < size / row["count"])
        )
    return df.where(keep)
