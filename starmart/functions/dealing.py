"""How many tasks a table is dealt to, from its number of rows.

Adaptive execution sizes tasks by compressed bytes.  Keys that count up compress so well that
such a task can hold millions of rows, which take gigabytes once they are hashed or sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000


def tasks_for(spark: SparkSession, rows: int) -> int | None:
    """Tasks that hold about ``ROWS_PER_TASK`` rows each; None if one can hold them all."""
    if rows <= ROWS_PER_TASK:
        return None
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def dealt(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``df`` with the rows of each key together in one of ``tasks`` tasks, or as it is without ``tasks``."""
    return df.repartition(tasks, *keys) if tasks else df
