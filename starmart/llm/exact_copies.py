"""Exact de-duplication of texts with keyed streaming state.

Fingerprints of the documents are read as a stream.  For every digest the state keeps the
smallest document id, the file that holds that document and the number of copies; it
lives in RocksDB on the executors' disks, never expires, and is saved to the shared
checkpoint folder, so later files can be matched against everything seen before.

A digest only nominates copies.  The texts behind each digest with several documents are
compared in full, and should two different texts ever share a digest, they are grouped by
their bytes instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.workdirs import new_run_dir
from starmart.llm.common import read_table, staged

_STATE = "spark.sql.streaming.stateStore."
# Many small stores share a disk and the memory of an executor, so none reserves space ahead
# of its data, all share one bounded cache, and only changes are sent to the shared folder.
_STATE_CONF = {
    f"{_STATE}providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE}rocksdb.allowFAllocate": "false",
    f"{_STATE}rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}rocksdb.boundedMemoryUsage": "true",
    f"{_STATE}rocksdb.maxMemoryUsageMB": "128",
}

# A run of white space that is not one plain space already.
_UNEVEN_SPACE = r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*"


# The groups of exact copies in DuckDB's SQL, over the table ``documents``.
EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       sha256(body) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY body)
"""


def normalised(text_col: str) -> Column:
    """The text with every run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), _UNEVEN_SPACE, " ")


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def update_copy_groups(spark: SparkSession, fingerprints: str, state: str) -> DataFrame:
    """Bring the groups of ``state`` up to date with all files in ``fingerprints``.

    Files already seen are not read again.  Returns ``digest``, ``keeper`` (smallest ``id``
    and its ``file``) and ``group_size`` for every digest seen so far.
    """
    schema = "id long, file string, digest string"
    groups = (
        spark.readStream.schema(schema)
        .parquet(fingerprints)
        .groupBy("digest")
        .agg(F.min(F.struct("id", "file")).alias("keeper"), F.count("*").alias("group_size"))
    )

    def save(changed: DataFrame, batch: int) -> None:
        # A repeated batch replaces its own folder.
        changed.write.mode("overwrite").parquet(f"{state}/groups/batch={batch}")

    before = {name: spark.conf.get(name, None) for name in _STATE_CONF}
    for name, value in _STATE_CONF.items():
        spark.conf.set(name, value)
    try:
        query = (
            groups.writeStream.outputMode("update")
            .foreachBatch(save)
            .option("checkpointLocation", f"{state}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    query.awaitTermination()

    stored = "digest string, keeper struct<id: long, file: string>, group_size long, batch long"
    changes = spark.read.schema(stored).parquet(f"{state}/groups")
    # A group only ever grows and its smallest id only ever falls.
    return changes.groupBy("digest").agg(
        F.min("keeper").alias("keeper"), F.max("group_size").alias("group_size")
    )


def find_exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest=sha256_hex,
) -> DataFrame:
    """Group documents whose normalised texts are identical; the smallest id of each stays.

    Returns one row per input row: ``id``, ``keep_id``, ``group_size``, ``kept``,
    ``digest`` and ``keeper_file`` (the file that holds the document that stays, empty if
    ``docs`` was not read from files).  Null texts count as empty and so are copies of
    each other.  Ids must be unique: rows that repeat an id share one decision.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "exact-copies")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), normalised(text_col).alias("body"))
    texts.select("id", F.input_file_name().alias("file"), digest(F.col("body")).alias("digest")).write.parquet(
        f"{path}/fingerprints"
    )
    prints = spark.read.parquet(f"{path}/fingerprints").select("id", "digest")
    groups = update_copy_groups(spark, f"{path}/fingerprints", f"{path}/state")

    members = staged(
        prints.join(groups, "digest").select(
            "id",
            F.col("keeper.id").alias("keep_id"),
            "group_size",
            (F.col("id").eqNullSafe(F.col("keeper.id"))).alias("kept"),
            "digest",
            F.col("keeper.file").alias("keeper_file"),
        ),
        "exact-copies",
    )
    hits = members.where("group_size > 1").select("id", "digest")
    bodies = texts.join(hits.hint("shuffle_hash"), "id")
    differing = staged(
        bodies.groupBy("digest")
        .agg(F.min("body").alias("low"), F.max("body").alias("high"))
        .where("low <> high")
        .select("digest"),
        "exact-copies",
    )
    if differing.isEmpty():
        return members
    return _split_by_bytes(members, bodies, differing)


def _split_by_bytes(members: DataFrame, bodies: DataFrame, differing: DataFrame) -> DataFrame:
    """Regroup the documents of digests that stand for several texts by the texts."""
    mixed = bodies.join(differing, "digest", "left_semi")
    groups = mixed.groupBy("digest", "body").agg(
        F.min("id").alias("keep_id"), F.count("*").alias("group_size")
    )
    files = members.select(F.col("id").alias("keep_id"), "keeper_file")
    regrouped = (
        mixed.join(groups, ["digest", "body"])
        .withColumn("kept", F.col("id") == F.col("keep_id"))
        .join(files, "keep_id")
        .select(*members.columns)
    )
    return members.join(differing, "digest", "left_anti").select(*members.columns).union(regrouped)


def run_exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact copies among all documents, dropped ones included."""
    found = find_exact_copies(read_table(spark, source_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        *["keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")],
    )
