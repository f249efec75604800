"""The warehouse: versioned Parquet tables under one shared root folder.

Every write puts its rows into a folder of its own and then commits a new version of the
table: a record of all folders that make it up.  Replacing a table lists only the new
folders, appending adds them to those of the version before, and replacing partitions
drops the older folders of the partitions that were written.  Readers see one version or
the next, never a mix, and files are never changed or removed.

A version can be committed once: its record is prepared in a folder of its own and renamed to
the version's name, which file systems do for one writer only.  A writer that prepared its
commit from an older version than the current one fails instead of hiding what was published
in between.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_BATCH = "_batch"
_RECORD = "commit.json"
_UNKNOWN = "__HIVE_DEFAULT_PARTITION__"


class CommitConflict(RuntimeError):
    """Another writer has committed the version that this one prepared."""


class Commit(NamedTuple):
    """One version of a table; a retired table has no schema."""

    version: int
    folders: list[str]
    schema: str | None


class Batch(NamedTuple):
    """Rows written at once: their folders, their number and their schema."""

    folders: list[str]
    rows: int
    schema: StructType


def laid_out(
    df: DataFrame, partition_by: list[str] | None, sort_by: list[str] | None, gather: bool = True
) -> DataFrame:
    """Arrange rows for writing.

    With ``partition_by``, rows are rebalanced on the partition columns: adaptive
    execution gathers each partition value into few, evenly sized files and splits a
    value that holds a large share of the rows, instead of every task writing a small
    file into every partition.  ``sort_by`` orders rows within each file so the Parquet
    row-group statistics of those columns let range filters skip data.

    Without ``gather`` every task writes the rows it has, one file for each partition value
    among them.  That moves no rows between tasks and suits rows that already lie in large,
    even tasks, with few partition values.
    """
    if partition_by and not gather:
        return df.sortWithinPartitions(*partition_by, *(sort_by or ()))
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    return df


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log_path(self, name: str) -> str:
        return f"{self.root}/{name}/_commits"

    def data_path(self, name: str) -> str:
        return f"{self.root}/{name}/data"

    def _file_system(self, path: str):
        """The Hadoop file system that holds ``path``, and ``path`` as its own path type."""
        context = self.spark.sparkContext
        place = context._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(context._jsc.hadoopConfiguration()), place

    def current_version(self, name: str, version: int | None = None) -> Commit | None:
        """The table's latest commit, or that of ``version``; None if it has none."""
        files, log = self._file_system(self._log_path(name))
        if not files.exists(log):
            return None
        names = [entry.getPath().getName() for entry in files.listStatus(log)]
        known = [int(n.split("=")[1]) for n in names if n.startswith("version=")]
        wanted = max(known, default=None) if version is None else version
        if wanted not in known:
            return None
        stream = files.open(self._file_system(f"{self._log_path(name)}/version={wanted}/{_RECORD}")[1])
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        record = json.loads(text)
        return Commit(wanted, record["folders"], record["schema"])

    def _commit(self, name: str, version: int, folders: list[str], schema: str | None) -> None:
        """Publish a version, or raise :class:`CommitConflict` if it exists."""
        log, attempt = self._log_path(name), f"_attempt-{uuid.uuid4().hex}"
        files, prepared = self._file_system(f"{log}/{attempt}")
        stream = files.create(self._file_system(f"{log}/{attempt}/{_RECORD}")[1])
        try:
            stream.write(bytearray(json.dumps({"folders": folders, "schema": schema}).encode()))
        finally:
            stream.close()
        final = f"{log}/version={version}"
        # Renaming to a folder that exists fails or moves the attempt inside it.
        renamed = files.rename(prepared, self._file_system(final)[1])
        if not renamed or files.exists(self._file_system(f"{final}/{attempt}")[1]):
            raise CommitConflict(f"version {version} of table {name} was committed by another writer")

    def exists(self, name: str) -> bool:
        current = self.current_version(name)
        return current is not None and current.schema is not None

    def table(self, name: str, version: int | None = None) -> DataFrame:
        """The rows of the current version, or of an earlier one."""
        commit = self.current_version(name, version)
        if commit is None or commit.schema is None:
            raise LookupError(f"table {name} was never published or was dropped")
        return self._rows(name, commit.folders, StructType.fromJson(json.loads(commit.schema)))

    def written(self, name: str, batch: Batch) -> DataFrame:
        """The rows of one batch alone."""
        return self._rows(name, batch.folders, batch.schema)

    def _rows(self, name: str, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        base = self.data_path(name)
        reader = self.spark.read.schema(schema).option("basePath", base)
        return reader.parquet(*[f"{base}/{folder}" for folder in folders]).select(*schema.names)

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: list[str] | None,
        sort_by: list[str] | None,
        gather: bool = True,
    ) -> Batch:
        """Write rows to a new folder, counting them on the way."""
        batch = f"{_BATCH}=b{uuid.uuid4().hex[:12]}"
        seen = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        rows = laid_out(df, partition_by, sort_by, gather).observe(seen, F.count(F.lit(1)).alias("rows"))
        path = f"{self.data_path(name)}/{batch}"
        if not partition_by:
            rows.write.parquet(path)
            return Batch([batch], int(seen.get.get("rows", 0)), df.schema)
        rows.write.partitionBy(*partition_by).parquet(path)
        # The partitions written are the folders of the files.
        files = self.spark.read.schema(df.schema).parquet(path).inputFiles()
        parts = {unquote(file).split(f"/{batch}/", 1)[1].rsplit("/", 1)[0] for file in files}
        return Batch(
            [f"{batch}/{part}" for part in sorted(parts)], int(seen.get.get("rows", 0)), df.schema
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        sort_by: list[str] | None = None,
        gather: bool = True,
    ) -> int:
        """Publish ``df`` as the whole table; returns the rows written.

        See :func:`laid_out` for ``partition_by``, ``sort_by`` and ``gather``.
        """
        batch = self._write(name, df, partition_by, sort_by, gather)
        current = self.current_version(name)
        self._commit(name, current.version + 1 if current else 1, batch.folders, batch.schema.json())
        return batch.rows

    def overwrite_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: list[str],
        sort_by: list[str] | None = None,
        emptied: Iterable[tuple] = (),
        gather: bool = True,
    ) -> Batch:
        """Replace only the partitions that the rows of ``df`` fall in; returns what was written.

        ``emptied`` names further partitions, by their values, that have no rows any more.
        See :func:`laid_out` for ``gather``.
        """
        current = self.current_version(name)
        batch = self._write(name, df, partition_by, sort_by, gather)
        new = {folder.split("/", 1)[1] for folder in batch.folders}
        new |= {
            "/".join(f"{c}={_UNKNOWN if v is None else v}" for c, v in zip(partition_by, values, strict=True))
            for values in emptied
        }
        older = current.folders if current and current.schema else []
        if any("/" not in folder for folder in older):
            raise ValueError(f"table {name} was not written in partitions")
        kept = [folder for folder in older if folder.split("/", 1)[1] not in new]
        version = current.version + 1 if current else 1
        self._commit(name, version, kept + batch.folders, batch.schema.json())
        return batch

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> Batch:
        """Add rows to a table, matching its columns by name; returns what was written."""
        current = self.current_version(name)
        older = []
        if current and current.schema:
            older = current.folders
            target = self.table(name, current.version).schema
            df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in target])
        batch = self._write(name, df, partition_by, None)
        version = current.version + 1 if current else 1
        self._commit(name, version, older + batch.folders, batch.schema.json())
        return batch

    def drop(self, name: str) -> None:
        """Retire a table: its next version has no folders.  Earlier versions stay."""
        current = self.current_version(name)
        self._commit(name, current.version + 1 if current else 1, [], None)

    def reset(self, names: list[str]) -> None:
        """Retire every named table (see :meth:`drop`), as a full rebuild starts."""
        for name in names:
            if self.exists(name):
                self.drop(name)

    def register_views(self, names: list[str], prefix: str = "") -> None:
        """Give the current version of each table a name that plain SQL in this session can use."""
        for name in names:
            self.table(name).createOrReplaceTempView(prefix + name)
