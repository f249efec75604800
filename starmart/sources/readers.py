"""Readers for operational sources: lake files, live JDBC tables and warehouse tables.

Every reader applies the declared schema from :mod:`starmart.schemas` and never infers
one.  A source may have its own names for the tables.  Live databases are read in parallel
ranges of a key; tables of files are dealt into such ranges when a key is given, and otherwise
rely on the scan's own split planning, with filters and column pruning pushed into it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schemas import ALL_SOURCE_TABLES, TableSpec


@dataclass(frozen=True)
class FileSource:
    """A folder of lake files, one ``{table}.{format}`` entry per table.

    ``names`` holds the source's own name of each table that it calls differently.
    """

    root: str
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    names: dict[str, str] = field(default_factory=dict)

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{self.names.get(table, table)}.{self.format}"


@dataclass(frozen=True)
class CatalogSource:
    """Tables of a catalog schema, such as that of a database attached to the session."""

    schema: str
    names: dict[str, str] = field(default_factory=dict)

    def qualified(self, table: str) -> str:
        return f"{self.schema}.{self.names.get(table, table)}"


@dataclass(frozen=True)
class JdbcSource:
    """A live PostgreSQL or MySQL database reached over JDBC.

    ``schema`` is the remote schema holding the operational tables; ``properties`` carries
    the user, password and driver class, as ``spark.read.jdbc`` expects them.
    """

    url: str
    schema: str | None = None
    properties: dict[str, str] = field(default_factory=dict)
    fetch_size: int = 10_000
    names: dict[str, str] = field(default_factory=dict)

    def qualified(self, table: str) -> str:
        own = self.names.get(table, table)
        return f"{self.schema}.{own}" if self.schema else own


Source = FileSource | CatalogSource | JdbcSource


def _spec(table: str | TableSpec) -> TableSpec:
    return table if isinstance(table, TableSpec) else ALL_SOURCE_TABLES[table]


def conform_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast every declared column by name to its declared type, in declared order."""
    return df.select([F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])


def read_files(
    spark: SparkSession, source: FileSource, table: str | TableSpec
) -> DataFrame:
    """Read one table of a file source under its declared schema, without inference."""
    spec = _spec(table)
    reader = spark.read.format(source.format).schema(spec.schema)
    for k, v in source.options.items():
        reader = reader.option(k, v)
    return reader.load(source.path(spec.name))


def range_predicates(column: str, bounds: list[int]) -> list[str]:
    """Conditions of which every row meets exactly one, whatever the bounds.

    The first and last range are open, and rows without a key fall in the first.
    """
    cuts = sorted(set(bounds))
    if not cuts:
        return ["1 = 1"]
    inner = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    return [f"{column} < {cuts[0]} OR {column} IS NULL", *inner, f"{column} >= {cuts[-1]}"]


def _jdbc_bounds(
    spark: SparkSession, source: JdbcSource, table: str, column: str, ranges: int
) -> list[int]:
    """Keys that cut the table into ranges of about equal row counts, found by the database."""
    query = (
        f"SELECT MIN(cut_key) AS low FROM (SELECT {column} AS cut_key, NTILE({ranges}) "
        f"OVER (ORDER BY {column}) AS part FROM {source.qualified(table)} "
        f"WHERE {column} IS NOT NULL) parts WHERE part > 1 GROUP BY part"
    )
    reader = spark.read.format("jdbc").option("url", source.url).option("query", query)
    return [int(row.low) for row in reader.options(**source.properties).load().collect()]


def read_jdbc(
    spark: SparkSession,
    source: JdbcSource,
    table: str | TableSpec,
    partition_column: str | None = None,
    num_partitions: int = 64,
    bounds: list[int] | None = None,
) -> DataFrame:
    """Read a live table, in parallel ranges of an integer key if one is given.

    ``bounds`` are the keys between the ranges; by default the database finds some that give
    ranges of equal size.  No row is lost or repeated whatever bounds are used.  The declared
    column types are imposed with ``customSchema`` and a final cast, so the remote driver's
    integer widths do not leak into the warehouse.
    """
    spec = _spec(table)
    custom = ", ".join(f"{c.name} {c.dtype.simpleString()}" for c in spec.columns)
    options = {**source.properties, "fetchsize": str(source.fetch_size), "customSchema": custom}
    name = source.qualified(spec.name)
    if partition_column is None:
        return conform_types(spark.read.jdbc(source.url, name, properties=options), spec)
    if bounds is None:
        bounds = _jdbc_bounds(spark, source, spec.name, partition_column, num_partitions)
    ranges = range_predicates(partition_column, bounds)
    return conform_types(spark.read.jdbc(source.url, name, predicates=ranges, properties=options), spec)


def read_source(
    spark: SparkSession,
    source: Source,
    table: str | TableSpec,
    partition_column: str | None = None,
    num_partitions: int = 64,
) -> DataFrame:
    """Read a source table, live or from the lake, under its declared schema.

    With ``partition_column`` the rows come in up to ``num_partitions`` ranges of that key.  A
    database reads each range on its own; files are read once and dealt into the ranges.
    """
    if isinstance(source, JdbcSource):
        return read_jdbc(spark, source, table, partition_column, num_partitions)
    if isinstance(source, CatalogSource):
        spec = _spec(table)
        rows = conform_types(spark.table(source.qualified(spec.name)), spec)
    else:
        rows = read_files(spark, source, table)
    return rows.repartitionByRange(num_partitions, partition_column) if partition_column else rows


def read_table(spark: SparkSession, source: str | Source, table: str | TableSpec) -> DataFrame:
    """Read a table of a source, or of a folder of Parquet files, under its declared schema."""
    return read_source(spark, FileSource(source) if isinstance(source, str) else source, table)


def read_if_present(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame | None:
    """A Parquet table that may not have been written yet; any other error is raised."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def register_sources(
    spark: SparkSession,
    source: Source,
    tables: list[str] | None = None,
    prefix: str = "",
    partition_columns: dict[str, str] | None = None,
    num_partitions: int = 64,
) -> None:
    """Expose source tables as temporary views so SQL can join them with lake tables.

    A view over a JDBC source stays live: every query against it reads the database
    with the query's filters and columns pushed down, and nothing is copied first.
    ``partition_columns`` names, per table, an integer key to read in parallel ranges.
    """
    keys = partition_columns or {}
    for name in tables or list(ALL_SOURCE_TABLES):
        read_source(spark, source, name, keys.get(name), num_partitions).createOrReplaceTempView(
            prefix + name
        )

