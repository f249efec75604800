"""Integrity operators: the declared keys and constraints, checked as whole-table jobs.

Parquet tables enforce neither keys nor NOT NULL, so the rules the source schema declares
are verified here.  Every check pre-aggregates before it shuffles: repeated keys are
counted with a partial aggregation, and foreign keys are checked on the distinct child
values with their row counts, so a hot key costs one row, not a third of the table.
Cascading deletes and re-keys follow the declared ON DELETE / ON UPDATE actions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.joins import broadcast_bounded, mark_bounded
from starmart.functions.numbering import consecutive_numbers
from starmart.schemas import (
    ALL_SOURCE_TABLES,
    SOURCE_FOREIGN_KEYS,
    ForeignKey,
    TableSpec,
)


class RestrictViolation(RuntimeError):
    """A delete or re-key would leave rows referring to removed keys (NO ACTION)."""


def key_text(cols: list[str]) -> Column:
    """Key values as decimal text joined by ','; text values exactly as stored."""
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def duplicate_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Key values occurring in two or more rows, with ``occurrences``; nulls ignored."""
    not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return (
        df.where(not_null)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def orphans(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Child rows whose non-null ``column`` value is absent from ``parent_column``."""
    keys = parent.select(F.col(parent_column).alias(column))
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def orphan_report(
    checks: list[tuple[DataFrame, str, DataFrame, str]],
) -> DataFrame:
    """``check_id, orphan_rows`` for many (child, column, parent, parent column) checks.

    All checks share one pass: each child is read once, its checked columns unpivoted
    into (check, value), and reduced to distinct non-null values with row counts (one
    partially aggregated shuffle); parents contribute
    their key values tagged by parent, each distinct parent once; a single anti-join on
    (parent, value) finds the dangling values.  Keys are compared as ``bigint``.  Checks
    without orphans report 0.
    """
    spark = checks[0][0].sparkSession
    parent_ids: dict[tuple[int, str], int] = {}
    parent_frames = []
    mapping = []
    by_child: dict[int, tuple[DataFrame, list[tuple[int, str]]]] = {}
    for i, (child, column, parent, parent_column) in enumerate(checks):
        key = (id(parent), parent_column)
        if key not in parent_ids:
            parent_ids[key] = len(parent_ids)
            parent_frames.append(
                parent.select(
                    F.lit(parent_ids[key]).alias("_p"),
                    F.col(parent_column).cast("bigint").alias("_v"),
                )
            )
        mapping.append((i, parent_ids[key]))
        by_child.setdefault(id(child), (child, []))[1].append((i, column))
    # Each child is read once: its checked columns are unpivoted into (check, value).
    child_frames = [
        child.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(i).alias("_c"), F.col(c).cast("bigint").alias("_v"))
                        for i, c in cols
                    ]
                )
            ).alias("_e")
        )
        .select("_e._c", "_e._v")
        .where(F.col("_v").isNotNull())
        for child, cols in by_child.values()
    ]
    values = (
        reduce(DataFrame.unionByName, child_frames)
        .groupBy("_c", "_v")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    check_map = F.broadcast(spark.createDataFrame(mapping, "_c int, _p int"))
    parents = reduce(DataFrame.unionByName, parent_frames)
    dangling = (
        values.join(check_map, "_c")
        .join(parents, ["_p", "_v"], "left_anti")
        .groupBy("_c")
        .agg(F.sum("_n").alias("_orphans"))
    )
    every = F.broadcast(spark.createDataFrame([(i,) for i in range(len(checks))], "_c int"))
    return every.join(dangling, "_c", "left").select(
        F.col("_c").alias("check_id"),
        F.coalesce(F.col("_orphans"), F.lit(0)).cast("bigint").alias("orphan_rows"),
    )


def _fits_decimal(c: Column, precision: int, scale: int) -> Column:
    # No wider than needed, or the comparison would round the value's own decimals away.
    bound = F.lit(10 ** (precision - scale)).cast(T.DecimalType(precision - scale + 1, 0))
    return (F.abs(c) < bound) & (F.round(c, scale) == c)


def column_rules(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """(column, rule, violation predicate) for every declared rule of a table."""
    required = set(spec.required_columns())
    rules = []
    for c in spec.columns:
        col = F.col(c.name)
        if c.name in required:
            rules.append((c.name, "not_null", col.isNull()))
        if c.max_length is not None:
            rules.append((c.name, "max_length", F.length(col) > c.max_length))
        if isinstance(c.dtype, T.DecimalType):
            rules.append(
                (
                    c.name,
                    "decimal_range",
                    col.isNotNull() & ~_fits_decimal(col, c.dtype.precision, c.dtype.scale),
                )
            )
    return rules


def column_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows breaking each declared column rule of ``spec``, zero counts included.

    One aggregation pass over the table computes every count; the single result row is
    then turned into one row per (column, rule).
    """
    rules = column_rules(spec)
    counts = df.agg(
        *[F.count(F.when(pred, 1)).alias(f"r{i}") for i, (_, _, pred) in enumerate(rules)]
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(rule).alias("rule"),
                F.col(f"r{i}").alias("violations"),
            )
            for i, (name, rule, _) in enumerate(rules)
        ]
    )
    return counts.select(F.explode(entries).alias("e")).select(
        F.lit(spec.name).alias("table_name"),
        "e.column_name",
        "e.rule",
        F.col("e.violations").cast("bigint").alias("violations"),
    )


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Bring rows to the declared schema by column name.

    A column the rows lack entirely takes its declared default (null when none is
    declared); present columns are cast to their declared type.  A null in a present
    column stays null, to be reported by :func:`column_violations`.
    """
    present = set(df.columns)
    cols = []
    for c in spec.columns:
        if c.name in present:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
        else:
            cols.append(F.lit(c.default).cast(c.dtype).alias(c.name))
    return df.select(cols)


def assign_keys(
    new_rows: DataFrame,
    existing: DataFrame,
    key: str,
    order_by: list[str],
    name: str | None = None,
) -> DataFrame:
    """Number new rows M + 1, M + 2, ... in ``order_by`` order, M the largest existing key.

    The ids are consecutive, start right after the current maximum, and follow the given
    order, as an auto-numbered key would.  The numbering runs over range partitions, not
    a single task.
    """
    top = existing.agg(F.max(key).alias("m")).first()["m"]
    base = int(top) if top is not None else 0
    numbered = consecutive_numbers(new_rows, order_by, "_sm_rank")
    return numbered.withColumn(
        name or key, (F.lit(base) + F.col("_sm_rank")).cast("bigint")
    ).drop("_sm_rank")


# ---------------------------------------------------------------------------------------
# Cascading deletes and re-keys.


def _dependency_order(tables: list[str], fks) -> list[str]:
    """Tables ordered so every parent precedes its cascading children."""
    order, seen = [], set()

    def visit(t):
        if t in seen:
            return
        seen.add(t)
        for fk in fks:
            if fk.child == t and fk.cascade and fk.parent != t and fk.parent in tables:
                visit(fk.parent)
        order.append(t)

    for t in tables:
        visit(t)
    return order


def _key_frame(spark: SparkSession, values, dtype: T.DataType, name: str) -> DataFrame:
    if isinstance(values, DataFrame):
        return values.select(F.col(values.columns[0]).cast(dtype).alias(name))
    schema = T.StructType([T.StructField(name, dtype)])
    return spark.createDataFrame([(v,) for v in values], schema)


def _target_keys(spark: SparkSession, values, dtype: T.DataType, name: str) -> DataFrame:
    """The distinct keys to remove; a list of them is small enough for every task."""
    keys = _key_frame(spark, values, dtype, name).distinct()
    return keys if isinstance(values, DataFrame) else broadcast_bounded(mark_bounded(keys, len(values)))


def removed_rows(
    tables: dict[str, DataFrame],
    table: str,
    column: str,
    values,
    foreign_keys: tuple[ForeignKey, ...] = SOURCE_FOREIGN_KEYS,
) -> dict[str, DataFrame]:
    """Rows each table loses when rows of ``table`` with ``column`` in ``values`` go.

    Removal follows the cascading foreign keys, parents first: a row goes when any
    cascading parent row it refers to goes.  Tables untouched by the cascade are absent.
    """
    spark = next(iter(tables.values())).sparkSession
    dtype = tables[table].schema[column].dataType
    target = _target_keys(spark, values, dtype, column)
    removed = {table: tables[table].join(target, column, "left_semi")}
    cascading = [fk for fk in foreign_keys if fk.cascade]
    for t in _dependency_order(list(tables), cascading):
        parts = [removed[t]] if t in removed else []
        for fk in cascading:
            if fk.child == t and fk.parent in removed:
                gone = removed[fk.parent].select(F.col(fk.parent_column).alias(fk.column))
                parts.append(tables[t].join(gone, fk.column, "left_semi"))
        if parts:
            removed[t] = reduce(DataFrame.unionByName, parts).distinct() if len(parts) > 1 else parts[0]
    return removed


def _remaining(tables, removed, foreign_keys, table, column, values):
    spark = next(iter(tables.values())).sparkSession
    out = dict(tables)
    dtype = tables[table].schema[column].dataType
    target = _target_keys(spark, values, dtype, column)
    out[table] = tables[table].join(target, column, "left_anti")
    cascading = [fk for fk in foreign_keys if fk.cascade]
    for t in _dependency_order(list(tables), cascading):
        df = out[t]
        for fk in cascading:
            if fk.child == t and fk.parent in removed:
                gone = removed[fk.parent].select(F.col(fk.parent_column).alias(fk.column))
                df = df.join(gone, fk.column, "left_anti")
        out[t] = df
    return out


def _blocking(removed, remaining, foreign_keys, spark) -> DataFrame:
    parts = []
    for fk in foreign_keys:
        if fk.cascade or fk.parent not in removed:
            continue
        gone = removed[fk.parent].select(F.col(fk.parent_column).alias(fk.column))
        pk = ALL_SOURCE_TABLES[fk.child].primary_key[0]
        parts.append(
            remaining[fk.child]
            .join(gone, fk.column, "left_semi")
            .select(
                F.lit(fk.child).alias("table_name"),
                F.col(pk).cast("bigint").alias("row_id"),
                F.col(fk.column).cast("bigint").alias("referenced_id"),
            )
        )
    if not parts:
        return spark.createDataFrame([], "table_name string, row_id bigint, referenced_id bigint")
    return reduce(DataFrame.unionByName, parts).distinct()


def blocking_rows(
    tables: dict[str, DataFrame],
    table: str,
    column: str,
    values,
    foreign_keys: tuple[ForeignKey, ...] = SOURCE_FOREIGN_KEYS,
) -> DataFrame:
    """Surviving rows that refer by a NO ACTION key to a row the cascade removes.

    One row per distinct blocking row: ``table_name``, ``row_id`` (its single-column
    primary key) and ``referenced_id`` (the removed key it refers to).
    """
    removed = removed_rows(tables, table, column, values, foreign_keys)
    remaining = _remaining(tables, removed, foreign_keys, table, column, values)
    return _blocking(removed, remaining, foreign_keys, tables[table].sparkSession)


def cascade_delete(
    tables: dict[str, DataFrame],
    table: str,
    column: str,
    values,
    foreign_keys: tuple[ForeignKey, ...] = SOURCE_FOREIGN_KEYS,
) -> dict[str, DataFrame]:
    """The tables after deleting rows of ``table`` with ``column`` in ``values``.

    Dependants go along every cascading key, repeatedly.  Raises
    :class:`RestrictViolation` when a surviving row would still refer by a NO ACTION key
    to a removed row.  The removed rows are planned once and serve both the check and
    the returned tables.
    """
    removed = removed_rows(tables, table, column, values, foreign_keys)
    remaining = _remaining(tables, removed, foreign_keys, table, column, values)
    blocking = _blocking(removed, remaining, foreign_keys, tables[table].sparkSession)
    if blocking.limit(1).count() > 0:
        sample = [tuple(r) for r in blocking.limit(5).collect()]
        raise RestrictViolation(f"delete refused; rows still refer to removed keys: {sample}")
    return remaining


def cascade_rekey(
    tables: dict[str, DataFrame],
    table: str,
    mapping: dict | DataFrame,
    foreign_keys: tuple[ForeignKey, ...] = SOURCE_FOREIGN_KEYS,
    changed: str | None = None,
) -> dict[str, DataFrame]:
    """The tables after changing primary-key values of ``table`` by ``mapping``.

    ``mapping`` is ``{old: new}`` or a DataFrame of (old, new).  The new values are
    carried into every column that refers to the key by a cascading foreign key.  Raises
    :class:`RestrictViolation` if a NO ACTION reference to a changed key exists.  With
    ``changed``, the tables also get a boolean column of that name: whether the row differs.
    """
    if changed:
        tables = {name: df.withColumn(changed, F.lit(False)) for name, df in tables.items()}
    spark = tables[table].sparkSession
    key = ALL_SOURCE_TABLES[table].primary_key[0]
    dtype = tables[table].schema[key].dataType
    if isinstance(mapping, DataFrame):
        m = mapping.toDF("_sm_old", "_sm_new")
    else:
        schema = T.StructType([T.StructField("_sm_old", dtype), T.StructField("_sm_new", dtype)])
        m = mark_bounded(spark.createDataFrame(list(mapping.items()), schema), len(mapping))
    m = broadcast_bounded(m)
    for fk in foreign_keys:
        if fk.parent == table and not fk.cascade:
            held = tables[fk.child].join(
                m, tables[fk.child][fk.column] == m["_sm_old"], "left_semi"
            )
            if held.limit(1).count() > 0:
                raise RestrictViolation(f"{fk.child}.{fk.column} refers to a changed key")

    def remap(df: DataFrame, col: str) -> DataFrame:
        cols = df.columns
        joined = df.join(m, df[col] == m["_sm_old"], "left")
        if changed:
            moved = F.coalesce(F.col("_sm_new") != F.col("_sm_old"), F.lit(False))
            joined = joined.withColumn(changed, F.col(changed) | moved)
        return joined.select(
            *[
                F.coalesce(F.col("_sm_new"), F.col(c)).cast(df.schema[c].dataType).alias(c)
                if c == col
                else F.col(c)
                for c in cols
            ]
        )

    out = dict(tables)
    out[table] = remap(tables[table], key)
    for fk in foreign_keys:
        if fk.parent == table and fk.cascade and fk.parent_column == key:
            out[fk.child] = remap(out[fk.child], fk.column)
    return out
