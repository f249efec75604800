"""Structured Streaming over the order-header change feed.

The feed is read as a file stream under its declared schema.  Each micro-batch is
reduced to the latest change per order (partial aggregation, so repeats and hot orders
collapse before the shuffle) and written to a folder named by the batch's epoch.  A
replayed epoch rewrites the same folder with the same rows, and the stream's checkpoint
records which epochs are done, so a restart neither loses nor double-applies a change.

The current header table is the extract merged with every logged batch by the same
``max((changed_at, change_id))`` rule as the batch merge, so a late change never
overrides a newer one and the result does not depend on how the feed was cut into
batches.  ``compact`` publishes that merge as a new table version, and later reads start
from it, so their cost follows the batches since the last compaction, not the history.

Pending-order counts per store are kept incrementally: each batch computes, for the
orders it touches, their pending state before and after the batch, and adds the
difference to the previous epoch's counts.

The accumulating snapshot is kept the same way: each batch re-derives the rows of the
orders it touched from their headers after the batch, and a read combines the start rows
of untouched orders with each touched order's latest rows, aged to the requested day.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import key_to_date
from starmart.functions.dealing import dealt, tasks_for
from starmart.functions.joins import BROADCAST_ROWS
from starmart.functions.workdirs import new_run_dir
from starmart.operators import changes, snapshots
from starmart.operators.facts import distinct_headers
from starmart.plans.extract import UPDATE_DATE, StarSchema
from starmart.schemas import ORDER_CHANGES
from starmart.sources.readers import read_if_present
from starmart.sources.warehouse import Warehouse


def _pending(col_prefix: str = "") -> F.Column:
    return F.col(f"{col_prefix}order_status").isin(1, 2) & F.col(
        f"{col_prefix}shipped_date"
    ).isNull()


class OrderHeaderStream:
    """Keeps order headers current from a change-feed stream.

    ``state_dir`` holds the per-epoch change logs, the pending counts and the compacted
    header versions; ``checkpoint_dir`` holds the stream's progress.  Both must be on
    storage every executor and the driver can reach.
    """

    def __init__(
        self,
        spark: SparkSession,
        extract: DataFrame,
        state_dir: str,
        checkpoint_dir: str,
        track_pending: bool = False,
        snapshot_start: DataFrame | None = None,
        items: DataFrame | None = None,
    ):
        self.spark = spark
        self.extract = extract
        self.state_dir = state_dir.rstrip("/")
        self.checkpoint_dir = checkpoint_dir
        self.track_pending = track_pending
        self.snapshot_start = snapshot_start
        self.items = items
        self.warehouse = Warehouse(spark, f"{self.state_dir}/tables")

    @property
    def log_dir(self) -> str:
        return f"{self.state_dir}/changes"

    @property
    def pending_dir(self) -> str:
        return f"{self.state_dir}/pending"

    @property
    def snapshot_rows_dir(self) -> str:
        return f"{self.state_dir}/snapshot_rows"

    @property
    def snapshot_touched_dir(self) -> str:
        return f"{self.state_dir}/snapshot_touched"

    @cached_property
    def line_tasks(self) -> int | None:
        """Tasks that share the order lines, by their number."""
        return tasks_for(self.spark, self.items.count())

    # -- reading state ------------------------------------------------------------------

    def logged_changes(self, before_epoch: int | None = None) -> DataFrame:
        """Every logged change row (latest per order per epoch), optionally before an epoch."""
        schema = ORDER_CHANGES.schema.add("epoch", "long")
        log = read_if_present(self.spark, self.log_dir, schema)
        if log is None:
            return self.spark.createDataFrame([], schema)
        if before_epoch is not None:
            log = log.where(F.col("epoch") < before_epoch)
        return log

    def _compacted(self) -> tuple[DataFrame, int] | None:
        """(compacted change state, last epoch it includes), if a compaction exists."""
        if not self.warehouse.exists("compaction"):
            return None
        mark = self.warehouse.table("compaction").first()
        state = self.warehouse.table("change_state", mark["state_version"])
        return state, int(mark["upto_epoch"])

    def current_state(
        self,
        before_epoch: int | None = None,
        keys: DataFrame | None = None,
        tasks: int | None = None,
    ) -> DataFrame:
        """The change state after every logged batch (or every batch before an epoch).

        Merging starts from the latest compacted state when it covers the requested
        epochs, so only the batches logged since then are read.  With ``keys`` (distinct
        ``order_id``), only those orders are merged, so a batch that touches few orders does
        not re-aggregate the whole table; ``tasks`` is the number of tasks that share them,
        by default Spark chooses it.
        """
        compacted = self._compacted()
        log = self.logged_changes(before_epoch)
        if compacted is not None and (before_epoch is None or compacted[1] < before_epoch):
            state, upto = compacted
            newer = log.where(F.col("epoch") > upto).drop("epoch")
            return changes.merge_state(state, newer, keys, tasks)
        return changes.change_state(self.extract, log.drop("epoch"), keys=keys, tasks=tasks)

    def current_headers(
        self,
        before_epoch: int | None = None,
        keys: DataFrame | None = None,
        tasks: int | None = None,
    ) -> DataFrame:
        """Order headers after every logged batch (or every batch before an epoch)."""
        return changes.headers_from_state(self.current_state(before_epoch, keys, tasks))

    def pending_counts(self) -> DataFrame:
        """Pending orders per store after the last processed epoch."""
        counts = read_if_present(self.spark, self.pending_dir)
        if counts is None:
            return self._base_pending()
        last = counts.agg(F.max("epoch")).first()[0]
        return (
            counts.where(F.col("epoch") == last)
            .where(F.col("pending_orders") > 0)
            .select("store_id", F.col("pending_orders").cast("bigint").alias("pending_orders"))
        )

    def _base_pending(self) -> DataFrame:
        headers = distinct_headers(self.extract)
        return (
            headers.where(_pending())
            .groupBy("store_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("pending_orders"))
        )

    # -- processing a batch -------------------------------------------------------------

    def _process(self, batch: DataFrame, epoch: int) -> None:
        latest = (
            changes.latest_changes(batch)
            .select("order_id", "v.*")
            .select(
                F.col("change").alias("change_id"),
                "order_id",
                "op",
                F.col("at").alias("changed_at"),
                *changes.IMAGE_COLUMNS,
            )
            .withColumn("epoch", F.lit(epoch).cast("long"))
        )
        target = f"{self.log_dir}/epoch={epoch}"
        latest.drop("epoch").write.mode("overwrite").parquet(target)
        if self.track_pending:
            self._update_pending(epoch)
        if self.snapshot_start is not None:
            self._update_snapshot(epoch)

    def _update_snapshot(self, epoch: int) -> None:
        """Re-derive the snapshot rows of the orders this batch touched.

        Rows are refreshed from the orders' headers after the batch but not yet aged; the
        batch's touched orders are logged too, so an order whose rows all disappear
        (deleted, or shipped before it was ever open) still overrides earlier epochs.
        """
        touched = self.spark.read.parquet(f"{self.log_dir}/epoch={epoch}").select("order_id")
        # A few orders are sent to all tasks; many are dealt, with their lines, by the number of lines.
        few = touched.count() <= BROADCAST_ROWS
        tasks = None if few else self.line_tasks
        touched = dealt(touched, tasks, "order_id").distinct()
        ids = F.broadcast(touched) if few else touched
        start = self.snapshot_start.join(ids, "order_id", "left_semi")
        headers = self.current_headers(before_epoch=epoch + 1, keys=ids, tasks=tasks)
        items = dealt(self.items, tasks, "order_id").join(ids, "order_id", "left_semi")
        rows = snapshots.refreshed_rows(start, headers, items, tasks)
        rows.write.mode("overwrite").parquet(f"{self.snapshot_rows_dir}/epoch={epoch}")
        touched.write.mode("overwrite").parquet(f"{self.snapshot_touched_dir}/epoch={epoch}")

    def snapshot(self, as_of: str | _dt.date) -> DataFrame:
        """The accumulating snapshot as maintained by the stream, aged to ``as_of``.

        Orders the feed never touched keep their start rows (refreshed from an unchanged
        header); every touched order takes the rows of the last batch that touched it.
        """
        start = self.snapshot_start
        untouched = start.select(
            *snapshots.SNAPSHOT_COLUMNS,
            F.lit(True).alias("_cur"),
            key_to_date("order_date_id").alias("_order_date"),
            F.lit(None).cast("date").alias("_shipped"),
        )
        touched = read_if_present(self.spark, self.snapshot_touched_dir)
        if touched is None:
            return snapshots.age_rows(untouched, as_of)
        tasks = self.line_tasks
        latest = dealt(touched, tasks, "order_id").groupBy("order_id").agg(F.max("epoch").alias("_latest"))
        rows = untouched.withColumn("epoch", F.lit(-1)).unionByName(
            self.spark.read.parquet(self.snapshot_rows_dir)
        )
        # No rows are later than the latest; an equality would deal them again, by both columns.
        current = dealt(rows, tasks, "order_id").join(latest, "order_id", "left").where(
            "epoch >= coalesce(_latest, -1)"
        )
        return snapshots.age_rows(current, as_of)

    def _update_pending(self, epoch: int) -> None:
        touched = self.spark.read.parquet(f"{self.log_dir}/epoch={epoch}").select(
            "order_id"
        )
        ids = touched.distinct()
        before = self.current_headers(before_epoch=epoch, keys=ids)
        after = self.current_headers(before_epoch=epoch + 1, keys=ids)
        delta = (
            before.where(_pending()).select("store_id", F.lit(-1).alias("d"))
            .unionByName(after.where(_pending()).select("store_id", F.lit(1).alias("d")))
            .groupBy("store_id")
            .agg(F.sum("d").alias("d"))
        )
        previous = self._counts_before(epoch)
        updated = (
            previous.join(delta, "store_id", "full")
            .select(
                "store_id",
                (F.coalesce("pending_orders", F.lit(0)) + F.coalesce("d", F.lit(0)))
                .cast("bigint")
                .alias("pending_orders"),
            )
        )
        updated.write.mode("overwrite").parquet(f"{self.pending_dir}/epoch={epoch}")

    def _counts_before(self, epoch: int) -> DataFrame:
        counts = read_if_present(self.spark, self.pending_dir)
        if counts is None:
            return self._base_pending()
        last = counts.where(F.col("epoch") < epoch).agg(F.max("epoch")).first()[0]
        if last is None:
            return self._base_pending()
        return counts.where(F.col("epoch") == last).select("store_id", "pending_orders")

    # -- running ------------------------------------------------------------------------

    def start(
        self,
        feed: str,
        available_now: bool = True,
        max_files_per_trigger: int | None = None,
    ) -> StreamingQuery:
        """Start reading the feed: a folder of files, or a glob of files and folders."""
        reader = self.spark.readStream.schema(ORDER_CHANGES.schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        stream = reader.parquet(feed)
        writer = stream.writeStream.foreachBatch(self._process).option(
            "checkpointLocation", self.checkpoint_dir
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run_to_end(
        self,
        feed: str,
        max_files_per_trigger: int | None = None,
    ) -> None:
        """Process everything currently in the feed, then stop."""
        query = self.start(feed, True, max_files_per_trigger)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def compact(self) -> int:
        """Publish the current state and header table as new versions.

        The merged state (winning version per order, tombstones included) is published
        first, then the header table derived from it, then a compaction mark naming the
        state and the last epoch it includes; a stop in between leaves the previous mark
        valid.  Returns the number of headers written.
        """
        last = self.logged_changes().agg(F.max("epoch")).first()[0]
        last = -1 if last is None else int(last)
        self.warehouse.replace("change_state", self.current_state(before_epoch=last + 1))
        version = self.warehouse.current_version("change_state").version
        state = self.warehouse.table("change_state", version)
        written = self.warehouse.replace("store_orders", changes.headers_from_state(state))
        mark = self.spark.createDataFrame([(last, version)], "upto_epoch long, state_version int")
        self.warehouse.replace("compaction", mark)
        return written


def _run_stream(
    spark: SparkSession, source_dir: str, track_pending: bool = False, snapshot: bool = False
) -> OrderHeaderStream:
    root = new_run_dir(spark, "order-stream")
    star = StarSchema(spark, source_dir)
    stream = OrderHeaderStream(
        spark,
        star.table("store_orders"),
        f"{root}/state",
        f"{root}/checkpoint",
        track_pending=track_pending,
        snapshot_start=star.snapshot_open if snapshot else None,
        items=star.table("order_items") if snapshot else None,
    )
    # A glob finds the feed whether it is one file or a folder of part files.
    stream.run_to_end(f"{source_dir}/order_changes.parque[t]")
    return stream


def run_order_changes_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current headers after streaming the whole feed and compacting the result."""
    stream = _run_stream(spark, source_dir, track_pending=False)
    stream.compact()
    return stream.warehouse.table("store_orders")


def run_pending_orders_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pending orders per store, kept incrementally while the feed is streamed."""
    return _run_stream(spark, source_dir, track_pending=True).pending_counts()


def run_order_snapshot_stream(
    spark: SparkSession, source_dir: str, as_of: str | _dt.date = UPDATE_DATE
) -> DataFrame:
    """The accumulating snapshot maintained batch by batch from the feed, aged to ``as_of``."""
    return _run_stream(spark, source_dir, snapshot=True).snapshot(as_of)


PENDING_ORDERS_SQL = """
WITH ch AS (SELECT DISTINCT * FROM order_changes),
ranked AS (SELECT *, row_number() OVER (PARTITION BY order_id
                                        ORDER BY changed_at DESC, change_id DESC) AS rn
           FROM ch),
latest AS (SELECT * FROM ranked WHERE rn = 1),
ext AS (SELECT DISTINCT * FROM store_orders),
cur AS (
  SELECT order_id, order_status, shipped_date, store_id FROM latest WHERE op <> 'D'
  UNION ALL
  SELECT order_id, order_status, shipped_date, store_id FROM ext e
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.order_id = e.order_id))
SELECT store_id, COUNT(*) AS pending_orders
FROM cur WHERE order_status IN (1, 2) AND shipped_date IS NULL
GROUP BY store_id
"""
