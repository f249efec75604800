"""Streaming maintenance: restart without loss, replay without double counting."""

from __future__ import annotations

import random
import tempfile

from oracle import assert_same_rows
from starmart.operators import changes
from starmart.plans import builds
from starmart.schemas import ORDER_CHANGES
from starmart.sources.readers import read_table
from starmart.streaming.order_streams import PENDING_ORDERS_SQL, OrderHeaderStream


def _split_feed(spark, sf_dir, parts, folder):
    """Write the feed as ``parts`` files, shuffled, with some rows delivered twice."""
    rows = read_table(spark, sf_dir, "order_changes").collect()
    rnd = random.Random(3)
    rows = rows + rnd.sample(rows, 40)
    rnd.shuffle(rows)
    size = -(-len(rows) // parts)
    for k in range(parts):
        chunk = rows[k * size:(k + 1) * size]
        spark.createDataFrame(chunk, ORDER_CHANGES.schema).coalesce(1).write.parquet(
            f"{folder}/part-{k:03d}"
        )
    return [f"{folder}/part-{k:03d}" for k in range(parts)]


def test_stream_restarts_and_matches_batch(spark, sf01):
    root = tempfile.mkdtemp(prefix="stream-test-")
    feed_dir = f"{root}/feed"
    parts = _split_feed(spark, sf01, 6, f"{root}/parts")
    extract = read_table(spark, sf01, "store_orders")
    stream = OrderHeaderStream(spark, extract, f"{root}/state", f"{root}/ckpt", track_pending=True)

    def land(k):
        spark.read.parquet(parts[k]).coalesce(1).write.mode("append").parquet(feed_dir)

    for k in range(3):
        land(k)
    stream.run_to_end(feed_dir, max_files_per_trigger=1)
    for k in range(3, 6):
        land(k)
    restarted = OrderHeaderStream(spark, extract, f"{root}/state", f"{root}/ckpt", track_pending=True)
    restarted.run_to_end(feed_dir, max_files_per_trigger=1)

    assert_same_rows(restarted.current_headers(), sf01, builds.ORDER_CHANGES_APPLY_SQL)
    assert_same_rows(restarted.pending_counts(), sf01, PENDING_ORDERS_SQL)


def test_snapshot_kept_by_the_stream_matches_the_refresh(spark, sf01):
    from starmart.plans.extract import StarSchema

    root = tempfile.mkdtemp(prefix="stream-snapshot-")
    star = StarSchema(spark, sf01)
    parts = _split_feed(spark, sf01, 4, f"{root}/parts")
    stream = OrderHeaderStream(
        spark, star.table("store_orders"), f"{root}/state", f"{root}/ckpt",
        snapshot_start=star.snapshot_open, items=star.table("order_items"),
    )
    for k, part in enumerate(parts):
        stream._process(spark.read.parquet(part), k)
    stream._process(spark.read.parquet(parts[2]), 2)
    assert_same_rows(stream.snapshot("2021-07-16"), sf01, builds.ORDER_SNAPSHOT_REFRESH_SQL)


def test_replayed_batch_changes_nothing(spark, sf01):
    root = tempfile.mkdtemp(prefix="stream-replay-")
    extract = read_table(spark, sf01, "store_orders")
    feed = read_table(spark, sf01, "order_changes")
    stream = OrderHeaderStream(spark, extract, f"{root}/state", f"{root}/ckpt", track_pending=True)
    first, second = feed.randomSplit([0.5, 0.5], seed=11)
    stream._process(first, 0)
    stream._process(second, 1)
    stream._process(second, 1)
    assert sorted(map(tuple, stream.current_headers().collect())) == sorted(
        map(tuple, changes.apply_changes(extract, feed).collect())
    )
    assert_same_rows(stream.pending_counts(), sf01, PENDING_ORDERS_SQL)


def test_reads_after_compaction_match(spark, sf01):
    root = tempfile.mkdtemp(prefix="stream-compact-")
    extract = read_table(spark, sf01, "store_orders")
    feed = read_table(spark, sf01, "order_changes")
    stream = OrderHeaderStream(spark, extract, f"{root}/state", f"{root}/ckpt", track_pending=True)
    first, second = feed.randomSplit([0.5, 0.5], seed=5)
    stream._process(first, 0)
    stream.compact()
    stream._process(second, 1)
    assert_same_rows(stream.current_headers(), sf01, builds.ORDER_CHANGES_APPLY_SQL)
    assert_same_rows(stream.pending_counts(), sf01, PENDING_ORDERS_SQL)
    stream.compact()
    assert_same_rows(stream.warehouse.table("store_orders"), sf01, builds.ORDER_CHANGES_APPLY_SQL)
