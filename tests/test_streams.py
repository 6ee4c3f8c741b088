"""Streams equal their batch views after a stop and restart, with late rows
and repeated ids in the second drop of files."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tabspark.plans.replay import replay_orders
from tabspark.sources.snapshot import load_snapshot, read_table
from tabspark.streaming import views as streams
from tests.oracle import rows_of_spark


def two_drops(spark, folder, name, key, time_col):
    """Split a table into an early and a late drop: the late drop holds the
    newest rows, some much older rows (late arrivals) and copies of rows
    from the early drop."""
    df = read_table(spark, folder, name)
    cut = df.approxQuantile(key, [0.6], 0.0)[0]
    early = df.filter(F.col(key) <= cut)
    late = df.filter(F.col(key) > cut)
    stale = early.orderBy(F.col(time_col)).limit(5)
    early = early.join(stale.select(key), key, "left_anti")
    repeats = early.limit(7)
    return early, late.unionByName(stale).unionByName(repeats)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="stream-")


def drop(df, folder, name, tag):
    df.write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def test_revenue_and_balances(spark, sf001, work):
    src = os.path.join(work, "src")
    for name, key, t in [("payments", "id", "created_at"),
                         ("customer_transactions", "id", "created_at")]:
        first, second = two_drops(spark, sf001, name, key, t)
        drop(first, src, name, 1)
        streams.revenue_stream(spark, src, f"{work}/rev", f"{work}/rev_cp").awaitTermination() \
            if name == "payments" else \
            streams.balance_stream(spark, src, f"{work}/bal", f"{work}/bal_cp").awaitTermination()
        drop(second, src, name, 2)
    streams.revenue_stream(spark, src, f"{work}/rev", f"{work}/rev_cp").awaitTermination()
    streams.balance_stream(spark, src, f"{work}/bal", f"{work}/bal_cp").awaitTermination()
    pays = read_table(spark, sf001, "payments").dropDuplicates(["id"])
    want = (pays.groupBy(F.to_date("created_at").alias("day"), "payment_method")
            .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("payments")))
    assert rows_of_spark(spark.read.parquet(f"{work}/rev")) == rows_of_spark(want)
    ledger = read_table(spark, sf001, "customer_transactions")
    debt = F.sum(F.when(F.col("type") == "debt", F.col("amount")).otherwise(0))
    paid = F.sum(F.when(F.col("type") == "payment", F.col("amount")).otherwise(0))
    want = ledger.groupBy("customer_id").agg(debt.alias("debt"), paid.alias("collected")) \
        .withColumn("balance", F.col("debt") - F.col("collected"))
    assert rows_of_spark(spark.read.parquet(f"{work}/bal")) == rows_of_spark(want)


def test_ingest_each_id_once(spark, sf001, work):
    src = os.path.join(work, "src")
    first, second = two_drops(spark, sf001, "item_logs", "id", "logged_at")
    drop(first, src, "item_logs", 1)
    streams.ingest_stream(spark, src, "item_logs", f"{work}/t", f"{work}/cp").awaitTermination()
    drop(second, src, "item_logs", 2)
    streams.ingest_stream(spark, src, "item_logs", f"{work}/t", f"{work}/cp").awaitTermination()
    got = spark.read.schema(first.schema).parquet(f"{work}/t")
    want = read_table(spark, sf001, "item_logs").dropDuplicates(["id"])
    assert rows_of_spark(got) == rows_of_spark(want)


def test_order_state_equals_replay(spark, sf001, work):
    src = os.path.join(work, "src")
    first, second = two_drops(spark, sf001, "pos_commands", "seq", "ts")
    drop(first, src, "pos_commands", 1)
    streams.order_state_stream(spark, sf001, src, f"{work}/state").awaitTermination()
    drop(second, src, "pos_commands", 2)
    streams.order_state_stream(spark, sf001, src, f"{work}/state").awaitTermination()
    got = streams.read_order_state(spark, f"{work}/state")
    want, _ = replay_orders(load_snapshot(spark, sf001))
    assert rows_of_spark(got) == rows_of_spark(want)
    _, want = replay_orders(load_snapshot(spark, sf001))
    assert rows_of_spark(streams.read_order_rejects(spark, f"{work}/state")) == rows_of_spark(want)


def test_idle_alerts_equal_batch(spark, data_dir, work):
    """Also for a later time without new rows, and once an open tab closes."""
    folder = os.path.join(data_dir, "sf0.001")
    src = os.path.join(work, "src")
    db = load_snapshot(spark, folder)
    closed = db.pos_orders.filter("closed_at IS NOT NULL").limit(20).select("id")
    closed = spark.createDataFrame(closed.collect(), closed.schema)
    seen_open = db.pos_orders.join(closed, "id", "left_semi") \
        .withColumn("closed_at", F.lit(None).cast("timestamp_ntz")).withColumn("status", F.lit("open"))
    first, second = two_drops(spark, folder, "order_items", "id", "created_at")
    first_tabs = db.pos_orders.join(closed, "id", "left_anti").unionByName(
        seen_open.select(*db.pos_orders.columns))

    def run_and_compare(lines, tabs, *times):
        streams.idle_clock_stream(spark, src, f"{work}/idle").awaitTermination()
        for as_of in times:
            got = streams.read_idle_alerts(spark, f"{work}/idle", as_of)
            assert rows_of_spark(got) == rows_of_spark(streams.idle_alerts(lines, tabs, as_of))

    drop(first, src, "order_items", 1)
    drop(first_tabs, src, "pos_orders", 1)
    run_and_compare(first, first_tabs, "2026-01-01 00:00:00", "2026-01-01 02:00:00")
    drop(second, src, "order_items", 2)
    drop(db.pos_orders.join(closed, "id", "left_semi").select(*db.pos_orders.columns), src,
         "pos_orders", 2)
    run_and_compare(db.order_items, db.pos_orders, "2026-01-01 02:00:00", "2026-01-01 04:00:00")


def test_alert_due_at_the_moment_watched(spark):
    """An open tab's alert counts at its very minute; a tab closed then raises none."""
    lines = spark.sql("SELECT id AS order_id, TIMESTAMP_NTZ'2025-12-31 20:00:00' AS created_at "
                      "FROM range(1, 3)")
    tabs = spark.sql("SELECT * FROM VALUES (1L, 7L, CAST(NULL AS TIMESTAMP_NTZ)), "
                     "(2L, 8L, TIMESTAMP_NTZ'2025-12-31 20:30:00') AS t(id, table_id, closed_at)")
    got = streams.idle_alerts(lines, tabs, "2025-12-31 20:30:00").collect()
    assert [(r.order_id, r.table_id, r.level) for r in got] == [(1, 7, "yellow")]
