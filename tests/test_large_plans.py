"""Results that must not depend on which tables are small enough to broadcast, and cases at the
edges of the reports. Rows built here are made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tabspark import functions as fn
from tabspark.operators import reports
from tabspark.plans import orders, replay
from tabspark.sources import sinks
from tabspark.sources.snapshot import Snapshot, load_snapshot
from tests.builders import d, random_snapshot, to_snapshot


def test_replay_without_broadcasts(spark, data_dir):
    """The menu stays small at any scale; everything else is joined by shuffles."""
    folder = os.path.join(data_dir, "sf0.1")
    expected = replay.replay_orders(load_snapshot(spark, folder))[0]
    expected = sorted(map(tuple, expected.collect()))
    off = {"spark.sql.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in off}
    try:
        for k, v in off.items():
            spark.conf.set(k, v)
        db = load_snapshot(spark, folder)
        small_menu = Snapshot(spark, {"products": F.broadcast(db["products"])}, folder)
        states = replay.replay_orders(small_menu)[0]
        assert sorted(map(tuple, states.collect())) == expected
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def test_discount_is_rounded_once(spark):
    raw = ["0.00499999999999", "0,005", "-0.005", "1.2349"]
    got = spark.createDataFrame([(x,) for x in raw], "raw string").select(
        fn.parse_discount("raw").alias("v")).collect()
    assert [r.v for r in got] == [d("0.00"), d("0.01"), d("-0.01"), d("1.23")]


def test_day_with_an_undiscounted_closing_alone(spark):
    snap = random_snapshot(1)
    closed = dt.datetime(2025, 6, 1, 12)
    snap["payments"] = []
    for o in snap["pos_orders"]:
        o.update(status="paid", discount=d(0), created_at=closed, closed_at=closed)
    rows = reports.daily_summary_history(to_snapshot(spark, snap)).collect()
    assert [(r.business_day, r.total, r.discount) for r in rows] == [(closed.date(), 0, 0)]


def test_ticket_of_unknown_products_alone(spark):
    snap = random_snapshot(1)
    cmd = {"seq": 1, "ts": dt.datetime(2026, 1, 1), "user_id": 1, "command": "add",
           "order_id": snap["pos_orders"][0]["id"], "product_id": 12345, "quantity": 2}
    ticket = orders.kitchen_tickets(to_snapshot(spark, snap, [cmd])).collect()
    assert [(t.lines, t.item_count) for t in ticket] == [([], 0)]


def test_rewriting_a_table_drops_months_it_lacks(spark, data_dir, tmp_path):
    rows = load_snapshot(spark, os.path.join(data_dir, "sf0.001"))["payments"]
    few = rows.where("created_at < '2024-03-01'")
    path = str(tmp_path / "payments")
    sinks.write_table(rows, path, "payments", mode="overwrite")
    sinks.write_table(few, path, "payments", mode="overwrite")
    assert sinks.read_written_table(spark, path, "payments").count() == few.count()
