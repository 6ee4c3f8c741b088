"""The mixed till feed against the one-at-a-time model, on random feeds with odd rows."""

import pytest

from tabspark.plans.feed import apply_till_feed
from tabspark.schemas import SNAPSHOT_SCHEMAS
from tabspark.sources.snapshot import Snapshot, load_snapshot
from tests.builders import random_commands, random_snapshot, to_snapshot
from tests.simulator import Till
from tests.test_commands import ITEM_COLS, LOG_COLS, ORDER_COLS, dict_rows, rows

KINDS = {"open", "add", "cancel", "discount", "pay", "collect", "cancel_empty", "move_order", "move_items",
         "table_status", "edit_product"}
TABLE_COLS = {
    "pos_orders": ORDER_COLS, "order_items": ITEM_COLS, "item_logs": LOG_COLS, "dining_tables": ["id", "status"],
    "customers": ["id", "balance"], "products": ["id", "product_name", "price"],
    "payments": ["order_id", "amount", "payment_method", "customer_id", "created_at"],
    "customer_transactions": ["customer_id", "type", "amount", "description", "created_at"]}


def feed(seed, n=120):
    snap = random_snapshot(seed)
    cmds = random_commands(seed, snap, n=n)
    cmds.append(cmds[0] | {"seq": n + 1, "command": "refund"})  # made up: no command of the till
    return snap, cmds


@pytest.mark.parametrize("seed, most", [(1, 50_000), (2, 50_000), (3, 50_000), (4, 25), (5, 1)])
def test_equals_one_at_a_time(spark, seed, most):
    snap, cmds = feed(seed, n=120 if most > 1 else 12)
    want = {}

    def watch(c):
        o = till.orders.get(till.order_base + 1 + c["seq"] if c["command"] == "open" else c["order_id"], {})
        want[c["seq"]] = tuple(o.get(k) for k in ("total_price", "discount", "paid_amount", "status"))

    till = Till(snap)
    till.run(cmds, KINDS, watch)
    result = apply_till_feed(to_snapshot(spark, snap, cmds), most=most)
    unknown = {c["seq"] for c in cmds if c["command"] == "discount" and till.rejects.get(c["seq"]) == "order"}
    refund = max(c["seq"] for c in cmds)
    got = {r.seq: r for r in result.output.collect()}
    assert {s for s, r in got.items() if r.rejected} == ({*till.rejects} | {refund}) - unknown
    assert {r.seq for r in result.rejects.collect()} == ({*till.rejects} | {refund}) - unknown
    assert {s: tuple(r)[3:] for s, r in got.items() if s != refund} == want
    model = {"pos_orders": till.orders.values(), "order_items": till.items.values(), "item_logs": till.logs,
             "dining_tables": till.tables.values(), "customers": till.customers.values(), "products":
             till.products.values(), "payments": till.payments, "customer_transactions": till.ledger}
    for name, columns in TABLE_COLS.items():
        assert rows(result.tables[name], columns) == dict_rows(model[name], columns), name
    assert {*result.tables} == {*SNAPSHOT_SCHEMAS}


def test_a_feed_split_in_two_ends_in_the_same_snapshot(spark, tmp_path):
    snap, cmds = feed(7)
    whole = apply_till_feed(to_snapshot(spark, snap, cmds))
    apply_till_feed(to_snapshot(spark, snap, [c for c in cmds if c["seq"] <= 50])).write(str(tmp_path / "half"))
    half = Snapshot(spark, folder=str(tmp_path / "half"))
    late = to_snapshot(spark, snap, [c for c in cmds if c["seq"] > 50]).pos_commands
    both = apply_till_feed(half.replace(pos_commands=late))
    for name, columns in TABLE_COLS.items():
        plain = [c for c in columns if c not in ("id", "order_id", "order_item_id")]
        assert rows(both.tables[name], plain) == rows(whole.tables[name], plain), name


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_a_real_feed(spark, data_dir, scale):
    db = load_snapshot(spark, f"{data_dir}/{scale}")
    cmds = [r.asDict(recursive=True) for r in db.pos_commands.collect()]
    named = {c["order_id"] for c in cmds} | {r.id for r in db.pos_orders.where("status = 'open'").collect()}
    items = [r.asDict() for r in db.order_items.collect()]
    listed = {e["id"] for c in cmds for e in c["items"] or []}
    named |= {r["order_id"] for r in items if r["id"] in listed}
    snap = {name: [r.asDict() for r in db[name].collect()] for name in SNAPSHOT_SCHEMAS if name != "item_logs"}
    # The model reads whole tables for every command, so it gets the tabs that the feed can touch.
    snap |= {name: [r for r in snap[name] if r["order_id"] in named] for name in ("order_items", "payments")}
    till = Till(snap | {"item_logs": []})
    till.order_base, till.line_base = 10 ** 15, 10 ** 15
    want = {}

    def watch(c):
        o = till.orders.get(till.order_base + 1 + c["seq"] if c["command"] == "open" else c["order_id"], {})
        want[c["seq"]] = tuple(o.get(k) for k in ("total_price", "discount", "paid_amount", "status"))

    till.run(cmds, KINDS, watch)
    assert {r.seq: tuple(r)[3:] for r in apply_till_feed(db).output.collect()} == want
