"""Set-wise command jobs equal a brute-force replay of the same commands one
at a time in seq order, on random small snapshots with odd rows."""

from decimal import Decimal

import pytest

from tabspark.plans import admin, orders, payments, replay, transfers
from tests.builders import random_commands, random_snapshot, to_snapshot
from tests.simulator import Till

SEEDS = [1, 2, 3, 4]


def norm(v):
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.01"))
    return v


def rows(df, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def dict_rows(dicts, cols):
    return sorted((tuple(norm(d[c]) for c in cols) for d in dicts), key=repr)


def rejects_of(result):
    return {r["seq"]: r["reason"] for r in result.rejects.collect()}


ITEM_COLS = ["id", "order_id", "product_id", "quantity", "paid_quantity", "price_at_time",
             "note", "added_by", "created_at"]
ORDER_COLS = ["id", "table_id", "user_id", "total_price", "discount", "paid_amount", "status",
              "created_at", "closed_at"]
LOG_COLS = ["order_id", "order_item_id", "table_id", "user_id", "product_id", "product_name",
            "quantity", "price_at_time", "note", "action", "logged_at"]


def setup(spark, seed, kinds=None, n=80):
    snap = random_snapshot(seed)
    cmds = random_commands(seed, snap, n=n, kinds=kinds)
    return snap, cmds, to_snapshot(spark, snap, cmds)


def new_logs(result, db):
    before = {r["id"] for r in db.item_logs.collect()}
    return [r for r in result.tables["item_logs"].collect() if r["id"] not in before]


@pytest.mark.parametrize("seed", SEEDS)
def test_add_items(spark, seed):
    snap, cmds, db = setup(spark, seed)
    r = orders.add_items(db)
    sim = Till(snap).run(cmds, {"add"})
    assert rows(r.output, ITEM_COLS) == dict_rows(sim.items.values(), ITEM_COLS)
    assert rows(r.tables["pos_orders"], ORDER_COLS) == dict_rows(sim.orders.values(), ORDER_COLS)
    assert dict_rows(new_logs(r, db), LOG_COLS) == dict_rows(
        [x for x in sim.logs if "seq" in x], LOG_COLS)
    assert rejects_of(r) == sim.rejects


@pytest.mark.parametrize("seed", SEEDS)
def test_cancel_items(spark, seed):
    snap, cmds, db = setup(spark, seed, kinds=["cancel"])
    r = orders.cancel_items(db)
    sim = Till(snap).run(cmds, {"cancel"})
    assert rows(r.output, ITEM_COLS) == dict_rows(sim.items.values(), ITEM_COLS)
    assert rows(r.tables["pos_orders"], ORDER_COLS) == dict_rows(sim.orders.values(), ORDER_COLS)
    assert dict_rows(new_logs(r, db), LOG_COLS) == dict_rows(
        [x for x in sim.logs if "seq" in x], LOG_COLS)
    assert rejects_of(r) == sim.rejects


@pytest.mark.parametrize("seed", SEEDS)
def test_apply_discounts(spark, seed):
    snap, cmds, db = setup(spark, seed)
    r = orders.apply_discounts(db)
    sim = Till(snap).run(cmds, {"discount"})
    assert rows(r.tables["pos_orders"], ORDER_COLS) == dict_rows(sim.orders.values(), ORDER_COLS)
    assert dict_rows(new_logs(r, db), LOG_COLS) == dict_rows(
        [x for x in sim.logs if "seq" in x], LOG_COLS)
    counts = {}
    for o in sim.out:
        counts[o["order_id"]] = counts.get(o["order_id"], 0) + 1
    got = {x["order_id"]: (x["discount"], x["log_rows"]) for x in r.output.collect()}
    assert got == {k: (sim.orders[k]["discount"], n) for k, n in counts.items()}


@pytest.mark.parametrize("seed", SEEDS)
def test_open_orders(spark, seed):
    snap, cmds, db = setup(spark, seed)
    r = orders.open_orders(db)
    sim = Till(snap).run(cmds, {"open"})
    cols = ["seq", "order_id", "table_id", "user_id", "created_at"]
    assert rows(r.output, cols) == dict_rows(sim.out, cols)
    assert rows(r.tables["dining_tables"], ["id", "status"]) == dict_rows(
        sim.tables.values(), ["id", "status"])
    assert rejects_of(r) == sim.rejects


@pytest.mark.parametrize("seed", SEEDS)
def test_apply_payments(spark, seed):
    snap, cmds, db = setup(spark, seed, kinds=["pay", "pay", "add"])
    r = payments.apply_payments(db)
    sim = Till(snap).run(cmds, {"pay"})
    cols = ["seq", "order_id", "amount", "total_paid", "remaining", "closed"]
    assert rows(r.output, cols) == dict_rows(sim.out, cols)
    assert rows(r.tables["pos_orders"], ORDER_COLS) == dict_rows(sim.orders.values(), ORDER_COLS)
    assert rows(r.tables["order_items"], ITEM_COLS) == dict_rows(sim.items.values(), ITEM_COLS)
    assert rows(r.tables["dining_tables"], ["id", "status"]) == dict_rows(
        sim.tables.values(), ["id", "status"])
    assert rows(r.tables["customers"], ["id", "balance"]) == dict_rows(
        sim.customers.values(), ["id", "balance"])
    lcols = ["customer_id", "type", "amount", "description", "created_at"]
    before = {x["id"] for x in db.customer_transactions.collect()}
    new = [x for x in r.tables["customer_transactions"].collect() if x["id"] not in before]
    assert dict_rows(new, lcols) == dict_rows([x for x in sim.ledger if "seq" in x], lcols)
    assert rejects_of(r) == sim.rejects


@pytest.mark.parametrize("seed", SEEDS)
def test_collect_debts(spark, seed):
    snap, cmds, db = setup(spark, seed)
    r = payments.collect_debts(db)
    sim = Till(snap).run(cmds, {"collect"})
    assert rows(r.tables["customers"], ["id", "balance"]) == dict_rows(
        sim.customers.values(), ["id", "balance"])
    assert rejects_of(r) == sim.rejects


@pytest.mark.parametrize("seed", SEEDS)
def test_cancel_empty_orders(spark, seed):
    snap, cmds, db = setup(spark, seed, kinds=["cancel_empty"])
    r = orders.cancel_empty_orders(db)
    sim = Till(snap).run(cmds, {"cancel_empty"})
    cols = ["order_id", "table_id", "log_rows_deleted"]
    assert rows(r.output, cols) == dict_rows(sim.out, cols)
    assert rows(r.tables["pos_orders"], ORDER_COLS) == dict_rows(sim.orders.values(), ORDER_COLS)
    assert rejects_of(r) == sim.rejects


@pytest.mark.parametrize("seed", SEEDS[:2])
def test_transfer_orders(spark, seed):
    snap, cmds, db = setup(spark, seed, kinds=["move_order"], n=30)
    r = transfers.transfer_orders(db)
    sim = Till(snap).run(cmds, {"move_order"})
    cols = ["seq", "order_id", "from_table_id", "to_table_id"]
    assert rows(r.output, cols) == dict_rows(sim.out, cols)
    assert rows(r.tables["pos_orders"], ORDER_COLS) == dict_rows(sim.orders.values(), ORDER_COLS)
    assert rows(r.tables["dining_tables"], ["id", "status"]) == dict_rows(
        sim.tables.values(), ["id", "status"])
    assert rejects_of(r) == sim.rejects


@pytest.mark.parametrize("seed", SEEDS[:2])
def test_transfer_items(spark, seed):
    snap, cmds, db = setup(spark, seed, kinds=["move_items"], n=30)
    r = transfers.transfer_items(db)
    sim = Till(snap).run(cmds, {"move_items"})
    cols = ["seq", "source_order_id", "target_order_id", "units_moved", "value_moved"]
    assert rows(r.output, cols) == dict_rows(sim.out, cols)
    assert rows(r.tables["pos_orders"], ORDER_COLS) == dict_rows(sim.orders.values(), ORDER_COLS)
    assert rows(r.tables["order_items"], ITEM_COLS) == dict_rows(sim.items.values(), ITEM_COLS)
    assert rows(r.tables["dining_tables"], ["id", "status"]) == dict_rows(
        sim.tables.values(), ["id", "status"])
    assert rejects_of(r) == sim.rejects


def test_many_item_moves_to_one_table(spark):
    """Moves from different tabs into one table's tab apply together."""
    snap = random_snapshot(5)
    for o in snap["pos_orders"]:
        o["status"], o["closed_at"], o["table_id"] = "open", None, 1 + o["id"] % 3
    cmds = random_commands(5, snap, n=40, kinds=["move_items"])
    for c in cmds:
        c["target_table_id"] = 6
    db = to_snapshot(spark, snap, cmds)
    r = transfers.transfer_items(db)
    sim = Till(snap).run(cmds, {"move_items"})
    cols = ["seq", "source_order_id", "target_order_id", "units_moved", "value_moved"]
    assert len(sim.out) > 10
    assert rows(r.output, cols) == dict_rows(sim.out, cols)
    assert rows(r.tables["pos_orders"], ORDER_COLS) == dict_rows(sim.orders.values(), ORDER_COLS)
    assert rows(r.tables["order_items"], ITEM_COLS) == dict_rows(sim.items.values(), ITEM_COLS)
    assert rejects_of(r) == sim.rejects


@pytest.mark.parametrize("seed", SEEDS)
def test_set_table_status_and_products(spark, seed):
    snap, cmds, db = setup(spark, seed)
    r = admin.set_table_status(db)
    want = {t["id"]: t["status"] for t in snap["dining_tables"]}
    for c in sorted({c["seq"]: c for c in cmds}.values(), key=lambda c: c["seq"]):
        if c["command"] == "table_status" and c["table_id"] in want and c["status"] and \
                c["status"].lower() in ("empty", "occupied", "bill_requested"):
            want[c["table_id"]] = c["status"].lower()
    assert {x["id"]: x["status"] for x in r.output.collect()} == want
    r = admin.update_products(db)
    want = {p["id"]: (p["product_name"], p["price"]) for p in snap["products"]}
    for c in sorted({c["seq"]: c for c in cmds}.values(), key=lambda c: c["seq"]):
        if c["command"] == "edit_product" and c["product_id"] in want and c["product_name"] \
                and c["price"] is not None and c["price"] != 0:
            want[c["product_id"]] = (c["product_name"], c["price"])
    assert {x["id"]: (x["product_name"], x["price"]) for x in r.output.collect()} == want


@pytest.mark.parametrize("seed", SEEDS)
def test_replay_equals_one_at_a_time(spark, seed):
    snap, cmds, db = setup(spark, seed, kinds=["add", "add", "cancel", "discount", "pay"])
    states, rejects = replay.replay_orders(db)
    sim = Till(snap).run(cmds, {"add", "cancel", "discount", "pay"})
    touched = {c["order_id"] for c in cmds if c["seq"] not in sim.rejects
               and c["command"] in ("add", "cancel", "discount", "pay")}
    want = []
    for oid in touched:
        o = sim.orders[oid]
        lines = sim.lines_of(oid)
        want.append((oid, o["total_price"], o["discount"], o["paid_amount"], o["status"],
                     o["closed_at"], len(lines), sum(x["quantity"] for x in lines)))
    cols = ["order_id", "total_price", "discount", "paid_amount", "status", "closed_at",
            "line_count", "unit_count"]
    assert rows(states, cols) == sorted((tuple(norm(v) for v in w) for w in want), key=repr)
    assert {x["seq"]: x["reason"] for x in rejects.collect()} == sim.rejects
    audit = replay.audit_log(db)
    assert dict_rows(audit.collect(), LOG_COLS) == dict_rows(
        [x for x in sim.logs if "seq" in x], LOG_COLS)
