"""Views with nested output, flattened and compared with DuckDB, and kitchen
tickets compared with a brute-force build from the command rows."""

import os

import pytest
from pyspark.sql import functions as F

from tabspark.operators import floor
from tabspark.plans import orders
from tabspark.sources.snapshot import load_snapshot
from tests.oracle import assert_same, duck
from tests.simulator import clean_note


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_menu_tree(spark, folder):
    tree = floor.menu_tree(load_snapshot(spark, folder))
    flat = tree.select("id", "category_name", F.posexplode_outer("products").alias("pos", "p")) \
        .select("id", "category_name", "pos", "p.id", "p.product_name", "p.price")
    sql = """
    SELECT c.id, c.category_name,
           CAST(row_number() OVER (PARTITION BY c.id ORDER BY p.id) - 1 AS INTEGER)
             * (CASE WHEN p.id IS NULL THEN NULL ELSE 1 END) AS pos,
           p.id, p.product_name, p.price
    FROM categories c LEFT JOIN products p ON p.category_id = c.id
    """
    assert_same(flat, duck(folder), sql)


def test_active_orders(spark, folder):
    act = floor.active_orders(load_snapshot(spark, folder))
    flat = act.select("table_id", "order_id", "total_price", "discount", "paid",
                      F.posexplode_outer("lines").alias("pos", "l")) \
        .select("table_id", "order_id", "total_price", "discount", "paid", "pos", "l.*")
    sql = """
    WITH latest AS (SELECT table_id, max(id) AS order_id FROM pos_orders
                    WHERE status = 'open' GROUP BY table_id),
    pays AS (SELECT order_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payments)
             GROUP BY order_id),
    lines AS (SELECT i.*, p.product_name FROM order_items i JOIN products p ON p.id = i.product_id)
    SELECT l.table_id, l.order_id, o.total_price, o.discount, coalesce(p.paid, 0) AS paid,
           CASE WHEN li.id IS NULL THEN NULL ELSE
             CAST(row_number() OVER (PARTITION BY l.order_id ORDER BY li.id) - 1 AS INTEGER) END,
           li.id, li.product_id, li.product_name, li.quantity, li.paid_quantity,
           li.price_at_time, li.note
    FROM latest l JOIN pos_orders o ON o.id = l.order_id
    LEFT JOIN pays p ON p.order_id = l.order_id
    LEFT JOIN lines li ON li.order_id = l.order_id
    """
    assert_same(flat, duck(folder), sql)


def test_kitchen_tickets_brute_force(spark, folder):
    db = load_snapshot(spark, folder)
    got = {(r.order_id, r.user_id): (r.table_name, r.waiter, r.printed_at, list(r.lines),
                                     r.table_title, r.item_count)
           for r in orders.kitchen_tickets(db).collect()}
    cmds = {r.seq: r for r in db.pos_commands.filter(F.col("command") == "add").collect()}
    tabs = {r.id: r.table_id for r in db.pos_orders.select("id", "table_id").collect()}
    tables = {r.id: r.table_name for r in db.dining_tables.collect()}
    users = {r.id: r.username for r in db.users.collect()}
    products = {r.id: r.product_name for r in db.products.collect()}
    carts: dict = {}
    for seq in sorted(cmds):
        c = cmds[seq]
        cart = carts.setdefault((c.order_id, c.user_id), {"ts": c.ts, "entries": []})
        cart["ts"] = min(cart["ts"], c.ts)
        note = clean_note(c.note)
        q = c.quantity or 0
        if note is None:
            same = [e for e in cart["entries"] if e["note"] is None and e["pid"] == c.product_id]
            if same:
                same[0]["q"] += q
                continue
        cart["entries"].append({"pid": c.product_id, "note": note, "q": q, "seq": seq})
    want = {}
    for (oid, uid), cart in carts.items():
        if oid not in tabs:
            continue
        entries = [e for e in sorted(cart["entries"], key=lambda e: e["seq"])
                   if e["pid"] in products]
        name = tables.get(tabs[oid], f"Masa {tabs[oid]}")
        lines = []
        for e in entries:
            lines.append(f"{e['q']} x  {products[e['pid']]}")
            if e["note"] is not None:
                lines.append(f"   * {e['note']}")
        want[(oid, uid)] = (name, users.get(uid, "Sistem"), cart["ts"].strftime("%d.%m.%Y %H:%M"),
                            lines, name.replace("i", "I").replace("ı", "I").upper(),
                            sum(e["q"] if e["q"] else 1 for e in entries))
    assert got == want


def test_bills(spark, folder):
    bills = floor.bills(load_snapshot(spark, folder), "2026-01-01 00:30:00")
    flat = bills.select("order_id", "table_name", "printed_at", "subtotal", "discount",
                        "remaining", F.posexplode_outer("lines").alias("pos", "l")) \
        .select("order_id", "table_name", "printed_at", "subtotal", "discount", "remaining",
                "pos", "l.text", "l.total")
    sql = """
    WITH lines AS (SELECT i.*, p.product_name FROM order_items i
                   JOIN products p ON p.id = i.product_id)
    SELECT o.id, t.table_name, '01.01.2026 00:30', CAST(o.total_price AS VARCHAR),
           CASE WHEN o.discount > 0 THEN CAST(o.discount AS VARCHAR) END,
           CAST(o.total_price - o.discount - o.paid_amount AS VARCHAR),
           CASE WHEN l.id IS NULL THEN NULL ELSE
             CAST(row_number() OVER (PARTITION BY o.id ORDER BY l.id) - 1 AS INTEGER) END,
           CAST(l.quantity AS VARCHAR) || 'x ' || l.product_name,
           CAST(CAST(l.quantity * l.price_at_time AS DECIMAL(38,2)) AS VARCHAR)
    FROM pos_orders o JOIN dining_tables t ON t.id = o.table_id
    LEFT JOIN lines l ON l.order_id = o.id
    WHERE o.status = 'open'
    """
    assert_same(flat, duck(folder), sql)
