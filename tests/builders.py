"""Small random snapshots and command feeds built by the tests, with odd
rows on purpose: exact repeats, unknown ids, NULLs, blank and padded notes,
over-cancels, lines of deleted products. All names and values are made up
for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from tabspark.schemas import ALL_SCHEMAS
from tabspark.sources.snapshot import Snapshot

T0 = dt.datetime(2025, 12, 31, 20, 0, 0)


def d(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def random_snapshot(seed: int) -> dict:
    rnd = random.Random(seed)
    users = [{"id": i, "username": n, "role": r, "created_at": T0}
             for i, n, r in [(1, "ayse", "admin"), (2, "Mehmet", "staff"), (3, "zeynep", "staff")]]
    tables = [{"id": i, "table_name": f"Salon {i}", "status": s}
              for i, s in [(1, "empty"), (2, "occupied"), (3, "occupied"), (4, "empty"),
                           (5, "bill_requested"), (6, "empty")]]
    products = [{"id": i, "category_id": 1, "product_name": n, "price": d(p)}
                for i, n, p in [(1, "Çay", 30), (2, "Türk Kahvesi", 75.5), (3, "Simit", 25),
                                (4, "Tost 🧀", 110), (5, "Ayran", 35), (6, "Su", 15)]]
    customers = [{"id": i, "name": n, "phone": ph, "balance": d(b), "created_at": T0}
                 for i, n, ph, b in [(1, "Ali Veli", "0555 1", 100), (2, "AYŞE KAYA", None, 0),
                                     (3, "Ayse Kaya ", "0555 3", -20), (4, "Can", "", 75.5)]]
    orders, items, pays = [], [], []
    line_id, pay_id = 100, 500
    for oid in range(1, 13):
        status = rnd.choice(["open", "open", "paid", "credit"])
        table = rnd.choice([1, 2, 3, 3, 4, 5])
        created = T0 + dt.timedelta(minutes=oid * 7)
        lines = []
        for _ in range(rnd.randint(0, 4)):
            line_id += rnd.randint(1, 3)
            pid = rnd.choice([1, 1, 2, 3, 4, 5, 6, 99])
            q = rnd.randint(1, 4)
            note = rnd.choice([None, None, None, "az şekerli", "sıcak"])
            lines.append({"id": line_id, "order_id": oid, "product_id": pid, "quantity": q,
                          "paid_quantity": rnd.choice([0, 0, q, q + 1]),
                          "price_at_time": d(rnd.choice([30, 25, 75.5, 110, 35, 15])),
                          "note": note, "added_by": rnd.choice([1, 2, 3, None]),
                          "created_at": created + dt.timedelta(minutes=rnd.randint(0, 30))})
        if oid == 3:
            lines.append({"id": line_id + 50, "order_id": oid, "product_id": 1, "quantity": 1,
                          "paid_quantity": 0, "price_at_time": d(30), "note": None,
                          "added_by": 2, "created_at": created})
        items += lines
        total = sum((Decimal(x["quantity"]) * x["price_at_time"] for x in lines), Decimal(0))
        paid = Decimal(0)
        for _ in range(rnd.randint(0, 2)):
            pay_id += 1
            amt = d(rnd.choice([10, 20, 50, 99.99]))
            p = {"id": pay_id, "order_id": oid, "amount": amt,
                 "payment_method": rnd.choice(["cash", "credit_card", "veresiye", "discount"]),
                 "customer_id": 1, "created_at": created + dt.timedelta(minutes=40)}
            pays.append(p)
            if rnd.random() < 0.3:
                pays.append(dict(p))
            paid += amt
        orders.append({"id": oid, "table_id": table, "user_id": rnd.choice([1, 2, 3]),
                       "customer_id": None, "total_price": d(total),
                       "discount": d(rnd.choice([0, 0, 5, -2])), "paid_amount": d(paid),
                       "status": status, "created_at": created,
                       "closed_at": None if status == "open" else created + dt.timedelta(hours=1)})
    logs = [{"id": 9000 + i["id"], "order_id": i["order_id"], "order_item_id": i["id"],
             "table_id": 1, "user_id": 2, "product_id": i["product_id"], "product_name": "x",
             "quantity": i["quantity"], "price_at_time": i["price_at_time"], "note": None,
             "action": "add", "logged_at": i["created_at"]} for i in items]
    ledger = [{"id": 1, "customer_id": 1, "type": "debt", "amount": d(40),
               "description": "Adisyon #1", "created_at": T0}]
    return {"users": users, "dining_tables": tables, "categories": [
        {"id": 1, "category_name": "Sıcak"}], "products": products, "customers": customers,
        "pos_orders": orders, "order_items": items, "payments": pays, "item_logs": logs,
        "customer_transactions": ledger}


def random_commands(seed: int, snap: dict, n: int = 80, kinds=None) -> list[dict]:
    rnd = random.Random(seed * 7 + 1)
    kinds = kinds or ["open", "add", "add", "add", "cancel", "discount", "pay", "pay",
                      "collect", "cancel_empty", "move_order", "move_items", "table_status",
                      "edit_product"]
    order_ids = [o["id"] for o in snap["pos_orders"]] + [77, None]
    line_ids = [i["id"] for i in snap["order_items"]] + [5, None]
    cols = [f.name for f in ALL_SCHEMAS["pos_commands"].fields]
    out = []
    seqs = list(range(1, n + 1))
    rnd.shuffle(seqs)
    for k, seq in enumerate(seqs):
        c = {col: None for col in cols}
        kind = rnd.choice(kinds)
        c.update(seq=seq, ts=T0 + dt.timedelta(hours=4, seconds=seq * 17),
                 user_id=rnd.choice([1, 2, 3, 8]), command=kind)
        if kind == "open":
            c["table_id"] = rnd.choice([1, 2, 6, 42, None])
        elif kind == "add":
            c.update(order_id=rnd.choice(order_ids), product_id=rnd.choice([1, 2, 3, 4, 99, None]),
                     quantity=rnd.choice([1, 1, 2, 3, -1, None]),
                     note=rnd.choice([None, None, "", "  ", " az şekerli ", "\tsıcak\n",
                                      "az şekerli"]))
        elif kind == "cancel":
            c.update(order_id=rnd.choice(order_ids), item_id=rnd.choice(line_ids),
                     quantity=rnd.choice([1, 2, 5, 0, -1, None]))
            if rnd.random() < 0.6:
                line = rnd.choice(snap["order_items"])
                c.update(order_id=line["order_id"], item_id=line["id"])
        elif kind == "discount":
            c.update(order_id=rnd.choice(order_ids),
                     discount=rnd.choice(["10", "12,5", "1.234,56", "7abc", "", "%10", "-5",
                                          " 15 ", None]))
        elif kind == "pay":
            line_pick = [{"id": rnd.choice(line_ids), "paid_qty": rnd.choice([1, 2, None])}
                         for _ in range(rnd.randint(0, 3))]
            c.update(order_id=rnd.choice(order_ids),
                     amount=rnd.choice([None, d(10), d(25.5), d(0), d(-3), d(1000)]),
                     payment_method=rnd.choice(["cash", "CASH", "veresiye", "kart", "discount",
                                                "meal_card", None]),
                     customer_id=rnd.choice([None, 1, 2, 9]),
                     items=rnd.choice([None, [], line_pick]))
        elif kind == "collect":
            c.update(customer_id=rnd.choice([1, 2, 3, 9, None]),
                     amount=rnd.choice([d(10), d(200), d(0), None]))
        elif kind == "cancel_empty":
            c["order_id"] = rnd.choice(order_ids)
        elif kind == "move_order":
            c.update(order_id=rnd.choice(order_ids),
                     target_table_id=rnd.choice([1, 2, 3, 4, 6, 42, None]))
        elif kind == "move_items":
            src = rnd.choice(snap["order_items"])
            entries = [{"id": src["id"], "paid_qty": rnd.choice([1, 1, 2, 9, 0, -1])}]
            if rnd.random() < 0.4:
                entries.append({"id": src["id"], "paid_qty": 1})
            if rnd.random() < 0.3:
                entries.append({"id": rnd.choice(line_ids), "paid_qty": 1})
            c.update(order_id=rnd.choice([src["order_id"], src["order_id"], 77]),
                     target_table_id=rnd.choice([1, 2, 3, 4, 6, 42, None]), items=entries)
        elif kind == "table_status":
            c.update(table_id=rnd.choice([1, 2, 3, 42, None]),
                     status=rnd.choice(["empty", "OCCUPIED", "bill_requested", "kapalı", None]))
        elif kind == "edit_product":
            c.update(product_id=rnd.choice([1, 2, 99, None]),
                     product_name=rnd.choice(["Çay  ", "", None, "Yeni Kahve"]),
                     price=rnd.choice([d(33), d(0), None]))
        out.append(c)
        if k % 9 == 0:
            out.append(dict(c))
    return out


def to_snapshot(spark, snap: dict, commands: list[dict] | None = None) -> Snapshot:
    tables = {name: spark.createDataFrame(rows, ALL_SCHEMAS[name]) for name, rows in snap.items()}
    if commands is not None:
        tables["pos_commands"] = spark.createDataFrame(commands, ALL_SCHEMAS["pos_commands"])
    return Snapshot(spark, tables)
