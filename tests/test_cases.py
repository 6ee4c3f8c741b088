"""Hand-worked cases for reports, floor views and payments."""

import datetime as dt
from decimal import Decimal

from tabspark.operators import floor, reports
from tabspark.plans import payments
from tests.builders import T0, d, to_snapshot

ITEM = dict(paid_quantity=0, note=None, added_by=2, created_at=T0)


def base(orders, items=(), pays=(), cmds=None, tables=None, customers=None):
    snap = {
        "users": [{"id": 1, "username": "ayse", "role": "admin", "created_at": T0},
                  {"id": 2, "username": "can", "role": "staff", "created_at": T0},
                  {"id": 3, "username": "eda", "role": "staff", "created_at": T0}],
        "dining_tables": tables or [{"id": 1, "table_name": "Salon 1", "status": "occupied"},
                                    {"id": 2, "table_name": "Salon 2", "status": "empty"}],
        "categories": [{"id": 1, "category_name": "Sıcak"}],
        "products": [{"id": 1, "category_id": 1, "product_name": "Çay", "price": d(10)},
                     {"id": 2, "category_id": None, "product_name": "Su", "price": d(5)}],
        "customers": customers or [{"id": 1, "name": "Ali", "phone": None,
                                    "balance": d(0), "created_at": T0}],
        "pos_orders": orders, "order_items": list(items), "payments": list(pays),
        "item_logs": [], "customer_transactions": [],
    }
    return snap


def order(oid, total, status="open", discount=0, paid=0, table=1, user=2, closed=None):
    return {"id": oid, "table_id": table, "user_id": user, "customer_id": None,
            "total_price": d(total), "discount": d(discount), "paid_amount": d(paid),
            "status": status, "created_at": T0,
            "closed_at": closed if closed or status == "open" else T0 + dt.timedelta(hours=1)}


def pay(pid, oid, amount, method, at=T0):
    return {"id": pid, "order_id": oid, "amount": d(amount), "payment_method": method,
            "customer_id": None, "created_at": at}


def cmd(seq, **kw):
    base_ = {k: None for k in ("table_id", "order_id", "item_id", "product_id", "quantity",
                               "note", "discount", "amount", "payment_method", "customer_id",
                               "target_table_id", "items", "status", "product_name", "price")}
    base_.update(seq=seq, ts=T0 + dt.timedelta(minutes=seq), user_id=2, command="pay")
    base_.update(kw)
    return base_


def test_summary_counts_on_account_not_discount_method(spark):
    snap = base([order(1, 100, "paid", discount=10)],
                pays=[pay(1, 1, 50, "cash"), pay(2, 1, 40, "veresiye"), pay(3, 1, 5, "discount"),
                      pay(3, 1, 5, "discount")])
    row = reports.daily_summary(to_snapshot(spark, snap)).collect()[0]
    assert (row.cash, row.veresiye, row.discount, row.total) == (d(50), d(40), d(10), d(90))
    by_method = {r.payment_method: r.amount for r in
                 reports.payments_by_method(to_snapshot(spark, snap)).collect()}
    assert by_method == {"cash": d(50), "veresiye": d(40), "discount": d(5)}


def test_staff_figures(spark):
    snap = base([order(1, 30, "credit", user=3), order(2, 20, "paid", user=2)],
                items=[{"id": 1, "order_id": 1, "product_id": 1, "quantity": 3,
                        "price_at_time": d(10), **{**ITEM, "added_by": 3}}])
    db = to_snapshot(spark, snap)
    staff = {r.id: (r.order_count, r.total) for r in reports.staff_report(db).collect()}
    assert staff == {1: (0, None), 2: (1, d(20)), 3: (0, None)}
    sales = {r.operator: r.total for r in reports.staff_sales(db).collect()}
    assert sales == {"eda": d(30)}


def test_overpaid_tab(spark):
    db = to_snapshot(spark, base([order(1, 30, "open", paid=50)]))
    b = floor.order_balances(db).collect()[0]
    assert (b.remaining, b.due) == (d(-20), d(0))
    bill = floor.bills(db, "2025-12-31 21:00:00").collect()[0]
    assert bill.remaining == "-20.00" and bill.discount is None
    assert bill.printed_at == "31.12.2025 21:00"


def test_idle_levels(spark):
    items = [{"id": i, "order_id": i, "product_id": 1, "quantity": 1, "price_at_time": d(10),
              **{**ITEM, "created_at": T0 - delta}}
             for i, delta in [(1, dt.timedelta(minutes=29, seconds=59)),
                              (2, dt.timedelta(minutes=30)), (3, dt.timedelta(minutes=60))]]
    tables = [{"id": i, "table_name": f"Salon {i}", "status": "occupied"} for i in (1, 2, 3)]
    snap = base([order(i, 10, table=i) for i in (1, 2, 3)], items=items, tables=tables)
    got = {r.table_id: r.level for r in floor.idle_tables(to_snapshot(spark, snap), T0).collect()}
    assert got == {1: None, 2: "yellow", 3: "red"}


def test_split_payment_and_tolerance(spark):
    snap = base([order(1, 100, discount=10), order(2, 100), order(3, 100)])
    cmds = [cmd(1, order_id=1, amount=d(40), payment_method="veresiye", customer_id=1),
            cmd(2, order_id=1, amount=d(50), payment_method="cash"),
            cmd(3, order_id=2, amount=d(99.99), payment_method="cash"),
            cmd(4, order_id=3, amount=d(99.98), payment_method="cash"),
            cmd(5, order_id=3, amount=d(10), payment_method="veresiye"),
            cmd(6, order_id=3, amount=None, payment_method="meal_card")]
    r = payments.apply_payments(to_snapshot(spark, snap, cmds))
    out = {x.seq: (x.remaining, x.closed) for x in r.output.collect()}
    assert out == {1: (d(50), False), 2: (d(0), True), 3: (d(0), True), 4: (d(0.02), False),
                   6: (d(0), True)}
    assert {x.seq: x.reason for x in r.rejects.collect()} == {5: "customer"}
    tabs = {x.id: x.status for x in r.tables["pos_orders"].collect()}
    assert tabs == {1: "paid", 2: "paid", 3: "paid"}
    bal = {x.id: x.balance for x in r.tables["customers"].collect()}
    assert bal == {1: d(40)}


def test_reversed_split_closes_as_credit(spark):
    snap = base([order(1, 100, discount=10)])
    cmds = [cmd(1, order_id=1, amount=d(50), payment_method="cash"),
            cmd(2, order_id=1, amount=d(40), payment_method="VERESIYE", customer_id=1)]
    r = payments.apply_payments(to_snapshot(spark, snap, cmds))
    assert r.tables["pos_orders"].collect()[0].status == "credit"


def test_sales_by_month_sums_to_whole_span(spark):
    closed = [T0 - dt.timedelta(days=40), T0 - dt.timedelta(days=5)]
    snap = base([order(1, 30, "paid", closed=closed[0]), order(2, 20, "credit", closed=closed[1])],
                items=[{"id": 1, "order_id": 1, "product_id": 1, "quantity": 3,
                        "price_at_time": d(10), **ITEM},
                       {"id": 2, "order_id": 2, "product_id": 2, "quantity": 4,
                        "price_at_time": d(5), **ITEM}])
    db = to_snapshot(spark, snap)
    monthly = reports.product_sales(db, by_month=True).collect()
    whole = reports.product_sales(db).collect()
    assert sum(r.total_price for r in monthly) == sum(r.total_price for r in whole) == d(50)
    assert {r.id: r.category_name for r in whole} == {1: "Sıcak", 2: None}
    total = reports.product_sales_totals(db).collect()[0]
    assert (total.total_quantity, total.total_price) == (7, Decimal("50.00"))
