"""Hand-worked cases of the administrative jobs. All rows are made up."""

from tabspark.plans import admin
from tests.builders import T0, d, to_snapshot


def venue(spark):
    """Two tabs on two tables, opened by users 2 and 3; customer 1 owes nothing."""
    def tab(i, table, user):
        return {"id": i, "table_id": table, "user_id": user, "customer_id": i, "total_price": d(30),
                "discount": d(0), "paid_amount": d(0), "status": "open", "created_at": T0,
                "closed_at": None}

    def line(i, tab_id, product, by):
        return {"id": i, "order_id": tab_id, "product_id": product, "quantity": 1,
                "paid_quantity": 0, "price_at_time": d(30), "note": None, "added_by": by,
                "created_at": T0}

    def log(i, tab_id, user):
        return {"id": i, "order_id": tab_id, "order_item_id": i, "table_id": 1, "user_id": user,
                "product_id": 1, "product_name": "Çay", "quantity": 1, "price_at_time": d(30),
                "note": None, "action": "add", "logged_at": T0}

    pay = {"amount": d(10), "payment_method": "cash", "created_at": T0}
    return to_snapshot(spark, {
        "users": [{"id": i, "username": n, "role": "staff", "created_at": T0}
                  for i, n in [(1, "Ayşe"), (2, "can"), (3, "ece")]],
        "dining_tables": [{"id": i, "table_name": f"Bahçe {i}", "status": "occupied"} for i in (1, 2)],
        "categories": [{"id": i, "category_name": n} for i, n in [(1, "Sıcak"), (2, "Soğuk")]],
        "products": [{"id": i, "category_id": c, "product_name": n, "price": d(30)}
                     for i, c, n in [(1, 1, "Çay"), (2, 2, "Ayran"), (3, 2, "Su")]],
        "customers": [{"id": i, "name": n, "phone": None, "balance": d(b), "created_at": T0}
                      for i, n, b in [(1, "Ali", 0), (2, "Efe", 5)]],
        "customer_transactions": [{"id": i, "customer_id": i, "type": "debt", "amount": d(5),
                                   "description": None, "created_at": T0} for i in (1, 2)],
        "pos_orders": [tab(1, 1, 2), tab(2, 2, 3)],
        "order_items": [line(1, 1, 1, 2), line(2, 2, 1, 2), line(3, 2, 2, 3), line(4, 2, 3, None)],
        "payments": [pay | {"id": 1, "order_id": 1, "customer_id": 1},
                     pay | {"id": 2, "order_id": 2, "customer_id": None},
                     pay | {"id": 3, "order_id": 2, "customer_id": 2}],
        "item_logs": [log(1, 1, 3), log(2, 2, 2), log(3, 2, 3)],
    })


def ids(spark, name, column):
    return spark.createDataFrame([(i,) for i in column], f"{name} bigint")


def counts(result):
    return {r.table_name: (r.rows_deleted, r.rows_nulled) for r in result.output.collect()
            if r.rows_deleted or r.rows_nulled}


def test_deleting_a_user_takes_their_tabs_and_audit_rows(spark):
    r = admin.cascade_delete(venue(spark), users=ids(spark, "id", [1, 2, 99]), acting_user=1)
    # User 1 acts and stays. User 2's tab 1 goes with its line, payment and audit row; their own
    # audit row 2 goes too; line 2 on the other tab loses its adder.
    assert counts(r) == {"users": (1, 0), "pos_orders": (1, 0), "order_items": (1, 1),
                         "payments": (1, 0), "item_logs": (2, 0)}
    assert {x.id: x.added_by for x in r.tables["order_items"].collect()} == {2: None, 3: 3, 4: None}


def test_deleting_tables_products_and_categories(spark):
    db = venue(spark)
    r = admin.cascade_delete(db, dining_tables=ids(spark, "id", [1]), products=ids(spark, "id", [2]),
                             categories=ids(spark, "id", [2]))
    assert counts(r) == {"dining_tables": (1, 0), "pos_orders": (1, 0), "order_items": (2, 0),
                         "payments": (1, 0), "item_logs": (1, 0), "products": (1, 1),
                         "categories": (1, 0)}
    assert {x.id: x.category_id for x in r.tables["products"].collect()} == {1: 1, 3: None}
    assert [x.total_price for x in r.tables["pos_orders"].collect()] == [d(30)]


def test_deleting_every_table_leaves_no_tab(spark):
    r = admin.cascade_delete(venue(spark), dining_tables=ids(spark, "id", [1, 2]))
    assert counts(r) == {"dining_tables": (2, 0), "pos_orders": (2, 0), "order_items": (4, 0),
                         "payments": (3, 0), "item_logs": (3, 0)}


def test_deletes_shuffle_each_fact_once(spark, capsys):
    """Only deleted tabs can be many; the other ids are sent to the facts."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        r = admin.cascade_delete(venue(spark), users=ids(spark, "id", [2]), products=ids(spark, "id", [2]),
                                 dining_tables=ids(spark, "id", [1]))
        for name in ("pos_orders", "order_items", "payments", "item_logs"):
            capsys.readouterr()
            r.tables[name].explain()
            assert capsys.readouterr().out.count("SortMergeJoin") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_deleting_customers(spark):
    r = admin.delete_customers(venue(spark), ids(spark, "id", [1, 2, 9, 1]))
    assert {tuple(x) for x in r.output.collect()} == {
        (1, "deleted", 1, 1), (2, "rejected", 0, 0), (9, "unknown", 0, 0)}
    assert {x.id: x.customer_id for x in r.tables["payments"].collect()} == {1: None, 2: None, 3: 2}
    assert {x.id: x.customer_id for x in r.tables["pos_orders"].collect()} == {1: None, 2: 2}


def test_new_dimension_rows(spark):
    def cand(target, no, **fields):
        return {"target_table": target, "candidate_no": no} | fields

    rows = [cand("users", 1, username="AYSE "), cand("users", 2, username="Deniz"),
            cand("users", 3, username="deniz"), cand("users", 4, username="\t "),
            cand("dining_tables", 1, table_name="Teras"),
            cand("categories", 1, category_name="Sıcak"),
            cand("products", 1, product_name="Kek", price=d(40), category_id=1),
            cand("products", 2, product_name="Kek", price=d(40), category_id=8),
            cand("products", 3, product_name="Kek", price=None),
            cand("customers", 1, name="Ali")]
    r = admin.append_dimension(venue(spark), spark.createDataFrame(
        [{c.split()[0]: x.get(c.split()[0]) for c in admin.CANDIDATE_SCHEMA.split(", ")}
         for x in rows], admin.CANDIDATE_SCHEMA), "2026-01-01 06:00:00")
    refused = {(x.target_table, x.candidate_no) for x in r.output.filter("NOT accepted").collect()}
    assert refused == {("users", 1), ("users", 3), ("users", 4), ("products", 2), ("products", 3)}
    users = {x.username: (x.id, x.role) for x in r.tables["users"].collect()}
    assert users["Deniz"] == (6, "staff") and len(users) == 4
    assert r.tables["dining_tables"].filter("table_name = 'Teras' AND status = 'empty'").count() == 1
