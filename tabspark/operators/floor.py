"""Floor views: the table board, open tabs, menu, bills and the per-tab
recomputations the till shows.

Open tabs are a small, bounded share of all tabs, so these views filter
tabs to the open ones first and aggregate their lines per tab before
joining dimensions. Where one tab per table is needed the highest id wins,
taken with a grouped ``max_by`` rather than a window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.functions import (
    format_money, format_time, payment_text as payment_text_expr, whole_minutes,
)
from tabspark.operators.reports import SUM_MONEY, SUM_VALUE, LINE_VALUE, payment_details
from tabspark.sources.snapshot import Snapshot

IDLE_YELLOW_MINUTES = 30
IDLE_RED_MINUTES = 60


def _ts_lit(value) -> F.Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def open_tabs(db: Snapshot) -> DataFrame:
    return db.pos_orders.filter(F.col("status") == "open")


def latest_open_order(db: Snapshot) -> DataFrame:
    """Per table with open tabs: the highest open tab id and how many are open."""
    return (open_tabs(db).groupBy("table_id")
            .agg(F.max("id").alias("order_id"),
                 F.count(F.lit(1)).alias("open_tabs")))


def _latest_open(db: Snapshot) -> DataFrame:
    tab = F.struct("id", "total_price", "discount", "paid_amount")
    return (open_tabs(db).groupBy("table_id")
            .agg(F.max_by(tab, F.col("id")).alias("t"))
            .select("table_id", F.col("t.id").alias("order_id"), "t.total_price",
                    "t.discount", "t.paid_amount"))


def _open_lines(db: Snapshot) -> DataFrame:
    tabs = open_tabs(db).select(F.col("id").alias("order_id"), "table_id")
    return db.order_items.join(tabs, "order_id")


def table_board(db: Snapshot) -> DataFrame:
    """Every table by id with its state, the latest line time over its open
    tabs, and its highest open tab's stored money; amount_due only when above
    0 and the table is not 'empty'."""
    last = _open_lines(db).groupBy("table_id").agg(
        F.max("created_at").alias("last_item_at"))
    due = F.col("total_price") - F.col("discount") - F.col("paid_amount")
    return (db.dining_tables
            .join(last.withColumnRenamed("table_id", "id"), "id", "left")
            .join(_latest_open(db).withColumnRenamed("table_id", "id"), "id", "left")
            .select("id", "table_name", "status", "last_item_at", "order_id",
                    "total_price", "discount", "paid_amount",
                    F.when((due > 0) & (F.col("status") != "empty"), due)
                    .cast("decimal(12,2)").alias("amount_due"))
            .orderBy("id"))


LINE_STRUCT_FIELDS = ("id", "product_id", "product_name", "quantity", "paid_quantity",
                      "price_at_time", "note")


def active_orders(db: Snapshot) -> DataFrame:
    """Per table with an open tab: its highest open tab, paid recomputed from
    payments (0 if none), and its lines (current product names) by line id."""
    latest = _latest_open(db)
    tabs = latest.select("order_id")
    paid = (db.payments.join(tabs, "order_id", "left_semi").dropDuplicates(["id"])
            .groupBy("order_id").agg(F.sum("amount").alias("paid")))
    products = db.products.select(F.col("id").alias("product_id"), "product_name")
    lines = (db.order_items.join(tabs, "order_id", "left_semi")
             .join(products, "product_id")
             .groupBy("order_id")
             .agg(F.sort_array(F.collect_list(F.struct(*LINE_STRUCT_FIELDS))).alias("lines")))
    empty = F.array().cast(lines.schema["lines"].dataType)
    return latest.join(paid, "order_id", "left").join(lines, "order_id", "left").select(
        "table_id", "order_id", "total_price", "discount",
        F.coalesce("paid", F.lit(0)).cast(SUM_MONEY).alias("paid"),
        F.coalesce("lines", empty).alias("lines"))


def order_totals(db: Snapshot) -> DataFrame:
    """Per tab: Σ quantity × price_at_time over its lines, 0 with none."""
    sums = db.order_items.groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("price_at_time")).alias("total"))
    return (db.pos_orders.select(F.col("id").alias("order_id"))
            .join(sums, "order_id", "left")
            .select("order_id", F.coalesce("total", F.lit(0)).cast(SUM_VALUE).alias("total")))


def order_paid(db: Snapshot) -> DataFrame:
    """Per tab: Σ of its payments, every method, 0 with none."""
    sums = db.once("payments").groupBy("order_id").agg(F.sum("amount").alias("paid"))
    return (db.pos_orders.select(F.col("id").alias("order_id"))
            .join(sums, "order_id", "left")
            .select("order_id", F.coalesce("paid", F.lit(0)).cast(SUM_MONEY).alias("paid")))


def order_balances(db: Snapshot) -> DataFrame:
    """net = total − discount, remaining = net − paid (negative when overpaid),
    due = remaining clamped at 0, all from stored columns."""
    net = F.col("total_price") - F.col("discount")
    remaining = net - F.col("paid_amount")
    return db.pos_orders.select(
        F.col("id").alias("order_id"), net.cast("decimal(11,2)").alias("net"),
        remaining.cast("decimal(12,2)").alias("remaining"),
        F.greatest(remaining, F.lit(0)).cast("decimal(12,2)").alias("due"))


def unpaid_lines(db: Snapshot) -> DataFrame:
    """Lines with quantity − paid_quantity above 0 whose product exists."""
    products = db.products.select(F.col("id").alias("product_id"), "product_name")
    left = F.col("quantity") - F.col("paid_quantity")
    return (db.order_items.filter(left > 0).join(products, "product_id")
            .select("id", "order_id", "product_name",
                    left.cast("int").alias("remaining_quantity")))


def split_bill_units(db: Snapshot) -> DataFrame:
    """Lines of open tabs (product exists) as one paid block plus one row per
    unpaid unit keyed '<line id>-<i>' from 0."""
    products = db.products.select(F.col("id").alias("product_id"), "product_name")
    lines = (db.order_items
             .join(open_tabs(db).select(F.col("id").alias("order_id")), "order_id", "left_semi")
             .join(products, "product_id"))
    paid = lines.filter(F.col("paid_quantity") > 0).select(
        "order_id", F.col("id").alias("line_id"), "product_name",
        F.lit(None).cast("string").alias("unit_key"), F.lit(True).alias("paid"),
        F.col("paid_quantity").alias("quantity"),
        (F.col("paid_quantity") * F.col("price_at_time")).cast(LINE_VALUE).alias("amount"))
    left = F.col("quantity") - F.col("paid_quantity")
    units = (lines.filter(left > 0)
             .select("*", F.explode(F.sequence(F.lit(0), left - 1)).alias("i"))
             .select("order_id", F.col("id").alias("line_id"), "product_name",
                     F.concat_ws("-", F.col("id").cast("string"), F.col("i").cast("string"))
                     .alias("unit_key"),
                     F.lit(False).alias("paid"), F.lit(1).alias("quantity"),
                     F.col("price_at_time").cast(LINE_VALUE).alias("amount")))
    return paid.unionByName(units)


def latest_line_time(db: Snapshot) -> dt.datetime | None:
    """The newest line time in the snapshot: the default 'now' for floor views."""
    return db.order_items.agg(F.max("created_at")).first()[0]


def idle_tables(db: Snapshot, as_of=None) -> DataFrame:
    """Occupied tables whose open tabs have lines: minutes since the newest
    line, rounded down; 'yellow' from 30, 'red' from 60 minutes."""
    now = _ts_lit(as_of if as_of is not None else latest_line_time(db))
    occupied = db.dining_tables.filter(F.col("status") == "occupied").select(
        F.col("id").alias("table_id"))
    last = (_open_lines(db).join(occupied, "table_id", "left_semi")
            .groupBy("table_id").agg(F.max("created_at").alias("last_item_at")))
    minutes = whole_minutes("last_item_at", now)
    return last.select(
        "table_id", "last_item_at", minutes.alias("idle_minutes"),
        F.when(minutes >= IDLE_RED_MINUTES, "red")
        .when(minutes >= IDLE_YELLOW_MINUTES, "yellow").alias("level"))


def transfer_targets(db: Snapshot, table_id: int | None = None,
                     mode: str = "whole") -> DataFrame:
    """'whole': tables whose status is 'empty'; 'items': every table but the source."""
    t = db.dining_tables
    if mode == "items":
        t = t.filter(F.col("id") != F.lit(table_id)) if table_id is not None else t
    else:
        t = t.filter(F.col("status") == "empty")
    return t.select("id", "table_name", "status").orderBy("id")


def empty_orders(db: Snapshot) -> DataFrame:
    """Tabs with neither lines nor payments, whatever their status."""
    return (db.pos_orders
            .join(db.order_items.select("order_id").withColumnRenamed("order_id", "id"),
                  "id", "left_anti")
            .join(db.payments.select(F.col("order_id").alias("id")), "id", "left_anti")
            .select(F.col("id").alias("order_id"), "table_id", "status", "created_at"))


def menu_tree(db: Snapshot) -> DataFrame:
    """Categories by id, each with its products (id, name, price) by id; an
    empty list when it has none. Uncategorised products appear nowhere."""
    prods = (db.products.filter(F.col("category_id").isNotNull())
             .groupBy(F.col("category_id").alias("id"))
             .agg(F.sort_array(F.collect_list(F.struct("id", "product_name", "price")))
                  .alias("products")))
    empty = F.array().cast(prods.schema["products"].dataType)
    return (db.categories.join(prods, "id", "left")
            .select("id", "category_name", F.coalesce("products", empty).alias("products"))
            .orderBy("id"))


def payment_text(db: Snapshot) -> DataFrame:
    """Per tab: its payment_details as readable text, '-' without payments."""
    return (db.pos_orders.select(F.col("id").alias("order_id"))
            .join(payment_details(db), "order_id", "left")
            .select("order_id", payment_text_expr("payment_details").alias("payment_text")))


def bills(db: Snapshot, as_of=None) -> DataFrame:
    """Bill contents per open tab whose table exists: '<q>x <name>' lines
    with totals (product must exist), subtotal, discount when above 0 and the
    unclamped remainder, all as two-decimal text."""
    now = _ts_lit(as_of if as_of is not None else latest_line_time(db))
    tabs = (open_tabs(db)
            .join(db.dining_tables.select(F.col("id").alias("table_id"), "table_name"),
                  "table_id"))
    products = db.products.select(F.col("id").alias("product_id"), "product_name")
    line = F.struct(
        F.col("id"),
        F.concat(F.col("quantity").cast("string"), F.lit("x "), F.col("product_name"))
        .alias("text"),
        format_money(F.col("quantity") * F.col("price_at_time")).alias("total"))
    lines = (db.order_items.join(tabs.select(F.col("id").alias("order_id")), "order_id",
                                 "left_semi")
             .join(products, "product_id")
             .groupBy("order_id")
             .agg(F.transform(F.sort_array(F.collect_list(line)),
                              lambda s: F.struct(s["text"].alias("text"),
                                                 s["total"].alias("total")))
                  .alias("lines")))
    empty = F.array().cast("array<struct<text:string,total:string>>")
    remaining = F.col("total_price") - F.col("discount") - F.col("paid_amount")
    return (tabs.withColumnRenamed("id", "order_id").join(lines, "order_id", "left")
            .select("order_id", "table_name",
                    format_time(now, "slip").alias("printed_at"),
                    F.coalesce("lines", empty).alias("lines"),
                    format_money("total_price").alias("subtotal"),
                    F.when(F.col("discount") > 0, format_money("discount")).alias("discount"),
                    format_money(remaining).alias("remaining")))


# --- reference SQL (DuckDB dialect), used by the tests ---------------------------

LATEST_OPEN_ORDER_SQL = """
SELECT table_id, max(id) AS order_id, count(*) AS open_tabs
FROM pos_orders WHERE status = 'open' GROUP BY table_id
"""

TABLE_BOARD_SQL = """
WITH latest AS (
  SELECT o.* FROM pos_orders o
  WHERE o.status = 'open'
    AND o.id = (SELECT max(id) FROM pos_orders x WHERE x.status = 'open'
                AND x.table_id = o.table_id)),
last AS (
  SELECT o.table_id, max(i.created_at) AS last_item_at
  FROM order_items i JOIN pos_orders o ON o.id = i.order_id AND o.status = 'open'
  GROUP BY o.table_id)
SELECT t.id, t.table_name, t.status, l.last_item_at, o.id AS order_id, o.total_price,
       o.discount, o.paid_amount,
       CASE WHEN o.total_price - o.discount - o.paid_amount > 0 AND t.status <> 'empty'
            THEN o.total_price - o.discount - o.paid_amount END AS amount_due
FROM dining_tables t LEFT JOIN last l ON l.table_id = t.id
LEFT JOIN latest o ON o.table_id = t.id
"""

ORDER_TOTALS_SQL = """
SELECT o.id AS order_id, coalesce(sum(i.quantity * i.price_at_time), 0) AS total
FROM pos_orders o LEFT JOIN order_items i ON i.order_id = o.id GROUP BY o.id
"""

ORDER_PAID_SQL = """
WITH pays AS (SELECT DISTINCT * FROM payments)
SELECT o.id AS order_id, coalesce(sum(p.amount), 0) AS paid
FROM pos_orders o LEFT JOIN pays p ON p.order_id = o.id GROUP BY o.id
"""

ORDER_BALANCES_SQL = """
SELECT id AS order_id, total_price - discount AS net,
       total_price - discount - paid_amount AS remaining,
       greatest(total_price - discount - paid_amount, 0) AS due
FROM pos_orders
"""

UNPAID_LINES_SQL = """
SELECT i.id, i.order_id, p.product_name, i.quantity - i.paid_quantity AS remaining_quantity
FROM order_items i JOIN products p ON p.id = i.product_id
WHERE i.quantity - i.paid_quantity > 0
"""

SPLIT_BILL_UNITS_SQL = """
WITH l AS (
  SELECT i.*, p.product_name FROM order_items i
  JOIN pos_orders o ON o.id = i.order_id AND o.status = 'open'
  JOIN products p ON p.id = i.product_id)
SELECT order_id, id AS line_id, product_name, CAST(NULL AS VARCHAR) AS unit_key, TRUE AS paid,
       paid_quantity AS quantity, paid_quantity * price_at_time AS amount
FROM l WHERE paid_quantity > 0
UNION ALL
SELECT order_id, id, product_name, CAST(id AS VARCHAR) || '-' || CAST(u AS VARCHAR), FALSE,
       1, price_at_time
FROM l, range(0, quantity - paid_quantity) r(u) WHERE quantity - paid_quantity > 0
"""

IDLE_TABLES_SQL = """
WITH now AS (SELECT max(created_at) AS t FROM order_items),
last AS (
  SELECT o.table_id, max(i.created_at) AS last_item_at
  FROM order_items i JOIN pos_orders o ON o.id = i.order_id AND o.status = 'open'
  WHERE o.table_id IN (SELECT id FROM dining_tables WHERE status = 'occupied')
  GROUP BY o.table_id),
m AS (SELECT table_id, last_item_at,
             CAST(floor(epoch(now.t - last_item_at) / 60) AS BIGINT) AS idle_minutes
      FROM last, now)
SELECT table_id, last_item_at, idle_minutes,
       CASE WHEN idle_minutes >= 60 THEN 'red' WHEN idle_minutes >= 30 THEN 'yellow' END AS level
FROM m
"""

TRANSFER_TARGETS_SQL = """
SELECT id, table_name, status FROM dining_tables WHERE status = 'empty'
"""

EMPTY_ORDERS_SQL = """
SELECT id AS order_id, table_id, status, created_at FROM pos_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.id)
  AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.id)
"""

PAYMENT_TEXT_SQL = """
WITH pays AS (SELECT DISTINCT * FROM payments),
m AS (SELECT order_id, payment_method, sum(amount) AS amount FROM pays GROUP BY 1, 2),
t AS (
  SELECT order_id,
         string_agg(CASE payment_method WHEN 'cash' THEN 'Nakit'
                      WHEN 'credit_card' THEN 'Kredi Kartı' WHEN 'meal_card' THEN 'Yemek Çeki'
                      WHEN 'veresiye' THEN 'Veresiye' WHEN 'discount' THEN 'İskonto'
                      ELSE payment_method END
                    || ' (₺' || CAST(amount AS VARCHAR) || ')', ', '
                    ORDER BY payment_method) AS txt
  FROM m GROUP BY order_id)
SELECT o.id AS order_id, coalesce(t.txt, '-') AS payment_text
FROM pos_orders o LEFT JOIN t ON t.order_id = o.id
"""
