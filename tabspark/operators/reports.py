"""Sales reports: takings by payment method, product and staff sales, the
revenue trend and the audit log.

Every report takes a snapshot and inclusive ``start``/``end`` bounds (None
leaves that side open). Three clocks are used, as the till does: payment time
for takings and the trend, closing time for sales, log time for the audit log.
Fact rows are filtered on the bare time column so the predicate reaches the
Parquet scan, aggregated by key (partial aggregation before the shuffle), and
only then joined to the small dimensions, which Spark broadcasts when their
measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabspark.functions import (
    business_covered, business_day, format_money, format_time, in_range,
    month_label, period_label,
)
from tabspark.schemas import MONEY
from tabspark.sources.snapshot import Snapshot

SUM_MONEY = "decimal(20,2)"
SUM_VALUE = "decimal(31,2)"
LINE_VALUE = "decimal(21,2)"
TAKINGS_METHODS = ("cash", "credit_card", "meal_card", "veresiye")


def _zero(dtype: str = SUM_MONEY):
    return F.lit(0).cast(dtype)


# --- payments -----------------------------------------------------------------

def counted_payments(db: Snapshot, start=None, end=None) -> DataFrame:
    """Payments once each, paid in range, whose tab exists."""
    pays = db.once("payments", in_range("created_at", start, end))
    return pays.join(db.pos_orders.select(F.col("id").alias("order_id")),
                     "order_id", "left_semi")


def payments_by_method(db: Snapshot, start=None, end=None) -> DataFrame:
    """Σ amount per payment method over payments in range, 'discount' included."""
    return (counted_payments(db, start, end)
            .groupBy("payment_method")
            .agg(F.sum("amount").cast(SUM_MONEY).alias("amount")))


def discount_total(db: Snapshot, start=None, end=None) -> DataFrame:
    """One row: Σ positive discounts of tabs closed in range; 0 if none."""
    return (db.pos_orders
            .filter(F.col("closed_at").isNotNull() & in_range("closed_at", start, end)
                    & (F.col("discount") > 0))
            .agg(F.coalesce(F.sum("discount"), _zero()).cast(SUM_MONEY).alias("discount")))


def _takings_rows(db: Snapshot, start=None, end=None, all_closings: bool = False) -> DataFrame:
    """Payments and positive tab discounts as one stream of (method, amount,
    discount, at) rows, so one aggregate covers both. With ``all_closings``
    tabs closed without a discount have a row too, with a NULL discount."""
    discounted = F.col("discount") > 0
    pays = counted_payments(db, start, end).select(
        "payment_method", "amount", F.lit(None).cast(MONEY).alias("discount"),
        F.col("created_at").alias("at"))
    discounts = (db.pos_orders
                 .filter(F.col("closed_at").isNotNull()
                         & in_range("closed_at", start, end)
                         & (F.lit(True) if all_closings else discounted))
                 .select(F.lit(None).cast("string").alias("payment_method"),
                         F.lit(None).cast(MONEY).alias("amount"),
                         F.when(discounted, F.col("discount")).alias("discount"),
                         F.col("closed_at").alias("at")))
    return pays.unionByName(discounts)


def _takings_aggs() -> list:
    sums = [F.coalesce(F.sum(F.when(F.col("payment_method") == m, F.col("amount"))),
                       _zero()).cast(SUM_MONEY).alias(m) for m in TAKINGS_METHODS]
    return sums + [F.coalesce(F.sum("discount"), _zero()).cast(SUM_MONEY).alias("discount")]


def _with_total(df: DataFrame) -> DataFrame:
    total = sum((F.col(m) for m in TAKINGS_METHODS[1:]), F.col(TAKINGS_METHODS[0]))
    return df.withColumn("total", total.cast(SUM_MONEY))


def daily_summary(db: Snapshot, start=None, end=None) -> DataFrame:
    """Exactly one zero-filled row: takings per method (by payment time), the
    positive discounts of tabs closed in range, and total = cash + card + meal
    card + on-account. 'discount'-method payments count nowhere."""
    return _with_total(_takings_rows(db, start, end).agg(*_takings_aggs()))


def daily_summary_history(db: Snapshot) -> DataFrame:
    """daily_summary for every business day (06:00 to 04:00 next day) with at
    least one payment or closed tab; times in the 04:00–06:00 gap count nowhere."""
    rows = _takings_rows(db, all_closings=True).filter(business_covered("at"))
    return _with_total(rows.groupBy(business_day("at").alias("business_day"))
                       .agg(*_takings_aggs()))


def revenue_trend(db: Snapshot, start=None, end=None, period: str = "daily") -> DataFrame:
    """Takings per day, week or month label (payments other than 'discount'),
    ascending; empty buckets are absent."""
    pays = db.once("payments", in_range("created_at", start, end)
                   & (F.col("payment_method") != "discount"))
    return (pays.groupBy(period_label("created_at", period).alias("date_label"))
            .agg(F.sum("amount").cast(SUM_MONEY).alias("total_revenue"))
            .orderBy("date_label"))


def payment_details(db: Snapshot, orders: DataFrame | None = None) -> DataFrame:
    """Per tab with payments: 'method:amount' per method used, amounts summed
    with two decimals, joined by '|' in method order. All the tab's payments
    count, whatever their time. ``orders`` (an order_id column) narrows the tabs."""
    pays = db.payments
    if orders is not None:
        pays = pays.join(orders, "order_id", "left_semi")
    pays = pays.dropDuplicates(["id"])
    per_method = (pays.groupBy("order_id", "payment_method")
                  .agg(F.sum("amount").alias("amount")))
    part = F.struct(F.col("payment_method").alias("m"),
                    F.concat(F.col("payment_method"), F.lit(":"),
                             format_money("amount")).alias("p"))
    return (per_method.groupBy("order_id")
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list(part)),
                                          lambda s: s["p"]), "|")
                 .alias("payment_details")))


def settlement_progress(db: Snapshot) -> DataFrame:
    """After each payment of a tab (in id order): total paid so far, what is
    left of the stored total less discount, and whether that is at most 0.01,
    exactly; a settled remainder is reported as 0."""
    orders = db.pos_orders.select(
        F.col("id").alias("order_id"),
        (F.col("total_price") - F.col("discount")).alias("net"))
    w = (Window.partitionBy("order_id").orderBy("id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    pays = (db.once("payments").join(orders, "order_id")
            .withColumn("total_paid", F.sum("amount").over(w)))
    remaining = F.col("net") - F.col("total_paid")
    closed = remaining <= F.lit(0.01).cast(MONEY)
    return pays.select(
        "order_id", F.col("id").alias("payment_id"),
        F.col("total_paid").cast(SUM_MONEY).alias("total_paid"),
        F.when(closed, F.lit(0)).otherwise(remaining).cast("decimal(22,2)").alias("remaining"),
        closed.alias("closed"))


# --- closing-time sales --------------------------------------------------------

def closed_tabs(db: Snapshot, start=None, end=None) -> DataFrame:
    """Tabs with closed_at in range (any status)."""
    return db.pos_orders.filter(F.col("closed_at").isNotNull()
                                & in_range("closed_at", start, end))


def _lines_of(db: Snapshot, tabs: DataFrame) -> DataFrame:
    return db.order_items.join(tabs.select(F.col("id").alias("order_id"),
                                           "closed_at", "table_id",
                                           F.col("user_id").alias("opener_id")),
                               "order_id")


def product_sales(db: Snapshot, start=None, end=None, by_month: bool = False) -> DataFrame:
    """Quantity and gross value per product id on tabs closed in range, with
    the current product name and its category (NULL if none or gone), by
    quantity descending then id. Lines of deleted products drop out."""
    tabs = closed_tabs(db, start, end)
    keys = ["product_id"]
    if by_month:
        lines = db.order_items.join(tabs.select(F.col("id").alias("order_id"),
                                                month_label("closed_at").alias("month")),
                                    "order_id")
        keys = ["month", "product_id"]
    else:
        lines = db.order_items.join(tabs.select(F.col("id").alias("order_id")),
                                    "order_id", "left_semi")
    agg = lines.groupBy(*keys).agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum(F.col("quantity") * F.col("price_at_time")).cast(SUM_VALUE).alias("total_price"))
    products = db.products.select(F.col("id").alias("product_id"), "product_name",
                                  "category_id")
    categories = db.categories.select(F.col("id").alias("category_id"), "category_name")
    out = (agg.join(products, "product_id")
           .join(categories, "category_id", "left")
           .select(*(["month"] if by_month else []), "category_name",
                   F.col("product_id").alias("id"), "product_name",
                   "total_quantity", "total_price"))
    order = ["month"] if by_month else []
    return out.orderBy(*order, F.desc("total_quantity"), "id")


def product_sales_totals(db: Snapshot, start=None, end=None) -> DataFrame:
    """One row: Σ quantity and Σ value over product_sales; 0 when empty."""
    return product_sales(db, start, end).agg(
        F.coalesce(F.sum("total_quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.coalesce(F.sum("total_price"), _zero(SUM_VALUE)).cast(SUM_VALUE).alias("total_price"))


def top_products(db: Snapshot, start=None, end=None, k: int = 10) -> DataFrame:
    """The first k rows of product_sales (quantity descending, lower id first
    on ties) with their rank from 1."""
    top = product_sales(db, start, end).orderBy(F.desc("total_quantity"), "id").limit(k)
    w = Window.orderBy(F.desc("total_quantity"), "id")
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def sold_lines(db: Snapshot, start=None, end=None) -> DataFrame:
    """Lines of tabs closed in range whose table, opener and product exist,
    each with its operator: the username of the line's adder if that user
    exists, else the opener's."""
    tabs = closed_tabs(db, start, end)
    users = db.users.select("id", "username")
    tables = db.dining_tables.select(F.col("id").alias("table_id"), "table_name")
    tabs = (tabs.join(tables, "table_id")
            .join(users.withColumnRenamed("id", "user_id")
                  .withColumnRenamed("username", "opener"), "user_id")
            .select(F.col("id").alias("order_id"), "closed_at", "table_name", "opener"))
    products = db.products.select(F.col("id").alias("product_id"), "product_name",
                                  "category_id")
    lines = (db.order_items.select(F.col("id").alias("line_id"), "order_id", "product_id",
                                   "quantity", "price_at_time", "added_by")
             .join(tabs, "order_id")
             .join(products, "product_id")
             .join(users.withColumnRenamed("id", "added_by")
                   .withColumnRenamed("username", "adder"), "added_by", "left"))
    return lines.withColumn("operator", F.coalesce("adder", "opener")).withColumn(
        "line_total", (F.col("quantity") * F.col("price_at_time")).cast(LINE_VALUE))


def sales_detail(db: Snapshot, start=None, end=None) -> DataFrame:
    """One row per sold line (see sold_lines) with category and the tab's
    payment_details, newest closing first, then order and line id."""
    lines = sold_lines(db, start, end)
    details = payment_details(db, closed_tabs(db, start, end)
                              .select(F.col("id").alias("order_id")))
    categories = db.categories.select(F.col("id").alias("category_id"), "category_name")
    return (lines.join(categories, "category_id", "left")
            .join(details, "order_id", "left")
            .select("order_id", "line_id", "table_name", "operator", "product_name",
                    "category_name", "quantity", "price_at_time", "line_total",
                    "closed_at", "payment_details")
            .orderBy(F.desc("closed_at"), "order_id", "line_id"))


def staff_sales(db: Snapshot, start=None, end=None, by_month: bool = False) -> DataFrame:
    """Gross sales per operator (the last adder of each line, else the opener)
    on paid and credit tabs closed in range; optionally per closing month."""
    lines = sold_lines(db, start, end)
    keys = [month_label("closed_at").alias("month")] if by_month else []
    return lines.groupBy(*keys, "operator").agg(
        F.sum("line_total").cast(SUM_VALUE).alias("total"))


def staff_sales_detail(db: Snapshot, start=None, end=None,
                       operator: str | None = None) -> DataFrame:
    """One operator's sold lines (every operator's when None) with the closing
    time of day and the operator's total on each row. The total comes from a
    grouped aggregate joined back, not a window, so a busy operator's lines
    are not gathered into one task."""
    lines = sold_lines(db, start, end)
    if operator is not None:
        lines = lines.filter(F.col("operator") == F.lit(operator))
    totals = lines.groupBy("operator").agg(
        F.sum("line_total").cast(SUM_VALUE).alias("operator_total"))
    return lines.join(totals, "operator").select(
        "order_id", "line_id", format_time("closed_at", "short").alias("closed_time"),
        "product_name", "quantity", "line_total", "operator_total")


def staff_report(db: Snapshot) -> DataFrame:
    """Per user, all time: number and gross total of 'paid' tabs they opened;
    with none, 0 and NULL. Total descending with NULLs last, then id."""
    per_user = (db.pos_orders.filter(F.col("status") == "paid")
                .groupBy(F.col("user_id").alias("id"))
                .agg(F.count(F.lit(1)).alias("order_count"),
                     F.sum("total_price").alias("total")))
    return (db.users.select("id", "username").join(per_user, "id", "left")
            .select("id", "username",
                    F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
                    F.col("total").cast(SUM_MONEY).alias("total"))
            .orderBy(F.desc_nulls_last("total"), "id"))


# --- audit log ------------------------------------------------------------------

def _item_log_rows(db: Snapshot, start=None, end=None) -> DataFrame:
    logs = db.once("item_logs", in_range("logged_at", start, end))
    users = db.users.select(F.col("id").alias("user_id"), "username")
    tables = db.dining_tables.select(F.col("id").alias("table_id"), "table_name")
    return (logs.join(users, "user_id").join(tables, "table_id")
            .select("id", "order_id", "table_name", "username", "product_name",
                    "quantity", "price_at_time",
                    (F.col("quantity") * F.col("price_at_time")).cast(LINE_VALUE)
                    .alias("line_total"),
                    "note", "action", "logged_at"))


def item_log_report(db: Snapshot, start=None, end=None) -> DataFrame:
    """Audit rows logged in range whose user and table exist, with staff and
    table names and the line value, newest first."""
    return _item_log_rows(db, start, end).orderBy(F.desc("logged_at"), F.desc("id"))


def signed_audit_amounts(db: Snapshot, start=None, end=None) -> DataFrame:
    """|quantity × price| of each item_log_report row, negative for cancels
    and discounts whatever the stored sign."""
    rows = _item_log_rows(db, start, end)
    value = F.abs(F.col("line_total"))
    signed = F.when(F.col("action").isin("cancel", "discount"), -value).otherwise(value)
    return rows.select("id", "action", signed.cast(LINE_VALUE).alias("signed_total"))


# --- reference SQL (DuckDB dialect, whole history), used by the tests -------------

PAYMENTS_ONCE_CTE = "pays AS (SELECT DISTINCT * FROM payments)"

PRODUCT_SALES_SQL = """
SELECT c.category_name, p.id, p.product_name,
       CAST(sum(i.quantity) AS BIGINT) AS total_quantity,
       sum(i.quantity * i.price_at_time) AS total_price
FROM order_items i
JOIN pos_orders o ON o.id = i.order_id AND o.closed_at IS NOT NULL
JOIN products p ON p.id = i.product_id
LEFT JOIN categories c ON c.id = p.category_id
GROUP BY c.category_name, p.id, p.product_name
"""

PRODUCT_SALES_TOTALS_SQL = f"""
SELECT CAST(coalesce(sum(total_quantity), 0) AS BIGINT) AS total_quantity,
       coalesce(sum(total_price), 0) AS total_price
FROM ({PRODUCT_SALES_SQL}) s
"""

TOP_PRODUCTS_SQL = f"""
SELECT * FROM (
  SELECT s.*, CAST(row_number() OVER (ORDER BY total_quantity DESC, id) AS INTEGER) AS rank
  FROM ({PRODUCT_SALES_SQL}) s) t
WHERE rank <= 10
"""

PRODUCT_SALES_BY_MONTH_SQL = """
SELECT strftime(o.closed_at, '%Y-%m') AS month, c.category_name, p.id, p.product_name,
       CAST(sum(i.quantity) AS BIGINT) AS total_quantity,
       sum(i.quantity * i.price_at_time) AS total_price
FROM order_items i
JOIN pos_orders o ON o.id = i.order_id AND o.closed_at IS NOT NULL
JOIN products p ON p.id = i.product_id
LEFT JOIN categories c ON c.id = p.category_id
GROUP BY 1, c.category_name, p.id, p.product_name
"""

PAYMENTS_BY_METHOD_SQL = f"""
WITH {PAYMENTS_ONCE_CTE}
SELECT payment_method, sum(amount) AS amount
FROM pays WHERE order_id IN (SELECT id FROM pos_orders)
GROUP BY payment_method
"""

DISCOUNT_TOTAL_SQL = """
SELECT coalesce(sum(discount), 0) AS discount
FROM pos_orders WHERE closed_at IS NOT NULL AND discount > 0
"""

DAILY_SUMMARY_SQL = f"""
WITH {PAYMENTS_ONCE_CTE},
s AS (
  SELECT coalesce(sum(amount) FILTER (WHERE payment_method = 'cash'), 0) AS cash,
         coalesce(sum(amount) FILTER (WHERE payment_method = 'credit_card'), 0) AS credit_card,
         coalesce(sum(amount) FILTER (WHERE payment_method = 'meal_card'), 0) AS meal_card,
         coalesce(sum(amount) FILTER (WHERE payment_method = 'veresiye'), 0) AS veresiye
  FROM pays WHERE order_id IN (SELECT id FROM pos_orders))
SELECT cash, credit_card, meal_card, veresiye,
       (SELECT coalesce(sum(discount), 0) FROM pos_orders
        WHERE closed_at IS NOT NULL AND discount > 0) AS discount,
       cash + credit_card + meal_card + veresiye AS total
FROM s
"""

DAILY_SUMMARY_HISTORY_SQL = f"""
WITH {PAYMENTS_ONCE_CTE},
rows AS (
  SELECT payment_method, amount, CAST(NULL AS DECIMAL(10,2)) AS discount, created_at AS at_time
  FROM pays WHERE order_id IN (SELECT id FROM pos_orders)
  UNION ALL
  SELECT NULL, NULL, CASE WHEN discount > 0 THEN discount END, closed_at FROM pos_orders
  WHERE closed_at IS NOT NULL),
dated AS (SELECT *, CAST(at_time - INTERVAL 6 HOUR AS DATE) AS business_day FROM rows),
covered AS (
  SELECT * FROM dated
  WHERE at_time >= CAST(business_day AS TIMESTAMP) + INTERVAL 6 HOUR
    AND at_time <= CAST(business_day AS TIMESTAMP) + INTERVAL 28 HOUR)
SELECT business_day,
       coalesce(sum(amount) FILTER (WHERE payment_method = 'cash'), 0) AS cash,
       coalesce(sum(amount) FILTER (WHERE payment_method = 'credit_card'), 0) AS credit_card,
       coalesce(sum(amount) FILTER (WHERE payment_method = 'meal_card'), 0) AS meal_card,
       coalesce(sum(amount) FILTER (WHERE payment_method = 'veresiye'), 0) AS veresiye,
       coalesce(sum(discount), 0) AS discount,
       coalesce(sum(amount) FILTER (WHERE payment_method IN
                ('cash', 'credit_card', 'meal_card', 'veresiye')), 0) AS total
FROM covered GROUP BY business_day
"""

REVENUE_TREND_SQL = f"""
WITH {PAYMENTS_ONCE_CTE}
SELECT strftime(created_at, '%Y-%m-%d') AS date_label, sum(amount) AS total_revenue
FROM pays WHERE payment_method <> 'discount'
GROUP BY 1
"""

PAYMENT_DETAILS_SQL = f"""
WITH {PAYMENTS_ONCE_CTE},
m AS (SELECT order_id, payment_method, sum(amount) AS amount FROM pays GROUP BY 1, 2)
SELECT order_id,
       string_agg(payment_method || ':' || CAST(amount AS VARCHAR), '|'
                  ORDER BY payment_method) AS payment_details
FROM m GROUP BY order_id
"""

SETTLEMENT_PROGRESS_SQL = f"""
WITH {PAYMENTS_ONCE_CTE},
r AS (
  SELECT p.order_id, p.id AS payment_id,
         sum(p.amount) OVER (PARTITION BY p.order_id ORDER BY p.id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_paid,
         o.total_price - o.discount AS net
  FROM pays p JOIN pos_orders o ON o.id = p.order_id)
SELECT order_id, payment_id, total_paid,
       CASE WHEN net - total_paid <= 0.01 THEN 0 ELSE net - total_paid END AS remaining,
       net - total_paid <= 0.01 AS closed
FROM r
"""

SOLD_LINES_CTE = """
sold AS (
  SELECT o.id AS order_id, i.id AS line_id, t.table_name,
         coalesce(a.username, u.username) AS operator, p.product_name, p.category_id,
         i.quantity, i.price_at_time, i.quantity * i.price_at_time AS line_total,
         o.closed_at
  FROM order_items i
  JOIN pos_orders o ON o.id = i.order_id AND o.closed_at IS NOT NULL
  JOIN dining_tables t ON t.id = o.table_id
  JOIN users u ON u.id = o.user_id
  JOIN products p ON p.id = i.product_id
  LEFT JOIN users a ON a.id = i.added_by)
"""

SALES_DETAIL_SQL = f"""
WITH {SOLD_LINES_CTE}, d AS ({PAYMENT_DETAILS_SQL})
SELECT s.order_id, s.line_id, s.table_name, s.operator, s.product_name, c.category_name,
       s.quantity, s.price_at_time, s.line_total, s.closed_at, d.payment_details
FROM sold s LEFT JOIN categories c ON c.id = s.category_id
LEFT JOIN d ON d.order_id = s.order_id
"""

STAFF_SALES_SQL = f"""
WITH {SOLD_LINES_CTE}
SELECT operator, sum(line_total) AS total FROM sold GROUP BY operator
"""

STAFF_SALES_BY_MONTH_SQL = f"""
WITH {SOLD_LINES_CTE}
SELECT strftime(closed_at, '%Y-%m') AS month, operator, sum(line_total) AS total
FROM sold GROUP BY 1, 2
"""

STAFF_SALES_DETAIL_SQL = f"""
WITH {SOLD_LINES_CTE}
SELECT order_id, line_id, strftime(closed_at, '%H:%M') AS closed_time, product_name,
       quantity, line_total, sum(line_total) OVER (PARTITION BY operator) AS operator_total
FROM sold
"""

STAFF_REPORT_SQL = """
SELECT u.id, u.username, count(o.id) AS order_count, sum(o.total_price) AS total
FROM users u LEFT JOIN pos_orders o ON o.user_id = u.id AND o.status = 'paid'
GROUP BY u.id, u.username
"""

ITEM_LOG_REPORT_SQL = """
WITH logs AS (SELECT DISTINCT * FROM item_logs)
SELECT l.id, l.order_id, t.table_name, u.username, l.product_name, l.quantity,
       l.price_at_time, l.quantity * l.price_at_time AS line_total, l.note, l.action,
       l.logged_at
FROM logs l JOIN users u ON u.id = l.user_id JOIN dining_tables t ON t.id = l.table_id
"""

SIGNED_AUDIT_AMOUNTS_SQL = f"""
SELECT id, action,
       CASE WHEN action IN ('cancel', 'discount') THEN -abs(line_total)
            ELSE abs(line_total) END AS signed_total
FROM ({ITEM_LOG_REPORT_SQL}) r
"""
