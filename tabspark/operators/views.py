"""Per-row views: the scalar functions applied to whole tables, as the till
and the reports display them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark import functions as fn
from tabspark.operators.reports import LINE_VALUE
from tabspark.sources.snapshot import Snapshot


def list_users(db: Snapshot) -> DataFrame:
    """All staff accounts by id; no secret column is ever loaded."""
    return db.users.select("id", "username", "role", "created_at").orderBy("id")


def list_staff(db: Snapshot) -> DataFrame:
    """Users offered for quick switching: role other than 'admin', by id."""
    return (db.users.filter(F.col("role") != "admin")
            .select("id", "username", "role").orderBy("id"))


def payments_in_range(db: Snapshot, start=None, end=None, as_of=None) -> DataFrame:
    """Payment rows as stored (repeats kept) with start <= created_at <= end;
    missing bounds default to the day of as_of."""
    return db.payments.filter(fn.in_range("created_at", start, end, as_of))


def line_totals(db: Snapshot) -> DataFrame:
    return db.order_items.select(
        "id", fn.line_total("quantity", "price_at_time").cast(LINE_VALUE).alias("line_total"))


def money_texts(db: Snapshot) -> DataFrame:
    return db.once("payments").select(
        "id", fn.format_money("amount").alias("amount_text"),
        fn.format_money("amount", sign=True).alias("amount_label"))


def time_texts(db: Snapshot) -> DataFrame:
    return db.once("item_logs").select(
        "id", fn.format_time("logged_at", "slip").alias("slip_time"),
        fn.format_time("logged_at", "short").alias("short_time"),
        fn.format_time("logged_at", "report").alias("report_time"))


def period_labels(db: Snapshot) -> DataFrame:
    return db.once("payments").select(
        "id", fn.period_label("created_at", "daily").alias("day_label"),
        fn.period_label("created_at", "weekly").alias("week_label"),
        fn.period_label("created_at", "monthly").alias("month_label"))


def business_days(db: Snapshot) -> DataFrame:
    tabs = db.pos_orders.filter(F.col("closed_at").isNotNull())
    day = fn.business_day("closed_at")
    return tabs.select(
        "id", day.alias("business_day"),
        fn.business_day_start(day).alias("day_start"),
        fn.business_day_end(day).alias("day_end"),
        fn.business_covered("closed_at").alias("covered"))


def truncated_descriptions(db: Snapshot) -> DataFrame:
    return db.customer_transactions.select(
        "id", fn.truncate_description("description").alias("description"))


def labels(db: Snapshot) -> DataFrame:
    """Display labels of table states, audit actions, ledger types and customers."""
    tables = db.dining_tables.select(F.lit("table").alias("kind"), "id",
                                     fn.table_state_label("status").alias("label"))
    actions = db.once("item_logs").select(F.lit("action").alias("kind"), "id",
                                          fn.action_label("action").alias("label"))
    ledger = db.customer_transactions.select(F.lit("ledger").alias("kind"), "id",
                                             fn.ledger_label("type").alias("label"))
    customers = db.customers.select(F.lit("customer").alias("kind"), "id",
                                    fn.customer_label("name", "phone").alias("label"))
    return tables.unionByName(actions).unionByName(ledger).unionByName(customers)


def cleaned_notes(db: Snapshot) -> DataFrame:
    return db.commands("add").select("seq", F.col("note").alias("raw"),
                                     fn.normalize_note("note").alias("note"))


def parsed_discounts(db: Snapshot) -> DataFrame:
    return db.commands("discount").select("seq", F.col("discount").alias("raw"),
                                          fn.parse_discount("discount").alias("value"))


def parsed_amounts(db: Snapshot) -> DataFrame:
    """The discount texts read as the payment box reads an amount."""
    return db.commands("discount").select("seq", F.col("discount").alias("raw"),
                                          fn.parse_amount("discount").alias("value"))


# --- reference SQL (DuckDB dialect), used by the tests ---------------------------

_WS_RE2 = r"[\t\n\v\f\r\x{85}\pZ]"

LIST_USERS_SQL = "SELECT id, username, role, created_at FROM users"
LIST_STAFF_SQL = "SELECT id, username, role FROM users WHERE role <> 'admin'"
PAYMENTS_IN_RANGE_SQL = "SELECT * FROM payments"
LINE_TOTALS_SQL = "SELECT id, quantity * price_at_time AS line_total FROM order_items"

MONEY_TEXTS_SQL = """
SELECT DISTINCT id, CAST(amount AS VARCHAR) AS amount_text,
       '₺' || CAST(amount AS VARCHAR) AS amount_label
FROM payments
"""

TIME_TEXTS_SQL = """
SELECT DISTINCT id, strftime(logged_at, '%d.%m.%Y %H:%M') AS slip_time,
       strftime(logged_at, '%H:%M') AS short_time,
       strftime(logged_at, '%d.%m.%Y %H:%M:%S') AS report_time
FROM item_logs
"""

PERIOD_LABELS_SQL = """
SELECT DISTINCT id, strftime(created_at, '%Y-%m-%d') AS day_label,
       CAST(year(created_at) AS VARCHAR) || '-' ||
         lpad(CAST(CAST(floor((dayofyear(created_at) - (isodow(created_at) - 1) + 9) / 7)
                       AS INTEGER) AS VARCHAR), 2, '0') AS week_label,
       strftime(created_at, '%Y-%m') AS month_label
FROM payments
"""

BUSINESS_DAYS_SQL = """
WITH d AS (SELECT id, closed_at, CAST(closed_at - INTERVAL 6 HOUR AS DATE) AS business_day
           FROM pos_orders WHERE closed_at IS NOT NULL)
SELECT id, business_day,
       CAST(business_day AS TIMESTAMP) + INTERVAL 6 HOUR AS day_start,
       CAST(business_day AS TIMESTAMP) + INTERVAL 28 HOUR AS day_end,
       closed_at BETWEEN CAST(business_day AS TIMESTAMP) + INTERVAL 6 HOUR
                     AND CAST(business_day AS TIMESTAMP) + INTERVAL 28 HOUR AS covered
FROM d
"""

TRUNCATED_DESCRIPTIONS_SQL = """
SELECT id, CASE WHEN length(description) > 250
                THEN substring(description, 1, 247) || '...' ELSE description END AS description
FROM customer_transactions
"""

LABELS_SQL = """
SELECT 'table' AS kind, id,
       CASE status WHEN 'occupied' THEN 'Dolu' WHEN 'bill_requested' THEN 'Hesap İstendi'
            ELSE 'Boş' END AS label
FROM dining_tables
UNION ALL
SELECT DISTINCT 'action', id,
       CASE action WHEN 'cancel' THEN 'İPTAL' WHEN 'discount' THEN 'İSKONTO' ELSE 'EKLENDİ' END
FROM item_logs
UNION ALL
SELECT 'ledger', id, CASE type WHEN 'debt' THEN 'Borç (Veresiye)' ELSE 'Tahsilat' END
FROM customer_transactions
UNION ALL
SELECT 'customer', id,
       name || ' ' || CASE WHEN phone IS NOT NULL AND phone <> '' THEN ' - ' || phone ELSE '' END
FROM customers
"""

CLEANED_NOTES_SQL = rf"""
WITH c AS (SELECT DISTINCT seq, note FROM pos_commands WHERE command = 'add'),
t AS (SELECT seq, note AS raw,
             regexp_replace(note, '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g') AS trimmed FROM c)
SELECT seq, raw, CASE WHEN trimmed <> '' THEN trimmed END AS note FROM t
"""

PARSED_DISCOUNTS_SQL = rf"""
WITH c AS (SELECT DISTINCT seq, discount FROM pos_commands WHERE command = 'discount'),
n AS (SELECT seq, discount AS raw,
             regexp_extract(regexp_replace(discount, '^([^,]*),', '\1.'),
                            '^{_WS_RE2}*([+-]?(?:[0-9]+(?:\.[0-9]{{0,3}})?|\.[0-9]{{1,3}}))', 1) AS num
      FROM c)
SELECT seq, raw,
       coalesce(TRY_CAST(round(TRY_CAST(num AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)), 0.00)
         AS value
FROM n
"""

PARSED_AMOUNTS_SQL = r"""
WITH c AS (SELECT DISTINCT seq, discount FROM pos_commands WHERE command = 'discount')
SELECT seq, discount AS raw,
       TRY_CAST(round(TRY_CAST(regexp_extract(
           regexp_replace(replace(discount, ',', '.'), '[^0-9.]', '', 'g'),
           '^([0-9]+(?:\.[0-9]{0,3})?|\.[0-9]{1,3})', 1) AS DECIMAL(38,10)), 2)
           AS DECIMAL(10,2)) AS value
FROM c
"""
