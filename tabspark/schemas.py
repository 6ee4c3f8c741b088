"""Declared schemas of the snapshot tables, the command feed and the menu file.

Ids are bigint, quantities int, money decimal(10,2), times timestamp_ntz
(venue wall-clock time) and text string.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()
ID = T.LongType()
INT = T.IntegerType()
STR = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


USERS = _schema(("id", ID), ("username", STR), ("role", STR), ("created_at", TS))
CUSTOMERS = _schema(
    ("id", ID), ("name", STR), ("phone", STR), ("balance", MONEY), ("created_at", TS)
)
CUSTOMER_TRANSACTIONS = _schema(
    ("id", ID), ("customer_id", ID), ("type", STR), ("amount", MONEY),
    ("description", STR), ("created_at", TS),
)
DINING_TABLES = _schema(("id", ID), ("table_name", STR), ("status", STR))
CATEGORIES = _schema(("id", ID), ("category_name", STR))
PRODUCTS = _schema(
    ("id", ID), ("category_id", ID), ("product_name", STR), ("price", MONEY)
)
POS_ORDERS = _schema(
    ("id", ID), ("table_id", ID), ("user_id", ID), ("customer_id", ID),
    ("total_price", MONEY), ("discount", MONEY), ("paid_amount", MONEY),
    ("status", STR), ("created_at", TS), ("closed_at", TS),
)
ORDER_ITEMS = _schema(
    ("id", ID), ("order_id", ID), ("product_id", ID), ("quantity", INT),
    ("paid_quantity", INT), ("price_at_time", MONEY), ("note", STR),
    ("added_by", ID), ("created_at", TS),
)
PAYMENTS = _schema(
    ("id", ID), ("order_id", ID), ("amount", MONEY), ("payment_method", STR),
    ("customer_id", ID), ("created_at", TS),
)
ITEM_LOGS = _schema(
    ("id", ID), ("order_id", ID), ("order_item_id", ID), ("table_id", ID),
    ("user_id", ID), ("product_id", ID), ("product_name", STR), ("quantity", INT),
    ("price_at_time", MONEY), ("note", STR), ("action", STR), ("logged_at", TS),
)

ITEM_ENTRY = T.StructType(
    [T.StructField("id", ID, True), T.StructField("paid_qty", INT, True)]
)
POS_COMMANDS = _schema(
    ("seq", ID), ("ts", TS), ("user_id", ID), ("command", STR), ("table_id", ID),
    ("order_id", ID), ("item_id", ID), ("product_id", ID), ("quantity", INT),
    ("note", STR), ("discount", STR), ("amount", MONEY), ("payment_method", STR),
    ("customer_id", ID), ("target_table_id", ID), ("items", T.ArrayType(ITEM_ENTRY)),
    ("status", STR), ("product_name", STR), ("price", MONEY),
)
MENU_IMPORT = _schema(
    ("category", STR),
    ("position", INT),
    ("products", T.ArrayType(T.StructType([
        T.StructField("name", STR, True), T.StructField("price", MONEY, True)
    ]))),
)

# The ten tables of a venue snapshot, in the order reports list them.
SNAPSHOT_SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "customers": CUSTOMERS,
    "customer_transactions": CUSTOMER_TRANSACTIONS,
    "dining_tables": DINING_TABLES,
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "pos_orders": POS_ORDERS,
    "order_items": ORDER_ITEMS,
    "payments": PAYMENTS,
    "item_logs": ITEM_LOGS,
}

# Fact tables and the time column their month partitions follow.
FACT_TIME_COLUMN: dict[str, str] = {
    "pos_orders": "created_at",
    "order_items": "created_at",
    "payments": "created_at",
    "customer_transactions": "created_at",
    "item_logs": "logged_at",
}

ALL_SCHEMAS: dict[str, T.StructType] = {
    **SNAPSHOT_SCHEMAS,
    "pos_commands": POS_COMMANDS,
    "menu_import": MENU_IMPORT,
}

# Allowed values of the enumerated columns.
ROLES = ("admin", "staff")
TABLE_STATES = ("empty", "occupied", "bill_requested")
ORDER_STATES = ("open", "paid", "credit")
LEDGER_TYPES = ("debt", "payment")
PAYMENT_METHODS = ("cash", "credit_card", "meal_card", "veresiye", "discount")
LOG_ACTIONS = ("add", "cancel", "discount")
