"""Order commands applied set-wise: open tabs, add and cancel lines, set
discounts, cancel empty tabs, and the cart views the till builds from adds.

Every job reads the command feed once per kind (each seq once), validates
with left joins against the snapshot, and expresses the one-at-a-time rules
with grouped aggregates (``max_by``/``min``) or windows partitioned by the
line or tab a command touches — never an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabspark.functions import format_money, format_time, normalize_note, parse_discount
from tabspark.plans.base import (
    JobResult, flagged, materialize, max_id, new_id, reject_rows, typed, union_all,
)
from tabspark.schemas import MONEY, ORDER_ITEMS, ITEM_LOGS, POS_ORDERS
from tabspark.sources.snapshot import Snapshot

LINE_VALUE = "decimal(31,2)"
DISCOUNT_PRODUCT_NAME = "İSKONTO"
DISCOUNT_NOTE = ("Adisyon #", " için ₺", " iskonto uygulandı")
UNKNOWN_TABLE_PREFIX = "Masa "
UNKNOWN_USER_NAME = "Sistem"


def _cmds(db: Snapshot, kind: str, cmds: DataFrame | None) -> DataFrame:
    if cmds is None:
        return db.commands(kind)
    return cmds.filter(F.col("command") == kind).dropDuplicates(["seq"])


def recompute_totals(orders: DataFrame, items: DataFrame, touched: DataFrame) -> DataFrame:
    """pos_orders with total_price = Σ quantity × price_at_time of the current
    lines for the touched tabs (column order_id), 0 when none are left."""
    sums = (items.join(touched, "order_id", "left_semi").groupBy("order_id")
            .agg(F.sum(F.col("quantity") * F.col("price_at_time")).alias("_t")))
    upd = touched.join(sums, "order_id", "left").select(
        F.col("order_id").alias("id"),
        F.coalesce("_t", F.lit(0)).cast(MONEY).alias("_new_total"))
    return typed(orders.join(upd, "id", "left").withColumn(
        "total_price", F.coalesce("_new_total", "total_price")), POS_ORDERS)


# --- open ---------------------------------------------------------------------

def open_orders(db: Snapshot, cmds: DataFrame | None = None) -> JobResult:
    """Open a tab per valid 'open' command and mark its table occupied.
    A table that already has an open tab still gets another."""
    c = _cmds(db, "open", cmds).join(flagged(db.dining_tables, "table_id", "_t"),
                                     "table_id", "left")
    c = materialize(c)
    bad = F.col("table_id").isNull() | F.col("_t").isNull()
    rejects = reject_rows(c.filter(bad), "open", "table")
    ok = c.filter(~bad)
    base = max_id(db.pos_orders)
    tabs = ok.select(
        new_id(base).alias("id"), "table_id", "user_id",
        F.lit(None).cast("bigint").alias("customer_id"),
        F.lit(0).cast(MONEY).alias("total_price"), F.lit(0).cast(MONEY).alias("discount"),
        F.lit(0).cast(MONEY).alias("paid_amount"), F.lit("open").alias("status"),
        F.col("ts").alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("closed_at"))
    occupied = ok.select(F.col("table_id").alias("id")).distinct().withColumn("_occ", F.lit(True))
    tables = (db.dining_tables.join(occupied, "id", "left")
              .withColumn("status", F.when(F.col("_occ"), "occupied").otherwise(F.col("status")))
              .drop("_occ"))
    output = ok.select("seq", new_id(base).alias("order_id"), "table_id", "user_id",
                       F.col("ts").alias("created_at"))
    return JobResult(output, rejects,
                     {"pos_orders": db.pos_orders.unionByName(tabs), "dining_tables": tables})


# --- add ----------------------------------------------------------------------

def _checked_adds(db: Snapshot, cmds: DataFrame | None) -> DataFrame:
    c = _cmds(db, "add", cmds).select(
        "seq", "ts", "user_id", "order_id", "product_id", "quantity",
        normalize_note("note").alias("note"))
    c = (c.join(flagged(db.pos_orders, "order_id", "_o", "table_id"), "order_id", "left")
         .join(flagged(db.products, "product_id", "_p", "product_name", "price"),
               "product_id", "left"))
    reason = (F.when(F.col("order_id").isNull() | F.col("_o").isNull(), "order")
              .when(F.col("product_id").isNull() | F.col("_p").isNull(), "product")
              .when(F.col("quantity").isNull(), "quantity"))
    return c.withColumn("reason", reason)


def add_items(db: Snapshot, cmds: DataFrame | None = None) -> JobResult:
    """Apply 'add' commands. Without a note the quantity joins the tab's
    un-noted line of that product with the lowest id (keeping its price and
    time, taking the last adder); with a note, or with no such line, a new
    line is inserted at the current price. Totals of touched tabs are
    recomputed and one 'add' audit row is logged per accepted command."""
    c = materialize(_checked_adds(db, cmds))
    rejects = reject_rows(c.filter(F.col("reason").isNotNull()), "add", F.col("reason"))
    ok = c.filter(F.col("reason").isNull())
    line_base = max_id(db.order_items)
    log_base = max_id(db.item_logs)

    plain = ok.filter(F.col("note").isNull())
    keys = plain.select("order_id", "product_id").distinct()
    existing = (db.order_items.filter(F.col("note").isNull())
                .join(keys, ["order_id", "product_id"], "left_semi")
                .groupBy("order_id", "product_id").agg(F.min("id").alias("target")))
    groups = (plain.groupBy("order_id", "product_id")
              .agg(F.sum("quantity").alias("q"), F.max_by("user_id", "seq").alias("adder"),
                   F.min("seq").alias("first_seq"), F.min_by("ts", "seq").alias("first_ts"),
                   F.first("price").alias("price"))
              .join(existing, ["order_id", "product_id"], "left")
              .withColumn("line_id", F.coalesce("target", new_id(line_base, "first_seq"))))
    groups = materialize(groups)

    merged = groups.filter(F.col("target").isNotNull()).select(
        F.col("target").alias("id"), F.col("q").alias("_dq"), F.col("adder").alias("_adder"))
    items = (db.order_items.join(merged, "id", "left")
             .withColumn("quantity", (F.col("quantity") + F.coalesce("_dq", F.lit(0))).cast("int"))
             .withColumn("added_by", F.coalesce("_adder", "added_by")))
    inserted_plain = groups.filter(F.col("target").isNull()).select(
        F.col("line_id").alias("id"), "order_id", "product_id",
        F.col("q").alias("quantity"), F.lit(0).alias("paid_quantity"),
        F.col("price").alias("price_at_time"), F.lit(None).cast("string").alias("note"),
        F.col("adder").alias("added_by"), F.col("first_ts").alias("created_at"))
    noted = ok.filter(F.col("note").isNotNull())
    inserted_noted = noted.select(
        new_id(line_base).alias("id"), "order_id", "product_id", "quantity",
        F.lit(0).alias("paid_quantity"), F.col("price").alias("price_at_time"), "note",
        F.col("user_id").alias("added_by"), F.col("ts").alias("created_at"))
    new_items = union_all([typed(items, ORDER_ITEMS), typed(inserted_plain, ORDER_ITEMS),
                           typed(inserted_noted, ORDER_ITEMS)])

    touched = ok.select("order_id").distinct()
    orders = recompute_totals(db.pos_orders, new_items, touched)

    line_of = groups.select("order_id", "product_id", F.col("line_id").alias("_line"))
    logged = (ok.join(line_of, ["order_id", "product_id"], "left")
              .withColumn("_line", F.when(F.col("note").isNull(), F.col("_line"))
                          .otherwise(new_id(line_base))))
    logs = logged.select(
        new_id(log_base).alias("id"), "order_id", F.col("_line").alias("order_item_id"),
        "table_id", "user_id", "product_id", "product_name", "quantity",
        F.col("price").alias("price_at_time"), "note", F.lit("add").alias("action"),
        F.col("ts").alias("logged_at"))
    item_logs = db.item_logs.unionByName(typed(logs, ITEM_LOGS))
    return JobResult(new_items, rejects,
                     {"order_items": new_items, "pos_orders": orders, "item_logs": item_logs})


# --- cancel -------------------------------------------------------------------

def cancel_items(db: Snapshot, cmds: DataFrame | None = None) -> JobResult:
    """Apply 'cancel' commands: each cancels its quantity (all that is left
    when not above 0) from one line; the line is deleted once a cancel reaches
    what is left, and later cancels of it are rejected. Totals of touched tabs
    are recomputed; each accepted cancel logs the requested amount."""
    c = _cmds(db, "cancel", cmds).select("seq", "ts", "user_id", "order_id", "item_id",
                                         "quantity")
    lines = db.order_items.select(
        F.col("id").alias("item_id"), F.col("order_id").alias("_line_order"), "product_id",
        F.col("quantity").alias("_line_qty"), "price_at_time", "note", F.lit(True).alias("_l"))
    products = flagged(db.products, "product_id", "_p", "product_name")
    c = c.join(lines, "item_id", "left").join(products, "product_id", "left")
    static_bad = (F.when(F.col("item_id").isNull() | F.col("order_id").isNull()
                         | F.col("_l").isNull() | (F.col("_line_order") != F.col("order_id")),
                         "line")
                  .when(F.col("_p").isNull(), "product"))
    c = c.withColumn("reason", static_bad)
    valid = c.filter(F.col("reason").isNull())
    w = Window.partitionBy("item_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    q = F.col("quantity")
    positive = F.when(q > 0, q).otherwise(F.lit(0))
    valid = valid.withColumn("_before", F.coalesce(F.sum(positive).over(w), F.lit(0)))
    deletes = q.isNull() | (q <= 0) | (F.col("_before") + q >= F.col("_line_qty"))
    valid = (valid.withColumn("_deletes", deletes)
             .withColumn("_gone", F.coalesce(F.max(F.col("_deletes").cast("int")).over(w),
                                             F.lit(0)) > 0))
    valid = materialize(valid)
    accepted = valid.filter(~F.col("_gone")).withColumn(
        "_amount", F.when(q > 0, q).otherwise(F.col("_line_qty") - F.col("_before")))
    rejects = union_all([
        reject_rows(c.filter(F.col("reason").isNotNull()), "cancel", F.col("reason")),
        reject_rows(valid.filter(F.col("_gone")), "cancel", "line"),
    ])
    per_line = accepted.groupBy(F.col("item_id").alias("id")).agg(
        F.max(F.col("_deletes").cast("int")).alias("_del"),
        F.sum(F.when(~F.col("_deletes"), q).otherwise(0)).alias("_dq"))
    items = (db.order_items.join(per_line, "id", "left")
             .filter(F.coalesce("_del", F.lit(0)) == 0)
             .withColumn("quantity", (F.col("quantity") - F.coalesce("_dq", F.lit(0))).cast("int")))
    items = typed(items, ORDER_ITEMS)
    touched = accepted.select("order_id").distinct()
    orders = recompute_totals(db.pos_orders, items, touched)
    log_base = max_id(db.item_logs)
    tabs = db.pos_orders.select(F.col("id").alias("order_id"), "table_id")
    logged = accepted.join(tabs, "order_id", "left")
    logs = logged.select(
        new_id(log_base).alias("id"), "order_id", F.lit(None).cast("bigint").alias("order_item_id"),
        "table_id", "user_id", "product_id", "product_name",
        F.col("_amount").cast("int").alias("quantity"), "price_at_time", "note",
        F.lit("cancel").alias("action"), F.col("ts").alias("logged_at"))
    item_logs = db.item_logs.unionByName(typed(logs, ITEM_LOGS))
    return JobResult(items, rejects,
                     {"order_items": items, "pos_orders": orders, "item_logs": item_logs})


# --- discount -----------------------------------------------------------------

def discount_note(order_id: F.Column, value: F.Column) -> F.Column:
    """The note a discount audit row carries."""
    return F.concat(F.lit(DISCOUNT_NOTE[0]), order_id.cast("string"), F.lit(DISCOUNT_NOTE[1]),
                    format_money(value), F.lit(DISCOUNT_NOTE[2]))


def apply_discounts(db: Snapshot, cmds: DataFrame | None = None) -> JobResult:
    """Set each named tab's absolute discount from the last 'discount'
    command by seq (parsed as parse_discount does, unchecked against the
    total) and log every command on a known tab."""
    c = (_cmds(db, "discount", cmds)
         .select("seq", "ts", "user_id", "order_id", parse_discount("discount").alias("value"))
         .join(flagged(db.pos_orders, "order_id", "_o", "table_id"), "order_id", "left"))
    c = materialize(c)
    known = c.filter(F.col("_o").isNotNull())
    rejects = reject_rows(c.filter(F.col("_o").isNull()), "discount", "order")
    per_tab = known.groupBy("order_id").agg(F.max_by("value", "seq").alias("discount"),
                                             F.count(F.lit(1)).alias("log_rows"))
    upd = per_tab.select(F.col("order_id").alias("id"), F.col("discount").alias("_d"))
    orders = typed(db.pos_orders.join(upd, "id", "left")
                   .withColumn("discount", F.coalesce("_d", "discount")), POS_ORDERS)
    log_base = max_id(db.item_logs)
    logs = known.select(
        new_id(log_base).alias("id"), "order_id", F.lit(None).cast("bigint").alias("order_item_id"),
        "table_id", "user_id", F.lit(0).cast("bigint").alias("product_id"),
        F.lit(DISCOUNT_PRODUCT_NAME).alias("product_name"), F.lit(1).alias("quantity"),
        (-F.col("value")).cast(MONEY).alias("price_at_time"),
        discount_note(F.col("order_id"), F.col("value")).alias("note"),
        F.lit("discount").alias("action"), F.col("ts").alias("logged_at"))
    item_logs = db.item_logs.unionByName(typed(logs, ITEM_LOGS))
    output = per_tab.select("order_id", F.col("discount").cast(MONEY).alias("discount"),
                            F.col("log_rows").cast("bigint").alias("log_rows"))
    return JobResult(output, rejects, {"pos_orders": orders, "item_logs": item_logs})


# --- cancel empty ----------------------------------------------------------------

def cancel_empty_orders(db: Snapshot, cmds: DataFrame | None = None) -> JobResult:
    """Delete tabs named by 'cancel_empty' that have no lines and no payments,
    with their audit rows, and free their tables. A tab with lines or payments
    is rejected; an unknown (or already deleted) tab is a no-op."""
    c = (_cmds(db, "cancel_empty", cmds).select("seq", "order_id")
         .join(flagged(db.pos_orders, "order_id", "_o", "table_id"), "order_id", "left")
         .filter(F.col("_o").isNotNull()))
    has_lines = db.order_items.select("order_id").distinct().withColumn("_hl", F.lit(True))
    has_pays = db.payments.select("order_id").distinct().withColumn("_hp", F.lit(True))
    c = materialize(c.join(has_lines, "order_id", "left").join(has_pays, "order_id", "left"))
    busy = F.col("_hl").isNotNull() | F.col("_hp").isNotNull()
    rejects = reject_rows(c.filter(busy), "cancel_empty", "not empty")
    gone = c.filter(~busy).select("order_id", "table_id").distinct()
    logs_of = (db.item_logs.join(gone, "order_id", "left_semi")
               .groupBy("order_id").agg(F.count_distinct("id").alias("log_rows_deleted")))
    output = gone.join(logs_of, "order_id", "left").select(
        "order_id", "table_id",
        F.coalesce("log_rows_deleted", F.lit(0)).cast("bigint").alias("log_rows_deleted"))
    orders = db.pos_orders.join(gone.select(F.col("order_id").alias("id")), "id", "left_anti")
    item_logs = db.item_logs.join(gone.select("order_id"), "order_id", "left_anti")
    freed = gone.select(F.col("table_id").alias("id")).distinct().withColumn("_f", F.lit(True))
    tables = (db.dining_tables.join(freed, "id", "left")
              .withColumn("status", F.when(F.col("_f"), "empty").otherwise(F.col("status")))
              .drop("_f"))
    return JobResult(output, rejects, {"pos_orders": orders, "item_logs": item_logs,
                                       "dining_tables": tables})


# --- carts, selections and prices ----------------------------------------------------

def consolidate_cart(db: Snapshot, cmds: DataFrame | None = None) -> DataFrame:
    """Per cart (order_id, user_id): un-noted entries merged per product
    (quantity summed, NULL as 0; first_seq the smallest seq); each noted entry
    stays its own row."""
    c = _cmds(db, "add", cmds).select("seq", "order_id", "user_id", "product_id", "quantity",
                                      normalize_note("note").alias("note"))
    plain = (c.filter(F.col("note").isNull())
             .groupBy("order_id", "user_id", "product_id")
             .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
                  F.min("seq").alias("first_seq"))
             .withColumn("note", F.lit(None).cast("string")))
    noted = c.filter(F.col("note").isNotNull()).select(
        "order_id", "user_id", "product_id", "note",
        F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"),
        F.col("seq").alias("first_seq"))
    cols = ["order_id", "user_id", "product_id", "note", "quantity", "first_seq"]
    return plain.select(*cols).unionByName(noted.select(*cols))


def group_selection(db: Snapshot, cmds: DataFrame | None = None) -> DataFrame:
    """Per (command, line) listed in a pay or move_items command: the summed
    quantity (a NULL paid_qty counts as 0; entries without an id are dropped)."""
    c = db.commands("pay", "move_items") if cmds is None else \
        cmds.filter(F.col("command").isin("pay", "move_items")).dropDuplicates(["seq"])
    entries = (c.filter(F.col("items").isNotNull())
               .select("seq", F.explode("items").alias("e"))
               .filter(F.col("e.id").isNotNull()))
    return entries.groupBy("seq", F.col("e.id").alias("item_id")).agg(
        F.coalesce(F.sum("e.paid_qty"), F.lit(0)).cast("bigint").alias("quantity"))


def price_items(db: Snapshot, cmds: DataFrame | None = None) -> DataFrame:
    """Each 'add' command with its tab's table and table name ('Masa <id>'
    if gone), the user's name ('Sistem' if unknown) and the product's current
    name and price, or why it fails: 'order', else 'product'."""
    c = _cmds(db, "add", cmds).select("seq", "order_id", "user_id", "product_id")
    c = (c.join(flagged(db.pos_orders, "order_id", "_o", "table_id"), "order_id", "left")
         .join(db.dining_tables.select(F.col("id").alias("table_id"), "table_name"),
               "table_id", "left")
         .join(db.users.select(F.col("id").alias("user_id"), F.col("username")), "user_id", "left")
         .join(flagged(db.products, "product_id", "_p", "product_name", "price"),
               "product_id", "left"))
    reason = (F.when(F.col("order_id").isNull() | F.col("_o").isNull(), "order")
              .when(F.col("product_id").isNull() | F.col("_p").isNull(), "product"))
    ok = reason.isNull()
    return c.select(
        "seq", "order_id", F.when(ok, F.col("table_id")).alias("table_id"),
        F.when(ok, F.coalesce("table_name", F.concat(F.lit(UNKNOWN_TABLE_PREFIX),
                                                      F.col("table_id").cast("string"))))
        .alias("table_name"),
        F.coalesce("username", F.lit(UNKNOWN_USER_NAME)).alias("user_name"),
        F.when(ok, F.col("product_id")).alias("product_id"),
        F.when(ok, F.col("product_name")).alias("product_name"),
        F.when(ok, F.col("price")).alias("price"),
        reason.alias("reject_reason"))


def kitchen_tickets(db: Snapshot, cmds: DataFrame | None = None) -> DataFrame:
    """One ticket per cart of add commands on an existing tab: table name
    (or 'Masa <id>'), waiter ('Sistem' if unknown), the cart's first time,
    '<q> x  <name>' lines each followed by '   * <note>' when noted, the
    table name in capitals and the item count (a 0 or NULL quantity counts 1).
    Entries whose product is unknown are left out; a cart of such entries
    alone has a ticket without lines."""
    adds = _cmds(db, "add", cmds)
    entries = consolidate_cart(db, adds).join(
        db.products.select(F.col("id").alias("product_id"), "product_name"), "product_id", "left")
    known = F.col("product_name").isNotNull()
    carts = adds.groupBy("order_id", "user_id").agg(F.min("ts").alias("first_ts"))
    tabs = db.pos_orders.select(F.col("id").alias("order_id"), "table_id")
    line = F.concat(F.col("quantity").cast("string"), F.lit(" x  "), F.col("product_name"))
    note = F.concat(F.lit("   * "), F.col("note"))
    texts = F.when(~known, F.array().cast("array<string>")).when(
        F.col("note").isNotNull(), F.array(line, note)).otherwise(F.array(line))
    counted = F.when(~known, F.lit(0)).when(F.col("quantity").isNull() | (F.col("quantity") == 0), F.lit(1)) \
        .otherwise(F.col("quantity"))
    per_cart = (entries.join(tabs, "order_id")
                .groupBy("order_id", "user_id")
                .agg(F.flatten(F.transform(
                        F.sort_array(F.collect_list(F.struct("first_seq", texts.alias("t")))),
                        lambda s: s["t"])).alias("lines"),
                     F.sum(counted).cast("bigint").alias("item_count"),
                     F.first("table_id").alias("table_id")))
    named = (per_cart.join(carts, ["order_id", "user_id"])
             .join(db.dining_tables.select(F.col("id").alias("table_id"), "table_name"),
                   "table_id", "left")
             .join(db.users.select(F.col("id").alias("user_id"), "username"), "user_id", "left")
             .withColumn("table_name", F.coalesce(
                 "table_name", F.concat(F.lit(UNKNOWN_TABLE_PREFIX),
                                        F.col("table_id").cast("string")))))
    title = F.upper(F.translate(F.col("table_name"), "iı", "II"))
    return named.select(
        "order_id", "user_id", "table_name",
        F.coalesce("username", F.lit(UNKNOWN_USER_NAME)).alias("waiter"),
        format_time("first_ts", "slip").alias("printed_at"), "lines",
        title.alias("table_title"), "item_count")


# --- reference SQL (DuckDB dialect), used by the tests ---------------------------

COMMANDS_ONCE_CTE = "cmds AS (SELECT DISTINCT * FROM pos_commands)"

OPEN_ORDERS_SQL = f"""
WITH {COMMANDS_ONCE_CTE}
SELECT c.seq, (SELECT max(id) FROM pos_orders) + 1 + c.seq AS order_id, c.table_id,
       c.user_id, c.ts AS created_at
FROM cmds c JOIN dining_tables t ON t.id = c.table_id
WHERE c.command = 'open'
"""

CANCEL_EMPTY_ORDERS_SQL = f"""
WITH {COMMANDS_ONCE_CTE},
named AS (SELECT DISTINCT order_id FROM cmds WHERE command = 'cancel_empty'),
gone AS (SELECT o.id, o.table_id FROM pos_orders o JOIN named n ON n.order_id = o.id
         WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.id)
           AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.id))
SELECT g.id AS order_id, g.table_id,
       (SELECT count(DISTINCT l.id) FROM item_logs l WHERE l.order_id = g.id)
         AS log_rows_deleted
FROM gone g
"""

CONSOLIDATE_CART_SQL = rf"""
WITH {COMMANDS_ONCE_CTE},
a AS (SELECT seq, order_id, user_id, product_id, quantity,
             nullif(regexp_replace(note, '^[\t\n\v\f\r\x{{85}}\pZ]+|[\t\n\v\f\r\x{{85}}\pZ]+$',
                                   '', 'g'), '') AS note
      FROM cmds WHERE command = 'add')
SELECT order_id, user_id, product_id, NULL AS note,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity, min(seq) AS first_seq
FROM a WHERE note IS NULL GROUP BY order_id, user_id, product_id
UNION ALL
SELECT order_id, user_id, product_id, note, CAST(coalesce(quantity, 0) AS BIGINT), seq
FROM a WHERE note IS NOT NULL
"""

GROUP_SELECTION_SQL = f"""
WITH {COMMANDS_ONCE_CTE},
e AS (SELECT seq, unnest(items) AS e FROM cmds
      WHERE command IN ('pay', 'move_items') AND items IS NOT NULL)
SELECT seq, e.id AS item_id, CAST(coalesce(sum(e.paid_qty), 0) AS BIGINT) AS quantity
FROM e WHERE e.id IS NOT NULL GROUP BY seq, e.id
"""

PRICE_ITEMS_SQL = f"""
WITH {COMMANDS_ONCE_CTE},
a AS (
  SELECT c.seq, c.order_id, o.table_id, t.table_name, u.username, c.product_id,
         p.product_name, p.price,
         CASE WHEN c.order_id IS NULL OR o.id IS NULL THEN 'order'
              WHEN c.product_id IS NULL OR p.id IS NULL THEN 'product' END AS reject_reason
  FROM cmds c LEFT JOIN pos_orders o ON o.id = c.order_id
  LEFT JOIN dining_tables t ON t.id = o.table_id
  LEFT JOIN users u ON u.id = c.user_id
  LEFT JOIN products p ON p.id = c.product_id
  WHERE c.command = 'add')
SELECT seq, order_id,
       CASE WHEN reject_reason IS NULL THEN table_id END AS table_id,
       CASE WHEN reject_reason IS NULL THEN coalesce(table_name, 'Masa ' || CAST(table_id AS VARCHAR)) END
         AS table_name,
       coalesce(username, 'Sistem') AS user_name,
       CASE WHEN reject_reason IS NULL THEN product_id END AS product_id,
       CASE WHEN reject_reason IS NULL THEN product_name END AS product_name,
       CASE WHEN reject_reason IS NULL THEN price END AS price,
       reject_reason
FROM a
"""
