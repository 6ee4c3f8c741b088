"""The whole till feed: commands of every kind, mixed as they came, applied to the snapshot.

Only tabs and tables make commands wait for each other: a payment frees the table that the next tab moves to, and
items join whatever tab is open at a table. What else a command needs is known or adds up whatever the order: a
product's price at that moment is looked up among the feed's own edits, and customers' balances are sums.

So the floor is split into parts that no command of the feed connects: tables are linked by the moves between them
and by payments for lines of other tabs. A part's tabs, lines and commands meet in one task, which applies the
commands one after the other. Where moves connect so much that a part has more commands than one task should take,
the feed is cut at a moment before which its parts are small, and the rest follows from the state left then. Only
what the feed names is carried along; the snapshot's tables are read and written once.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tabspark.functions import normalize_note, parse_discount
from tabspark.operators.timeline import as_of
from tabspark.plans.admin import product_edits, update_products
from tabspark.plans.base import JobResult, Scratch, flagged, max_id, new_id, typed, union_all
from tabspark.plans.components import components
from tabspark.plans.floor_rules import NO_TAB, ON_ACCOUNT, TAB_RULES, TABLE_RULES, Floor
from tabspark.plans.orders import DISCOUNT_PRODUCT_NAME, discount_note
from tabspark.plans.payments import collect_debts, debt_texts
from tabspark.schemas import (
    CUSTOMER_TRANSACTIONS, CUSTOMERS, ID, INT, ITEM_LOGS, MONEY, ORDER_ITEMS, PAYMENT_METHODS, PAYMENTS, POS_ORDERS,
    SNAPSHOT_SCHEMAS, STR, TABLE_STATES,
)
from tabspark.sources.snapshot import Snapshot


def _fields(**kinds: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])


TAB = T.StructType([*POS_ORDERS.fields, *_fields(paid=T.DecimalType(20, 2), payments=ID)])
LINE = T.StructType([*ORDER_ITEMS.fields, *_fields(known=T.BooleanType())])
TABLE = _fields(id=ID, status=STR)
DONE = _fields(
    seq=ID, reason=STR, order_id=ID, total_price=MONEY, discount=MONEY, paid_amount=MONEY, status=STR, amount=MONEY,
    bought=T.ArrayType(_fields(product_id=ID, n=ID)),
    log=_fields(order_item_id=ID, table_id=ID, product_id=ID, quantity=INT, price_at_time=MONEY, note=STR))
STATE = {"table": TABLE, "tab": TAB, "line": LINE}
AFTER = _fields(**STATE, done=DONE)
PRICE_SLOT = 100_000  # commands whose prices are looked up together


def product_at(rows: DataFrame, db: Snapshot, edits: DataFrame) -> DataFrame:
    """``rows`` (with seq and product_id) with the product's name and price at that point of the feed, as
    ``now_name`` and ``now_price``; both NULL if it isn't on the menu."""
    menu = db.products.select("id", "product_name", "price")
    found = as_of(rows, edits.select("product_id", "seq", F.struct("new_name", "new_price").alias("value")),
                  "product_id", "seq", F.expr(f"seq div {PRICE_SLOT}"))
    return found.join(menu.withColumnsRenamed({"id": "_p", "product_name": "_n", "price": "_m"}),
                      F.col("product_id") == F.col("_p"), "left") \
        .select(*rows.columns, F.coalesce("found.new_name", "_n").alias("now_name"),
                F.coalesce("found.new_price", "_m").alias("now_price"))


def _checked(db: Snapshot, feed: DataFrame, edits: DataFrame) -> DataFrame:
    """The commands with all that the floor rules read, and the reason if one fails whatever the floor looks like."""
    tables = db.dining_tables.select(F.col("id"))
    c = feed.select(
        "seq", "ts", "user_id", "command", "order_id", "table_id", F.col("target_table_id").alias("target"), "item_id",
        "product_id", "quantity", normalize_note("note").alias("note"), parse_discount("discount").alias("value"),
        "amount", F.lower("payment_method").alias("method"), "customer_id", "items", F.lower("status").alias("status"))
    c = product_at(c, db, edits).withColumnRenamed("now_price", "price").drop("now_name") \
        .join(tables.select(F.col("id").alias("table_id"), F.lit(True).alias("_table")), "table_id", "left") \
        .join(tables.select(F.col("id").alias("target"), F.lit(True).alias("_target")), "target", "left") \
        .join(flagged(db.customers, "customer_id", "_customer"), "customer_id", "left")
    no_customer = F.when(F.col("customer_id").isNull(), F.col("method") == ON_ACCOUNT) \
        .otherwise(F.col("_customer").isNull())
    checks: dict[str, list[tuple[Column, str]]] = {
        "open": [(F.col("_table").isNull(), "table")],
        "table_status": [(F.col("_table").isNull(), "table"),
                         (~F.coalesce(F.col("status").isin(*TABLE_STATES), F.lit(False)), "status")],
        "add": [(F.col("price").isNull(), "product"), (F.col("quantity").isNull(), "quantity")],
        "pay": [(F.col("amount") <= 0, "amount"),
                (~F.coalesce(F.col("method").isin(*PAYMENT_METHODS), F.lit(False)), "method"),
                (no_customer, "customer")],
        "move_order": [(F.col("_target").isNull(), "target")],
        "move_items": [(F.col("_target").isNull(), "target")]}
    known = (*TAB_RULES, *TABLE_RULES, "collect", "edit_product")
    reason = F.when(~F.col("command").isin(*known), "command")
    for command, tests in checks.items():
        for failed, why in tests:
            reason = reason.when((F.col("command") == command) & failed, why)
    return c.withColumn("reason", reason).drop("_table", "_target", "_customer")


def _floor(db: Snapshot, c: DataFrame) -> list[DataFrame]:
    """The tables, tabs and lines that the commands can read or change."""
    listed = c.where("command = 'pay'").select(F.explode("items").alias("e")).select(F.col("e.id").alias("id"))
    named = c.select(F.col("order_id").alias("id")).unionByName(
        db.order_items.join(listed, "id", "left_semi").select(F.col("order_id").alias("id"))).distinct()
    joined = c.where("command = 'move_items'").select(F.col("target").alias("table_id"))
    tabs = db.pos_orders.join(named, "id", "left_semi").unionByName(
        db.pos_orders.where("status = 'open'").join(joined, "table_id", "left_semi").select(*POS_ORDERS.names)
        .join(named, "id", "left_anti"))
    ids = tabs.select(F.col("id").alias("order_id"))
    paid = db.payments.join(ids, "order_id", "left_semi").dropDuplicates(["id"]).groupBy("order_id").agg(
        F.sum("amount").alias("paid"), F.count("*").alias("payments")).withColumnRenamed("order_id", "id")
    lines = db.order_items.join(ids, "order_id", "left_semi").join(
        flagged(db.products, "product_id", "known"), "product_id", "left")
    places = union_all([c.select(F.col(x).alias("id")) for x in ("table_id", "target")]
                       + [tabs.select(F.col("table_id").alias("id"))])
    return [typed(db.dining_tables.join(places, "id", "left_semi"), TABLE),
            typed(tabs.join(paid, "id", "left").fillna(0, ["paid", "payments"]), TAB),
            typed(lines.fillna(False, ["known"]), LINE)]


def _parts(c: DataFrame, state: dict[str, DataFrame], scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """(commands with the ``part`` of the floor they touch, table -> part for tables of larger parts)."""
    home = state["tab"].select(F.col("id").alias("_tab"), F.col("table_id").alias("_home"))
    c = c.join(home, F.col("order_id") == F.col("_tab"), "left").withColumn("_home", F.coalesce(
        "_home", F.when(F.col("command").isin(*TABLE_RULES), F.col("table_id")))).drop("_tab")
    line_home = state["line"].select(F.col("id").alias("_line"), F.col("order_id").alias("_tab")) \
        .join(home, "_tab").select("_line", F.col("_home").alias("b"))
    links = c.where("command in ('move_order', 'move_items')").select(
        F.col("_home").alias("a"), F.col("target").alias("b")).unionByName(
        c.where("command = 'pay'").select(F.col("_home").alias("a"), F.explode("items").alias("e"))
        .join(line_home, F.col("e.id") == F.col("_line")).select("a", "b"))
    roots = components(links, scratch)
    return c.join(roots, F.col("_home") == F.col("node"), "left").withColumn(
        "part", F.coalesce("root", "_home")).drop("node", "root", "_home"), roots


def _applier(last_tab: int, last_line: int, stride: int):
    """The function that applies one part's commands to its share of the floor."""
    schema = to_arrow_schema(AFTER)

    def apply(rows: pa.Table) -> pa.Table:
        found = {name: [r for r in rows[name].to_pylist() if r] for name in (*STATE, "command")}
        floor = Floor({t["id"]: t["status"] for t in found["table"]}, found["tab"], found["line"],
                      last_tab, last_line, stride)
        done = [{"done": floor.apply(c)} for c in sorted(found["command"], key=lambda c: c["seq"])]
        return pa.Table.from_pylist([
            *done, *({"table": {"id": i, "status": s}} for i, s in floor.tables.items()),
            *({"tab": t} for t in floor.tabs.values()), *({"line": r} for r in floor.lines.values())], schema)

    return apply


def _apply_parts(c: DataFrame, state: dict[str, DataFrame], roots: DataFrame, applier) -> DataFrame:
    """Every part's commands applied to it: rows with one of the columns table, tab, line and done set."""
    def rows(df: DataFrame, name: str, place: str, columns: list[str]) -> DataFrame:
        return df.join(roots, F.col(place) == F.col("node"), "left").select(
            F.coalesce("root", place).alias("part"), F.struct(*columns).alias(name))

    homes = state["tab"].select(F.col("id").alias("_tab"), F.col("table_id").alias("_home"))
    parts = [rows(state["table"], "table", "id", TABLE.names), rows(state["tab"], "tab", "table_id", TAB.names),
             rows(state["line"].join(homes, F.col("order_id") == F.col("_tab")), "line", "_home", LINE.names),
             c.select("part", F.struct(*[x for x in c.columns if x != "part"]).alias("command"))]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts) \
        .groupBy("part").applyInArrow(applier, AFTER)


def apply_till_feed(db: Snapshot, cmds: DataFrame | None = None, most: int = 50_000) -> JobResult:
    """Apply commands of all kinds one at a time in seq order, each by the rules of its own job. ``most`` is the number
    of commands that one task applies at the most.

    The output has a row per command: whether it was rejected, and the tab that it names or opened as it was right
    afterwards. The tables are the whole next snapshot. New ids rise in the order of creation."""
    scratch = Scratch(db.spark, "till_feed")
    [feed] = scratch.cut(db.commands() if cmds is None else cmds.dropDuplicates(["seq"]))
    [edits] = scratch.cut(product_edits(db, feed))
    edits = edits.where("reason is null")
    c, = scratch.cut(_checked(db, feed, edits))
    state = dict(zip(STATE, scratch.cut(*_floor(db, c))))
    before = state["tab"].select("id")
    stride = 1 + (c.where("command = 'move_items'").agg(F.max(F.size("items"))).first()[0] or 0)
    applier = _applier(max_id(db.pos_orders), max_id(db.order_items), max(stride, 1))

    applied, pending, until = [], c, None
    while True:
        part, roots = _parts(pending if until is None else pending.where(F.col("seq") <= until), state, scratch)
        now, = scratch.cut(part)
        size = now.where("part is not null").groupBy("part").count().agg(F.max("count")).first()[0] or 0
        if size > most:  # try the earlier half
            until = now.agg(F.percentile_approx("seq", 0.5, 1_000_000)).first()[0]
            continue
        after, = scratch.cut(_apply_parts(now.where("part is not null"), state, roots, applier))
        state = {name: after.where(F.col(name).isNotNull()).select(f"{name}.*") for name in STATE}
        applied.append(after.where("done is not null").select("done.*"))
        # Commands that touch no known tab or table fail, or are none of the floor's.
        applied.append(typed(now.where("part is null").select(
            "seq", F.coalesce("reason", *(F.when(F.col("command") == k, why) for k, why in NO_TAB.items()))
            .alias("reason"), *(F.lit(None).alias(n) for n in DONE.names[2:])), DONE))
        if until is None:
            break
        first, last = now.agg(F.min("seq"), F.max("seq")).first()
        pending, until = pending.where(F.col("seq") > until), until + 2 * (last - first + 1)
        if pending.where(F.col("seq") > until).isEmpty():
            until = None
    done, = scratch.cut(union_all(applied).join(
        c.select("seq", "ts", "user_id", "command", "method", "customer_id", F.col("order_id").alias("named")), "seq"))
    return _next_snapshot(db, feed, edits, done, before, state, scratch)


def _next_snapshot(db: Snapshot, feed: DataFrame, edits: DataFrame, done: DataFrame, before: DataFrame,
                   state: dict[str, DataFrame], scratch: Scratch) -> JobResult:
    products, collected = update_products(db, feed), collect_debts(db, feed)
    ok = done.where("reason is null")
    gone = before.join(state["tab"], "id", "left_anti")
    orders = db.pos_orders.join(before, "id", "left_anti").unionByName(typed(state["tab"], POS_ORDERS))
    items = db.order_items.join(before.withColumnRenamed("id", "order_id"), "order_id", "left_anti") \
        .unionByName(typed(state["line"], ORDER_ITEMS))
    status = state["table"].select("id", F.col("status").alias("_now"))
    tables = db.dining_tables.join(status, "id", "left").withColumn("status", F.coalesce("_now", "status"))

    logged = product_at(ok.where("log is not null").select(
        "seq", "ts", "user_id", "command", "named", "log.*"), db, edits)
    discount = F.col("command") == "discount"
    logs = logged.select(
        new_id(max_id(db.item_logs)).alias("id"), F.col("named").alias("order_id"), "order_item_id", "table_id",
        "user_id", "product_id", F.when(discount, DISCOUNT_PRODUCT_NAME).otherwise(F.col("now_name"))
        .alias("product_name"), "quantity", "price_at_time",
        F.when(discount, discount_note(F.col("named"), -F.col("price_at_time"))).otherwise(F.col("note")).alias("note"),
        F.col("command").alias("action"), F.col("ts").alias("logged_at"))
    item_logs = db.item_logs.unionByName(typed(logs, ITEM_LOGS)).join(
        gone.withColumnRenamed("id", "order_id"), "order_id", "left_anti")

    paid = ok.where("amount is not null")
    payments = db.payments.unionByName(typed(paid.select(
        new_id(max_id(db.payments)).alias("id"), F.col("named").alias("order_id"), "amount",
        F.col("method").alias("payment_method"), "customer_id", F.col("ts").alias("created_at")), PAYMENTS))
    debts = paid.where(F.col("method") == ON_ACCOUNT)
    bought = product_at(debts.select("seq", F.posexplode("bought").alias("pos", "b"))
                        .select("seq", "pos", "b.product_id", "b.n"), db, edits)
    texts = debt_texts(debts.select("seq", F.col("named").alias("order_id")),
                       bought.withColumnRenamed("now_name", "product_name"))
    ledger = collected.tables["customer_transactions"].unionByName(typed(
        debts.join(texts.select("seq", "description"), "seq").select(
            new_id(max_id(db.customer_transactions)).alias("id"), "customer_id", F.lit("debt").alias("type"), "amount",
            "description", F.col("ts").alias("created_at")), CUSTOMER_TRANSACTIONS))
    owed = debts.groupBy(F.col("customer_id").alias("id")).agg(F.sum("amount").alias("_owed"))
    customers = typed(collected.tables["customers"].join(owed, "id", "left").withColumn(
        "balance", F.col("balance") + F.coalesce("_owed", F.lit(0))), CUSTOMERS)

    rejects = union_all([done.where("reason is not null").select("seq", "command", "reason"),
                         products.rejects, collected.rejects])
    output = done.join(rejects.select("seq", F.lit(True).alias("_no")), "seq", "left").select(
        "seq", "command", F.coalesce("_no", F.lit(False)).alias("rejected"), "total_price", "discount", "paid_amount",
        "status")
    changed = {"pos_orders": orders, "order_items": items, "dining_tables": tables, "item_logs": item_logs,
               "payments": payments, "customer_transactions": ledger, "customers": customers,
               "products": products.tables["products"]}
    return JobResult(output, rejects, {name: changed.get(name, db[name]) for name in SNAPSHOT_SCHEMAS},
                     scratch=scratch)
