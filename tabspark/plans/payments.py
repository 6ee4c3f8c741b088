"""Payment commands: tenders, paid units, on-account debt and collections.

Within one batch of 'pay' commands the only state that moves is each tab's
amount paid, so the one-at-a-time rules become running sums over a window
partitioned by tab and ordered by seq. A blank amount pays "the rest": only
the first blank command of a tab can find a positive remainder, because
every accepted payment is positive and paid only grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabspark.functions import truncate_description
from tabspark.plans.base import (
    JobResult, flagged, materialize, max_id, new_id, reject_rows, typed, union_all,
)
from tabspark.schemas import CUSTOMER_TRANSACTIONS, CUSTOMERS, MONEY, ORDER_ITEMS, PAYMENTS, \
    PAYMENT_METHODS, POS_ORDERS
from tabspark.sources.snapshot import Snapshot

SETTLE_TOLERANCE = "0.01"
ON_ACCOUNT = "veresiye"
DEBT_PREFIX = "Adisyon #"
COLLECTION_TEXT = "Tahsilat Alındı (Nakit/Kart)"


def _pay_cmds(db: Snapshot, cmds: DataFrame | None) -> DataFrame:
    if cmds is None:
        return db.commands("pay")
    return cmds.filter(F.col("command") == "pay").dropDuplicates(["seq"])


def settle_payments(db: Snapshot, cmds: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejects) for 'pay' commands. Accepted rows carry the
    effective amount, the lower-case method, the running total paid, the
    remainder and whether this payment settled the tab."""
    c = _pay_cmds(db, cmds).select(
        "seq", "ts", "user_id", "order_id", "amount",
        F.lower("payment_method").alias("method"), "customer_id", "items")
    named = c.select("order_id").distinct()
    base_paid = (db.payments.join(named, "order_id", "left_semi").dropDuplicates(["id"])
                 .groupBy("order_id").agg(F.sum("amount").alias("_base")))
    tabs = db.pos_orders.select(F.col("id").alias("order_id"), "table_id",
                                (F.col("total_price") - F.col("discount")).alias("_net"),
                                F.lit(True).alias("_o"))
    c = (c.join(tabs, "order_id", "left")
         .join(flagged(db.customers, "customer_id", "_c"), "customer_id", "left")
         .join(base_paid, "order_id", "left")
         .withColumn("_base", F.coalesce("_base", F.lit(0))))
    static_reason = (
        F.when(F.col("amount").isNotNull() & (F.col("amount") <= 0), "amount")
        .when(F.col("method").isNull() | ~F.col("method").isin(*PAYMENT_METHODS), "method")
        .when(F.col("order_id").isNull() | F.col("_o").isNull(), "order")
        .when(F.col("customer_id").isNotNull() & F.col("_c").isNull(), "customer")
        .when((F.col("method") == ON_ACCOUNT) & F.col("customer_id").isNull(), "customer"))
    c = c.withColumn("reason", static_reason)
    valid = c.filter(F.col("reason").isNull())

    before = Window.partitionBy("order_id").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, -1)
    blank = F.col("amount").isNull()
    valid = (valid
             .withColumn("_explicit_before",
                         F.coalesce(F.sum(F.col("amount")).over(before), F.lit(0)))
             .withColumn("_blanks_before",
                         F.coalesce(F.sum(blank.cast("int")).over(before), F.lit(0))))
    rest = F.col("_net") - F.col("_base") - F.col("_explicit_before")
    valid = valid.withColumn(
        "_pay", F.when(~blank, F.col("amount"))
        .when((F.col("_blanks_before") == 0) & (rest > 0), rest))
    dynamic_rejects = valid.filter(F.col("_pay").isNull())
    accepted = valid.filter(F.col("_pay").isNotNull())
    upto = Window.partitionBy("order_id").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    accepted = accepted.withColumn("total_paid", F.col("_base") + F.sum("_pay").over(upto))
    remaining = F.col("_net") - F.col("total_paid")
    accepted = (accepted.withColumn("closed", remaining <= F.lit(SETTLE_TOLERANCE).cast(MONEY))
                .withColumn("remaining", F.when(F.col("closed"), F.lit(0)).otherwise(remaining))
                .withColumn("amount", F.col("_pay").cast(MONEY)))
    rejects = union_all([
        reject_rows(c.filter(F.col("reason").isNotNull()), "pay", F.col("reason")),
        reject_rows(dynamic_rejects, "pay", "amount"),
    ])
    return accepted, rejects


def mark_items_paid(items: DataFrame, accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new order_items, changed lines): each listed (id, paid_qty) of an
    accepted command adds to that line's paid_quantity, on whatever tab,
    uncapped; unknown lines are ignored and a line listed twice gains both."""
    gains = (accepted.filter(F.col("items").isNotNull())
             .select(F.explode("items").alias("e"))
             .filter(F.col("e.id").isNotNull())
             .groupBy(F.col("e.id").alias("id"))
             .agg(F.sum(F.coalesce(F.col("e.paid_qty"), F.lit(0))).alias("_gain")))
    new_items = typed(items.join(gains, "id", "left").withColumn(
        "paid_quantity",
        (F.col("paid_quantity") + F.coalesce("_gain", F.lit(0))).cast("int")), ORDER_ITEMS)
    changed = (new_items.join(gains.filter(F.col("_gain") != 0), "id", "left_semi")
               .select("id", "order_id", "quantity", "paid_quantity"))
    return new_items, changed


def debt_descriptions(db: Snapshot, accepted: DataFrame) -> DataFrame:
    """Ledger text per accepted on-account command: 'Adisyon #<tab>' then,
    when items follow, ': ' and '<name> (x<n>)' joined by ', '. A non-empty
    item list gives one item per listed entry (line and product must exist);
    otherwise every line of the tab with units still unpaid at that moment,
    by line id, counting units paid by earlier commands of the batch."""
    debts = accepted.filter(F.col("method") == ON_ACCOUNT)
    products = db.products.select(F.col("id").alias("product_id"), "product_name")
    lines = db.order_items.select(F.col("id").alias("line_id"), F.col("order_id").alias("tab"),
                                  "product_id", "quantity", "paid_quantity")
    listed = debts.filter(F.size(F.coalesce("items", F.array())) > 0)
    from_list = (listed.select("seq", F.posexplode("items").alias("pos", "e"))
                 .select("seq", "pos", F.col("e.id").alias("line_id"),
                         F.coalesce(F.col("e.paid_qty"), F.lit(0)).alias("n"))
                 .join(lines.select("line_id", "product_id"), "line_id")
                 .join(products, "product_id")
                 .select("seq", F.col("pos").cast("bigint").alias("pos"), "product_name", "n"))

    unlisted = debts.filter(F.size(F.coalesce("items", F.array())) == 0).select("seq", "order_id")
    probes = (unlisted.join(lines, unlisted.order_id == lines.tab)
              .select("seq", "line_id", "product_id", "quantity", "paid_quantity",
                      F.lit(0).cast("bigint").alias("_q"), F.lit(True).alias("_probe")))
    entries = (accepted.filter(F.col("items").isNotNull())
               .select("seq", F.explode("items").alias("e"))
               .filter(F.col("e.id").isNotNull())
               .select("seq", F.col("e.id").alias("line_id"),
                       F.lit(None).cast("bigint").alias("product_id"),
                       F.lit(None).cast("int").alias("quantity"),
                       F.lit(None).cast("int").alias("paid_quantity"),
                       F.coalesce(F.col("e.paid_qty"), F.lit(0)).cast("bigint").alias("_q"),
                       F.lit(False).alias("_probe"))
               .join(probes.select("line_id").distinct(), "line_id", "left_semi"))
    earlier = Window.partitionBy("line_id").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, -1)
    left = (probes.unionByName(entries)
            .withColumn("_paid_before", F.coalesce(F.sum("_q").over(earlier), F.lit(0)))
            .filter(F.col("_probe"))
            .withColumn("n", F.col("quantity") - F.col("paid_quantity") - F.col("_paid_before"))
            .filter(F.col("n") > 0)
            .join(products, "product_id")
            .select("seq", F.col("line_id").alias("pos"), "product_name", "n"))

    return debt_texts(debts.select("seq", "order_id"), from_list.unionByName(left))


def debt_texts(debts: DataFrame, bought: DataFrame) -> DataFrame:
    """(seq, order_id, description) of ``debts``: the tab, then what was ``bought`` (seq, pos,
    product_name, n) in the order of pos, cut to what the ledger stores."""
    item = F.struct("pos", F.concat(F.col("product_name"), F.lit(" (x"),
                                    F.col("n").cast("string"), F.lit(")")).alias("t"))
    texts = (bought.groupBy("seq")
             .agg(F.array_join(F.transform(F.sort_array(F.collect_list(item)),
                                           lambda s: s["t"]), ", ").alias("_items")))
    head = F.concat(F.lit(DEBT_PREFIX), F.col("order_id").cast("string"))
    text = F.when(F.col("_items").isNotNull() & (F.col("_items") != ""),
                  F.concat(head, F.lit(": "), F.col("_items"))).otherwise(head)
    return (debts.join(texts, "seq", "left")
            .select("seq", "order_id", truncate_description(text).alias("description")))


def apply_payments(db: Snapshot, cmds: DataFrame | None = None) -> JobResult:
    """Apply 'pay' commands in seq order: validate, record tenders, mark paid
    units, post on-account debt, and close tabs whose remainder is at most
    0.01 ('credit' when the closing tender is on account, else 'paid'),
    freeing their tables. Closed tabs are not protected."""
    accepted, rejects = settle_payments(db, cmds)
    accepted = materialize(accepted)
    pay_base = max_id(db.payments)
    new_pays = accepted.select(
        new_id(pay_base).alias("id"), "order_id", "amount",
        F.col("method").alias("payment_method"), "customer_id", F.col("ts").alias("created_at"))
    payments = db.payments.unionByName(typed(new_pays, PAYMENTS))

    paid = accepted.groupBy("order_id").agg(F.max_by("total_paid", "seq").alias("_paid"))
    closes = (accepted.filter(F.col("closed")).groupBy("order_id")
              .agg(F.max_by(F.struct("method", "ts"), "seq").alias("_close")))
    upd = paid.join(closes, "order_id", "left").withColumnRenamed("order_id", "id")
    closing = F.col("_close").isNotNull()
    orders = (db.pos_orders.join(upd, "id", "left")
              .withColumn("paid_amount", F.coalesce(F.col("_paid"), F.col("paid_amount")))
              .withColumn("status", F.when(closing, F.when(F.col("_close.method") == ON_ACCOUNT,
                                                           "credit").otherwise("paid"))
                          .otherwise(F.col("status")))
              .withColumn("closed_at", F.when(closing, F.col("_close.ts"))
                          .otherwise(F.col("closed_at"))))
    orders = typed(orders, POS_ORDERS)
    freed = (accepted.filter(F.col("closed")).select(F.col("table_id").alias("id")).distinct()
             .withColumn("_f", F.lit(True)))
    tables = (db.dining_tables.join(freed, "id", "left")
              .withColumn("status", F.when(F.col("_f"), "empty").otherwise(F.col("status")))
              .drop("_f"))

    items, changed_lines = mark_items_paid(db.order_items, accepted)
    credit = post_credit_sales(db, accepted)
    output = accepted.select("seq", "order_id", "amount",
                             F.col("total_paid").cast("decimal(20,2)").alias("total_paid"),
                             F.col("remaining").cast("decimal(21,2)").alias("remaining"),
                             "closed")
    tables_out = {"payments": payments, "pos_orders": orders, "dining_tables": tables,
                  "order_items": items, **credit.tables}
    return JobResult(output, rejects, tables_out,
                     {"paid_lines": changed_lines, "debt_entries": credit.output})


def post_credit_sales(db: Snapshot, accepted: DataFrame) -> JobResult:
    """Per accepted on-account payment: a 'debt' ledger entry with the
    debt_descriptions text, and the customer's balance raised by it."""
    texts = debt_descriptions(db, accepted)
    debts = (accepted.filter(F.col("method") == ON_ACCOUNT)
             .select("seq", "customer_id", "amount", "ts")
             .join(texts.select("seq", "description"), "seq"))
    ledger_base = max_id(db.customer_transactions)
    entries = debts.select(new_id(ledger_base).alias("id"), "customer_id",
                           F.lit("debt").alias("type"), "amount", "description",
                           F.col("ts").alias("created_at"))
    ledger = db.customer_transactions.unionByName(typed(entries, CUSTOMER_TRANSACTIONS))
    raise_by = debts.groupBy(F.col("customer_id").alias("id")).agg(F.sum("amount").alias("_up"))
    customers = typed(db.customers.join(raise_by, "id", "left").withColumn(
        "balance", F.col("balance") + F.coalesce("_up", F.lit(0))), CUSTOMERS)
    output = debts.select("seq", "customer_id", "amount", "description")
    return JobResult(output, db.spark.createDataFrame([], "seq bigint, command string, "
                                                          "reason string"),
                     {"customer_transactions": ledger, "customers": customers})


def collect_debts(db: Snapshot, cmds: DataFrame | None = None) -> JobResult:
    """Apply 'collect' commands: amount above 0 and a known customer, else
    rejected. Each lowers the balance (uncapped) and appends a 'payment'
    ledger entry; collections never become payments (takings)."""
    c = (db.commands("collect") if cmds is None
         else cmds.filter(F.col("command") == "collect").dropDuplicates(["seq"]))
    c = c.select("seq", "ts", "customer_id", "amount").join(
        flagged(db.customers, "customer_id", "_c", "balance"), "customer_id", "left")
    reason = (F.when(F.col("amount").isNull() | (F.col("amount") <= 0), "amount")
              .when(F.col("customer_id").isNull() | F.col("_c").isNull(), "customer"))
    c = materialize(c.withColumn("reason", reason))
    rejects = reject_rows(c.filter(F.col("reason").isNotNull()), "collect", F.col("reason"))
    ok = c.filter(F.col("reason").isNull())
    base = max_id(db.customer_transactions)
    entries = ok.select(new_id(base).alias("id"), "customer_id", F.lit("payment").alias("type"),
                        "amount", F.lit(COLLECTION_TEXT).alias("description"),
                        F.col("ts").alias("created_at"))
    ledger = db.customer_transactions.unionByName(typed(entries, CUSTOMER_TRANSACTIONS))
    per_customer = ok.groupBy("customer_id").agg(F.sum("amount").alias("collected"),
                                                 F.first("balance").alias("_stored"))
    output = per_customer.select(
        "customer_id", F.col("collected").cast("decimal(20,2)").alias("collected"),
        (F.col("_stored") - F.col("collected")).cast(MONEY).alias("balance"))
    lower = per_customer.select(F.col("customer_id").alias("id"), F.col("collected").alias("_d"))
    customers = typed(db.customers.join(lower, "id", "left").withColumn(
        "balance", F.col("balance") - F.coalesce("_d", F.lit(0))), CUSTOMERS)
    return JobResult(output, rejects, {"customer_transactions": ledger, "customers": customers})


# --- reference SQL (DuckDB dialect), used by the tests ---------------------------

COLLECT_DEBTS_SQL = """
WITH cmds AS (SELECT DISTINCT * FROM pos_commands),
ok AS (SELECT c.customer_id, c.amount FROM cmds c JOIN customers k ON k.id = c.customer_id
       WHERE c.command = 'collect' AND c.amount > 0)
SELECT k.id AS customer_id, sum(ok.amount) AS collected, k.balance - sum(ok.amount) AS balance
FROM ok JOIN customers k ON k.id = ok.customer_id GROUP BY k.id, k.balance
"""
