"""Data-quality checks: schema rules of the snapshot, and stored figures
that disagree with their recomputation."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabspark.functions import format_money, name_key
from tabspark.operators.floor import order_paid, order_totals
from tabspark.operators.ledger import ledger_sums
from tabspark.plans.base import materialize
from tabspark.schemas import (
    LEDGER_TYPES, LOG_ACTIONS, ORDER_STATES, PAYMENT_METHODS, ROLES, SNAPSHOT_SCHEMAS,
    TABLE_STATES,
)
from tabspark.sources.snapshot import Snapshot

# Columns the schema allows to be NULL; every other column is NOT NULL.
NULLABLE = {
    "customers": {"phone"},
    "customer_transactions": {"description"},
    "products": {"category_id"},
    "pos_orders": {"customer_id", "closed_at"},
    "order_items": {"note", "added_by"},
    "payments": {"customer_id"},
    "item_logs": {"note", "order_item_id", "product_id"},
}

# Allowed values of enumerated columns.
ENUMS = {
    ("users", "role"): ROLES,
    ("dining_tables", "status"): TABLE_STATES,
    ("pos_orders", "status"): ORDER_STATES,
    ("customer_transactions", "type"): LEDGER_TYPES,
    ("payments", "payment_method"): PAYMENT_METHODS,
    ("item_logs", "action"): LOG_ACTIONS,
}

# Longest text, in code points, each column may hold.
LENGTHS = {
    "username": 50, "table_name": 50, "category_name": 50, "name": 100,
    "product_name": 100, "phone": 20, "description": 255, "note": 255,
}

# Names that must be unique ignoring case, accents and trailing spaces.
UNIQUE_NAMES = {"users": "username", "dining_tables": "table_name"}

# (table, column) → referenced table, for the declared foreign keys.
FOREIGN_KEYS = {
    ("pos_orders", "table_id"): "dining_tables",
    ("pos_orders", "user_id"): "users",
    ("pos_orders", "customer_id"): "customers",
    ("order_items", "order_id"): "pos_orders",
    ("order_items", "product_id"): "products",
    ("order_items", "added_by"): "users",
    ("payments", "order_id"): "pos_orders",
    ("payments", "customer_id"): "customers",
    ("item_logs", "order_id"): "pos_orders",
    ("item_logs", "user_id"): "users",
    ("customer_transactions", "customer_id"): "customers",
    ("products", "category_id"): "categories",
}


# Referenced tables whose ids are few, however many tabs there are. They are sent
# to every executor, so that a product on many lines doesn't fill one task.
FEW_IDS = ("users", "dining_tables", "categories", "products")

# Up to so many ids are sent to every executor; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def repeated_ids(df: DataFrame) -> DataFrame:
    """The ids that several rows hold, exact repeats included, with '_again'."""
    again = materialize(df.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
                        .filter((F.col("_n") > 1) & F.col("id").isNotNull())
                        .select("id", F.lit(True).alias("_again")))
    return F.broadcast(again) if again.count() <= BROADCAST_IDS else again


def row_rules(df: DataFrame, table: str) -> DataFrame:
    """df's distinct rows with '_rules': the (rule, column) pairs each breaks.

    A row that alone holds its id has no repeat, so only rows that share an id
    or have none are compared in full; the others are not shuffled."""
    checks = [F.when(F.col("id").isNull(), F.struct(F.lit("pk_null").alias("rule"),
                                                     F.lit("id").alias("column_name")))]
    for f in SNAPSHOT_SCHEMAS[table].fields:
        c = F.col(f.name)
        if f.name != "id" and f.name not in NULLABLE.get(table, set()):
            checks.append(F.when(c.isNull(), F.struct(F.lit("not_null").alias("rule"),
                                                      F.lit(f.name).alias("column_name"))))
        if (table, f.name) in ENUMS:
            checks.append(F.when(c.isNotNull() & ~c.isin(*ENUMS[(table, f.name)]),
                                 F.struct(F.lit("enum").alias("rule"),
                                          F.lit(f.name).alias("column_name"))))
        if f.name in LENGTHS:
            checks.append(F.when(F.char_length(c) > LENGTHS[f.name],
                                 F.struct(F.lit("length").alias("rule"),
                                          F.lit(f.name).alias("column_name"))))

    def broken(*more: F.Column) -> F.Column:
        return F.filter(F.array(*checks, *more), lambda x: x.isNotNull())

    marked = df.join(repeated_ids(df), "id", "left")
    alone = F.col("_again").isNull() & F.col("id").isNotNull()
    single = marked.filter(alone).drop("_again").withColumn("_rules", broken())
    shared = marked.filter(~alone).drop("_again").distinct()
    dups = (shared.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
            .filter((F.col("_n") > 1) & F.col("id").isNotNull())
            .select("id", F.lit(True).alias("_dup")))
    duplicate = F.when(F.col("_dup"), F.struct(F.lit("pk_duplicate").alias("rule"),
                                               F.lit("id").alias("column_name")))
    return single.unionByName(shared.join(dups, "id", "left")
                              .withColumn("_rules", broken(duplicate)).drop("_dup"))


def _finding(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col("id").alias("id"),
                     F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))


def constraint_violations(db: Snapshot, include_fk: bool = True,
                          include_unique: bool = True) -> DataFrame:
    """One row per distinct (table_name, id, rule, column_name) that breaks a
    key, not-null, allowed-value, length, uniqueness or reference rule.

    Per table the row rules are one array column over the distinct rows,
    duplicate keys one grouped count, look-alike names one
    grouped count on the collated name, and each reference one anti join.
    """
    with ThreadPoolExecutor(max_workers=4) as pool:
        rules = dict(zip(SNAPSHOT_SCHEMAS, pool.map(lambda t: row_rules(db[t], t), SNAPSHOT_SCHEMAS)))
    found = []
    for table in SNAPSHOT_SCHEMAS:
        df = db[table]
        rows = rules[table]
        found.append(rows.select("id", F.explode("_rules").alias("r")).select(
            F.lit(table).alias("table_name"), "id", F.col("r.rule").alias("rule"),
            F.col("r.column_name").alias("column_name")))
        if include_unique and table in UNIQUE_NAMES:
            col = UNIQUE_NAMES[table]
            keyed = df.select("id", name_key(col).alias("_k"))
            shared = (keyed.groupBy("_k").agg(F.count_distinct("id").alias("_n"))
                      .filter(F.col("_n") > 1))
            found.append(_finding(keyed.join(shared, "_k", "left_semi"), table, "unique", col))
    if include_fk:
        for (table, col), ref in FOREIGN_KEYS.items():
            refs = db[ref].select(F.col("id").alias(col))
            if ref in FEW_IDS:
                refs = F.broadcast(refs)
            bad = db[table].filter(F.col(col).isNotNull()).join(refs, col, "left_anti")
            found.append(_finding(bad, table, "foreign_key", col))
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out.distinct()


def audit_trail_gaps(db: Snapshot) -> DataFrame:
    """Products of a tab whose units differ from what the audit log explains: adds raise the count and cancels lower it,
    in order of time, but never below 0, as a cancel logs what was asked for.

    Such a count ends at the sum of all steps minus the lowest sum on the way, if that is below 0. Sums and lowest
    sums of parts can be put together, so a long log is worked out day by day."""
    tab = ["order_id", "product_id"]
    steps = db.once("item_logs", F.col("action").isin("add", "cancel")).select(
        *tab, "logged_at", "id", F.to_date("logged_at").alias("day"),
        F.when(F.col("action") == "add", F.col("quantity")).otherwise(-F.col("quantity")).cast("bigint").alias("step"))
    so_far = Window.rowsBetween(Window.unboundedPreceding, 0)
    in_day = so_far.partitionBy(*tab, "day").orderBy("logged_at", "id")
    days = steps.withColumn("level", F.sum("step").over(in_day)).groupBy(*tab, "day").agg(
        F.sum("step").alias("total"), F.min("level").alias("lowest"))
    before = F.sum("total").over(so_far.partitionBy(*tab).orderBy("day")) - F.col("total")
    expected = days.withColumn("lowest", before + F.col("lowest")).groupBy(*tab).agg(
        (F.sum("total") - F.least(F.min("lowest"), F.lit(0))).alias("expected_units"))
    present = db.order_items.groupBy(*tab).agg(F.sum("quantity").alias("units_on_tab"))
    return expected.unionByName(present, allowMissingColumns=True).groupBy(*tab).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("expected_units", "units_on_tab"))) \
        .where("expected_units <> units_on_tab")


def reconcile(db: Snapshot) -> DataFrame:
    """Stored figures that disagree with their recomputation (exactly):
    tab totals, amounts paid, customer balances against the ledger, table
    states against open tabs, and tables holding several open tabs."""
    totals = (db.pos_orders.select(F.col("id").alias("order_id"), "total_price")
              .join(order_totals(db), "order_id")
              .filter(F.col("total_price") != F.col("total"))
              .select(F.lit("order_total").alias("kind"), F.col("order_id").alias("entity_id"),
                      format_money("total_price").alias("stored"),
                      format_money("total").alias("computed")))
    paid = (db.pos_orders.select(F.col("id").alias("order_id"), "paid_amount")
            .join(order_paid(db), "order_id")
            .filter(F.col("paid_amount") != F.col("paid"))
            .select(F.lit("order_paid").alias("kind"), F.col("order_id").alias("entity_id"),
                    format_money("paid_amount").alias("stored"),
                    format_money("paid").alias("computed")))
    sums = ledger_sums(db.customer_transactions)
    ledger_balance = F.coalesce(F.col("debt"), F.lit(0)) - F.coalesce(F.col("collected"), F.lit(0))
    balances = (db.customers.select(F.col("id").alias("customer_id"), "balance")
                .join(sums, "customer_id", "left")
                .filter(F.col("balance") != ledger_balance)
                .select(F.lit("customer_balance").alias("kind"),
                        F.col("customer_id").alias("entity_id"),
                        format_money("balance").alias("stored"),
                        format_money(ledger_balance).alias("computed")))
    open_counts = (db.pos_orders.filter(F.col("status") == "open")
                   .groupBy(F.col("table_id").alias("id")).agg(F.count(F.lit(1)).alias("_n")))
    tables = db.dining_tables.join(open_counts, "id", "left")
    has_open = F.coalesce(F.col("_n"), F.lit(0)) > 0
    states = (tables.filter((has_open & (F.col("status") == "empty"))
                            | (~has_open & (F.col("status") != "empty")))
              .select(F.lit("table_status").alias("kind"), F.col("id").alias("entity_id"),
                      F.col("status").alias("stored"),
                      F.when(has_open, "open").otherwise("none").alias("computed")))
    several = (open_counts.filter(F.col("_n") >= 2)
               .select(F.lit("open_tabs").alias("kind"), F.col("id").alias("entity_id"),
                       F.lit(None).cast("string").alias("stored"),
                       F.col("_n").cast("string").alias("computed")))
    return totals.unionByName(paid).unionByName(balances).unionByName(states).unionByName(several)



RECONCILE_SQL = """
WITH pays AS (SELECT DISTINCT * FROM payments),
tot AS (SELECT o.id, o.total_price, coalesce(sum(i.quantity * i.price_at_time), 0) AS t
        FROM pos_orders o LEFT JOIN order_items i ON i.order_id = o.id
        GROUP BY o.id, o.total_price),
pd AS (SELECT o.id, o.paid_amount, coalesce(sum(p.amount), 0) AS p
       FROM pos_orders o LEFT JOIN pays p ON p.order_id = o.id GROUP BY o.id, o.paid_amount),
bal AS (SELECT c.id, c.balance,
               coalesce(sum(CASE WHEN t.type = 'debt' THEN t.amount END), 0)
               - coalesce(sum(CASE WHEN t.type = 'payment' THEN t.amount END), 0) AS b
        FROM customers c LEFT JOIN customer_transactions t ON t.customer_id = c.id
        GROUP BY c.id, c.balance),
oc AS (SELECT table_id, count(*) AS n FROM pos_orders WHERE status = 'open' GROUP BY table_id)
SELECT 'order_total' AS kind, id AS entity_id, CAST(total_price AS VARCHAR) AS stored,
       CAST(CAST(t AS DECIMAL(38,2)) AS VARCHAR) AS computed FROM tot WHERE total_price <> t
UNION ALL
SELECT 'order_paid', id, CAST(paid_amount AS VARCHAR), CAST(CAST(p AS DECIMAL(38,2)) AS VARCHAR)
FROM pd WHERE paid_amount <> p
UNION ALL
SELECT 'customer_balance', id, CAST(balance AS VARCHAR), CAST(CAST(b AS DECIMAL(38,2)) AS VARCHAR)
FROM bal WHERE balance <> b
UNION ALL
SELECT 'table_status', t.id, t.status, CASE WHEN coalesce(oc.n, 0) > 0 THEN 'open' ELSE 'none' END
FROM dining_tables t LEFT JOIN oc ON oc.table_id = t.id
WHERE (coalesce(oc.n, 0) > 0 AND t.status = 'empty')
   OR (coalesce(oc.n, 0) = 0 AND t.status <> 'empty')
UNION ALL
SELECT 'open_tabs', table_id, NULL, CAST(n AS VARCHAR) FROM oc WHERE n >= 2
"""
