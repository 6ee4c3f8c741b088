"""Administrative edits: table states, product edits, new dimension rows,
and deletes that follow the schema's cascades."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabspark.functions import name_key
from tabspark.plans.base import (
    JobResult, flagged, materialize, max_id, new_id, reject_rows, typed, union_all,
)
from tabspark.schemas import (
    CATEGORIES, CUSTOMERS, DINING_TABLES, MONEY, PRODUCTS, SNAPSHOT_SCHEMAS, TABLE_STATES, USERS,
)
from tabspark.sources.snapshot import Snapshot


def set_table_status(db: Snapshot, cmds: DataFrame | None = None) -> JobResult:
    """The valid 'table_status' command with the highest seq sets each
    table's state (lower case); open tabs are not consulted."""
    c = (db.commands("table_status") if cmds is None
         else cmds.filter(F.col("command") == "table_status").dropDuplicates(["seq"]))
    c = (c.select("seq", "table_id", F.lower("status").alias("new_status"))
         .join(flagged(db.dining_tables, "table_id", "_t"), "table_id", "left"))
    reason = (F.when(F.col("table_id").isNull() | F.col("_t").isNull(), "table")
              .when(F.col("new_status").isNull() | ~F.col("new_status").isin(*TABLE_STATES),
                    "status"))
    c = materialize(c.withColumn("reason", reason))
    rejects = reject_rows(c.filter(F.col("reason").isNotNull()), "table_status", F.col("reason"))
    last = (c.filter(F.col("reason").isNull()).groupBy(F.col("table_id").alias("id"))
            .agg(F.max_by("new_status", "seq").alias("_s")))
    tables = typed(db.dining_tables.join(last, "id", "left")
                   .withColumn("status", F.coalesce("_s", "status")), DINING_TABLES)
    return JobResult(tables, rejects, {"dining_tables": tables})


def product_edits(db: Snapshot, cmds: DataFrame | None = None) -> DataFrame:
    """'edit_product' commands (seq, product_id, new_name, new_price) with the reason why one is rejected."""
    c = (db.commands("edit_product") if cmds is None
         else cmds.filter(F.col("command") == "edit_product").dropDuplicates(["seq"]))
    c = (c.select("seq", "product_id", F.col("product_name").alias("new_name"),
                  F.col("price").alias("new_price"))
         .join(flagged(db.products, "product_id", "_p"), "product_id", "left"))
    reason = (F.when(F.col("product_id").isNull() | F.col("_p").isNull(), "product")
              .when(F.col("new_name").isNull() | (F.col("new_name") == ""), "name")
              .when(F.col("new_price").isNull() | (F.col("new_price") == 0), "price"))
    return c.withColumn("reason", reason)


def update_products(db: Snapshot, cmds: DataFrame | None = None) -> JobResult:
    """The accepted 'edit_product' command with the highest seq sets each
    product's name (exactly as given) and price. Past lines keep their
    price_at_time and audit rows keep their names."""
    c = materialize(product_edits(db, cmds))
    rejects = reject_rows(c.filter(F.col("reason").isNotNull()), "edit_product", F.col("reason"))
    last = (c.filter(F.col("reason").isNull()).groupBy(F.col("product_id").alias("id"))
            .agg(F.max_by(F.struct("new_name", "new_price"), "seq").alias("_e")))
    products = typed(db.products.join(last, "id", "left")
                     .withColumn("product_name", F.coalesce("_e.new_name", "product_name"))
                     .withColumn("price", F.coalesce("_e.new_price", "price")), PRODUCTS)
    return JobResult(products, rejects, {"products": products})


# --- new rows -------------------------------------------------------------------

CANDIDATE_SCHEMA = (
    "target_table string, candidate_no bigint, username string, role string, "
    "table_name string, category_name string, product_name string, price decimal(10,2), "
    "category_id bigint, name string, phone string"
)

REQUIRED = {
    "users": ["username"],
    "dining_tables": ["table_name"],
    "categories": ["category_name"],
    "products": ["product_name", "price"],
    "customers": ["name"],
}
UNIQUE_NAME = {"users": "username", "dining_tables": "table_name"}


def _blank(c: F.Column) -> F.Column:
    """NULL, or nothing but white space of any kind."""
    return c.isNull() | ~c.cast("string").rlike(r"[^\s\x{85}\p{Z}]")


def append_dimension(db: Snapshot, candidates: DataFrame, created_at) -> JobResult:
    """Insert candidate rows into users, dining_tables, categories, products
    and customers, in candidate_no order per table. Rejected: a required field
    NULL or blank, an unknown category, or a username / table name equal
    (ignoring case, accents and trailing spaces) to an existing one or to an
    earlier accepted candidate. Accepted rows get the table's largest id + 1 +
    candidate_no, so ids keep the candidates' order and may have gaps."""
    if isinstance(created_at, str):
        created_at = dt.datetime.fromisoformat(created_at)
    ts = F.lit(created_at).cast("timestamp_ntz")
    parts, results, tables = [], [], {}
    for target, required in REQUIRED.items():
        c = candidates.filter(F.col("target_table") == target)
        reason = None
        for col in required:
            test = _blank(F.col(col))
            reason = F.when(test, f"missing {col}") if reason is None \
                else reason.when(test, f"missing {col}")
        if target == "products":
            c = c.join(flagged(db.categories, "category_id", "_cat"), "category_id", "left")
            reason = reason.when(F.col("category_id").isNotNull() & F.col("_cat").isNull(),
                                 "unknown category")
        if target in UNIQUE_NAME:
            col = UNIQUE_NAME[target]
            existing = db[target].select(name_key(col).alias("_k")).distinct() \
                .withColumn("_taken", F.lit(True))
            c = c.withColumn("_k", name_key(col)).join(existing, "_k", "left")
            reason = reason.when(F.col("_taken").isNotNull(), "duplicate")
        c = c.withColumn("reason", reason)
        if target in UNIQUE_NAME:
            w = Window.partitionBy("_k").orderBy("candidate_no")
            first = F.min(F.when(F.col("reason").isNull(), F.col("candidate_no"))).over(w)
            c = c.withColumn("reason", F.when(F.col("reason").isNull()
                                              & (F.col("candidate_no") != first), "duplicate")
                             .otherwise(F.col("reason")))
        c = materialize(c)
        results.append(c.select("target_table", "candidate_no",
                                F.col("reason").isNull().alias("accepted")))
        parts.append(c.filter(F.col("reason").isNotNull()).select(
            F.col("candidate_no").alias("seq"), F.lit(target).alias("command"), "reason"))
        ok = c.filter(F.col("reason").isNull())
        row_id = new_id(max_id(db[target]), "candidate_no")
        if target == "users":
            rows = ok.select(row_id.alias("id"), "username",
                             F.coalesce(F.nullif(F.trim("role"), F.lit("")),
                                        F.lit("staff")).alias("role"), ts.alias("created_at"))
            schema = USERS
        elif target == "dining_tables":
            rows = ok.select(row_id.alias("id"), "table_name", F.lit("empty").alias("status"))
            schema = DINING_TABLES
        elif target == "categories":
            rows = ok.select(row_id.alias("id"), "category_name")
            schema = CATEGORIES
        elif target == "products":
            rows = ok.select(row_id.alias("id"), "category_id", "product_name", "price")
            schema = PRODUCTS
        else:
            rows = ok.select(row_id.alias("id"), "name", "phone",
                             F.lit(0).cast(MONEY).alias("balance"), ts.alias("created_at"))
            schema = CUSTOMERS
        tables[target] = db[target].unionByName(typed(rows, schema))
    return JobResult(union_all(results), union_all(parts), tables)


# --- deletes --------------------------------------------------------------------

def _ids(df: DataFrame | None, spark) -> DataFrame:
    if df is None:
        return spark.createDataFrame([], "id bigint")
    return df.select(F.col(df.columns[0]).cast("bigint").alias("id")).distinct()


def cascade_delete(db: Snapshot, users: DataFrame | None = None,
                   dining_tables: DataFrame | None = None,
                   categories: DataFrame | None = None,
                   products: DataFrame | None = None,
                   acting_user: int | None = None) -> JobResult:
    """Delete users, tables, categories and products and follow the cascades:
    a user takes their tabs and audit rows and is nulled in lines' added_by;
    a table takes its tabs; a tab takes its lines, payments and audit rows; a
    product takes its lines (tab totals stay as stored); a category nulls its
    products' category_id. The acting user cannot delete themselves."""
    spark = db.spark
    u = _ids(users, spark)
    if acting_user is not None:
        u = u.filter(F.col("id") != F.lit(acting_user))
    t, c, p = _ids(dining_tables, spark), _ids(categories, spark), _ids(products, spark)

    def known(asked: DataFrame, table: str) -> DataFrame:
        """The ids that exist. They are few, so every executor gets them and no fact is shuffled for them."""
        return F.broadcast(materialize(asked.join(db[table].select("id"), "id", "left_semi")))

    u, t, c, p = (known(u, "users"), known(t, "dining_tables"), known(c, "categories"),
                  known(p, "products"))
    gone_tabs = (db.pos_orders.join(flagged(u, "user_id", "_u"), "user_id", "left")
                 .join(flagged(t, "table_id", "_t"), "table_id", "left")
                 .filter(F.col("_u") | F.col("_t")).select(F.col("id").alias("order_id")))

    items = (db.order_items.join(flagged(p, "product_id", "_p"), "product_id", "left_anti")
             .join(flagged(u, "added_by", "_n"), "added_by", "left"))
    logs = db.item_logs.join(flagged(u, "user_id", "_u"), "user_id", "left_anti")
    prods = (db.products.join(p, "id", "left_anti")
             .join(flagged(c, "category_id", "_n"), "category_id", "left"))
    new = {
        "users": db.users.join(u, "id", "left_anti"),
        "customers": db.customers,
        "customer_transactions": db.customer_transactions,
        "dining_tables": db.dining_tables.join(t, "id", "left_anti"),
        "categories": db.categories.join(c, "id", "left_anti"),
        "products": prods.withColumn("category_id", F.when(F.col("_n").isNull(), F.col("category_id")))
        .drop("_n"),
        "pos_orders": db.pos_orders.join(gone_tabs.withColumnRenamed("order_id", "id"), "id", "left_anti"),
        "order_items": items.join(gone_tabs, "order_id", "left_anti")
        .withColumn("added_by", F.when(F.col("_n").isNull(), F.col("added_by"))).drop("_n"),
        "payments": db.payments.join(gone_tabs, "order_id", "left_anti"),
        "item_logs": logs.join(gone_tabs, "order_id", "left_anti"),
    }

    def tally(df: DataFrame) -> DataFrame:
        """Rows, and rows to null, per tab: one short row for each tab is shuffled to count what stays."""
        nulled = F.count("_n") if "_n" in df.columns else F.lit(0)
        return df.groupBy("order_id").agg(F.count(F.lit(1)).alias("_a"), nulled.alias("_n")) \
            .join(gone_tabs, "order_id", "left_anti")

    stay = {"order_items": tally(items), "payments": tally(db.payments), "item_logs": tally(logs),
            "products": prods.select(F.lit(1).alias("_a"), F.col("_n").cast("int").alias("_n"))}
    counts = []
    for name in SNAPSHOT_SCHEMAS:
        before = db[name].agg(F.count(F.lit(1)).alias("_b"), F.lit(0).alias("_a"), F.lit(0).alias("_n"))
        left = stay.get(name, new[name].select(F.lit(1).alias("_a"), F.lit(0).alias("_n")))
        after = left.agg(F.lit(0).alias("_b"), *(F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in ("_a", "_n")))
        counts.append(before.unionByName(after).agg(
            F.lit(name).alias("table_name"),
            (F.sum("_b") - F.sum("_a")).cast("bigint").alias("rows_deleted"),
            F.sum("_n").cast("bigint").alias("rows_nulled")))
    return JobResult(union_all(counts), spark.createDataFrame(
        [], "seq bigint, command string, reason string"), new)


def delete_customers(db: Snapshot, ids: DataFrame) -> JobResult:
    """Delete customers whose stored balance is not above 0, with their
    ledger, and set customer_id NULL on their payments and tabs. A customer
    who owes money is rejected; an unknown id does nothing."""
    req = ids.select(F.col(ids.columns[0]).cast("bigint").alias("customer_id")).distinct()
    req = req.join(db.customers.select(F.col("id").alias("customer_id"), "balance"),
                   "customer_id", "left")
    outcome = (F.when(F.col("balance").isNull(), "unknown")
               .when(F.col("balance") > 0, "rejected").otherwise("deleted"))
    req = materialize(req.withColumn("outcome", outcome))
    gone = req.filter(F.col("outcome") == "deleted").select("customer_id")
    ledger_n = (db.customer_transactions.join(gone, "customer_id", "left_semi")
                .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_l")))
    pays_n = (db.payments.join(gone, "customer_id", "left_semi").dropDuplicates(["id"])
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_p")))
    output = (req.join(ledger_n, "customer_id", "left").join(pays_n, "customer_id", "left")
              .select("customer_id", "outcome",
                      F.when(F.col("outcome") == "deleted", F.coalesce("_l", F.lit(0)))
                      .otherwise(0).cast("bigint").alias("ledger_rows_deleted"),
                      F.when(F.col("outcome") == "deleted", F.coalesce("_p", F.lit(0)))
                      .otherwise(0).cast("bigint").alias("payments_nulled")))
    marker = gone.withColumn("_g", F.lit(True))

    def detach(df: DataFrame) -> DataFrame:
        """Most rows name no customer; they bypass the join."""
        named = df.filter(F.col("customer_id").isNotNull()).join(marker, "customer_id", "left")
        return df.filter(F.col("customer_id").isNull()).unionByName(
            named.withColumn("customer_id", F.when(F.col("_g").isNull(), F.col("customer_id")))
            .select(*df.columns))

    tables = {
        "customers": db.customers.join(gone.select(F.col("customer_id").alias("id")), "id",
                                       "left_anti"),
        "customer_transactions": db.customer_transactions.join(gone, "customer_id", "left_anti"),
        "payments": detach(db.payments),
        "pos_orders": detach(db.pos_orders),
    }
    rejects = reject_rows(req.filter(F.col("outcome") == "rejected")
                          .withColumnRenamed("customer_id", "seq"), "delete_customer", "balance")
    return JobResult(output, rejects, tables)


# --- reference SQL (DuckDB dialect), used by the tests ---------------------------

SET_TABLE_STATUS_SQL = """
WITH cmds AS (SELECT DISTINCT * FROM pos_commands),
ok AS (SELECT c.table_id, lower(c.status) AS s, c.seq FROM cmds c
       JOIN dining_tables t ON t.id = c.table_id
       WHERE c.command = 'table_status'
         AND lower(c.status) IN ('empty', 'occupied', 'bill_requested')),
last AS (SELECT table_id, arg_max(s, seq) AS s FROM ok GROUP BY table_id)
SELECT t.id, t.table_name, coalesce(l.s, t.status) AS status
FROM dining_tables t LEFT JOIN last l ON l.table_id = t.id
"""

UPDATE_PRODUCTS_SQL = """
WITH cmds AS (SELECT DISTINCT * FROM pos_commands),
ok AS (SELECT c.product_id, c.product_name, c.price, c.seq FROM cmds c
       JOIN products p ON p.id = c.product_id
       WHERE c.command = 'edit_product' AND c.product_name IS NOT NULL
         AND c.product_name <> '' AND c.price IS NOT NULL AND c.price <> 0),
last AS (SELECT product_id, arg_max(product_name, seq) AS n, arg_max(price, seq) AS pr
         FROM ok GROUP BY product_id)
SELECT p.id, p.category_id, coalesce(l.n, p.product_name) AS product_name,
       coalesce(l.pr, p.price) AS price
FROM products p LEFT JOIN last l ON l.product_id = p.id
"""
