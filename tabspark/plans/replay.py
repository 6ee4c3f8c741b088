"""Replay of interleaved add, cancel, discount and pay commands per tab.

Across command kinds the set-wise rules no longer compose: a line cancelled
to zero and added again is a new line at the current price, and a payment
settles against the total at that moment. Each of these commands touches one
tab, so the replay is exact per tab: commands and the tab's current lines
are shuffled together by order_id, sorted, and folded in seq order inside an
Arrow-batched ``mapInPandas``. Validation that needs other tables (product
prices, customers, tab state, the tab's payments so far) is joined in by
Spark beforehand, so the Python step is a small pure state machine.

The fold streams through rows sorted by tab and holds one tab's lines at a
time; a tab's commands are never gathered.
"""

from __future__ import annotations

import decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.functions import normalize_note, parse_discount
from tabspark.plans.base import max_id
from tabspark.schemas import PAYMENT_METHODS
from tabspark.sources.snapshot import Snapshot

REPLAY_KINDS = ("add", "cancel", "discount", "pay")
TOLERANCE = decimal.Decimal("0.01")
CENT = decimal.Decimal("0.01")

# Money leaves the fold as whole cents (exact in int64) and is turned back
# into decimals by Spark.
MONEY_FIELDS = {"price_at_time": "decimal(10,2)", "pay_amount": "decimal(10,2)",
                "total_paid": "decimal(20,2)", "remaining": "decimal(21,2)",
                "total_price": "decimal(10,2)", "discount": "decimal(10,2)",
                "paid_amount": "decimal(10,2)"}
INT_FIELDS = ("seq", "order_id", "order_item_id", "product_id", "quantity", "line_count",
              "unit_count")
FOLD_SCHEMA = (
    "kind string, seq bigint, order_id bigint, reason string, order_item_id bigint, "
    "product_id bigint, product_name string, quantity int, price_at_time bigint, "
    "note string, action string, pay_amount bigint, total_paid bigint, "
    "remaining bigint, closed boolean, "
    "total_price bigint, discount bigint, paid_amount bigint, "
    "status string, closed_at timestamp_ntz, line_count bigint, unit_count bigint"
)
FOLD_FIELDS = [f.split(" ")[0] for f in FOLD_SCHEMA.split(", ")]


def _cents(value):
    if value is None or (not isinstance(value, decimal.Decimal) and pd.isna(value)):
        return None
    return int((decimal.Decimal(value) * 100).to_integral_value())


def _typed(rows: list[dict]) -> pd.DataFrame:
    df = pd.DataFrame(rows, columns=FOLD_FIELDS)
    for name in MONEY_FIELDS:
        df[name] = pd.array([_cents(v) for v in df[name]], dtype="Int64")
    for name in INT_FIELDS:
        df[name] = pd.array([None if v is None or pd.isna(v) else int(v) for v in df[name]],
                            dtype="Int64")
    df["closed"] = pd.array([None if v is None or pd.isna(v) else bool(v)
                             for v in df["closed"]], dtype="boolean")
    df["closed_at"] = pd.to_datetime(df["closed_at"])
    for name in ("kind", "reason", "product_name", "note", "action", "status"):
        df[name] = df[name].astype(object).where(df[name].notna(), None)
    return df


def replay_inputs(db: Snapshot, cmds: DataFrame | None = None) -> tuple[DataFrame, DataFrame, int]:
    """(commands with everything the fold checks, lines of the named tabs, line id base)."""
    c = (db.commands(*REPLAY_KINDS) if cmds is None
         else cmds.filter(F.col("command").isin(*REPLAY_KINDS)).dropDuplicates(["seq"]))
    c = c.select(
        "seq", "ts", "user_id", "command", "order_id", "item_id", "product_id", "quantity",
        normalize_note("note").alias("note"), parse_discount("discount").alias("disc_value"),
        "amount", F.lower("payment_method").alias("method"), "customer_id")
    products = db.products.select(F.col("id").alias("product_id"),
                                  F.col("product_name").alias("p_name"),
                                  F.col("price").alias("p_price"), F.lit(True).alias("p_ok"))
    customers = db.customers.select(F.col("id").alias("customer_id"), F.lit(True).alias("c_ok"))
    paid = (db.payments.join(c.select("order_id").distinct(), "order_id", "left_semi")
            .dropDuplicates(["id"])
            .groupBy("order_id").agg(F.sum("amount").alias("o_base_paid")))
    tabs = db.pos_orders.select(
        F.col("id").alias("order_id"), F.col("total_price").alias("o_total"),
        F.col("discount").alias("o_discount"), F.col("paid_amount").alias("o_paid"),
        F.col("status").alias("o_status"), F.col("closed_at").alias("o_closed_at"),
        F.lit(True).alias("o_ok"))
    c = (c.join(products, "product_id", "left").join(customers, "customer_id", "left")
         .join(tabs, "order_id", "left").join(paid, "order_id", "left"))
    no_tab = F.col("order_id").isNull() | F.col("o_ok").isNull()
    pay_reason = (
        F.when(F.col("amount").isNotNull() & (F.col("amount") <= 0), "amount")
        .when(F.col("method").isNull() | ~F.col("method").isin(*PAYMENT_METHODS), "method")
        .when(no_tab, "order")
        .when(F.col("customer_id").isNotNull() & F.col("c_ok").isNull(), "customer")
        .when((F.col("method") == "veresiye") & F.col("customer_id").isNull(), "customer"))
    add_reason = (F.when(F.col("product_id").isNull() | F.col("p_ok").isNull(), "product")
                  .when(F.col("quantity").isNull(), "quantity"))
    static = (F.when(F.col("command") == "pay", pay_reason)
              .when(no_tab, F.when(F.col("command") == "cancel", "line").otherwise("order"))
              .when(F.col("command") == "add", add_reason))
    c = c.withColumn("static_reason", static)
    names = db.products.select(F.col("id").alias("product_id"),
                               F.col("product_name").alias("cur_name"))
    lines = (db.order_items.join(c.select("order_id").distinct(), "order_id", "left_semi")
             .join(names, "product_id", "left")
             .select("id", "order_id", "product_id", "quantity", "paid_quantity",
                     "price_at_time", "note", "added_by", "created_at", "cur_name"))
    return c, lines, max_id(db.order_items)


class _TabState:
    """One tab's state while its rows stream by: its lines first, then its
    commands in seq order."""

    def __init__(self, order_id):
        self.order_id = order_id
        self.state: dict[int, dict] = {}
        self.opened = False
        self.known = False
        self.touched = False

    def line(self, r) -> None:
        self.state[int(r.id)] = {
            "product_id": int(r.product_id), "qty": int(r.quantity),
            "price": r.price_at_time, "note": r.note if isinstance(r.note, str) else None,
            "name": r.cur_name if isinstance(r.cur_name, str) else None,
        }

    def _recompute(self):
        return sum((decimal.Decimal(v["qty"]) * v["price"] for v in self.state.values()),
                   decimal.Decimal(0)).quantize(CENT)

    def command(self, r, line_base: int) -> dict:
        if not self.opened:
            self.opened = True
            self.known = bool(r.o_ok) if pd.notna(r.o_ok) else False
            if self.known:
                self.total, self.discount = r.o_total, r.o_discount
                self.paid_amount, self.status = r.o_paid, r.o_status
                self.closed_at = r.o_closed_at
                self.paid_sum = r.o_base_paid if pd.notna(r.o_base_paid) else \
                    decimal.Decimal(0)
        state = self.state
        row = {"kind": "cmd", "seq": int(r.seq), "order_id": self.order_id}
        reason = r.static_reason if isinstance(r.static_reason, str) else None
        if reason is None and r.command == "add":
            note = r.note if isinstance(r.note, str) else None
            target = None
            if note is None:
                same = [i for i, v in state.items()
                        if v["note"] is None and v["product_id"] == int(r.product_id)]
                target = min(same) if same else None
            if target is not None:
                state[target]["qty"] += int(r.quantity)
            else:
                target = line_base + 1 + int(r.seq)
                state[target] = {"product_id": int(r.product_id), "qty": int(r.quantity),
                                 "price": r.p_price, "note": note, "name": r.p_name}
            self.total = self._recompute()
            row.update(order_item_id=target, product_id=int(r.product_id),
                       product_name=r.p_name, quantity=int(r.quantity),
                       price_at_time=r.p_price, note=note, action="add")
        elif reason is None and r.command == "cancel":
            item = int(r.item_id) if pd.notna(r.item_id) else None
            line = state.get(item) if item is not None else None
            if line is None:
                reason = "line"
            elif line["name"] is None:
                reason = "product"
            else:
                q = int(r.quantity) if pd.notna(r.quantity) else None
                amount = q if q is not None and q > 0 else line["qty"]
                if amount >= line["qty"]:
                    del state[item]
                else:
                    line["qty"] -= amount
                self.total = self._recompute()
                row.update(product_id=line["product_id"], product_name=line["name"],
                           quantity=amount, price_at_time=line["price"],
                           note=line["note"], action="cancel")
        elif reason is None and r.command == "discount":
            self.discount = r.disc_value
            row.update(product_id=0, product_name="İSKONTO", quantity=1,
                       price_at_time=-r.disc_value, action="discount")
        elif reason is None and r.command == "pay":
            amount = r.amount if pd.notna(r.amount) else None
            if amount is None:
                rest = self.total - self.discount - self.paid_sum
                amount = rest if rest > 0 else None
            if amount is None:
                reason = "amount"
            else:
                self.paid_sum = self.paid_sum + amount
                remaining = self.total - self.discount - self.paid_sum
                closed = remaining <= TOLERANCE
                if closed:
                    self.status = "credit" if r.method == "veresiye" else "paid"
                    self.closed_at = r.ts
                self.paid_amount = self.paid_sum
                row.update(pay_amount=amount, total_paid=self.paid_sum,
                           remaining=decimal.Decimal(0) if closed else remaining,
                           closed=closed, action="pay")
        row["reason"] = reason
        self.touched = self.touched or reason is None
        return row

    def final(self) -> list[dict]:
        if not (self.known and self.touched):
            return []
        return [{"kind": "tab", "order_id": self.order_id, "total_price": self.total,
                 "discount": self.discount, "paid_amount": self.paid_amount,
                 "status": self.status, "closed_at": self.closed_at,
                 "line_count": len(self.state),
                 "unit_count": sum(v["qty"] for v in self.state.values())}]


def _stream_fold(line_base: int):
    def fold(batches):
        tab = None
        for batch in batches:
            out: list[dict] = []
            for r in batch.itertuples(index=False):
                oid = int(r.order_id) if pd.notna(r.order_id) else None
                if tab is None or oid != tab.order_id:
                    if tab is not None:
                        out.extend(tab.final())
                    tab = _TabState(oid)
                if r.row_kind == 0:
                    tab.line(r)
                else:
                    out.append(tab.command(r, line_base))
            if out:
                yield _typed(out)
        if tab is not None:
            last = tab.final()
            if last:
                yield _typed(last)
    return fold


def replay(db: Snapshot, cmds: DataFrame | None = None) -> DataFrame:
    """The fold's rows: one 'cmd' row per command (reason NULL when accepted,
    with its audit or payment fields) and one 'tab' row per tab with an
    accepted command, holding the tab's final state.

    One shuffle on a hash of order_id brings each tab's lines and commands together
    (on the bare column Spark would drop it where both sides are partitioned
    by order_id already, yet not into the same tasks),
    sorted lines first and then commands by seq; the fold streams through
    each partition batch by batch and holds only the current tab's lines, so
    a tab with very many commands is never gathered in memory."""
    c, lines, line_base = replay_inputs(db, cmds)
    line_rows = lines.select(
        "order_id", F.lit(0).alias("row_kind"), F.col("id").alias("row_order"), "id",
        "product_id", "quantity", "price_at_time", "note", "cur_name")
    cmd_rows = c.withColumn("row_kind", F.lit(1)).withColumn("row_order", F.col("seq"))
    rows = (line_rows.unionByName(cmd_rows, allowMissingColumns=True)
            .repartition(F.xxhash64("order_id"))
            .sortWithinPartitions("order_id", "row_kind", "row_order")
            .mapInPandas(_stream_fold(line_base), FOLD_SCHEMA))
    for name, dtype in MONEY_FIELDS.items():
        rows = rows.withColumn(name, (F.col(name).cast("decimal(38,0)") / 100).cast(dtype))
    return rows


def replay_orders(db: Snapshot, cmds: DataFrame | None = None):
    """(tab states, rejects) after replaying the commands from the snapshot."""
    rows = replay(db, cmds)
    states = rows.filter(F.col("kind") == "tab").select(
        "order_id", "total_price", "discount", "paid_amount", "status", "closed_at",
        "line_count", "unit_count")
    c = (db.commands(*REPLAY_KINDS) if cmds is None
         else cmds.filter(F.col("command").isin(*REPLAY_KINDS)).dropDuplicates(["seq"]))
    rejects = (rows.filter((F.col("kind") == "cmd") & F.col("reason").isNotNull())
               .join(c.select("seq", "command"), "seq")
               .select("seq", "command", "reason"))
    return states, rejects


def audit_log(db: Snapshot, cmds: DataFrame | None = None) -> DataFrame:
    """The audit rows accepted add, cancel and discount commands append,
    replayed together in seq order."""
    rows = replay(db, cmds).filter((F.col("kind") == "cmd") & F.col("reason").isNull()
                                   & F.col("action").isin("add", "cancel", "discount"))
    c = (db.commands("add", "cancel", "discount") if cmds is None
         else cmds.filter(F.col("command").isin("add", "cancel", "discount"))
         .dropDuplicates(["seq"]))
    tabs = db.pos_orders.select(F.col("id").alias("order_id"), "table_id")
    from tabspark.plans.orders import discount_note
    return (rows.join(c.select("seq", "user_id", "ts"), "seq")
            .join(tabs, "order_id", "left")
            .withColumn("note", F.when(F.col("action") == "discount",
                                       discount_note(F.col("order_id"), -F.col("price_at_time")))
                        .otherwise(F.col("note")))
            .select("seq", "order_id", "order_item_id", "table_id", "user_id", "product_id",
                    "product_name", "quantity", "price_at_time", "note", "action",
                    F.col("ts").alias("logged_at")))
