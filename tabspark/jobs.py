"""Runnable jobs: each takes a SparkSession and a snapshot folder (one
Parquet table per name) and returns the result DataFrame.

Optional keyword arguments carry each job's parameters. Left at their
defaults, time ranges are open, so a job covers the whole history, and
'now' for floor views is the newest line time in the snapshot.

Jobs that change the snapshot or write files put their output in a new
folder under spark.checkpoint.dir (a folder every executor can reach) and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabspark.functions import business_range
from tabspark.operators import floor, history, ledger, quality, reports, views
from tabspark.plans import admin, feed, orders, payments, replay, transfers
from tabspark.plans.base import JobResult, materialize
from tabspark.schemas import SNAPSHOT_SCHEMAS
from tabspark.session import new_output_dir
from tabspark.sources import ingest, menu, sinks
from tabspark.sources.snapshot import load_snapshot as open_snapshot, snapshot_counts, table_path
from tabspark.streaming import views as streams


def _db(spark: SparkSession, folder: str):
    return open_snapshot(spark, folder)


# --- reports -------------------------------------------------------------------

def product_sales(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return reports.product_sales(_db(spark, folder), start, end)


def product_sales_totals(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return reports.product_sales_totals(_db(spark, folder), start, end)


def product_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_sales(_db(spark, folder), by_month=True)


def top_products(spark: SparkSession, folder: str, start=None, end=None, k: int = 10) -> DataFrame:
    return reports.top_products(_db(spark, folder), start, end, k)


def payments_by_method(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return reports.payments_by_method(_db(spark, folder), start, end)


def discount_total(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return reports.discount_total(_db(spark, folder), start, end)


def daily_summary(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return reports.daily_summary(_db(spark, folder), start, end)


def daily_summary_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_summary_history(_db(spark, folder))


def revenue_trend(spark: SparkSession, folder: str, start=None, end=None,
                  period: str = "daily") -> DataFrame:
    return reports.revenue_trend(_db(spark, folder), start, end, period)


def payment_details(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_details(_db(spark, folder))


def settlement_progress(spark: SparkSession, folder: str) -> DataFrame:
    return reports.settlement_progress(_db(spark, folder))


def sales_detail(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return reports.sales_detail(_db(spark, folder), start, end)


def staff_sales(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return reports.staff_sales(_db(spark, folder), start, end)


def staff_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.staff_sales(_db(spark, folder), by_month=True)


def staff_sales_detail(spark: SparkSession, folder: str, start=None, end=None,
                       operator: str | None = None) -> DataFrame:
    return reports.staff_sales_detail(_db(spark, folder), start, end, operator)


def staff_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.staff_report(_db(spark, folder))


def item_log_report(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return reports.item_log_report(_db(spark, folder), start, end)


def signed_audit_amounts(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return reports.signed_audit_amounts(_db(spark, folder), start, end)


# --- floor ---------------------------------------------------------------------

def table_board(spark: SparkSession, folder: str) -> DataFrame:
    return floor.table_board(_db(spark, folder))


def active_orders(spark: SparkSession, folder: str) -> DataFrame:
    return floor.active_orders(_db(spark, folder))


def latest_open_order(spark: SparkSession, folder: str) -> DataFrame:
    return floor.latest_open_order(_db(spark, folder))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return floor.order_totals(_db(spark, folder))


def order_paid(spark: SparkSession, folder: str) -> DataFrame:
    return floor.order_paid(_db(spark, folder))


def order_balances(spark: SparkSession, folder: str) -> DataFrame:
    return floor.order_balances(_db(spark, folder))


def unpaid_lines(spark: SparkSession, folder: str) -> DataFrame:
    return floor.unpaid_lines(_db(spark, folder))


def split_bill_units(spark: SparkSession, folder: str) -> DataFrame:
    return floor.split_bill_units(_db(spark, folder))


def idle_tables(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return floor.idle_tables(_db(spark, folder), as_of)


def transfer_targets(spark: SparkSession, folder: str, table_id: int | None = None,
                     mode: str = "whole") -> DataFrame:
    return floor.transfer_targets(_db(spark, folder), table_id, mode)


def empty_orders(spark: SparkSession, folder: str) -> DataFrame:
    return floor.empty_orders(_db(spark, folder))


def menu_tree(spark: SparkSession, folder: str) -> DataFrame:
    return floor.menu_tree(_db(spark, folder))


def payment_text(spark: SparkSession, folder: str) -> DataFrame:
    return floor.payment_text(_db(spark, folder))


def bills(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return floor.bills(_db(spark, folder), as_of)


# --- ledger --------------------------------------------------------------------

def customer_balances(spark: SparkSession, folder: str, opening=None) -> DataFrame:
    return ledger.customer_balances(_db(spark, folder), opening)


def list_customers(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.list_customers(_db(spark, folder))


def name_key(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.name_groups(_db(spark, folder))


def customer_statement(spark: SparkSession, folder: str,
                       customer_id: int | None = None) -> DataFrame:
    return ledger.customer_statement(_db(spark, folder), customer_id)


# --- per-row views ---------------------------------------------------------------

def list_users(spark: SparkSession, folder: str) -> DataFrame:
    return views.list_users(_db(spark, folder))


def list_staff(spark: SparkSession, folder: str) -> DataFrame:
    return views.list_staff(_db(spark, folder))


def in_range(spark: SparkSession, folder: str, start=None, end=None, as_of=None) -> DataFrame:
    return views.payments_in_range(_db(spark, folder), start, end, as_of)


def line_total(spark: SparkSession, folder: str) -> DataFrame:
    return views.line_totals(_db(spark, folder))


def format_money(spark: SparkSession, folder: str) -> DataFrame:
    return views.money_texts(_db(spark, folder))


def format_time(spark: SparkSession, folder: str) -> DataFrame:
    return views.time_texts(_db(spark, folder))


def period_label(spark: SparkSession, folder: str) -> DataFrame:
    return views.period_labels(_db(spark, folder))


def business_day(spark: SparkSession, folder: str) -> DataFrame:
    return views.business_days(_db(spark, folder))


def truncate_description(spark: SparkSession, folder: str) -> DataFrame:
    return views.truncated_descriptions(_db(spark, folder))


def label(spark: SparkSession, folder: str) -> DataFrame:
    return views.labels(_db(spark, folder))


def normalize_note(spark: SparkSession, folder: str) -> DataFrame:
    return views.cleaned_notes(_db(spark, folder))


def parse_discount(spark: SparkSession, folder: str) -> DataFrame:
    return views.parsed_discounts(_db(spark, folder))


def parse_amount(spark: SparkSession, folder: str) -> DataFrame:
    return views.parsed_amounts(_db(spark, folder))


# --- sources and quality --------------------------------------------------------


def load_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct ids per table, read with declared schemas (fails on
    a missing or mistyped column)."""
    return snapshot_counts(spark, folder)


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return quality.constraint_violations(_db(spark, folder))


def reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.reconcile(_db(spark, folder))


# --- command jobs: run, write the new snapshot under the shared folder ----------------

def _run(spark: SparkSession, name: str, result: JobResult, output: str = "output") -> DataFrame:
    target = new_output_dir(spark, name)
    result.write(target)
    return spark.read.parquet(f"{target}/{output}.parquet")


def open_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, "open_orders", orders.open_orders(_db(spark, folder)))


def add_items(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, "add_items", orders.add_items(_db(spark, folder)))


def cancel_items(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, "cancel_items", orders.cancel_items(_db(spark, folder)))


def apply_discounts(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, "apply_discounts", orders.apply_discounts(_db(spark, folder)))


def cancel_empty_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, "cancel_empty_orders", orders.cancel_empty_orders(_db(spark, folder)))


def apply_payments(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, "apply_payments", payments.apply_payments(_db(spark, folder)))


def mark_items_paid(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, "mark_items_paid", payments.apply_payments(_db(spark, folder)),
                "paid_lines")


def post_credit_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, "post_credit_sales", payments.apply_payments(_db(spark, folder)),
                "debt_entries")


def debt_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    db = _db(spark, folder)
    accepted, _ = payments.settle_payments(db)
    return payments.debt_descriptions(db, materialize(accepted))


def collect_debts(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, "collect_debts", payments.collect_debts(_db(spark, folder)))


def set_table_status(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, "set_table_status", admin.set_table_status(_db(spark, folder)))


def update_products(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, "update_products", admin.update_products(_db(spark, folder)))


def replay_orders(spark: SparkSession, folder: str) -> DataFrame:
    db = _db(spark, folder)
    states, rejects = replay.replay_orders(db)
    return _run(spark, "replay_orders", JobResult(states, rejects))


def audit_log(spark: SparkSession, folder: str) -> DataFrame:
    return replay.audit_log(_db(spark, folder))


def consolidate_cart(spark: SparkSession, folder: str) -> DataFrame:
    return orders.consolidate_cart(_db(spark, folder))


def group_selection(spark: SparkSession, folder: str) -> DataFrame:
    return orders.group_selection(_db(spark, folder))


def price_items(spark: SparkSession, folder: str) -> DataFrame:
    return orders.price_items(_db(spark, folder))


def kitchen_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return orders.kitchen_tickets(_db(spark, folder))


def transfer_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, "transfer_orders", transfers.transfer_orders(_db(spark, folder)))


def transfer_items(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, "transfer_items", transfers.transfer_items(_db(spark, folder)))


def apply_till_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the folder's whole feed, commands of every kind in order, and write the next snapshot."""
    return _run(spark, "apply_till_feed", feed.apply_till_feed(_db(spark, folder)))


# --- what the past shows ---

def price_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.price_history(_db(spark, folder))


def busy_hours(spark: SparkSession, folder: str) -> DataFrame:
    return history.busy_hours(_db(spark, folder))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return history.bought_together(_db(spark, folder))


def staff_shifts(spark: SparkSession, folder: str, pause: str = "4 hours") -> DataFrame:
    return history.staff_shifts(_db(spark, folder), pause)


def cancels_after_payment(spark: SparkSession, folder: str) -> DataFrame:
    return history.cancels_after_payment(_db(spark, folder))


def open_debts(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.open_debts(_db(spark, folder))


def audit_trail_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return quality.audit_trail_gaps(_db(spark, folder))


# --- files in and out ----------------------------------------------------------

def import_menu(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the folder's nested menu; categories (empty ones included),
    products and the set-aside products are written under the shared folder."""
    cats, prods, aside = menu.import_menu(menu.read_menu(spark, table_path(folder, "menu_import")))
    target = new_output_dir(spark, "import_menu")
    cats.write.parquet(f"{target}/categories.parquet")
    prods.write.parquet(f"{target}/products.parquet")
    aside.write.parquet(f"{target}/set_aside.parquet")
    return spark.read.parquet(f"{target}/products.parquet")


def write_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.write_snapshot(_db(spark, folder), new_output_dir(spark, "snapshot"))


def export_report(spark: SparkSession, folder: str) -> DataFrame:
    """product_sales over the whole span, written as JSON lines and read back."""
    rows = reports.product_sales(_db(spark, folder))
    return sinks.export_report(rows, new_output_dir(spark, "product_sales_json"))


def ingest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_snapshot(spark, folder, new_output_dir(spark, "ingest"))


def daily_report(spark: SparkSession, folder: str, start=None, end=None,
                 as_of=None) -> DataFrame:
    """The takings summary for a range, or for the business day of as_of when
    a bound is missing (the whole history when neither is given), with the
    sales detail and staff totals written as JSON report files."""
    if (start is None or end is None) and as_of is not None:
        start, end = business_range(as_of)
    db = _db(spark, folder)
    target = new_output_dir(spark, "daily_report")
    reports.sales_detail(db, start, end).write.json(f"{target}/sales_detail")
    reports.staff_sales(db, start, end).write.json(f"{target}/staff_sales")
    summary = reports.daily_summary(db, start, end)
    summary.write.parquet(f"{target}/summary.parquet")
    return spark.read.parquet(f"{target}/summary.parquet")


# --- streams: run to the end of what is there, then read the result ----------------

def stream_revenue(spark: SparkSession, folder: str) -> DataFrame:
    work = new_output_dir(spark, "stream_revenue")
    streams.revenue_stream(spark, folder, f"{work}/result", f"{work}/checkpoint") \
        .awaitTermination()
    return spark.read.parquet(f"{work}/result")


def stream_customer_balances(spark: SparkSession, folder: str) -> DataFrame:
    work = new_output_dir(spark, "stream_customer_balances")
    streams.balance_stream(spark, folder, f"{work}/result", f"{work}/checkpoint") \
        .awaitTermination()
    return spark.read.parquet(f"{work}/result")


def stream_ingest_payments(spark: SparkSession, folder: str) -> DataFrame:
    work = new_output_dir(spark, "stream_ingest_payments")
    streams.ingest_stream(spark, folder, "payments", f"{work}/table",
                          f"{work}/checkpoint").awaitTermination()
    return spark.read.schema(SNAPSHOT_SCHEMAS["payments"]).parquet(f"{work}/table")


def stream_ingest_item_logs(spark: SparkSession, folder: str) -> DataFrame:
    work = new_output_dir(spark, "stream_ingest_item_logs")
    streams.ingest_stream(spark, folder, "item_logs", f"{work}/table",
                          f"{work}/checkpoint").awaitTermination()
    return spark.read.schema(SNAPSHOT_SCHEMAS["item_logs"]).parquet(f"{work}/table")


def stream_order_state(spark: SparkSession, folder: str) -> DataFrame:
    work = new_output_dir(spark, "stream_order_state")
    streams.order_state_stream(spark, folder, folder, work).awaitTermination()
    return streams.read_order_state(spark, work)


def stream_idle_alerts(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    db = _db(spark, folder)
    now = as_of if as_of is not None else floor.latest_line_time(db)
    work = new_output_dir(spark, "stream_idle_alerts")
    streams.idle_clock_stream(spark, folder, work).awaitTermination()
    return streams.read_idle_alerts(spark, work, now)
