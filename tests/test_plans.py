"""Physical plans of the batch reports: filters reach the scan, only needed
columns are read, no Python runs, windows are partitioned by their key."""

import contextlib
import io
import os
import re

import pytest

from tabspark.operators import floor, reports
from tabspark.sources.snapshot import load_snapshot

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "FlatMapCoGroupsInPandas")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def db(spark, data_dir):
    return load_snapshot(spark, os.path.join(data_dir, "sf0.01"))


def test_range_reaches_the_scan_and_prunes_columns(db):
    text = plan(reports.product_sales(db, "2025-01-01 00:00:00", "2025-06-30 23:59:59"))
    assert re.search(r"PushedFilters: \[IsNotNull\(closed_at\), GreaterThanOrEqual\(closed_at,"
                     r"2025-01-01T00:00\), LessThanOrEqual\(closed_at,2025-06-30T23:59:59\)", text)
    assert ("ReadSchema: struct<order_id:bigint,product_id:bigint,quantity:int,"
            "price_at_time:decimal(10,2)>") in text
    text = plan(reports.daily_summary(db, "2025-01-01 00:00:00", "2025-01-31 23:59:59"))
    assert "GreaterThanOrEqual(created_at,2025-01-01T00:00)" in text
    text = plan(reports.item_log_report(db, "2025-01-01 00:00:00", "2025-01-31 23:59:59"))
    assert "GreaterThanOrEqual(logged_at,2025-01-01T00:00)" in text


@pytest.mark.parametrize("build", [
    lambda db: reports.product_sales(db), lambda db: reports.sales_detail(db),
    lambda db: reports.daily_summary_history(db), lambda db: reports.staff_sales_detail(db),
    lambda db: floor.table_board(db), lambda db: floor.active_orders(db),
    lambda db: reports.revenue_trend(db, period="weekly"),
])
def test_no_python_in_batch_reports(db, build):
    text = plan(build(db))
    assert not any(node in text for node in PYTHON_NODES)


def test_windows_are_partitioned(db):
    text = plan(reports.settlement_progress(db))
    assert "Window" in text
    assert re.search(r"Exchange[\s\S]*hashpartitioning\(order_id", text)
    assert "SinglePartition" not in text


def test_facts_aggregate_before_the_shuffle(db):
    text = plan(reports.product_sales(db))
    assert re.search(r"HashAggregate[\s\S]*Exchange[\s\S]*HashAggregate", text)
    assert "partial_sum" in text
