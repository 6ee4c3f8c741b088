"""Properties that tie the reports and jobs together on sf0.01."""

import os

import pytest
from pyspark.sql import functions as F

from tabspark.operators import reports
from tabspark.plans import transfers
from tabspark.sources.snapshot import load_snapshot


@pytest.fixture(scope="module")
def db(spark, data_dir):
    return load_snapshot(spark, os.path.join(data_dir, "sf0.01"))


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_trend_has_one_total_for_every_period(db):
    sums = {p: total(reports.revenue_trend(db, period=p), "total_revenue")
            for p in ("daily", "weekly", "monthly")}
    assert len(set(sums.values())) == 1


def test_monthly_sales_sum_to_the_whole_span(db):
    assert total(reports.product_sales(db, by_month=True), "total_price") == \
        total(reports.product_sales(db), "total_price")
    assert total(reports.staff_sales(db, by_month=True), "total") == \
        total(reports.staff_sales(db), "total")


def test_product_totals_equal_staff_totals_when_owners_exist(db):
    tabs_ok = (db.pos_orders.join(db.users.select(F.col("id").alias("user_id")), "user_id",
                                  "left_semi")
               .join(db.dining_tables.select(F.col("id").alias("table_id")), "table_id",
                     "left_semi"))
    if tabs_ok.count() == db.pos_orders.count():
        assert total(reports.product_sales_totals(db), "total_price") == \
            total(reports.staff_sales(db), "total")
    else:
        assert total(reports.product_sales_totals(db), "total_price") >= \
            total(reports.staff_sales(db), "total")


def test_item_transfers_conserve_units_and_value(db):
    result = transfers.transfer_items(db)
    before = db.order_items.agg(F.sum("quantity"),
                                F.sum(F.col("quantity") * F.col("price_at_time"))).first()
    after = result.tables["order_items"].agg(
        F.sum("quantity"), F.sum(F.col("quantity") * F.col("price_at_time"))).first()
    assert tuple(before) == tuple(after)
    moved = result.output.agg(F.sum("units_moved")).first()[0]
    assert moved is None or moved >= 0
