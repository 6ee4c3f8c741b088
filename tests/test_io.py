"""Round trips and schema handling of the sources and sinks."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tabspark.operators import reports
from tabspark.schemas import SNAPSHOT_SCHEMAS
from tabspark.sources import ingest, menu, sinks
from tabspark.sources.conform import conform, conform_extract
from tabspark.sources.snapshot import load_snapshot, read_table, snapshot_counts
from tests.oracle import rows_of_spark


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_write_snapshot_round_trip(spark, odd):
    db = load_snapshot(spark, odd)
    target = os.path.join(tempfile.mkdtemp(), "snap")
    counts = {r.table_name: r.rows_written for r in sinks.write_snapshot(db, target).collect()}
    for name in SNAPSHOT_SCHEMAS:
        back = sinks.read_written_table(spark, f"{target}/{name}.parquet", name)
        assert back.schema == db[name].schema
        assert rows_of_spark(back) == rows_of_spark(db[name])
        assert counts[name] == db[name].count()
    with pytest.raises(FileExistsError):
        sinks.write_snapshot(db, target)


def test_export_report_round_trip(spark, odd):
    rows = reports.product_sales(load_snapshot(spark, odd))
    back = sinks.export_report(rows, os.path.join(tempfile.mkdtemp(), "json"))
    assert rows_of_spark(back) == rows_of_spark(rows)


def test_conform_is_idempotent(spark, odd):
    items = read_table(spark, odd, "order_items")
    old = items.drop("note", "added_by")
    once = conform(old, "order_items")
    assert once.columns == [f.name for f in SNAPSHOT_SCHEMAS["order_items"].fields]
    assert once.filter(F.col("note").isNotNull() | F.col("added_by").isNotNull()).count() == 0
    assert rows_of_spark(conform(once, "order_items")) == rows_of_spark(once)
    assert rows_of_spark(conform(items, "order_items")) == rows_of_spark(items)
    tables = conform_extract(spark, old, read_table(spark, odd, "item_logs").drop("action"))
    assert tables["item_logs"].filter(F.col("action") != "add").count() == 0
    assert tables["customer_transactions"].count() == 0


def test_import_menu(spark, odd):
    nested = menu.read_menu(spark, os.path.join(odd, "menu_import.parquet"))
    cats, prods, aside = menu.import_menu(nested)
    distinct = nested.dropDuplicates()
    assert cats.count() == distinct.count()
    assert [r.id for r in cats.orderBy("id").collect()] == list(range(1, cats.count() + 1))
    p = prods.orderBy("product_id").collect()
    assert [r.product_id for r in p] == list(range(1, len(p) + 1))
    cat_order = [r.category_id for r in p]
    assert cat_order == sorted(cat_order)
    n_all = distinct.select(F.explode("products")).count()
    assert len(p) + aside.count() == n_all


def test_missing_column_fails(spark, odd, tmp_path):
    df = read_table(spark, odd, "payments").drop("amount")
    folder = str(tmp_path)
    df.write.parquet(os.path.join(folder, "payments.parquet"))
    with pytest.raises(ValueError):
        read_table(spark, folder, "payments", verify=True)
    with pytest.raises(ValueError):
        snapshot_counts(spark, folder, ["payments"]).collect()


def test_ingest_counts_and_rerun(spark, odd, tmp_path):
    target = str(tmp_path / "clean")
    first = {r.table_name: r for r in ingest.ingest_snapshot(spark, odd, target).collect()}
    for r in first.values():
        assert r.rows_in == r.rows_kept + r.rows_quarantined
    again = {r.table_name: r for r in ingest.ingest_snapshot(spark, odd, target).collect()}
    assert again == first
    for name, r in first.items():
        back = sinks.read_written_table(spark, f"{target}/{name}.parquet", name)
        assert back.count() == r.rows_kept
