"""Reports on the past against plain loops, on random snapshots; venues merged into one. All rows are made up."""

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tabspark.operators import history, quality
from tabspark.plans.venues import REFERENCES, merge_venues
from tabspark.schemas import SNAPSHOT_SCHEMAS
from tabspark.sources.sinks import read_written_table
from tests.builders import T0, random_snapshot, to_snapshot


def minutes(n):
    return T0 + dt.timedelta(minutes=n)


def test_busy_hours_counts_tabs_left_open_for_days(spark):
    spans = [(0, 3000), (10, 59), (59, 60), (60, 61), (60, 60), (1500, None), (2995, 3000), (3000, 3010), (50000, 50001),
             (70, 40)]
    tabs = [{"id": i, "created_at": minutes(a), "closed_at": b if b is None else minutes(b)}
            for i, (a, b) in enumerate(spans)]
    snap = random_snapshot(1)
    got = {r.hour_start: tuple(r)[1:] for r in history.busy_hours(to_snapshot(
        spark, snap | {"pos_orders": [snap["pos_orders"][0] | t for t in tabs]})).collect()}
    spans = [(a, b) for a, b in spans if b is None or b > a]
    want = {}
    for hour in {t // 60 for span in spans for t in span if t is not None}:
        inside = range(60 * hour, 60 * hour + 60)
        want[minutes(60 * hour)] = (
            sum(a in inside for a, b in spans), sum(b in inside for a, b in spans),
            max(sum(a <= t and (b is None or t < b) for a, b in spans) for t in inside))
    assert got == want


@pytest.mark.parametrize("block", [2, 500])
def test_products_of_long_tabs_are_all_paired(spark, monkeypatch, block):
    monkeypatch.setattr(history, "TAB_BLOCK", block)
    snap = random_snapshot(2)
    line = snap["order_items"][0]
    long_tab = [line | {"id": 9000 + i, "order_id": 77, "product_id": i} for i in range(12)]
    snap["order_items"] += long_tab
    got = history.bought_together(to_snapshot(spark, snap)).collect()
    tabs = {}
    for r in snap["order_items"]:
        tabs.setdefault(r["order_id"], set()).add(r["product_id"])
    each = Counter(p for products in tabs.values() for p in products)
    pairs = Counter(pair for products in tabs.values() for pair in combinations(sorted(products), 2))
    assert len(got) == len(pairs)
    for r in got:
        a, b = r.product_a, r.product_b
        assert (r.tabs_together, r.tabs_a, r.tabs_b) == (pairs[a, b], each[a], each[b])
        assert r.lift == pytest.approx(pairs[a, b] * len(tabs) / (each[a] * each[b]))


@pytest.mark.parametrize("seed", [3, 4])
def test_audit_trail_gaps_follow_the_log_row_by_row(spark, seed):
    snap = random_snapshot(seed)
    row = snap["item_logs"][0] | {"order_id": 5, "product_id": None}
    steps = [("cancel", 3, 0), ("add", 2, 1), ("cancel", 5, 1500), ("add", 4, 1501), ("cancel", 1, 4000), ("discount", 1, 5000)]
    snap["item_logs"] += [row | {"id": 9000 + i, "action": action, "quantity": n, "logged_at": minutes(t)}
                          for i, (action, n, t) in enumerate(steps)]
    expected, present = Counter(), Counter()
    for r in sorted({r["id"]: r for r in snap["item_logs"]}.values(), key=lambda r: (r["logged_at"], r["id"])):
        if r["action"] != "discount":
            key = r["order_id"], r["product_id"]
            expected[key] = max(0, expected[key] + (r["quantity"] if r["action"] == "add" else -r["quantity"]))
    for r in snap["order_items"]:
        present[r["order_id"], r["product_id"]] += r["quantity"]
    assert {tuple(r) for r in quality.audit_trail_gaps(to_snapshot(spark, snap)).collect()} == {
        (*key, expected[key], present[key]) for key in expected | present if expected[key] != present[key]}
    assert expected[5, None] == 3


def test_merged_venues_keep_every_reference(spark, tmp_path):
    venues = {"Moda": random_snapshot(5), "Pera": random_snapshot(6)}
    counts = merge_venues({name: to_snapshot(spark, snap) for name, snap in venues.items()}, str(tmp_path / "merged"))
    merged = {t: [r.asDict() for r in read_written_table(spark, f"{tmp_path}/merged/{t}.parquet", t, "venue").collect()]
              for t in SNAPSHOT_SCHEMAS}
    ids = {t: {r["id"] for r in rows} for t, rows in merged.items()}
    for r in counts.collect():
        snap, rows = venues[r.venue], [m for m in merged[r.table_name] if m["venue"] == r.venue]
        links = [(c, target) for (t, c), target in REFERENCES.items() if t == r.table_name]
        assert r.rows_written == len(rows) == len(snap[r.table_name])
        assert len({m["id"] for m in rows}) == len({m["id"] for m in snap[r.table_name]})
        assert r.references_kept == sum(m[c] in ids[target] for m in rows for c, target in links) == sum(
            m[c] in {x["id"] for x in snap[target]} for m in snap[r.table_name] for c, target in links)
    assert counts.count() == 20
    for table, rows in merged.items():
        assert not {m["id"] for m in rows if m["venue"] == "Moda"} & {m["id"] for m in rows if m["venue"] == "Pera"}
    products = {m["id"]: m for m in merged["products"]}
    for m in merged["order_items"]:  # each line still leads to the product of its own venue
        if m["product_id"] in products:
            assert products[m["product_id"]]["venue"] == m["venue"]


def test_empty_tables(spark):
    db = to_snapshot(spark, {t: [] for t in SNAPSHOT_SCHEMAS})
    for report in (history.price_history, history.busy_hours, history.bought_together, history.staff_shifts,
                   history.cancels_after_payment, quality.audit_trail_gaps):
        assert report(db).where(F.lit(True)).collect() == []
