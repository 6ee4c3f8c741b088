"""check_constraints equals a brute-force pandas check of the same rules on
the odd tables (NULLs, repeated rows and keys, dangling references)."""

import os
import unicodedata

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tabspark.operators import quality
from tabspark.schemas import SNAPSHOT_SCHEMAS
from tabspark.sources.snapshot import load_snapshot


def fold(name):
    base = "".join(ch for ch in unicodedata.normalize("NFKD", name)
                   if not unicodedata.combining(ch))
    return base.casefold().rstrip(" ")


def brute_force(folder):
    t = {n: pq.read_table(os.path.join(folder, f"{n}.parquet")).to_pandas()
         for n in SNAPSHOT_SCHEMAS}
    found = set()
    for name, schema in SNAPSHOT_SCHEMAS.items():
        df = t[name]
        for _, r in df[df["id"].isna()].iterrows():
            found.add((name, None, "pk_null", "id"))
        distinct = df.astype(str).drop_duplicates()
        counts = distinct["id"].value_counts()
        for i in counts[counts > 1].index:
            if i not in ("None", "nan", "<NA>"):
                found.add((name, int(float(i)), "pk_duplicate", "id"))
        for f in schema.fields:
            col = df[f.name]
            ids = df["id"]
            if f.name != "id" and f.name not in quality.NULLABLE.get(name, set()):
                for i in ids[col.isna()]:
                    found.add((name, None if pd.isna(i) else int(i), "not_null", f.name))
            if (name, f.name) in quality.ENUMS:
                bad = col.notna() & ~col.isin(quality.ENUMS[(name, f.name)])
                for i in ids[bad]:
                    found.add((name, None if pd.isna(i) else int(i), "enum", f.name))
            if f.name in quality.LENGTHS:
                bad = col.notna() & (col.map(lambda s: len(s) if isinstance(s, str) else 0)
                                     > quality.LENGTHS[f.name])
                for i in ids[bad]:
                    found.add((name, None if pd.isna(i) else int(i), "length", f.name))
        if name in quality.UNIQUE_NAMES:
            col = quality.UNIQUE_NAMES[name]
            keys = df[col].map(lambda s: fold(s) if isinstance(s, str) else None)
            per_key = df.assign(_k=keys).groupby("_k")["id"].nunique()
            shared = set(per_key[per_key > 1].index)
            for i, k in zip(df["id"], keys):
                if k in shared:
                    found.add((name, int(i), "unique", col))
    for (name, col), ref in quality.FOREIGN_KEYS.items():
        known = set(t[ref]["id"].dropna().astype("int64"))
        df = t[name]
        for i, v in zip(df["id"], df[col]):
            if not pd.isna(v) and int(v) not in known:
                found.add((name, None if pd.isna(i) else int(i), "foreign_key", col))
    return found


def test_check_constraints_on_odd_rows(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = {(r.table_name, r.id, r.rule, r.column_name)
           for r in quality.constraint_violations(load_snapshot(spark, folder)).collect()}
    want = brute_force(folder)
    assert got == want
    assert got


@pytest.mark.parametrize("sent_at_most", [quality.BROADCAST_IDS, 0])
def test_row_rules_of_repeated_rows(spark, monkeypatch, sent_at_most):
    """Exact repeats count once; rows that share only their id are duplicates. All rows are made up."""
    monkeypatch.setattr(quality, "BROADCAST_IDS", sent_at_most)
    rows = [(1, "Çay"), (1, "Çay"), (2, "Kahve"), (2, "Su"), (3, "Kek"), (4, None), (None, "Süt"), (None, "Süt"),
            (None, "Ayran")]
    got = quality.row_rules(spark.createDataFrame(rows, SNAPSHOT_SCHEMAS["categories"]), "categories").collect()
    assert sorted(((r.id or 0, r.category_name or "", [x.rule for x in r["_rules"]]) for r in got)) == [
        (0, "Ayran", ["pk_null"]), (0, "Süt", ["pk_null"]), (1, "Çay", []), (2, "Kahve", ["pk_duplicate"]),
        (2, "Su", ["pk_duplicate"]), (3, "Kek", []), (4, "", ["not_null"])]


def test_references_to_few_ids_shuffle_no_facts(spark, data_dir, capsys):
    """A product on a tenth of all lines would otherwise fill one task."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        quality.constraint_violations(load_snapshot(spark, os.path.join(data_dir, "odd"))).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    for column in ("table_id", "user_id", "product_id", "added_by", "category_id"):
        assert f"BroadcastHashJoin [{column}#" in plan
        assert f"SortMergeJoin [{column}#" not in plan
