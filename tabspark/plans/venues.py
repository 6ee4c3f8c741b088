"""Several venues' snapshots combined into one."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.operators.quality import FOREIGN_KEYS
from tabspark.plans.base import union_all
from tabspark.schemas import SNAPSHOT_SCHEMAS
from tabspark.sources.sinks import read_written_table, write_table
from tabspark.sources.snapshot import Snapshot

# (table, column) -> referenced table: the declared keys, and those that only the audit log keeps.
REFERENCES = FOREIGN_KEYS | {("item_logs", "order_item_id"): "order_items", ("item_logs", "table_id"): "dining_tables",
                             ("item_logs", "product_id"): "products"}


def merge_venues(venues: Mapping[str, Snapshot], folder: str) -> DataFrame:
    """Write the ten tables of all venues to ``folder``, each row with its ``venue``, and report per table and venue the
    rows written and the references in them that lead to a row.

    With n venues, id x of the k-th becomes n * x + k, and so does every reference to it. So ids of different venues
    never meet, rows that shared an id still do, and a reference that led nowhere still does, all without looking
    anything up. Ids beyond 2^63 / n make the job fail. Nothing is merged by name."""
    spark = next(iter(venues.values())).spark
    merged = {}
    for table, schema in SNAPSHOT_SCHEMAS.items():
        ids = {"id"} | {column for name, column in REFERENCES if name == table}
        rows = union_all([db[table].select(
            *((F.col(f.name) * len(venues) + k).alias(f.name) if f.name in ids else f.name for f in schema.fields),
            F.lit(venue).alias("venue")) for k, (venue, db) in enumerate(venues.items())])
        path = f"{folder}/{table}.parquet"
        write_table(rows, path, table)
        merged[table] = read_written_table(spark, path, table, "venue")
    return union_all([_kept(merged, table) for table in SNAPSHOT_SCHEMAS])


def _kept(merged: Mapping[str, DataFrame], table: str) -> DataFrame:
    counts = merged[table].groupBy("venue").agg(F.count("*").alias("rows_written"), F.lit(0).alias("references_kept"))
    for (name, column), target in REFERENCES.items():
        if name == table:  # counted per id first, so that a much-used id is one row in the join
            used = merged[table].groupBy("venue", F.col(column).alias("id")).agg(F.count("*").alias("references_kept"))
            counts = counts.unionByName(used.join(merged[target].select("id"), "id", "left_semi").select(
                "venue", F.lit(0).alias("rows_written"), "references_kept"))
    return counts.groupBy(F.lit(table).alias("table_name"), "venue").agg(
        F.sum("rows_written").alias("rows_written"), F.sum("references_kept").alias("references_kept"))
