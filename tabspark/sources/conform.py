"""Bring old extracts up to the current schema, idempotently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.schemas import SNAPSHOT_SCHEMAS

# Values a missing column takes: NULL unless listed here.
COLUMN_DEFAULTS = {"item_logs": {"action": "add"}}


def conform(df: DataFrame, table: str) -> DataFrame:
    """Every current column in its current type and order: present columns
    keep their values, missing ones take their default (NULL, or 'add' for
    an audit row's action). No row is filtered; conform(conform(x)) == conform(x)."""
    schema = SNAPSHOT_SCHEMAS[table]
    defaults = COLUMN_DEFAULTS.get(table, {})
    have = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in have:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], SNAPSHOT_SCHEMAS[table])


def conform_extract(spark: SparkSession, order_items: DataFrame,
                    item_logs: DataFrame | None = None,
                    customer_transactions: DataFrame | None = None) -> dict[str, DataFrame]:
    """Conform an old extract: lines and audit rows get their new columns,
    and a missing audit log or ledger becomes an empty table."""
    return {
        "order_items": conform(order_items, "order_items"),
        "item_logs": conform(item_logs, "item_logs") if item_logs is not None
        else empty_table(spark, "item_logs"),
        "customer_transactions": conform(customer_transactions, "customer_transactions")
        if customer_transactions is not None else empty_table(spark, "customer_transactions"),
    }

