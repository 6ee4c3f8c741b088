"""Ingest of a raw snapshot: typed read, exact repeats dropped, rows that
break a schema rule quarantined, clean tables written with month partitions.

Rules are evaluated as one array column per row (no union of per-rule
scans). Only rows that share their id are compared for repeats, so a table is
shuffled once, by month for its files. Dangling
references and look-alike names are reported by check_constraints but kept.
A rerun overwrites its output, so it never appends copies.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.operators.quality import row_rules
from tabspark.schemas import SNAPSHOT_SCHEMAS
from tabspark.sources.sinks import read_written_table, write_table
from tabspark.sources.snapshot import read_table


def ingest_table(spark: SparkSession, folder: str, target: str, table: str) -> tuple:
    """Ingest one table; returns (table_name, rows_in, rows_kept, rows_quarantined)."""
    schema = SNAPSHOT_SCHEMAS[table]
    columns = [f.name for f in schema.fields]
    rows = row_rules(read_table(spark, folder, table, verify=True), table)
    clean_path, bad_path = f"{target}/{table}.parquet", f"{target}/quarantine/table_name={table}"
    write_table(rows.filter(F.size("_rules") == 0).select(*columns), clean_path, table,
                mode="overwrite")
    bad = rows.filter(F.size("_rules") > 0).select(
        "id", F.col("_rules").alias("rules"), F.to_json(F.struct(*columns)).alias("row"))
    bad.write.mode("overwrite").parquet(bad_path)
    kept = read_written_table(spark, clean_path, table).count()
    quarantined = spark.read.schema(bad.schema).parquet(bad_path).count()
    return (table, rows.count(), kept, quarantined)


def ingest_snapshot(spark: SparkSession, folder: str, target: str,
                    parallel: int = 4) -> DataFrame:
    """Typed read of the ten tables; distinct rows; quarantine rows breaking
    key, not-null, allowed-value or length rules; write clean tables under
    ``target`` (facts by month) and the quarantine with its rules. Returns
    rows_in = rows_kept + rows_quarantined per table. Tables are independent
    Spark jobs and run concurrently."""
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        reports = list(pool.map(lambda t: ingest_table(spark, folder, target, t),
                                SNAPSHOT_SCHEMAS))
    return spark.createDataFrame(
        reports, "table_name string, rows_in bigint, rows_kept bigint, rows_quarantined bigint")
