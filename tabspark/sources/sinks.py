"""Writing snapshots and reports: Parquet with month partitions for facts,
JSON lines for reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabspark.functions import month_label
from tabspark.schemas import FACT_TIME_COLUMN, SNAPSHOT_SCHEMAS

MONTH_COLUMN = "month"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_table(df: DataFrame, path: str, table: str, mode: str = "errorifexists") -> None:
    """Write one snapshot table; facts get a 'yyyy-MM' month partition of
    their time column, large months in several files. Overwriting replaces
    the whole table, also months that the new rows lack."""
    time_col = FACT_TIME_COLUMN.get(table)
    if time_col:
        (df.withColumn(MONTH_COLUMN, month_label(time_col))
         .hint("rebalance", MONTH_COLUMN)
         .write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(MONTH_COLUMN).parquet(path))
    else:
        df.write.mode(mode).parquet(path)


def read_written_table(spark: SparkSession, path: str, table: str, *texts: str) -> DataFrame:
    """Read a table written by write_table back with its declared schema, and further ``texts`` columns if named."""
    fields = SNAPSHOT_SCHEMAS[table].fields + [T.StructField(name, T.StringType()) for name in texts]
    month = [T.StructField(MONTH_COLUMN, T.StringType())] if table in FACT_TIME_COLUMN else []
    return spark.read.schema(T.StructType(fields + month)).parquet(path).select(*[f.name for f in fields])


def write_snapshot(db, target: str) -> DataFrame:
    """Write the ten tables under ``target`` (which must not exist: the job
    then fails before writing anything) and report rows written per table."""
    spark = db.spark
    if path_exists(spark, target):
        raise FileExistsError(f"{target} already exists")
    counts = []
    for name in SNAPSHOT_SCHEMAS:
        path = f"{target}/{name}.parquet"
        write_table(db[name], path, name)
        counts.append(read_written_table(spark, path, name).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_written")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def export_report(df: DataFrame, folder: str) -> DataFrame:
    """Write report rows as JSON lines to a new folder and read them back
    with the report's schema. Decimals are written as exact numbers with
    their scale (two decimals for money)."""
    df.write.mode("errorifexists").json(folder)
    return df.sparkSession.read.schema(df.schema).json(folder)


SNAPSHOT_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_written FROM {name}"
    for name in SNAPSHOT_SCHEMAS)
