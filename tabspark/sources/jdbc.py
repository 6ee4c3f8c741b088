"""Reading the snapshot straight from the venue's relational database.

The user supplies the JDBC URL, the driver class on the classpath and the
connection properties. Each table is read in parallel, split on its id range,
with the declared Spark types; the users password column is never selected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.schemas import SNAPSHOT_SCHEMAS

# Column types as the database should hand them over (customSchema).
_DDL = {
    "bigint": "BIGINT", "int": "INT", "string": "STRING", "decimal(10,2)": "DECIMAL(10,2)",
    "timestamp_ntz": "TIMESTAMP_NTZ",
}


def _custom_schema(table: str) -> str:
    return ", ".join(f"{f.name} {_DDL[f.dataType.simpleString()]}"
                     for f in SNAPSHOT_SCHEMAS[table].fields)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict,
                    partitions: int = 16) -> DataFrame:
    """One table, declared columns only, split into ``partitions`` id ranges."""
    cols = ", ".join(f.name for f in SNAPSHOT_SCHEMAS[table].fields)
    query = f"(SELECT {cols} FROM {table}) AS t"
    bounds = (spark.read.format("jdbc").options(url=url, **properties)
              .option("query", f"SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}")
              .load().first())
    reader = (spark.read.format("jdbc").options(url=url, **properties)
              .option("dbtable", query)
              .option("customSchema", _custom_schema(table))
              .option("preferTimestampNTZ", "true"))
    if bounds is not None and bounds[0] is not None:
        reader = (reader.option("partitionColumn", "id")
                  .option("lowerBound", str(bounds[0])).option("upperBound", str(bounds[1] + 1))
                  .option("numPartitions", str(partitions)))
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType) for f in SNAPSHOT_SCHEMAS[table].fields])


def jdbc_snapshot_counts(spark: SparkSession, url: str, properties: dict) -> DataFrame:
    """Per table read from the database: rows read and distinct ids."""
    parts = []
    for name in SNAPSHOT_SCHEMAS:
        df = read_jdbc_table(spark, url, name, properties)
        parts.append(df.agg(F.lit(name).alias("table_name"),
                            F.count(F.lit(1)).alias("rows_read"),
                            F.count_distinct("id").alias("distinct_ids")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
