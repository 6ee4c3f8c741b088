"""Streaming reads of snapshot tables and the sinks the live views write to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.schemas import ALL_SCHEMAS
from tabspark.sources.snapshot import table_path


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def read_stream(spark: SparkSession, folder: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a stream of Parquet files, with its declared schema.

    The table is normally a folder that new files land in; a table stored as
    one file is streamed from its parent folder, filtered to that file.
    """
    reader = spark.readStream.schema(ALL_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(folder, name)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


class VersionedTable:
    """A result table updated by micro-batches: each batch writes the rows of
    the keys it touched, recomputed from everything stored so far, into a new
    partition stamped with the batch's number, and the current table keeps,
    per key, the row of the latest batch. A batch replayed after a failure
    replaces its own partition, so a restart never loses or repeats."""

    BATCH = "version"

    def __init__(self, path: str, keys: list[str]):
        self.path = path
        self.keys = keys

    def write(self, df: DataFrame, version: int) -> None:
        (df.withColumn(self.BATCH, F.lit(version).cast("bigint"))
         .write.mode("overwrite").partitionBy(self.BATCH)
         .option("partitionOverwriteMode", "dynamic").parquet(self.path))

    def read(self, spark: SparkSession) -> DataFrame:
        df = spark.read.parquet(self.path)
        cols = [c for c in df.columns if c != self.BATCH]
        latest = (df.groupBy(*self.keys)
                  .agg(F.max_by(F.struct(*[c for c in cols if c not in self.keys]),
                                self.BATCH).alias("_r")))
        return latest.select(*self.keys, "_r.*")
