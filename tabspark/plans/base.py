"""Shared pieces of the command jobs.

A command job turns (snapshot, commands) into a JobResult: the job's own
output, the rejected commands with a reason, and the snapshot tables it
changed. Commands are applied set-wise, yet the result equals applying them
one at a time in ``seq`` order; a rejected command changes nothing.

New ids are ``max(existing id) + 1 + seq``: commands have unique seq values,
so ids never collide, stay above every existing id and need no global
row numbering.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabspark.schemas import SNAPSHOT_SCHEMAS
from tabspark.session import new_output_dir, shared_dir

REJECT_COLUMNS = ("seq", "command", "reason")


class Scratch:
    """Intermediate tables of one job run, in a folder of their own below spark.checkpoint.dir.

    Written and read back, a table has its real size and a one-node plan, so neither size estimates nor
    plans grow from step to step as they would with checkpoint() or a cache, and a lost executor costs one step."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = new_output_dir(spark, name)
        self.tables = 0

    def cut(self, *frames: DataFrame) -> list[DataFrame]:
        """The frames, written as independent concurrent jobs and read back."""
        paths = [f"{self.folder}/{self.tables + i}" for i in range(len(frames))]
        self.tables += len(frames)

        def one(df: DataFrame, path: str) -> DataFrame:
            df.write.parquet(path)
            return self.spark.read.schema(df.schema).parquet(path)

        with ThreadPoolExecutor(max_workers=len(frames)) as pool:
            return list(pool.map(one, frames, paths))

    def remove(self) -> None:
        """Delete the folder. Frames that read from it can't be used any more."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@dataclass
class JobResult:
    output: DataFrame
    rejects: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    extras: dict[str, DataFrame] = field(default_factory=dict)
    scratch: Scratch | None = None

    def write(self, folder: str, parallel: int = 4) -> None:
        """Write every changed table, the rejects, the extras and the output
        to ``folder`` (which must not exist yet), one Parquet folder each.
        The writes are independent Spark jobs and run concurrently. The job's
        intermediate tables are deleted, so read what was written from here on."""
        frames = {}
        for name, df in self.tables.items():
            cols = [f.name for f in SNAPSHOT_SCHEMAS[name].fields] if name in SNAPSHOT_SCHEMAS \
                else df.columns
            frames[name] = df.select(*cols)
        frames.update(self.extras)
        frames["rejects"] = self.rejects
        frames["output"] = self.output

        def one(item):
            name, df = item
            df.write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")

        with ThreadPoolExecutor(max_workers=parallel) as pool:
            list(pool.map(one, frames.items()))
        if self.scratch:
            self.scratch.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small intermediate result once for the several outputs that
    read it: a reliable checkpoint in the shared folder, which survives the
    loss of executors and cuts the lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def typed(df: DataFrame, schema: StructType) -> DataFrame:
    """The schema's columns, in its order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def max_id(df: DataFrame, col: str = "id") -> int:
    """The largest id of a table (0 when empty): one scalar aggregate."""
    value = df.agg(F.max(col)).first()[0]
    return int(value or 0)


def new_id(base: int, seq_col: str = "seq") -> F.Column:
    return (F.lit(base + 1) + F.col(seq_col)).cast("bigint")


def reject_rows(df: DataFrame, command: str, reason: F.Column | str) -> DataFrame:
    r = F.lit(reason) if isinstance(reason, str) else reason
    return df.select(F.col("seq"), F.lit(command).alias("command"), r.alias("reason"))


def empty_rejects(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "seq bigint, command string, reason string")


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def flagged(df: DataFrame, key: str, flag: str, *cols: str) -> DataFrame:
    """Key (renamed) plus a constant True column, for existence tests in a left join."""
    return df.select(F.col("id").alias(key), *cols, F.lit(True).alias(flag))
