"""Typed scans of a venue snapshot: the ten tables, the command feed and the
nested menu file, each read with its declared schema, never inferred."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabspark.schemas import ALL_SCHEMAS, SNAPSHOT_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _readable(found: T.DataType, declared: T.DataType) -> bool:
    """Whether a stored type can be read as the declared type without loss."""
    if found == declared:
        return True
    if isinstance(declared, T.LongType) and isinstance(
            found, (T.IntegerType, T.ShortType, T.ByteType)):
        return True
    if isinstance(declared, T.DecimalType) and isinstance(found, T.DecimalType):
        return (found.scale == declared.scale
                and found.precision - found.scale <= declared.precision - declared.scale)
    if isinstance(declared, T.ArrayType) and isinstance(found, T.ArrayType):
        return _readable(found.elementType, declared.elementType)
    if isinstance(declared, T.StructType) and isinstance(found, T.StructType):
        have = {f.name: f.dataType for f in found.fields}
        return all(f.name in have and _readable(have[f.name], f.dataType)
                   for f in declared.fields)
    return False


def verify_columns(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Fail unless the files hold every declared column in a readable type.

    Reads only the Parquet footers. A reader given a schema would fill a
    missing column with NULL silently; this check turns that into an error.
    """
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in schema.fields:
        if field.name not in found:
            raise ValueError(f"{path}: declared column {field.name!r} is missing")
        if not _readable(found[field.name], field.dataType):
            raise ValueError(
                f"{path}: column {field.name!r} holds {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, folder: str, name: str,
               verify: bool = False) -> DataFrame:
    """Read one table with its declared schema (declared columns only)."""
    schema = ALL_SCHEMAS[name]
    path = table_path(folder, name)
    if verify:
        verify_columns(spark, path, schema)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name) for f in schema.fields])


class Snapshot(Mapping):
    """An immutable set of named DataFrames: the venue's state at one moment.

    Tables are read lazily on first use. ``once(name)`` gives a table with
    exact repeats removed, for the tables whose repeats share their key.
    """

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame] | None = None,
                 folder: str | None = None, verify: bool = False):
        self.spark = spark
        self.folder = folder
        self.verify = verify
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.folder is None or name not in ALL_SCHEMAS:
                raise KeyError(name)
            self._tables[name] = read_table(self.spark, self.folder, name, self.verify)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "folder", "verify"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as e:
            raise AttributeError(name) from e

    def __iter__(self) -> Iterator[str]:
        names = list(SNAPSHOT_SCHEMAS) if self.folder else []
        return iter(dict.fromkeys(names + list(self._tables)))

    def __len__(self) -> int:
        return len(list(iter(self)))

    def once(self, name: str, where=None) -> DataFrame:
        """The table with each key once. Payments, audit rows and commands can
        arrive twice as exact copies; copies share their key, so dropping
        repeats of the key is exact. A ``where`` condition is applied before
        the repeats are dropped (copies agree on every column, so this is
        equivalent), which lets the filter reach the Parquet scan."""
        key = "seq" if name == "pos_commands" else "id"
        df = self[name]
        if where is not None:
            df = df.filter(where)
        return df.dropDuplicates([key])

    def replace(self, **tables: DataFrame) -> "Snapshot":
        """A new snapshot with some tables swapped; this one is unchanged."""
        merged = {n: self[n] for n in self}
        merged.update(tables)
        return Snapshot(self.spark, merged)

    def commands(self, *kinds: str) -> DataFrame:
        """Command rows of the given kinds, each seq once."""
        cmds = self["pos_commands"]
        if kinds:
            cmds = cmds.filter(F.col("command").isin(*kinds))
        return cmds.dropDuplicates(["seq"])


def load_snapshot(spark: SparkSession, folder: str, verify: bool = False) -> Snapshot:
    """Open the snapshot in ``folder`` (one Parquet folder or file per table)."""
    return Snapshot(spark, folder=folder, verify=verify)


def snapshot_counts(spark: SparkSession, folder: str,
                    names: Iterable[str] = tuple(SNAPSHOT_SCHEMAS)) -> DataFrame:
    """Read each table with its declared schema, failing on a missing or
    mistyped column, and report rows read (repeats included) and distinct
    non-null ids. One small aggregate per table, unioned."""
    parts = []
    for name in names:
        df = read_table(spark, folder, name, verify=True)
        key = df.columns[0]
        parts.append(df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows_read"),
            F.count_distinct(F.col(key)).alias("distinct_ids"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SNAPSHOT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_read, count(DISTINCT id) AS distinct_ids "
    f"FROM {name}" for name in SNAPSHOT_SCHEMAS)
