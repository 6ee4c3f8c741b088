"""Shared plumbing: column narrowing, Arrow batch slicing and written intermediates."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabspark.session import new_output_dir

# Rows handled at a time inside a Python task: bounds its memory when rows hold long texts.
SLICE_ROWS = 256


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          *more: str) -> DataFrame:
    """(doc_id, text, more...) with a NULL text as the empty text; other columns are dropped,
    so names that clash with an operator's own columns do no harm."""
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"), *more)


def map_slices(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch | None],
               schema: str, rows: int = SLICE_ROWS) -> DataFrame:
    """Apply ``fn`` to slices of at most ``rows`` rows of every Arrow batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                out = fn(batch.slice(at, rows))
                if out is not None:
                    yield out

    return df.mapInArrow(run, schema)


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the cluster's shared folder and read it back: the rows
    survive lost executors and later steps don't compute them again."""
    folder = new_output_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def utf8_length(text: Column) -> Column:
    return F.octet_length(text).cast("bigint")
