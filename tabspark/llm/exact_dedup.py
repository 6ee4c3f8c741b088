"""Exact deduplication by a Golomb-coded exchange of fingerprints.

1. Each partition hashes its texts, white space removed, and sends the sorted fingerprints to the
   owners of their ranges, as Golomb-Rice coded gaps of a few bits less than the fingerprint.
2. An owner merges what it receives and answers each sender with a bitmap: which of its
   fingerprints some other partition, or another text of the same one, holds as well.
3. Only texts under such a fingerprint are shuffled, and compared byte by byte.

Narrow rows (id, length, digest) stay in a written table, so no step depends on a task's memory.

Defined results: NULL and empty texts, and texts of white space alone, are equal to each other.
Of equal texts the one with the most characters stays, then the smallest doc_id; rows without a
doc_id stay only where no equal text has one. Rows that repeat an id and its text are one document
and share its verdict.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.rows import map_slices, texts, utf8, written

SPACE = b" \t\n\x0b\x0c\r"
BITS = 48  # fingerprints only nominate texts, so rare collisions cost a comparison, no error


def golomb_encode(values: np.ndarray, bits: int) -> bytes:
    """Rice code of the gaps of sorted, distinct ``values``: the quotient by 2^bits in unary, then
    ``bits`` bits of remainder."""
    gaps = np.diff(values, prepend=0)
    quotient, low = gaps >> bits, gaps & ((1 << bits) - 1)
    starts = np.concatenate([[0], np.cumsum(quotient + 1 + bits)])
    out = np.zeros(starts[-1], np.uint8)
    ones = np.repeat(starts[:-1] - np.concatenate([[0], np.cumsum(quotient)[:-1]]), quotient)
    out[ones + np.arange(len(ones))] = 1
    for k in range(bits):
        out[starts[:-1] + quotient + 1 + k] = low >> (bits - 1 - k) & 1
    return np.packbits(out).tobytes()


def golomb_decode(data: bytes, count: int, bits: int) -> np.ndarray:
    """The inverse of golomb_encode for ``count`` values."""
    stream = np.unpackbits(np.frombuffer(data, np.uint8))
    zeros = np.flatnonzero(stream == 0)
    # The end of each unary part is the first zero at or after the end of the part before.
    following = np.searchsorted(zeros, np.arange(len(stream) + 1))
    ends, at = np.zeros(count, np.int64), 0
    for i in range(count):
        ends[i] = zeros[following[at]]
        at = ends[i] + 1 + bits
    starts = np.concatenate([[0], ends[:-1] + 1 + bits])[:count]
    gaps = (ends - starts) << bits
    for k in range(bits):
        gaps += stream[ends + 1 + k].astype(np.int64) << (bits - 1 - k)
    return np.cumsum(gaps)


def _rice_bits(count: int, span: int) -> int:
    """The remainder width that suits ``count`` values spread over ``span``."""
    return max(0, int(np.log2(max(1.0, 0.69 * span / max(1, count)))))


def fingerprint(text: bytes) -> int:
    return xxhash.xxh3_64_intdigest(text) >> (64 - BITS)


def fingerprints(docs: DataFrame, owners: int) -> DataFrame:
    """Two kinds of rows: one per document, and one message per partition and owner."""
    span = (1 << BITS) // owners + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), []
        for batch in batches:
            bare = [t.translate(None, SPACE) for t in utf8(batch.column("text"))]
            prints = np.array([fingerprint(t) for t in bare], np.int64)
            seen.append(prints)
            n = len(bare)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * n, pa.int32()), batch.column("doc_id"), batch.column("chars"),
                 pa.array(prints), pa.array([hashlib.sha256(t).hexdigest() for t in bare]),
                 pa.nulls(n, pa.int32()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary()),
                 pa.nulls(n, pa.binary())], names)
        if not seen:
            return
        prints, repeats = np.unique(np.concatenate(seen), return_counts=True)
        cuts = np.searchsorted(prints, np.arange(owners + 1) * span)
        for owner, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                code = golomb_encode(prints[a:b] - owner * span, _rice_bits(b - a, span))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), *(pa.nulls(1, pa.int64()) for _ in range(3)),
                     pa.nulls(1, pa.string()), pa.array([owner], pa.int32()),
                     pa.array([b - a], pa.int32()), pa.array([code]),
                     pa.array([np.packbits(repeats[a:b] > 1).tobytes()])], names)

    names = ["part", "doc_id", "chars", "print", "text_sha256", "owner", "count", "code",
             "repeated"]
    return texts(docs).withColumn("chars", F.length("text").cast("bigint")).mapInArrow(
        run, "part int, doc_id bigint, chars bigint, print bigint, text_sha256 string, "
        "owner int, count int, code binary, repeated binary")


def duplicate_bitmaps(messages: DataFrame, owners: int) -> DataFrame:
    """Each owner's answers: per sender, the bitmap of its fingerprints that occur again."""
    span = (1 << BITS) // owners + 1

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        lists = [golomb_decode(r.code, r.count_, _rice_bits(r.count_, span))
                 for r in rows.itertuples()]
        values, senders = np.unique(np.concatenate(lists), return_counts=True)
        shared = values[senders > 1]
        return pd.DataFrame({
            "part": rows["part"], "owner": rows["owner"], "bitmap": [
                np.packbits(np.isin(x, shared) | np.unpackbits(
                    np.frombuffer(r, np.uint8), count=len(x)).astype(bool)).tobytes()
                for x, r in zip(lists, rows["repeated"])]})

    return messages.select("part", "owner", F.col("count").alias("count_"), "code", "repeated") \
        .groupBy("owner").applyInPandas(answer, "part int, owner int, bitmap binary")


def suspects(rows: DataFrame, bitmaps: DataFrame, owners: int) -> DataFrame:
    """The fingerprints under which a partition's bitmaps report more than one text."""
    span = (1 << BITS) // owners + 1

    def read(own: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        prints, found = np.unique(own["print"].to_numpy(np.int64)), []
        cuts = np.searchsorted(prints, np.arange(owners + 1) * span)
        for r in answers.itertuples():
            mine = prints[cuts[r.owner]:cuts[r.owner + 1]]
            found.append(mine[np.unpackbits(np.frombuffer(r.bitmap, np.uint8),
                                            count=len(mine)).astype(bool)])
        return pd.DataFrame({"print": np.concatenate(found) if found else np.zeros(0, np.int64)})

    return rows.select("part", "print").groupBy("part").cogroup(bitmaps.groupBy("part")) \
        .applyInPandas(read, "print bigint").distinct()


def find_copies(docs: DataFrame, owners: int | None = None) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and the text's digest. ``owners``
    is the number of fingerprint ranges, by default the session's shuffle partitions."""
    owners = owners or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    table = written(fingerprints(docs, owners), "fingerprints")
    rows = table.where("owner is null").select("part", "doc_id", "chars", "print", "text_sha256")
    repeated = suspects(rows, duplicate_bitmaps(table.where("owner is not null"), owners), owners)

    def bare(batch: pa.RecordBatch) -> pa.RecordBatch:
        text = [t.translate(None, SPACE) for t in utf8(batch.column("text"))]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("chars"),
             pa.array([fingerprint(t) for t in text], pa.int64()), pa.array(text, pa.binary())],
            ["doc_id", "chars", "print", "bare"])

    compared = map_slices(texts(docs).withColumn("chars", F.length("text").cast("bigint")), bare,
                          "doc_id bigint, chars bigint, print bigint, bare binary") \
        .join(repeated, "print").groupBy("bare").agg(
            F.count("*").alias("group_size"),
            F.max(F.struct("chars", (-F.col("doc_id")).alias("id"))).alias("best")) \
        .select(F.sha2("bare", 256).alias("text_sha256"), "group_size",
                (-F.col("best.id")).alias("keep_id"))
    return rows.join(compared, "text_sha256", "left").select(
        "doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(
            F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts, white space aside, among all documents."""
    return find_copies(spark.read.parquet(f"{folder}/documents.parquet"))
