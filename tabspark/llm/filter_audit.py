"""Audit of a chain of text filters: what every order of the filters removes, part by part.

Five filters judge each document: A under 200 words, B under half of the words distinct, C over 2 % of
the characters capital letters, D markup symbols, E a repeat of an earlier document. Documents are counted
once by part and by which filters they fail, which gives each part a tensor of 2 x 2 x 2 x 2 x 2 counts.
All 120 orders of the filters are then read off the tensors alone: a step is a contraction that selects
pass, fail or all along each axis. No order touches the documents again.

Defined results: a NULL text counts as empty, a NULL source is the part ''. Rows that repeat an id and text
don't fail E for each other, and a row without an id neither fails E nor makes others fail it. Labels may be
missing, repeated or NULL; a document has a label's mark if one of its rows says 1.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.rows import map_slices, texts, written

FILTERS = "ABCDE"
MEASURES = ("documents", "good", "toxic")
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
ORDERS = ["".join(p) for p in permutations(FILTERS)]


def failed_alone(text: Column) -> list[Column]:
    """Whether a text fails A, B, C and D, which need no other document."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return [F.size(words) < 200,
            100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
            text.rlike("[#$%&*|]")]


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, cell (the failed filters as bits, A the highest) and the three measures."""
    marks = [F.when(failed, F.lit(1 << 4 - k)).otherwise(F.lit(0))
             for k, failed in enumerate(failed_alone(F.col("text")))]
    judged = written(texts(docs, "doc_id", "text", F.coalesce("source", F.lit("")).alias("part")).select(
        "doc_id", "part", sum(marks[1:], marks[0]).alias("cell"),
        F.unhex(F.sha2("text", 256)).alias("digest")), "judged")
    # Joined by id, not by text, so that a text with very many copies makes no large group.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null") \
        .withColumn("is_first", F.lit(True))
    labelled = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"),
        F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    repeats = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return judged.join(first, ["doc_id", "digest"], "left").join(labelled, "doc_id", "left") \
        .groupBy("part", (F.col("cell") + repeats.cast("int")).alias("cell")) \
        .agg(F.count("*").alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
             F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))


def contract(tensors: np.ndarray, selections: list[list[tuple[int, int]]]) -> np.ndarray:
    """For each part, measure and selection, the sum of the cells that the selection's five axis choices
    leave. ``tensors`` has the axes part, measure and one per filter."""
    axes = np.array(selections, np.int64).transpose(1, 0, 2)
    return np.einsum("pmabcde,sa,sb,sc,sd,se->pms", tensors, *axes, optimize=True)


def _steps(fill: tuple[tuple[int, int], ...]) -> list[list[tuple[int, int]]]:
    """Axis choices of every step of every order, given those of earlier, this and later filters."""
    earlier, this, later = fill
    return [[earlier if order.index(f) < k else this if order[k] == f else later for f in FILTERS]
            for order in ORDERS for k in range(len(FILTERS))]


def audit(tensors: np.ndarray) -> dict[str, np.ndarray]:
    """Each column of the report, as an array of parts x orders x steps."""
    def count(*fill: tuple[int, int]) -> np.ndarray:
        found = contract(tensors, _steps(fill))
        return found.reshape(*found.shape[:2], len(ORDERS), len(FILTERS))

    removed, failing = count(PASS, FAIL, ALL), count(ALL, FAIL, ALL)[:, 0]
    filters = np.array([[FILTERS.index(f) for f in order] for order in ORDERS])
    shapley = np.stack([removed[:, 0][:, filters == f].sum(1) for f in range(len(FILTERS))], 1)
    return {"kept": count(PASS, PASS, ALL)[:, 0], "removed": removed[:, 0],
            "redundant": failing - removed[:, 0], "unique_fails": count(PASS, FAIL, PASS)[:, 0],
            "good_lost": removed[:, 1], "toxic_lost": removed[:, 2], "shapley": shapley[:, filters]}


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step: the documents kept after the step, removed by it,
    failing its filter but removed before, and failing no other filter; the good and toxic documents it
    removes; and what its filter removes over all orders."""
    cells = failure_counts(docs, labels).groupBy("part").agg(
        F.collect_list(F.struct("cell", *MEASURES)).alias("cells"))  # at most 32

    def report(batch: pa.RecordBatch) -> pa.RecordBatch:
        tensors = np.zeros((batch.num_rows, len(MEASURES), 2 ** len(FILTERS)), np.int64)
        for tensor, found in zip(tensors, batch.column("cells").to_pylist()):
            for c in found:
                tensor[:, c["cell"]] = [c[m] for m in MEASURES]
        columns = audit(tensors.reshape(-1, len(MEASURES), *[2] * len(FILTERS)))
        rows = np.arange(batch.num_rows * len(ORDERS) * len(FILTERS))
        return pa.RecordBatch.from_pydict({
            "part": batch.column("part").take(pa.array(rows // (len(ORDERS) * len(FILTERS)))),
            "filter_order": pa.array(ORDERS).take(pa.array(rows // len(FILTERS) % len(ORDERS))),
            "step": pa.array(rows % len(FILTERS) + 1, pa.int32()),
            **{name: pa.array(values.reshape(-1)) for name, values in columns.items()}})

    return map_slices(cells, report, "part string, filter_order string, step int, kept bigint, "
                      "removed bigint, redundant bigint, unique_fails bigint, good_lost bigint, "
                      "toxic_lost bigint, shapley bigint", rows=32)


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the filters over all documents, by source."""
    return audit_filters(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/labels.parquet"))
