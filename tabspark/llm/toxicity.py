"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

Every text is a set of hashed character n-grams (3 to 5 characters, lower case). For each n-gram
the ratio of its smoothed frequencies in toxic and in clean texts gives a log-count ratio. A
logistic regression is then trained on the n-grams that tell the classes apart best, each scaled
by its ratio, so rare but telling n-grams start with the weight they deserve.

Training reads at most ``sample_rows`` labelled texts, chosen by a hash of their ids; all else
that is collected is the model, of a fixed size. Scoring reads every whole text once, without a
shuffle.

Defined results: a NULL or empty text has no n-grams and gets the score of the intercept; labels
that are NULL, or repeated with different values, train nothing; with a single class, or without
labels, every score is that class's smoothed share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.rows import map_slices, texts

SIZES = (3, 4, 5)
BITS = 20
BLOCKS = 16


def ngrams(text: str) -> np.ndarray:
    """The hashed n-grams of a text, with repeats. The text is framed by spaces, so that n-grams
    know where its first and last word begin and end."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    chars = chars.astype(np.uint64)
    out, code = [], np.zeros(len(chars), np.uint64)
    for n in range(1, SIZES[-1] + 1):
        if len(chars) < n:
            break
        code = code[: len(chars) - n + 1] * np.uint64(0x100000001B3) + chars[n - 1:]
        if n in SIZES:
            mixed = (code + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            out.append((mixed >> np.uint64(64 - BITS)).astype(np.int64))
    return np.concatenate(out) if out else np.zeros(0, np.int64)


@dataclass
class Model:
    """Weights by hashed n-gram (0: not used) and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str) -> float:
        found = ngrams(text)
        found = np.unique(found[self.weights[found] != 0])
        return float(1 / (1 + np.exp(-(self.intercept + self.weights[found].sum()))))


def _class_counts(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Texts with each n-gram, by class: [clean, toxic], and the number of texts by class."""
    size = (1 << BITS) // BLOCKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n = np.zeros((2, 1 << BITS), np.int32), np.zeros(2, np.int64)
        for batch in batches:
            for text, label in zip(*(batch.column(c).to_pylist() for c in ("text", "label"))):
                counts[label][np.unique(ngrams(text))] += 1
                n[label] += 1
        if n.any():
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(range(BLOCKS), pa.int32()),
                "counts": [counts[:, b * size:(b + 1) * size].tobytes() for b in range(BLOCKS)],
                "clean": [int(n[0])] * BLOCKS, "toxic": [int(n[1])] * BLOCKS})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int32) for c in rows["counts"])
        return pd.DataFrame({"block": rows["block"][:1], "counts": [total.tobytes()],
                             "clean": [rows["clean"].sum()], "toxic": [rows["toxic"].sum()]})

    schema = "block int, counts binary, clean long, toxic long"
    blocks = sorted(sample.mapInArrow(count, schema).groupBy("block").applyInPandas(
        add, schema).collect())
    if not blocks:
        return np.zeros((2, 1 << BITS), np.int32), np.zeros(2, np.int64)
    return (np.hstack([np.frombuffer(b.counts, np.int32).reshape(2, size) for b in blocks]),
            np.array([blocks[0].clean, blocks[0].toxic]))


def _fit(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray,
         width: int, penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """Logistic regression with an L2 penalty, by accelerated gradient steps."""
    n = len(labels)
    squared = np.bincount(rows, values ** 2, n) + 1
    rate = 4 / (squared.max() + 4 * penalty)
    w = v = np.zeros(width + 1)
    for k in range(steps):
        margin = np.bincount(rows, values * v[columns], n) + v[-1]
        error = 1 / (1 + np.exp(-margin)) - labels
        slope = np.append(np.bincount(columns, values * error[rows], width), error.sum()) / n
        slope[:-1] += penalty * v[:-1]
        new = v - rate * slope
        w, v = new, new + k / (k + 3) * (new - w)
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic",
          sample_rows: int = 20_000, features: int = 2_000, penalty: float = 1e-5,
          steps: int = 1500) -> Model:
    """Fit the classifier on at most ``sample_rows`` labelled documents."""
    chosen = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.min(label_col).cast("int").alias("label"), F.max(label_col).alias("most")) \
        .where("label = most and label in (0, 1)").select("doc_id", "label") \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    # At most sample_rows ids and labels: small enough to send to every task.
    sample = texts(docs).join(F.broadcast(chosen), "doc_id")
    counts, n = _class_counts(sample)
    if not n.all():
        share = (n[1] + 1) / (n.sum() + 2)
        return Model(np.zeros(1 << BITS), float(np.log(share / (1 - share))))
    rates = (counts + 1) / (n[:, None] + 2)
    ratio = np.log(rates[1] / rates[0])
    # How far apart the classes are in an n-gram, in standard errors of the difference.
    pooled = (counts.sum(0) + 1) / (n.sum() + 2)
    gap = np.abs(rates[1] - rates[0]) / np.sqrt(pooled * (1 - pooled) + 1e-9)
    best = np.sort(np.argsort(-gap, kind="stable")[:features])
    place = np.full(1 << BITS, -1, np.int32)
    place[best] = np.arange(len(best))

    def present(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [np.unique(place[ngrams(t)]) for t in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_pydict({
            "label": batch.column("label"),
            "features": pa.array([f[f >= 0].astype("<i4").tobytes() for f in found])})

    table = map_slices(sample, present, "label int, features binary").toArrow()
    found = [np.frombuffer(b, "<i4") for b in table.column("features").to_pylist()]
    rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
    columns = np.concatenate(found)
    scale = ratio[best]
    w, intercept = _fit(rows, columns, scale[columns], table.column("label").to_numpy(),
                        len(best), penalty, steps)
    weights = np.zeros(1 << BITS)
    weights[best] = w * scale
    return Model(weights, intercept)


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and the toxicity score, from 0 to 1, of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = [shared.value.score(t) for t in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                          ["doc_id", "score"])

    return map_slices(texts(docs), score, "doc_id bigint, score double")


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document. A third of the labels, by checksum of the id, is held out
    from training, so that accuracy can be measured on it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    return score_texts(docs, train(docs, labels)).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
