"""Quality rules: word statistics and robust multivariate outliers per language and source.

Two steps decide whether a document is kept. Fixed base rules reject texts that are too short or
that mostly repeat themselves. The rest is judged by a minimum-covariance-determinant (MCD)
estimate: in each group of one language and source, the half of the documents that lies closest
together gives a mean and a covariance that junk can't pull away. All documents near it, by
Mahalanobis distance, then give the final ones, so that the tails of regular texts count as well,
and documents whose transformed statistics lie far from these are rejected.

Near copies of one text, however many, would be the densest half of a small group and make all other
texts outliers. So texts with the same smallest shingle hash, which near copies share more often the
more alike they are, count as one text in the estimates. All are judged.

The estimate runs as Spark aggregations. A concentration step bins every document's distance,
sums counts and moments per bin, and takes the nearest bins that hold half of the group, so no
group is ever gathered in one task, however large it is.

Defined results: a NULL text has no words and fails the base rules; NULL languages and sources
form groups of their own; documents of a group with fewer than ``min_group`` different texts are
judged by the estimate of their language, or, where that has too few as well, of all documents. Only
a corpus that is smaller as a whole keeps what the base rules keep. Repeated rows count, and are
judged, one by one.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabspark.llm.rows import map_slices, texts, utf8, written
from tabspark.llm.similar_sets import shingle_hashes

SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
EVERYTHING = "[]"
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SCHEMA = ("doc_id bigint, lang string, source string, n_words bigint, word_chars bigint, "
           "n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_lines bigint, sketch bigint")


def _features() -> list[tuple[Column, float]]:
    """The judged vector. Each entry: its value and its ridge, whose square is added to the
    variance. It keeps the covariance regular where most texts have, say, no symbols at all, and is
    so small that the group's own scatter sets the scale of what varies."""
    n = F.col("n_words").cast("double")
    return [
        (F.log(n), 0.1),
        (F.log(F.col("word_chars") / n), 0.02),
        (F.asinh(10 * F.col("n_symbols") / n), 0.1),
        (F.sqrt(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))), 0.1),
        (F.sqrt(F.col("n_repeat_words") / n), 0.1),
    ]


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """How many words lie in a ``width``-word window that occurs twice or more in the text."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    codes = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    window = ids[:n].copy()
    for k in range(1, width):
        # Renumbered after each word, so that the pair of numbers always fits and is exact.
        window = np.unique(window, return_inverse=True)[1] * len(codes) + ids[k:k + n]
    order = np.argsort(window, kind="stable")
    same = window[order][1:] == window[order][:-1]
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[k:k + n] |= twice
    return int(covered.sum())


def text_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """n_words, n_symbols, n_dup_lines, n_repeat_words and lines with a word, of a UTF-8 text."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    return (len(words), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_window_words(words), len(lines))


def word_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source, the word statistics of every whole text, and its smallest shingle hash."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc_id, text, lang, source = batch.columns
        raw = utf8(text)
        cols = list(zip(*map(text_statistics, raw))) or [()] * 5
        spaces = [len(x) - len(x.translate(None, SPACE)) for x in raw]
        chars = pc.subtract(pc.utf8_length(text).cast(pa.int64()), pa.array(spaces, pa.int64()))
        n, symbols, dups, repeats, lines = (pa.array(c, pa.int64()) for c in cols)
        sketch = pa.array([int(shingle_hashes(x, 4).min(initial=2 ** 64 - 1) >> 1) for x in raw], pa.int64())
        return pa.RecordBatch.from_arrays(
            [doc_id, lang, source, n, chars, symbols, dups, repeats, lines, sketch],
            ["doc_id", "lang", "source", *STATS, "n_lines", "sketch"])

    return map_slices(texts(docs, "doc_id", "text", "lang", "source"), count, _SCHEMA)


def chi_square(x: float, k: int) -> float:
    """The chi-square distribution function with ``k`` degrees of freedom."""
    half, a = x / 2, k % 2 / 2 or 1.0
    total = math.erf(math.sqrt(half)) if k % 2 else 1 - math.exp(-half)
    while a < k / 2:
        total -= half ** a * math.exp(-half) / math.gamma(a + 1)
        a += 1
    return total


def chi_square_quantile(share: float, k: int) -> float:
    low, high = 0.0, 100.0 + 10 * k
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, k) < share else (low, middle)
    return high


def consistency(share: float, k: int) -> float:
    """What the covariance of the nearest ``share`` of normal data falls short of the whole's."""
    return share / chi_square(chi_square_quantile(share, k), k + 2) if share < 1 else 1.0


def _moments(x: list[str]) -> list[Column]:
    sums = [F.sum(a).alias(f"s_{a}") for a in x]
    return [F.count("*").alias("n"), *sums,
            *(F.sum(F.col(a) * F.col(b)).alias(f"s_{a}{b}")
              for i, a in enumerate(x) for b in x[: i + 1])]


def _estimate(bins: pd.DataFrame, x: list[str], ridges: list[float], share: float,
              scale: float) -> dict:
    """Mean and whitening matrix of the nearest bins that hold ``share`` of a group, with the
    covariance multiplied by ``scale``."""
    bins = bins.sort_values("bin")
    n = bins["n"].to_numpy(float)
    upto = int(np.searchsorted(np.cumsum(n), share * n.sum() - 1e-9)) + 1
    near = bins.iloc[:upto].drop(columns=["grp", "start", "bin"]).sum()
    k = len(x)
    mean = np.array([near[f"s_{a}"] for a in x]) / near["n"]
    cov = np.zeros((k, k))
    for i, a in enumerate(x):
        for j, b in enumerate(x[: i + 1]):
            cov[i, j] = cov[j, i] = near[f"s_{a}{b}"] / near["n"] - mean[i] * mean[j]
    cov = scale * cov + np.diag(np.square(ridges))
    white = np.linalg.inv(np.linalg.cholesky(cov))
    return {"mean": mean.tolist(), "white": white[np.tril_indices(k)].tolist(),
            "log_det": float(np.linalg.slogdet(cov)[1]), "n_group": int(n.sum())}


def _distance(x: list[str]) -> Column:
    """Squared Mahalanobis distance from the columns ``mean`` and ``white`` (lower triangle)."""
    total, at = F.lit(0.0), 0
    for i in range(len(x)):
        row = F.lit(0.0)
        for j in range(i + 1):
            row = row + F.col("white")[at] * (F.col(x[j]) - F.col("mean")[j])
            at += 1
        total = total + F.pow(row, F.lit(2.0))
    return total


def estimate_pools(judged: DataFrame, min_group: int) -> DataFrame:
    """Per ``grp``: ``pool``, whose estimate judges it, and ``feeds``, the pools it is part of.

    A pool is the group itself, its language or everything; the last two exist only where a group
    needs them."""
    language = Window.partitionBy("lang_grp")
    sizes = judged.groupBy("grp", "lang_grp").agg(F.count("*").alias("n")) \
        .withColumn("pool", F.when(F.col("n") >= min_group, F.col("grp")).when(
            F.sum("n").over(language) >= min_group, F.col("lang_grp")).otherwise(EVERYTHING)) \
        .withColumn("lends", F.max(F.col("pool") == F.col("lang_grp")).over(language))
    everything = sizes.agg(F.max(F.col("pool") == EVERYTHING).alias("all_lend"))
    return written(sizes.crossJoin(everything).select("grp", "pool", F.array_compact(F.array(
        F.when(F.col("pool") == F.col("grp"), F.col("grp")), F.when(F.col("lends"), F.col("lang_grp")),
        F.when(F.col("all_lend"), F.lit(EVERYTHING)))).alias("feeds")), "pools")


def mcd_estimates(vectors: DataFrame, x: list[str], ridges: list[float], share: float = 0.5,
                  steps: int = 5, near: float = 0.975) -> DataFrame:
    """Per ``grp``: the MCD mean and whitening matrix of the columns ``x``.

    Two fixed starts, all documents and those nearest to the binned coordinate medians, are
    improved by ``steps`` concentration steps each; the smaller determinant wins. Distances are
    binned in steps of 2 % of their size, so the half may be larger by the last bin. Two more steps
    estimate from all documents within the ``near`` quantile of normal data.
    """
    schema = ("grp string, start int, mean array<double>, white array<double>, "
              "log_det double, n_group bigint")

    def solve(key: tuple, bins: pd.DataFrame) -> pd.DataFrame:
        part = 1.0 if bins["bin"].max() == 0 else share
        return pd.DataFrame([{"grp": key[0], "start": key[1], **_estimate(
            bins, x, ridges, part, consistency(part, len(x)))}])

    def solve_near(key: tuple, sums: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([{"grp": key[0], "start": 0, **_estimate(
            sums, x, ridges, 1.0, consistency(near, len(x))), "n_group": key[1]}])

    def refit(binned: DataFrame, step: int) -> DataFrame:
        sums = binned.groupBy("grp", "start", "bin").agg(*_moments(x))
        return written(sums.groupBy("grp", "start").applyInPandas(solve, schema), f"mcd-{step}")

    # Start 1 measures from each coordinate's median in units of the ridges.
    medians = written(vectors.groupBy("grp").agg(*(
        F.percentile_approx(F.round(F.col(a), 2), 0.5, 1000).alias(f"m_{a}") for a in x)), "medians")
    centred = vectors.join(medians, "grp")
    gap = sum((F.pow((F.col(a) - F.col(f"m_{a}")) / F.lit(f), F.lit(2.0))
               for a, f in zip(x, ridges)), F.lit(0.0))
    near_bin = (F.floor(F.log(gap + F.lit(1e-6)) / math.log(1.02)) + 1000).cast("int")
    estimate = refit(vectors.withColumn("start", F.lit(0)).withColumn("bin", F.lit(0)).unionByName(
        centred.select(*vectors.columns, F.lit(1).alias("start"), near_bin.alias("bin"))), 0)
    for step in range(1, steps + 1):
        far = F.floor(F.log(_distance(x) + F.lit(1e-6)) / math.log(1.02)) + 1000
        estimate = refit(vectors.join(estimate, "grp").withColumn("bin", far.cast("int")), step)
    best = estimate.groupBy("grp").agg(F.min_by(
        F.struct("mean", "white", "n_group"), F.struct("log_det", "start")).alias("e")
    ).select("grp", "e.*")
    limit = chi_square_quantile(near, len(x))
    for step in range(2):
        sums = vectors.join(best, "grp").where(_distance(x) <= limit) \
            .groupBy("grp", "n_group").agg(*_moments(x)) \
            .withColumns({"start": F.lit(0), "bin": F.lit(0)})
        best = written(sums.groupBy("grp", "n_group").applyInPandas(solve_near, schema),
                       f"near-{step}").select("grp", "mean", "white", "n_group")
    return best


def judge_quality(docs: DataFrame, cutoff: float = 16.75, share: float = 0.5,
                  min_group: int = 100, steps: int = 3) -> DataFrame:
    """One row per document: its statistics, ``base_failed``, ``distance`` and ``kept``.

    ``cutoff`` is the squared robust distance beyond which a document is an outlier, by default
    the 0.995 quantile of the chi-square distribution with five degrees of freedom.
    """
    feats = _features()
    x = [f"x{i}" for i in range(len(feats))]
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = word_statistics(docs).withColumn("base_failed", failed)
    vectors = written(stats.select(
        "doc_id", *STATS, "base_failed", "sketch", F.to_json(F.struct("lang", "source")).alias("grp"),
        F.to_json(F.array("lang")).alias("lang_grp"),
        *(F.when(~F.col("base_failed"), c).alias(a) for a, (c, _) in zip(x, feats))),
        "word-statistics")
    judged = written(vectors.where(~F.col("base_failed")).groupBy("grp", "lang_grp", "sketch").agg(
        F.min(F.struct(*x)).alias("x")).select("grp", "lang_grp", "x.*"), "different-texts")
    pools = estimate_pools(judged, min_group)
    estimates = mcd_estimates(
        judged.join(pools, "grp").select(F.explode("feeds").alias("grp"), *x), x,
        [f for _, f in feats], share, steps).where(F.col("n_group") >= min_group)
    scored = vectors.join(pools.select("grp", "pool").join(
        estimates.withColumnRenamed("grp", "pool"), "pool"), "grp", "left") \
        .withColumn("distance", _distance(x))
    return scored.select(
        "doc_id", *STATS, "base_failed",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)).alias("kept"),
        "distance")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and the quality verdict of every document in ``documents``."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
