"""Prepares a text corpus for training: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, folder) and returns the documents that go on, with the columns they
came with; the source mix adds their training position, and the last stage returns what a trainer
reads, the token ids with that position. ``run`` writes every stage's result to the cluster's shared
folder and reads it back, so that a later stage never repeats an earlier one. Readers of a written
table sort by ``position``, as Spark doesn't keep the order of a table's files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm import curriculum, exact_dedup, piece_codec, quality_rules, similar_sets
from tabspark.llm.rows import tokenizer_path, written


def _key() -> Column:
    """Names a document to the operators by its doc_id. Rows without one are named by what they hold, by numbers
    from 2^62 on, so that they come last."""
    return F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text", "lang", "source"), 2) + F.lit(1 << 62))


def _without_rejected(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Drop the documents none of whose rows is kept. The verdicts' doc_id holds the key."""
    rejected = verdicts.groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept") \
        .select(F.col("doc_id").alias("rejected"))
    return docs.join(rejected, _key() == rejected["rejected"], "left_anti")


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop short and repetitive texts and robust outliers of their language and source. NULL and empty texts
    are short. Rows that share an id stay if one of them is good."""
    return _without_rejected(docs, quality_rules.judge_quality(docs.withColumn("doc_id", _key())))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of equal texts, also where rows repeat an id or have none. NULL equals empty."""
    digest = F.sha2(F.translate(F.coalesce("text", F.lit("")), exact_dedup.SPACE.decode(), ""), 256)
    found = written(exact_dedup.find_copies(docs).groupBy("doc_id", "text_sha256").agg(
        F.max("kept").alias("stays"), F.count("*").alias("rows")).where("not stays or rows > 1")
        .select(F.col("doc_id").alias("of"), "text_sha256", "stays"), "copies")

    def same(these: DataFrame) -> Column:
        return F.col("doc_id").eqNullSafe(these["of"]) & (digest == these["text_sha256"])

    # Of the rows of one document, the one with the longest text.
    stays = found.where("stays")
    repeated = docs.join(stays, same(stays), "left_semi").groupBy(digest.alias("digest")).agg(
        F.max_by(F.struct(*docs.columns), F.struct(F.length("text"), "text", "lang", "source")).alias("best")) \
        .select("best.*")
    return docs.join(found, same(found), "left_anti").unionByName(repeated)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group whose 5-word n-grams are at least 80 % the same. Documents without an
    id come last. Texts without words are like nothing. Rows that share an id stay or go together."""
    groups = similar_sets.group_similar(docs.withColumn("doc_id", _key()), width=5, percent=80)
    return _without_rejected(docs, groups.withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id"))))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents to meet the sources' targets, each with its training position, which replaces
    a column of that name. Texts without words are left out."""
    key = F.struct("doc_id", F.xxhash64("text", "lang", "source"))  # as ids may repeat
    docs = docs.drop("position")
    return curriculum.in_training_order(docs, curriculum.plan_mix(docs.withColumn("doc_id", key)), key)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, position and the token ids of every text, by position. A table that is read again
    has lost its order, so the texts are sorted here, before the costly encoding."""
    return piece_codec.encode_texts(
        docs.orderBy("position", "doc_id"), tokenizer_path("piece_bpe_32k.model"),
        more=("position",)).select("doc_id", "position", "ids")


STAGES = [
    ("quality rules", filter_quality),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
