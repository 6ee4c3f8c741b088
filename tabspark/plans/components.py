"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.plans.base import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, root) for every node that ``links`` (columns a, b) connects to a smaller one; ``root`` is the
    smallest node of its component. NULLs and links of a node to itself count for nothing.

    In every step a node hands its larger neighbours, then its smaller ones, to the smallest node it knows, so a
    chain of any length closes in a number of steps that grows with its logarithm."""
    [links] = scratch.cut(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = around.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        upward = around.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("to").alias("b")) \
            .distinct()
        smallest = upward.groupBy("a").agg(F.min("b").alias("to"))
        [links] = scratch.cut(
            upward.join(smallest, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))
            .unionByName(smallest.select("a", F.col("to").alias("b"))).where("a != b").distinct())
