"""Import of a nested menu file into numbered categories and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabspark.schemas import MENU_IMPORT


def read_menu(spark: SparkSession, path: str) -> DataFrame:
    """Read a nested menu (category, position, products[{name, price}]) with
    its schema; Parquet and JSON lines are accepted."""
    if path.endswith(".json") or path.endswith(".jsonl"):
        return spark.read.schema(MENU_IMPORT).json(path)
    return spark.read.schema(MENU_IMPORT).parquet(path)


def import_menu(menu: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(categories, products, set_aside).

    Categories are numbered 1, 2, ... in position order, a repeated category
    text staying separate and an empty list still taking its number. Products
    are numbered 1, 2, ... by category position, then place in the list; a
    product without a price is set aside unnumbered. Names are kept exactly.
    Numbering uses a running count over the (small) list of categories and a
    window per category, so products are never gathered into one task.
    """
    cats = menu.dropDuplicates().withColumn(
        "category_id", F.row_number().over(Window.orderBy("position")).cast("bigint"))
    entries = cats.select("category_id", F.col("category").alias("category_name"),
                          F.posexplode("products").alias("place", "p"))
    priced = entries.filter(F.col("p.price").isNotNull())
    set_aside = entries.filter(F.col("p.price").isNull()).select(
        "category_id", "category_name", F.col("place").cast("bigint").alias("place"),
        F.col("p.name").alias("product_name"))
    counts = priced.groupBy("category_id").agg(F.count(F.lit(1)).alias("_n"))
    offsets = (cats.select("category_id").join(counts, "category_id", "left")
               .withColumn("_offset", F.coalesce(F.sum("_n").over(
                   Window.orderBy("category_id").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0))))
    ranked = priced.withColumn("_rank", F.row_number().over(
        Window.partitionBy("category_id").orderBy("place")))
    products = ranked.join(offsets.select("category_id", "_offset"), "category_id").select(
        "category_id", "category_name", (F.col("_offset") + F.col("_rank")).cast("bigint")
        .alias("product_id"), F.col("p.name").alias("product_name"),
        F.col("p.price").alias("price"))
    categories = cats.select(F.col("category_id").alias("id"),
                             F.col("category").alias("category_name"))
    return categories, products, set_aside
