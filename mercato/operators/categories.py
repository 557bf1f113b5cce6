"""Revenue rolled up a tree of the source category names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _beginnings(name: str, least_left: int) -> Column:
    """Each run of leading words of `name` that leaves at least so many words, with the word after it."""
    words = F.split(name, "_", -1)
    lengths = F.filter(F.sequence(F.lit(1), F.size(words)), lambda n: n <= F.size(words) - least_left)
    return F.transform(lengths, lambda n: F.struct(
        F.array_join(F.slice(words, 1, n), "_").alias("node"), n.alias("length"), F.get(words, n).alias("next")))


def category_tree_revenue(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and items of every category and of every group of categories that begin alike.

    Names are words between underscores; NULL is 'unknown'. A node is a name, or leading words after
    which names go on differently. Its parent is the longest other node that begins it. Returns
    node, parent (NULL at the top), level (from 1), categories (names at or below it), revenue and
    items_sold.

    Rows are summed by product, then by name; the tree is built from one row per name, by
    grouping the names' beginnings instead of comparing names with each other.
    """
    by_product = fact.groupBy("product_id").agg(F.sum("price").alias("revenue"), F.count("*").alias("items_sold"))
    names = (by_product.join(products.select("product_id", "product_category_name"), "product_id")
             .groupBy(F.coalesce("product_category_name", F.lit("unknown")).alias("name"))
             .agg(F.sum("revenue").alias("revenue"), F.sum("items_sold").alias("items_sold")))
    nodes = (names.select("revenue", "items_sold", F.inline(_beginnings("name", 0)))
             .groupBy("node").agg(
                 F.count("*").alias("categories"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
                 F.sum("items_sold").alias("items_sold"), F.max(F.col("next").isNull()).alias("is_name"),
                 (F.min("next") != F.max("next")).alias("forks"))
             .where("is_name OR forks"))
    above = (nodes.select(F.col("node").alias("below"), F.inline(_beginnings("node", 1)))
             .join(nodes.select("node"), "node")
             .groupBy("below").agg(F.max_by("node", "length").alias("parent"), F.count("*").alias("above")))
    return nodes.join(above, nodes.node == above.below, "left").select(
        "node", "parent", (F.coalesce("above", F.lit(0)) + 1).cast("int").alias("level"), "categories", "revenue", "items_sold")
