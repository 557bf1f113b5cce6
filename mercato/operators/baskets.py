"""What is bought together in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.numeric import exact_round


def categories_bought_together(valid_fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Pairs of categories held by a common order, with the orders of each, of both, and their lift.

    Lift is how many times more orders hold both than would if the categories were bought
    independently. An order counts a category once, however many of its items are in it.
    """
    named = valid_fact.select("order_id", "product_id").distinct().join(dim_product.select("product_id", "category_english"), "product_id")
    orders = named.groupBy("order_id").agg(F.sort_array(F.collect_set("category_english")).alias("held"))
    pairs = F.expr("flatten(transform(held, (a, i) -> transform(slice(held, i + 2, size(held)), b -> struct(a AS a, b AS b))))")
    both = orders.select(F.explode(pairs).alias("pair")).groupBy(
        F.col("pair.a").alias("category_a"), F.col("pair.b").alias("category_b")).agg(F.count("*").alias("orders_both"))
    single = orders.select(F.explode("held").alias("category")).groupBy("category").agg(F.count("*").alias("orders"))
    total = F.broadcast(orders.agg(F.count("*").alias("all_orders")))
    return (both.join(single.toDF("category_a", "orders_a"), "category_a").join(single.toDF("category_b", "orders_b"), "category_b")
            .crossJoin(total)
            .select("category_a", "category_b", "orders_a", "orders_b", "orders_both",
                    exact_round(F.col("orders_both").cast("decimal(18,0)") * F.col("all_orders"),
                                F.col("orders_a").cast("decimal(18,0)") * F.col("orders_b"), 2).alias("lift")))
