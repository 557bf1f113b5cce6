"""The day on which an order will arrive, learned from past deliveries.

The expected number of days starts with the median of all past deliveries. Then each trait of an
order that is known at its purchase (how long the estimate allows, where the customer lives)
corrects what the ones before leave over, by the median of the remaining errors. Medians keep the
error in days small, because a few very late orders do not move them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.checkpoints import reliable_checkpoint

#: Traits in the order in which they correct the expectation; the first holds all orders.
TRAITS = ((), ("allowed",), ("state",))
#: A trait seen this often counts half of its correction, rarer ones less.
HALF_WEIGHT = 30


def order_traits(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per order that has a purchase time: its dates and what is known of it at purchase."""
    orders = headers.where("order_purchase_timestamp IS NOT NULL").dropDuplicates(["order_id"]).select(
        "order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("bought"),
        F.to_date("order_delivered_customer_date").alias("delivered_date"),
        F.to_date("order_estimated_delivery_date").alias("estimated_delivery_date"))
    return (orders.join(customers.dropDuplicates(["customer_id"]).select("customer_id", "customer_state"), "customer_id", "left")
            .select("order_id", "bought", "delivered_date", "estimated_delivery_date",
                    F.coalesce(F.floor(F.datediff("estimated_delivery_date", "bought") / 3), F.lit(-1)).alias("allowed"),
                    F.coalesce(F.upper(F.trim("customer_state")), F.lit("")).alias("state")))


def predict_arrival(orders: DataFrame, since: str) -> DataFrame:
    """Predicted delivery dates of the orders (`order_traits`) bought on or after the day `since`.

    Learns from orders delivered before `since`. Returns order_id, delivered_date,
    estimated_delivery_date and predicted_date, which is never before the purchase. Without any
    past delivery, the estimate is the prediction, or else the purchase date.
    """
    orders = reliable_checkpoint(orders)
    cut = F.lit(since).cast("date")
    past = orders.where(F.col("delivered_date") < cut).withColumn("expected", F.lit(0.0))
    new = orders.where(F.col("bought") >= cut).withColumn("expected", F.lit(0.0))
    for trait in TRAITS:
        # errors are rounded, so that a median counts few different values however many orders there are
        error = F.round(F.datediff("delivered_date", "bought") - F.col("expected"), 1)
        weight = F.count("*") / (F.count("*") + HALF_WEIGHT) if trait else F.lit(1.0)
        corrections = reliable_checkpoint(past.groupBy(*trait).agg((F.median(error) * weight).alias("correction")))

        def corrected(df: DataFrame) -> DataFrame:
            joined = df.join(corrections, list(trait), "left") if trait else df.crossJoin(F.broadcast(corrections))
            # a trait never seen corrects nothing; only without any past delivery is the expectation unknown
            change = F.coalesce("correction", F.lit(0.0)) if trait else F.col("correction")
            return joined.withColumn("expected", F.col("expected") + change).drop("correction")
        past, new = corrected(past), corrected(new)
    arrival = F.coalesce(F.date_add("bought", F.round("expected").cast("int")), "estimated_delivery_date", "bought")
    return new.select("order_id", "delivered_date", "estimated_delivery_date", F.greatest(arrival, "bought").alias("predicted_date"))


def arrival_error(predictions: DataFrame) -> DataFrame:
    """Mean distance in days between prediction and delivery, and between estimate and delivery, in one row.

    Counts orders with a delivered and an estimated date.
    """
    def distance(column: str):
        return F.avg(F.abs(F.datediff(column, "delivered_date")))
    return (predictions.where("delivered_date IS NOT NULL AND estimated_delivery_date IS NOT NULL")
            .agg(F.count("*").alias("orders"), distance("predicted_date").alias("prediction_error"),
                 distance("estimated_delivery_date").alias("estimate_error")))
