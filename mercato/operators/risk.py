"""Late-delivery risk: a logistic regression learned from delivered orders' late flags,
used to score orders that have not been delivered yet.

Features are known when an order is placed: the promised lead time, basket size and
number of sellers, price and freight, the purchase month and weekday, the customer's
and the seller's state (late rates differ by state) and whether both are the same. Orders are reduced to one row each before training, and
training and scoring are Spark ML stages distributed over the orders.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.checkpoints import reliable_checkpoint
from mercato.functions.columns import EXCLUDED_STATUSES
from mercato.plans.store import new_work_dir


NUMERIC = ("lead_days", "items", "sellers", "log_price", "log_freight", "freight_ratio", "purchase_month",
           "purchase_weekday", "same_state")
CATEGORICAL = ("state", "seller_state")


def _norm_state(col):
    return F.coalesce(F.upper(F.trim(col)), F.lit(""))


def order_features(fact: DataFrame, customers: DataFrame, sellers_dim: DataFrame) -> DataFrame:
    """One row per order with its features, label (is_late as 0/1, NULL when not
    delivered) and the columns needed to pick training and scoring rows.

    Items are reduced per (order, seller) before the seller's state is attached, then
    per order; states are compared after trimming and upper-casing."""
    order_cols = ["order_id", "customer_id", "order_status", "date_key", "estimated_delivery_date",
                  "delivered_date", "is_late"]
    per_seller = (fact.groupBy(*order_cols, "seller_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("p"), F.sum("freight_value").alias("f"))
                  .join(sellers_dim.select("seller_id", _norm_state(F.col("state")).alias("ss")), "seller_id", "left"))
    orders = (per_seller.groupBy(*order_cols)
              .agg(F.sum("n").alias("items"),
                   F.count(F.lit(1)).alias("sellers"),
                   F.coalesce(F.sum("p"), F.lit(0)).cast("double").alias("price"),
                   F.coalesce(F.sum("f"), F.lit(0)).cast("double").alias("freight"),
                   F.coalesce(F.max("ss"), F.lit("")).alias("seller_state")))
    states = customers.select("customer_id", _norm_state(F.col("state")).alias("state"))
    return (orders.join(states, "customer_id", "left")
            .select("order_id", "order_status", "date_key", "estimated_delivery_date", "delivered_date",
                    F.coalesce("state", F.lit("")).alias("state"), "seller_state",
                    F.coalesce(F.datediff("estimated_delivery_date", "date_key"), F.lit(0)).cast("double")
                    .alias("lead_days"),
                    F.col("items").cast("double").alias("items"),
                    F.col("sellers").cast("double").alias("sellers"),
                    F.log1p(F.greatest("price", F.lit(0.0))).alias("log_price"),
                    F.log1p(F.greatest("freight", F.lit(0.0))).alias("log_freight"),
                    (F.col("freight") / F.greatest(F.col("price"), F.lit(1.0))).alias("freight_ratio"),
                    F.coalesce(F.month("date_key"), F.lit(0)).cast("double").alias("purchase_month"),
                    F.coalesce(F.weekday("date_key"), F.lit(0)).cast("double").alias("purchase_weekday"),
                    (F.coalesce(F.col("state"), F.lit("")) == F.col("seller_state")).cast("double").alias("same_state"),
                    F.col("is_late").cast("double").alias("label")))


def risk_pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    """Indexing, one-hot encoding, feature assembly and logistic regression."""
    return Pipeline(stages=[
        StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_idx" for c in CATEGORICAL],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC, *[f"{c}_vec" for c in CATEGORICAL]], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           maxIter=max_iter, standardization=True),
    ])


def train_late_risk(features: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit the risk pipeline on orders with a known late flag.

    The model is stored and loaded again: a freshly fitted one holds its training summary,
    and with it the session, which tasks cannot receive.
    """
    path = new_work_dir(features.sparkSession, "late-risk-model")
    risk_pipeline(reg_param).fit(features.where(F.col("label").isNotNull())).save(path)
    return PipelineModel.load(path)


def late_probability(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add `late_risk`, the modelled probability of a late delivery."""
    return (model.transform(features)
            .withColumn("late_risk", vector_to_array("probability")[1]))


def late_delivery_risk(fact: DataFrame, customers: DataFrame, sellers_dim: DataFrame) -> DataFrame:
    """Train on every delivered order; score the valid orders not yet delivered.

    Output: order_id, order_status, purchase date, estimated delivery date and
    late_risk, the modelled probability of arriving after the estimate.
    """
    features = reliable_checkpoint(order_features(fact, customers, sellers_dim))
    model = train_late_risk(features)
    pending = features.where(F.col("delivered_date").isNull() & F.col("order_status").isNotNull()
                             & ~F.col("order_status").isin(*EXCLUDED_STATUSES))
    return (late_probability(model, pending)
            .select("order_id", "order_status", F.col("date_key").alias("purchase_date"),
                    "estimated_delivery_date", "late_risk"))


def held_out_auc(fact: DataFrame, customers: DataFrame, sellers_dim: DataFrame,
                 split_date: str) -> tuple[float, int, int]:
    """Train on orders purchased before `split_date`, measure the area under the ROC
    curve on delivered orders purchased from it on. Returns (auc, train rows, test rows)."""
    features = reliable_checkpoint(order_features(fact, customers, sellers_dim).where(F.col("label").isNotNull()))
    cut = F.lit(split_date).cast("date")
    train = features.where(F.col("date_key") < cut)
    test = features.where(F.col("date_key") >= cut)
    model = train_late_risk(train)
    scored = late_probability(model, test)
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_risk", labelCol="label",
                                        metricName="areaUnderROC").evaluate(scored)
    return float(auc), train.count(), test.count()
