"""Churn probability for the customer 360.

A customer churns when they place no completed order in the `horizon` days
after a reference date. The model is a logistic regression (Spark ML, fitted
on executors) over recency-frequency-monetary features plus tenure and the
premium flag:

1. Training: features as of `as_of - horizon`, label = no completed order
   in [as_of - horizon, as_of).
2. Scoring: the same features as of `as_of`; the score is the probability
   of no order in the next `horizon` days.

Features are per-customer aggregates, so the reseller account is one row like
everyone else, and the model itself is a handful of coefficients.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_date, day
from ..session import stored
from .customers import buyer_orders
from .versions import latest_version

HORIZON_DAYS = 90
FEATURES = ("recency_days", "log_orders", "log_spend", "tenure_days", "premium")


def churn_features(current: DataFrame, customer_versions: DataFrame, as_of) -> DataFrame:
    """Per-customer features from completed orders dated before `as_of`.

    The premium flag is that of the customer record in force on `as_of`, so a
    past date never sees what was learned later.
    """
    as_of = as_date(as_of)
    o = buyer_orders(current).where(day("order_date") < F.lit(as_of))
    g = o.groupBy("customer_id").agg(
        F.max(day("order_date")).alias("_last"), F.min(day("order_date")).alias("_first"),
        F.count("*").alias("orders"), F.sum("net_amount").alias("spend"))
    known = customer_versions.where(day("created_at") <= F.lit(as_of))
    flags = latest_version(known, "customer_id").select("customer_id", "is_premium")
    g = g.join(flags, "customer_id", "left")
    return g.select(
        "customer_id", "orders", F.col("spend").cast("decimal(18,2)").alias("spend"),
        F.datediff(F.lit(as_of), "_last").cast("double").alias("recency_days"),
        F.log1p(F.col("orders").cast("double")).alias("log_orders"),
        F.log1p(F.greatest(F.col("spend").cast("double"), F.lit(0.0))).alias("log_spend"),
        F.datediff(F.lit(as_of), "_first").cast("double").alias("tenure_days"),
        F.coalesce(F.col("is_premium").cast("double"), F.lit(0.0)).alias("premium"))


def churn_labels(current: DataFrame, customer_versions: DataFrame, cutoff, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Features at `cutoff` with label 1.0 when no completed order follows within `horizon` days."""
    cutoff = as_date(cutoff)
    feats = churn_features(current, customer_versions, cutoff)
    end = cutoff + dt.timedelta(days=horizon)
    later = (buyer_orders(current).where((day("order_date") >= F.lit(cutoff)) & (day("order_date") < F.lit(end)))
             .select("customer_id").distinct().withColumn("_active", F.lit(1)))
    return (feats.join(later, "customer_id", "left")
            .withColumn("label", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0)).drop("_active"))


def fit_churn_model(training: DataFrame, reg_param: float = 0.01):
    """The assembler of the feature vector and the model that reads it."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                            standardization=True, maxIter=50)
    return assembler, lr.fit(assembler.transform(training))


def churn_probability(current: DataFrame, customer_versions: DataFrame, as_of,
                      horizon: int = HORIZON_DAYS) -> DataFrame:
    """customer_id, churn_probability and the features behind it, for every buyer before `as_of`.

    Without any buyer to learn from, nobody is scored.
    """
    as_of = as_date(as_of)
    training = stored(churn_labels(current, customer_versions, as_of - dt.timedelta(days=horizon), horizon))
    features = churn_features(current, customer_versions, as_of)
    if training.isEmpty():
        return features.where("false").select("customer_id", F.lit(0.0).alias("churn_probability"),
                                              "recency_days", "orders", "spend")
    _, model = fit_churn_model(training)
    logit = sum((F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)),
                F.lit(float(model.intercept)))
    return features.select("customer_id", (1 / (1 + F.exp(-logit))).alias("churn_probability"),
                           "recency_days", "orders", "spend")
