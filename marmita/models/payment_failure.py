"""Predict payment failure probability using logistic regression on method, currency, hour and amount."""

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, hour, isnull, log1p, when

from marmita.functions.numbers import finite
from marmita.lake import Lake
from marmita.models.training import category, fit_and_save, is_before, with_features
from marmita.plans.orders import get_dated_payments
from marmita.workspace import materialize

log = logging.getLogger(__name__)

MODEL_NAME = "payment_failure"
# Pending payments have no label yet, so they are excluded from training and evaluation.
SETTLED_STATUSES = ("Completed", "Refunded", "Failed")

_FEATURE_COLUMNS = ["method", "currency", "daypart", "log_amount", "lacks_amount"]
_HOURS_PER_DAYPART = 6


def build_payment_features(payments: DataFrame) -> DataFrame:
    """Return deduplicated dated payments with the model features and a ``failed`` label (null unless settled)."""
    status = col("status")
    features = get_dated_payments(payments).select(
        "uuid",
        "paid_at",
        when(status.isin(list(SETTLED_STATUSES)), status == "Failed").alias("failed"),
        category("payment_method").alias("method"),
        category("currency").alias("currency"),
        floor(hour("paid_at") / _HOURS_PER_DAYPART).cast("string").alias("daypart"),
        F.round(log1p(F.abs(finite("amount"))), 1).alias("log_amount"),
        isnull(finite("amount")).alias("lacks_amount"),
    )
    return features.distinct()


def train(settled: DataFrame, lake: Lake) -> None:
    """Fit and save a model on the settled payments from :func:`build_payment_features`."""
    # Aggregate identical examples into weighted rows so each optimizer iteration scans a small table.
    aggregated = materialize(
        settled.groupBy(
            *_FEATURE_COLUMNS, col("failed").cast("double").alias("label")
        ).count(),
        "cells",
    )
    if aggregated.isEmpty():
        raise ValueError("There is no settled payment to learn from")
    regression = LogisticRegression(
        family="binomial", weightCol="count", regParam=0.003, maxIter=30, tol=1e-4
    )
    fit_and_save(
        regression, with_features(aggregated, _FEATURE_COLUMNS), lake.model(MODEL_NAME)
    )


def score(payments: DataFrame, lake: Lake) -> DataFrame:
    """Add ``failure_probability`` to the output of :func:`build_payment_features` using the saved model."""
    predictions = LogisticRegressionModel.load(lake.model(MODEL_NAME)).transform(
        with_features(payments, _FEATURE_COLUMNS)
    )
    return predictions.select(
        *payments.columns,
        vector_to_array("probability")[1].alias("failure_probability")
    )


def backtest(
    payments: DataFrame, lake: Lake, cutoff: datetime
) -> tuple[DataFrame, float]:
    """Train on settled payments before ``cutoff``, and return the scores and ROC AUC for the later ones."""
    settled = build_payment_features(payments).dropna(subset="failed")
    is_train = is_before("paid_at", cutoff)
    train(settled.filter(is_train), lake)
    scored = score(settled.filter(~is_train), lake).select(
        "uuid", "failed", "failure_probability"
    )

    label_counts = scored.groupBy(
        "failure_probability", col("failed").cast("double").alias("label")
    ).count()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="failure_probability", weightCol="count"
    )
    area_under_roc = evaluator.evaluate(label_counts)
    log.info("Area under the ROC curve: %.3f", area_under_roc)
    return scored, area_under_roc
