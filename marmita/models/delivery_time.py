"""Predict delivery time from features available when an order is placed.

The model is a ridge regression on log-transformed minutes, so predictions are positive. Durations are
clipped during training so that outliers, such as orders closed days late, do not bias predictions
upward.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    hour,
    least,
    lit,
    percentile_approx,
    weekday,
)

from marmita.lake import Lake
from marmita.models.training import category, fit_and_save, is_before, with_features
from marmita.operators.joins import lookup_all
from marmita.plans.deliveries import LICENCE, compute_delivery_minutes
from marmita.plans.orders import prepare_dimension, get_dated_orders, deduplicate_orders
from marmita.sources.tables import Tables
from marmita.workspace import materialize

log = logging.getLogger(__name__)

MODEL_NAME = "delivery_time"

_FEATURE_COLUMNS = ["hour", "weekday", "cuisine", "vehicle"]
_CLIP_QUANTILES = (0.02, 0.98)


@dataclass(frozen=True)
class MedianErrors:
    """Median absolute errors in minutes for the model and a baseline that always predicts the training median."""

    model: float | None
    baseline: float | None


def build_order_features(
    orders: DataFrame, restaurants: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Return one row per dated order with ``ordered_at`` and the model features. Unmatched dimensions yield nulls."""
    dimensions = {
        "restaurant_cnpj": prepare_dimension(
            restaurants, "cnpj", "restaurant_cnpj", "cuisine_type"
        ),
        LICENCE: prepare_dimension(drivers, "license_number", LICENCE, "vehicle_type"),
    }
    dated_orders = get_dated_orders(orders).select(
        "order_id", "ordered_at", *dimensions
    )
    return deduplicate_orders(
        lookup_all(dated_orders, dimensions, keys_like=orders),
        "ordered_at",
        hour("ordered_at").cast("string").alias("hour"),
        weekday("ordered_at").cast("string").alias("weekday"),
        category("cuisine_type").alias("cuisine"),
        category("vehicle_type").alias("vehicle"),
    )


def train(deliveries: DataFrame, lake: Lake) -> float:
    """Fit and save a model on :func:`build_order_features` rows with ``minutes``, and return the median duration."""
    quantiles = deliveries.agg(
        percentile_approx("minutes", [*_CLIP_QUANTILES, 0.5])
    ).first()[0]
    if quantiles is None:
        raise ValueError("There is no delivered order to learn from")
    lower_bound, upper_bound, median = quantiles
    label = F.log(greatest(lit(lower_bound), least(lit(upper_bound), "minutes")))
    # Pre-aggregate: least squares needs only the mean label and row count for each feature combination.
    aggregated = deliveries.groupBy(*_FEATURE_COLUMNS).agg(
        avg(label).alias("label"), count("*").alias("orders")
    )
    regression = LinearRegression(solver="normal", weightCol="orders", regParam=0.001)
    fit_and_save(
        regression, with_features(aggregated, _FEATURE_COLUMNS), lake.model(MODEL_NAME)
    )
    return median


def score(orders: DataFrame, lake: Lake) -> DataFrame:
    """Add ``predicted_minutes`` to the output of :func:`build_order_features` using the saved model."""
    predictions = LinearRegressionModel.load(lake.model(MODEL_NAME)).transform(
        with_features(orders, _FEATURE_COLUMNS)
    )
    return predictions.select(
        *orders.columns, exp("prediction").alias("predicted_minutes")
    )


def backtest(
    tables: Tables, lake: Lake, cutoff: datetime
) -> tuple[DataFrame, MedianErrors]:
    """Train on the delivered orders placed before ``cutoff``, and score the later ones."""
    orders = build_order_features(
        tables["food_orders"], tables["restaurants"], tables["drivers"]
    )
    durations = compute_delivery_minutes(tables["order_status"]).drop("placed_at")
    deliveries = materialize(orders.join(durations, "order_id"), "deliveries")
    is_train = is_before("ordered_at", cutoff)
    median = train(deliveries.filter(is_train), lake)
    scored = score(deliveries.filter(~is_train), lake)

    absolute_errors = (
        F.abs(col("minutes") - prediction)
        for prediction in (col("predicted_minutes"), median)
    )
    errors = MedianErrors(
        *scored.agg(
            *(percentile_approx(error, 0.5) for error in absolute_errors)
        ).first()
    )
    log.info("%s", errors)
    return (
        scored.selectExpr("order_id", "minutes AS actual_minutes", "predicted_minutes"),
        errors,
    )
