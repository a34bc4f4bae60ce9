"""Shared feature engineering and model training helpers."""

from datetime import datetime

from pyspark.ml import Estimator
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import trim

from marmita.functions.columns import ColumnOrName, to_column
from marmita.functions.text import lower_case
from marmita.functions.times import timestamp_literal
from marmita.sources.folders import replacing

# Feature hashing needs no vocabulary, so it has a fixed size and handles values not seen in training.
NUM_FEATURES = 512


def is_before(time_col: ColumnOrName, cutoff: datetime) -> Column:
    """Return whether a row falls in the training period. Later rows are held out to mirror production use."""
    return to_column(time_col) < timestamp_literal(cutoff)


def with_features(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add a hashed ``features`` vector. Strings are categorical, numbers are used as is, and nulls are ignored."""
    return FeatureHasher(
        inputCols=columns, outputCol="features", numFeatures=NUM_FEATURES
    ).transform(df)


def category(column: str) -> Column:
    """Normalize a categorical column by trimming and lowercasing it."""
    return lower_case(trim(column))


def fit_and_save(estimator: Estimator, train_df: DataFrame, path: str) -> None:
    """Fit and save a model, replacing the one at ``path`` only on success."""
    with replacing(train_df.sparkSession, path) as staging_path:
        estimator.fit(train_df).save(staging_path)
