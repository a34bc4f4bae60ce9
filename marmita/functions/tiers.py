"""Threshold-based bucketing of numeric values into labelled tiers."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import isnan, isnotnull, when

from marmita.functions.columns import ColumnOrName, first_matching_label, to_column


def is_above(value: ColumnOrName, threshold: float) -> Column:
    """Check whether ``value > threshold``. False for null and for NaN, which Spark sorts above every number."""
    return _is_number(value) & (to_column(value) > threshold)


@dataclass(frozen=True)
class Tiers:
    """Labels for values strictly above each threshold, and the ``lowest`` label for all others."""

    above: Mapping[str, float]
    lowest: str

    def label(self, value: ColumnOrName) -> Column:
        """Return the label of the highest threshold the value exceeds, or null for null and NaN."""
        value = to_column(value)
        sorted_labels = sorted(self.above, key=self.above.get, reverse=True)
        conditions = {label: value > self.above[label] for label in sorted_labels}
        return when(
            _is_number(value), first_matching_label(conditions, default=self.lowest)
        )


def _is_number(value: ColumnOrName) -> Column:
    return isnotnull(value) & ~isnan(value)
