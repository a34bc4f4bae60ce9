"""Route rows to handlers based on a label column."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marmita.operators.shaping import union_by_name

Handler = Callable[[DataFrame], DataFrame]


def route(df: DataFrame, label_col: str, handlers: Mapping[str, Handler]) -> DataFrame:
    """Apply each handler to the rows matching its label, and union the results.

    Rows whose label is null or has no handler pass through. Each branch scans ``df`` with its own
    filter, so materialize it first if it is expensive to compute.
    """
    label = col(label_col)
    branches = [handler(df.filter(label == name)) for name, handler in handlers.items()]
    return union_by_name(
        [*branches, df.filter(label.isNull() | ~label.isin(list(handlers)))]
    )
