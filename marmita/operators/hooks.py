"""Apply a user-supplied Python function to a DataFrame in batches."""

from collections.abc import Callable

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BatchHook = Callable[[pa.RecordBatch], pa.RecordBatch]


def map_batches(
    df: DataFrame, hook: BatchHook | None = None, schema: StructType | None = None
) -> DataFrame:
    """Apply ``hook`` to every Arrow batch on the executors, or return ``df`` unchanged if there is no hook.

    ``schema`` is the hook's output schema and defaults to the input schema; columns are matched by name.
    Spark cannot prune columns through a hook, so select the required ones first.
    """
    if hook is None:
        return df
    schema = schema or df.schema
    arrow_schema = to_arrow_schema(schema)

    def apply_hook(batches):
        for batch in batches:
            yield hook(batch).select(arrow_schema.names).cast(arrow_schema)

    return df.mapInArrow(apply_hook, schema)


def pandas_hook(hook: Callable[[pd.DataFrame], pd.DataFrame]) -> BatchHook:
    """Wrap a pandas function as a batch hook. Arrow-backed dtypes keep nullable integers from losing precision."""

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_pandas(
            hook(batch.to_pandas(types_mapper=pd.ArrowDtype)), preserve_index=False
        )

    return process_batch
