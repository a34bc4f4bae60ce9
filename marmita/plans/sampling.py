"""Sample the lake for testing while preserving referential integrity between tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

from marmita.generation.draws import RandomDraws
from marmita.generation.specs import bernoulli
from marmita.operators.joins import lookup, lookup_all
from marmita.plans.orders import deduplicate_orders
from marmita.sources.snapshots import replace_snapshot
from marmita.sources.tables import Tables
from marmita.workspace import run_in_parallel

# Tables filtered to match the sampled orders: table name -> (its join key, matching order column).
_RELATED_TABLE_KEYS = {
    "app_users": ("cpf", "user_id"),
    "order_status": ("order_id", "order_id"),
    "payments": ("uuid", "payment_id"),
}
_COUNT_NAMES = {
    "app_users": "user_rows",
    "order_status": "status_rows",
    "payments": "payment_rows",
}


def write_linked_sample(
    tables: Tables, output_dir: str, fraction: float, seed: int
) -> Tables:
    """Sample a ``fraction`` of the buyers and write all their orders, user rows, statuses and payments.

    Selection depends only on the seed and the buyer's ID, so it is stable as the lake grows. Rows are
    unchanged, and ``output_dir`` can be read as a folder of raw tables. Returns the stored tables.
    """

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return replace_snapshot(
            df.select(*tables[name].columns), f"{output_dir}/{name}.parquet"
        )

    def write_related_table(name: str) -> DataFrame:
        join_key, order_column = _RELATED_TABLE_KEYS[name]
        return write_table(
            name,
            lookup(
                tables[name],
                orders.select(order_column).toDF(join_key).distinct(),
                join_key,
                "left_semi",
            ),
        )

    is_sampled = isnotnull("user_id") & expr(
        bernoulli(fraction)(RandomDraws(seed, "sample", "user_id"))
    )
    orders = write_table("food_orders", tables["food_orders"].filter(is_sampled))
    related_tables = run_in_parallel(
        orders.sparkSession,
        (partial(write_related_table, name) for name in _RELATED_TABLE_KEYS),
    )
    return {"food_orders": orders, **dict(zip(_RELATED_TABLE_KEYS, related_tables))}


def count_linked_rows(tables: Tables) -> DataFrame:
    """Count the user, status and payment rows that match each order, including duplicates."""
    counts = {
        order_column: tables[name]
        .groupBy(join_key)
        .count()
        .toDF(order_column, _COUNT_NAMES[name])
        for name, (join_key, order_column) in _RELATED_TABLE_KEYS.items()
    }
    orders_with_counts = lookup_all(
        deduplicate_orders(tables["food_orders"], "user_id", "payment_id"), counts
    )
    return orders_with_counts.select(
        "order_id", "user_id", *_COUNT_NAMES.values()
    ).fillna(0)
