"""Menu items and their price history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from marmita.domain.schemas import MENU_TABLE, BATCH_TIMESTAMP_COLUMN
from marmita.functions.columns import evaluate_once
from marmita.functions.times import parse_timestamp
from marmita.lake import Lake
from marmita.operators.dedup import keep_last
from marmita.operators.ordered import collapse_runs
from marmita.operators.temporal import as_of_join
from marmita.plans.orders import deduplicate_orders, with_order_time
from marmita.sources.snapshots import replace_snapshot
from marmita.sources.warehouse import insert_by_name, recreate_table

# Pre-aggregate menu items per restaurant so that a very large menu cannot skew the join.
DISHES_BY_CUISINE = """
WITH places AS (
    SELECT restaurant_id, min_by(cuisine_type, seq) AS cuisine_type
    FROM raw.restaurants
    GROUP BY restaurant_id
), dishes AS (
    SELECT min_by(struct(restaurant_id, category, availability, price), seq) AS dish
    FROM {menu_items}
    GROUP BY menu_id
), menus AS (
    SELECT dish.restaurant_id,
           dish.category,
           count(*) AS items,
           count_if(dish.availability) AS available,
           count_if(abs(dish.price) < double('Infinity')) AS priced,
           sum(dish.price) FILTER (WHERE abs(dish.price) < double('Infinity')) AS price_total
    FROM dishes
    GROUP BY ALL
)
SELECT cuisine_type,
       category,
       sum(items) AS item_count,
       count(*) AS restaurant_count,
       sum(available) AS available_count,
       try_divide(sum(price_total), sum(priced)) AS mean_price
FROM menus JOIN places USING (restaurant_id)
GROUP BY ALL
"""


def recreate_menu(
    menu_items: DataFrame, lake: Lake, table_name: str = "menu"
) -> DataFrame:
    """Drop and recreate the typed catalog table, insert all menu item versions, and return the table."""
    spark = menu_items.sparkSession
    typed_cols = {
        "price": col("price").try_cast("decimal(10,2)"),
        BATCH_TIMESTAMP_COLUMN: parse_timestamp(BATCH_TIMESTAMP_COLUMN),
    }
    recreate_table(spark, lake, table_name, StructType.fromDDL(MENU_TABLE))
    insert_by_name(menu_items.withColumns(typed_cols), table_name)
    return spark.table(table_name)


def build_price_history(menu_items: DataFrame, lake: Lake) -> DataFrame:
    """Write the SCD Type 2 history of each menu item's price and availability, without gaps or overlaps."""
    latest_per_batch = keep_last(
        _get_menu_versions(menu_items).dropna(subset="known_since"),
        ["menu_id", "known_since"],
        "menu_seq",
    )
    periods = collapse_runs(
        latest_per_batch.drop("menu_seq"),
        "menu_id",
        ["known_since"],
        ["price", "availability"],
    )
    history = periods.selectExpr(
        "menu_id",
        "int(run_no) AS version",
        "price",
        "availability",
        "started_at AS valid_from",
        "ended_at AS valid_to",
        "ended_at IS NULL AS is_current",
    )
    return replace_snapshot(history, lake.silver("menu_price_history"))


def price_as_of_order(orders: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Join each order to the latest known version of its menu item as of the order time."""
    unique_orders = deduplicate_orders(with_order_time(orders), "menu_id", "ordered_at")
    versions = _get_menu_versions(menu_items)
    return as_of_join(
        unique_orders,
        versions,
        "menu_id",
        at="ordered_at",
        since="known_since",
        tie_break="menu_seq",
    )


def _get_menu_versions(menu_items: DataFrame) -> DataFrame:
    parsed = evaluate_once(
        menu_items, "known_since", parse_timestamp(BATCH_TIMESTAMP_COLUMN)
    )
    return parsed.selectExpr(
        "menu_id", "seq AS menu_seq", "price", "availability", "known_since"
    )
