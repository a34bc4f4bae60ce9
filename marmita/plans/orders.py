"""Order facts and aggregates. Rows that repeat an ``order_id`` are redelivered duplicates and count once."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    equal_null,
    isnotnull,
    isnull,
    lit,
    months_between,
    row_number,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    try_sum,
    unix_date,
    zeroifnull,
)

from marmita.functions.business_calendar import business_bucket, is_black_friday
from marmita.functions.columns import ColumnOrName, evaluate_once, first_matching_label
from marmita.functions.numbers import sum_cents, to_cents
from marmita.functions.times import month_start, parse_timestamp
from marmita.lake import Lake
from marmita.operators.dedup import first_per_key
from marmita.operators.joins import lookup, lookup_all
from marmita.operators.profiling import DISTINCT_SKETCH_BITS, distinct_sketch
from marmita.operators.shaping import project, union_by_name
from marmita.sources.folders import Folder
from marmita.sources.ledger import DeduplicatedTable, SummaryTable, expand_to_full_days
from marmita.sources.snapshots import replace_snapshot
from marmita.sources.tables import Tables
from marmita.sources.warehouse import load_table
from marmita.workspace import materialize

# Maps each order foreign key to its dimension table, that table's key, and the columns to add.
_FACT_DIMENSIONS = {
    "user_id": ("app_users", "cpf", {"user_uuid": "uuid", "user_city": "city"}),
    "restaurant_cnpj": (
        "restaurants",
        "cnpj",
        {
            "restaurant_name": "name",
            "restaurant_city": "city",
            "cuisine_type": "cuisine_type",
        },
    ),
    "menu_id": (
        "menu_items",
        "menu_id",
        {"item_name": "item_name", "item_price": "price"},
    ),
    "driver_license_number": (
        "drivers",
        "license_number",
        {"driver_id": "driver_id", "vehicle_type": "vehicle_type"},
    ),
}


def with_order_time(orders: DataFrame) -> DataFrame:
    """Add ``ordered_at``: the parsed ``order_date``, or null if parsing fails."""
    return evaluate_once(orders, "ordered_at", parse_timestamp("order_date"))


def deduplicate_orders(orders: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``order_id`` and ``columns``, then drop duplicates. Only the selected columns are shuffled."""
    return orders.select("order_id", *columns).distinct()


def get_dated_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a valid date, adding it as ``ordered_at`` and the amount as ``cents``."""
    return (
        with_order_time(orders)
        .filter(isnotnull("ordered_at"))
        .withColumn("cents", to_cents("total_amount"))
    )


def get_dated_payments(payments: DataFrame) -> DataFrame:
    """Return payments with a valid date, adding it as ``paid_at``."""
    return evaluate_once(payments, "paid_at", parse_timestamp("payment_date")).filter(
        isnotnull("paid_at")
    )


def order_totals() -> tuple[Column, Column]:
    """Return the ``order_count`` and ``total_cents`` aggregate expressions."""
    return count("*").alias("order_count"), sum_cents("cents").alias("total_cents")


def prepare_dimension(
    rows: DataFrame, key: str, join_key: str, /, *kept: str, **aliases: str
) -> DataFrame:
    """Prepare a dimension table for lookups: keep the first row per ``key`` and rename ``key`` to ``join_key``."""
    return first_per_key(
        project(rows, "seq", *kept, **{join_key: key}, **aliases), join_key
    ).drop("seq")


def flag_black_friday(orders: DataFrame) -> DataFrame:
    """Return each order's date and whether it is the last Friday of November."""
    order_days = deduplicate_orders(
        with_order_time(orders), to_date("ordered_at").alias("order_day")
    )
    return order_days.withColumn("is_black_friday", is_black_friday("order_day"))


def aggregate_by_business_period(orders: DataFrame) -> DataFrame:
    """Aggregate order count and revenue per trading day, or per hour on Black Friday."""
    start, end = business_bucket("ordered_at")
    unique_orders = deduplicate_orders(get_dated_orders(orders), "ordered_at", "cents")
    return unique_orders.groupBy(
        start.alias("bucket_start"), end.alias("bucket_end")
    ).agg(*order_totals())


def restaurant_daily_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate orders, buyers and revenue per restaurant and day, with rolling seven-day revenue.

    The window runs over daily aggregates, so even the busiest restaurant contributes only one row per day.
    """
    valid_orders = get_dated_orders(orders.filter(isnotnull("restaurant_cnpj")))
    unique_orders = deduplicate_orders(
        valid_orders,
        "restaurant_cnpj",
        to_date("ordered_at").alias("order_day"),
        "user_id",
        "cents",
    )
    order_count, total_cents = order_totals()
    buyer_count = count_distinct("user_id").alias("buyer_count")
    daily_totals = unique_orders.groupBy("restaurant_cnpj", "order_day").agg(
        order_count, buyer_count, total_cents
    )
    rolling_window = (
        Window.partitionBy("restaurant_cnpj")
        .orderBy(unix_date("order_day"))
        .rangeBetween(-6, 0)
    )
    return daily_totals.withColumn(
        "week_cents", try_sum("total_cents").over(rolling_window)
    )


def top_restaurants(
    orders: DataFrame, restaurants: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` restaurants by order count per city and month, with their share of the city's orders."""
    unique_orders = deduplicate_orders(
        get_dated_orders(orders),
        "restaurant_cnpj",
        month_start("ordered_at").alias("order_month"),
    )
    counts = (
        unique_orders.groupBy("restaurant_cnpj", "order_month")
        .count()
        .toDF("cnpj", "order_month", "order_count")
    )
    enriched = counts.join(
        prepare_dimension(restaurants, "cnpj", "cnpj", "city", "name").dropna(
            subset="city"
        ),
        "cnpj",
    )
    # Compute totals with a separate aggregation rather than the window. This lets Spark apply the top-N limit
    # in each task before the shuffle, so a heavily skewed city is never sorted in a single task.
    city_totals = enriched.groupBy("city", "order_month").agg(
        F.sum("order_count").alias("city_orders")
    )
    rank_window = Window.partitionBy("city", "order_month").orderBy(
        desc("order_count"), "cnpj"
    )
    top_ranked = enriched.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    return top_ranked.join(city_totals, ["city", "order_month"]).selectExpr(
        "city",
        "order_month",
        "place",
        "cnpj",
        "name",
        "order_count",
        "order_count / city_orders AS order_share",
    )


def order_fact(tables: Tables, lake: Lake) -> DataFrame:
    """Load the ``order_fact`` warehouse table: one denormalized row per order, joined to five dimensions.

    The raw dimension tables contain duplicate keys, so each is deduplicated before the join.
    """
    dimensions = {
        join_key: prepare_dimension(tables[table], key, join_key, **columns)
        for join_key, (table, key, columns) in _FACT_DIMENSIONS.items()
    }
    dimensions["payment_id"] = project(
        tables["payments"],
        "payment_method",
        payment_status="status",
        paid_amount="amount",
        payment_id="uuid",
    ).distinct()
    # Join the narrowest dimensions first to keep the earlier shuffles small.
    flagged_dims = {
        join_key: dimensions[join_key].withColumn(f"has_{join_key}", lit(1))
        for join_key in reversed(dimensions)
    }
    orders = deduplicate_orders(
        with_order_time(tables["food_orders"]),
        "ordered_at",
        "total_amount",
        *dimensions,
    )
    fact = lookup_all(orders, flagged_dims, keys_like=tables["food_orders"]).select(
        "order_id",
        "ordered_at",
        "total_amount",
        *(
            name
            for join_key, df in dimensions.items()
            for name in df.columns
            if name != join_key
        ),
        sum(zeroifnull(f"has_{join_key}") for join_key in dimensions).alias(
            "parents_found"
        ),
    )
    return load_table(fact, lake, "order_fact")


def reconcile_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return a reconciliation ``verdict`` for every order and for every payment that no order references."""
    billed = orders.select("order_id", "payment_id", to_cents("total_amount"))
    billed = billed.toDF("order_id", "payment_uuid", "order_cents")
    paid = payments.select(
        "uuid", to_cents("amount"), equal_null("status", lit("Completed"))
    )
    paid = paid.toDF("payment_uuid", "paid_cents", "is_completed")

    # A single aggregation deduplicates both sides and detects payments referenced by multiple orders.
    # ``is_shared`` is null for a payment that no order references.
    by_payment = union_by_name([paid, billed.dropna(subset="payment_uuid")]).groupBy(
        "payment_uuid"
    )
    payment_summary = by_payment.agg(
        F.max("paid_cents").alias("paid_cents"),
        F.max("is_completed").alias("is_completed"),
        (F.min("order_id") < F.max("order_id")).alias("is_shared"),
    )
    existing_payments = materialize(
        payment_summary.dropna(subset="is_completed"), "payments"
    )
    joined = lookup(
        billed.distinct(), existing_payments, "payment_uuid", keys_like=billed
    )

    discrepancy_rules = {
        "no_order": isnull("order_id"),
        "no_payment": isnull("is_completed"),
        "shared_payment": col("is_shared"),
        "not_completed": ~col("is_completed"),
        "amount_unknown": isnull("order_cents") | isnull("paid_cents"),
        "amount_differs": col("order_cents") != col("paid_cents"),
    }
    verdict = first_matching_label(discrepancy_rules, default="ok").alias("verdict")
    return union_by_name(
        [joined, existing_payments.filter(isnull("is_shared"))]
    ).select(*billed.columns, "paid_cents", verdict)


def load_daily_summary(orders: DataFrame, lake: Lake, batch_id: str) -> DataFrame:
    """Merge a batch of orders, including late arrivals, into the daily summary table and return the table.

    Only months that receive new orders are rewritten. In those months the ``load`` column is set to
    ``batch_id``, and ``added_count`` is the number of orders that the batch added to each day.
    """
    spark = orders.sparkSession
    batch = get_dated_orders(orders).select(
        "order_id", "ordered_at", "cents", lit(batch_id).alias("load")
    )
    orders_table = DeduplicatedTable(
        Folder(spark, lake.silver("summarized_orders")),
        batch.schema,
        ["order_id"],
        "ordered_at",
    )
    by_day = orders_table.read(expand_to_full_days(orders_table.record(batch))).groupBy(
        to_date("ordered_at").alias("order_day")
    )
    added_count = count_if(col("load") == batch_id).alias("added_count")
    daily_totals = by_day.agg(*order_totals(), added_count, lit(batch_id).alias("load"))
    summary = SummaryTable(
        Folder(spark, lake.gold("daily_orders")), daily_totals.schema, "order_day"
    )
    changed_days = daily_totals.join(
        summary.read(), ["order_day", "order_count"], "left_anti"
    )
    summary.refresh(
        changed_days,
        others={"added_count": lit(0).cast("bigint"), "load": lit(batch_id)},
    )
    return summary.read()


def compute_buyer_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active buyers and retention rate for each cohort, defined by the month of first order."""
    valid_orders = get_dated_orders(orders).filter(isnotnull("user_id"))
    by_user_month = deduplicate_orders(
        valid_orders, "user_id", month_start("ordered_at").alias("month")
    ).groupBy("user_id", "month")
    cohort_month = F.min("month").over(Window.partitionBy("user_id"))
    activity = by_user_month.count().withColumn("cohort_month", cohort_month)
    by_cohort_period = activity.groupBy(
        "cohort_month",
        months_between("month", "cohort_month").cast("int").alias("months_since"),
    )
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort_month"))
    return by_cohort_period.agg(
        count("*").alias("active_buyers"), F.sum("count").alias("order_count")
    ).select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_buyers",
        "order_count",
        (col("active_buyers") / cohort_size).alias("retention"),
    )


def store_buyer_sketches(orders: DataFrame, lake: Lake) -> DataFrame:
    """Write a fixed-size sketch of distinct ``buyers`` per restaurant and month. Duplicates do not affect it."""
    valid_orders = get_dated_orders(
        orders.dropna(subset=["restaurant_cnpj", "user_id"])
    )
    grouped = valid_orders.groupBy(
        "restaurant_cnpj", month_start("ordered_at").alias("order_month")
    )
    return replace_snapshot(
        grouped.agg(distinct_sketch("user_id").alias("buyers")),
        lake.gold("buyer_sketches"),
    )


def estimate_monthly_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct buyers per restaurant."""
    cumulative_window = Window.partitionBy("restaurant_cnpj").orderBy("order_month")
    return sketches.select(
        "restaurant_cnpj",
        "order_month",
        theta_sketch_estimate("buyers").alias("month_buyers"),
        theta_sketch_estimate(_union_buyer_sketches().over(cumulative_window)).alias(
            "buyers_to_date"
        ),
    )


def estimate_buyers_between(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Estimate distinct buyers per restaurant over an inclusive range of months, without scanning orders."""
    in_range = sketches.filter(col("order_month").between(first_month, last_month))
    return in_range.groupBy("restaurant_cnpj").agg(
        theta_sketch_estimate(_union_buyer_sketches()).alias("buyer_count")
    )


def _union_buyer_sketches() -> Column:
    return theta_union_agg("buyers", DISTINCT_SKETCH_BITS)
