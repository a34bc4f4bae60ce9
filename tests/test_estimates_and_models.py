"""Tests for results with no SQL equivalent, using exact values, brute-force references and held-out data."""

import json
import math
import random
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime
from statistics import fmean, median

import pytest
from pyspark.sql.functions import col, when

from marmita.models import delivery_time, payment_failure, recommendations, zones
from marmita.plans import identities, quality
from marmita.plans.orders import (
    estimate_buyers_between,
    estimate_monthly_buyers,
    store_buyer_sketches,
)
from marmita.queries import duckdb_sql, models
from marmita.queries.deliveries import approx_delivery_percentiles
from marmita.queries.deliveries_sql import DELIVERY_MINUTES
from marmita.queries.models import TRAINING_CUTOFF
from marmita.queries.quality import approx_hot_keys, approx_key_profile
from marmita.queries.shaping import records_to_json
from marmita.sources.tables import read_table, read_tables
from tests.support import make_raw_table, run_duckdb, table, collect_sorted_tuples


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_duckdb(data_dir, sql).to_pylist()]


def visits(data_dir: str) -> list[tuple]:
    rows = fetch_sql_rows(
        data_dir,
        f"SELECT user_id, restaurant_cnpj, ordered_at FROM {duckdb_sql.DATED_ORDERS}",
    )
    return [row for row in rows if None not in row]


def test_json_records_round_trip(spark, any_dir):
    rows = read_table(spark, any_dir, "customer_profiles").toArrow().to_pylist()
    expected = {
        row.pop("seq"): json.loads(json.dumps(row), parse_constant=lambda _: None)
        for row in rows
    }
    assert {
        seq: json.loads(record)
        for seq, record in records_to_json(spark, any_dir).collect()
    } == expected


def test_key_profiles_approximate_exact_counts(spark, any_dir):
    profiles = collect_sorted_tuples(approx_key_profile(spark, any_dir))
    assert len(profiles) == 9
    for name, column, row_count, null_count, approx_distinct in profiles:
        values = [
            value
            for (value,) in fetch_sql_rows(any_dir, f"SELECT {column} FROM {name}")
        ]
        assert (row_count, null_count) == (len(values), values.count(None))
        assert approx_distinct == pytest.approx(
            len(set(values) - {None}), rel=0.05, abs=2
        )


def test_reports_all_hot_keys_and_no_infrequent_keys(spark, any_dir):
    hot_keys = collect_sorted_tuples(approx_hot_keys(spark, any_dir))
    for name, columns in quality.SKEW_PRONE_COLUMNS.items():
        for column in columns:
            counts = Counter(
                value
                for (value,) in fetch_sql_rows(any_dir, f"SELECT {column} FROM {name}")
            )
            tolerance = 0.005 * counts.total()
            estimates = {
                row[2]: row[3] for row in hot_keys if row[:2] == (name, column)
            }
            assert {
                value for value, count in counts.items() if count >= 2 * tolerance
            } - {None} <= estimates.keys()
            assert all(
                counts[value] >= tolerance >= abs(counts[value] - count)
                for value, count in estimates.items()
            )


def test_sketches_estimate_distinct_buyers_over_month_ranges(spark, any_dir, lake):
    monthly_buyers = defaultdict(lambda: defaultdict(set))
    for buyer, restaurant, ordered_at in visits(any_dir):
        monthly_buyers[restaurant][ordered_at.date().replace(day=1)].add(buyer)

    def approx_buyer_count(restaurant, start, end):
        buyer_sets = (
            buyers
            for month, buyers in monthly_buyers[restaurant].items()
            if start <= month <= end
        )
        return pytest.approx(len(set().union(*buyer_sets)), rel=0.05, abs=2)

    sketches_df = store_buyer_sketches(read_table(spark, any_dir, "food_orders"), lake)
    assert collect_sorted_tuples(estimate_monthly_buyers(sketches_df)) == [
        (
            restaurant,
            month,
            approx_buyer_count(restaurant, month, month),
            approx_buyer_count(restaurant, date.min, month),
        )
        for restaurant in sorted(monthly_buyers)
        for month in sorted(monthly_buyers[restaurant])
    ]
    month_range = date(2024, 3, 1), date(2024, 7, 1)
    estimates = collect_sorted_tuples(
        estimate_buyers_between(sketches_df, *month_range)
    )
    assert estimates and all(
        count == approx_buyer_count(restaurant, *month_range)
        for restaurant, count in estimates
    )


def test_delivery_percentiles_are_within_rank_error_bound(spark, any_dir):
    durations = defaultdict(list)
    for _, placed_at, minutes in fetch_sql_rows(
        any_dir, f"{DELIVERY_MINUTES} ORDER BY minutes"
    ):
        durations[placed_at.date().replace(day=1)].append(minutes)
    rows = collect_sorted_tuples(approx_delivery_percentiles(spark, any_dir))
    assert [row[:2] for row in rows] == sorted(
        (month, len(values)) for month, values in durations.items()
    )
    for month, count, *estimates in rows:
        for quantile, value in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(durations[month], value) + 1,
                bisect_right(durations[month], value) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def brute_force_clusters(tables) -> list[tuple]:
    clusters = []
    for name, df in tables.items():
        for seq, *values in collect_sorted_tuples(df, "seq", "cpf", "phone_number"):
            digits = (re.sub("[^0-9]", "", value or "") for value in values)
            members, match_keys = {(name, seq)}, {
                key for key in enumerate(digits) if len(set(key[1])) > 1
            }
            for cluster in [cluster for cluster in clusters if cluster[1] & match_keys]:
                clusters.remove(cluster)
                members, match_keys = members | cluster[0], match_keys | cluster[1]
            clusters.append((members, match_keys))
    return sorted(
        (*member, *min(members), len(members))
        for members, _ in clusters
        for member in members
    )


def test_identity_clusters_match_brute_force(spark, any_dir):
    tables = read_tables(spark, any_dir, "app_users", "customer_profiles", "drivers")
    assert collect_sorted_tuples(
        identities.cluster_identities(tables)
    ) == brute_force_clusters(tables)


def test_identity_clusters_are_transitive_and_do_not_match_cpfs_to_phones(
    spark, as_if_large
):
    rng = random.Random(1)
    values = [None, "", "77-7", *(f"1.{n}" for n in range(90))]
    records = [
        (seq, rng.choice(values), rng.choice(values + ["1-2"] * 20))
        for seq in range(130)
    ]
    schema = "seq BIGINT, cpf STRING, phone_number STRING"
    tables = {
        "b": table(spark, schema, records[:70]),
        "a": table(spark, schema, records[70:]),
    }
    assert collect_sorted_tuples(
        identities.cluster_identities(tables)
    ) == brute_force_clusters(tables)


def test_zones_are_compact_converged_and_deterministic(spark, data_dir):
    rows = collect_sorted_tuples(models.delivery_zones(spark, data_dir))
    clusters = defaultdict(list)
    for _, lat, lng, _, *centroid in rows:
        clusters[tuple(centroid)].append((lat, lng))

    def compute_centroid(points):
        return [fmean(axis) for axis in zip(*points)]

    def compute_inertia(points, centroid):
        return sum(math.dist(point, centroid) ** 2 for point in points)

    assert len(clusters) == len({row[3] for row in rows}) <= 12
    for centroid, points in clusters.items():
        assert math.dist(centroid, compute_centroid(points)) <= 0.05
        assert all(
            math.dist(point, centroid) <= math.dist(point, other)
            for point in points
            for other in clusters
        )
    all_points = [row[1:3] for row in rows]
    assert (
        sum(compute_inertia(points, centroid) for centroid, points in clusters.items())
        <= compute_inertia(all_points, compute_centroid(all_points)) / 5
    )
    repartitioned_df = read_table(spark, data_dir, "customer_profiles").repartition(5)
    assert (
        collect_sorted_tuples(
            zones.cluster_delivery_zones(repartitioned_df, 12, seed=42)
        )
        == rows
    )


@pytest.mark.parametrize(
    ("latitudes", "kept"),
    [
        ([999.0, math.nan, None], 0),
        ([1.0], 1),
        ([1.0, 1.0], 2),
        ([1.0, 1.0, 90.0, 90.1], 3),
    ],
)
def test_zone_clustering_handles_fewer_points_than_zones(spark, latitudes, kept):
    addresses = [{"coordinates": {"lat": lat, "lng": 5.0}} for lat in latitudes]
    profiles = [
        {"seq": n, "uid": str(n), "address": address}
        for n, address in enumerate(addresses)
    ]
    rows = zones.cluster_delivery_zones(
        make_raw_table(spark, "customer_profiles", profiles), 12, seed=1
    ).collect()
    assert [row.lat == row.centre_lat for row in rows] == [True] * kept


def test_delivery_time_model_beats_median_baseline(spark, data_dir, lake):
    deliveries_sql = (
        f"({DELIVERY_MINUTES}) JOIN {duckdb_sql.DATED_ORDERS} USING (order_id)"
    )
    deliveries = fetch_sql_rows(
        data_dir, f"SELECT order_id, minutes, ordered_at FROM {deliveries_sql}"
    )
    training_median = median(
        minutes for _, minutes, ordered_at in deliveries if ordered_at < TRAINING_CUTOFF
    )
    tables = read_tables(
        spark, data_dir, "food_orders", "order_status", "restaurants", "drivers"
    )
    scored_df, errors = delivery_time.backtest(tables, lake, TRAINING_CUTOFF)
    rows = collect_sorted_tuples(scored_df)
    assert [row[:2] for row in rows] == sorted(
        row[:2] for row in deliveries if row[2] >= TRAINING_CUTOFF
    )
    assert errors.model == pytest.approx(
        median(abs(actual - predicted) for _, actual, predicted in rows), abs=0.1
    )
    assert errors.baseline == median(
        abs(actual - training_median) for _, actual, _ in rows
    )
    assert errors.model < 0.7 * errors.baseline


def test_payment_failure_model_meets_auc_and_calibration_targets_without_label_leakage(
    spark, data_dir, lake
):
    payments_df = read_table(spark, data_dir, "payments")
    scored_df, reported_auc = payment_failure.backtest(
        payments_df, lake, TRAINING_CUTOFF
    )
    rows = collect_sorted_tuples(scored_df)
    positive_scores, negative_scores = (
        [score for _, outcome, score in rows if outcome is label]
        for label in (True, False)
    )
    auc = fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert 0.7 <= auc == pytest.approx(reported_auc, abs=0.01)
    assert fmean(positive_scores + negative_scores) == pytest.approx(
        len(positive_scores) / len(rows), abs=0.05
    )

    is_held_out_failure = (col("payment_date") >= str(TRAINING_CUTOFF)) & (
        col("status") == "Failed"
    )
    masked_df = payments_df.withColumn(
        "status", when(is_held_out_failure, "Completed").otherwise(col("status"))
    )
    rescored_df, _ = payment_failure.backtest(masked_df, lake, TRAINING_CUTOFF)
    assert [row[2] for row in collect_sorted_tuples(rescored_df)] == pytest.approx(
        [row[2] for row in rows]
    )


def test_saved_model_scores_pending_payments(spark, odd_dir, lake):
    features_df = payment_failure.build_payment_features(
        read_table(spark, odd_dir, "payments")
    )
    payment_failure.train(features_df.dropna(subset="failed"), lake)
    predictions = payment_failure.score(
        features_df.filter("failed IS NULL"), lake
    ).collect()
    assert predictions and all(0 < row.failure_probability < 1 for row in predictions)


def test_edge_case_inputs_produce_valid_predictions(spark, odd_dir):
    minutes = [
        row.predicted_minutes
        for row in models.delivery_time_model(spark, odd_dir).collect()
    ]
    probabilities = [
        row.failure_probability
        for row in models.payment_failure_model(spark, odd_dir).collect()
    ]
    assert minutes and all(0 < value < math.inf for value in minutes)
    assert probabilities and all(0 <= value <= 1 for value in probabilities)


@pytest.mark.parametrize(
    "train", [models.delivery_time_model, models.payment_failure_model]
)
def test_raises_on_empty_training_set(spark, odd_dir, train):
    with pytest.raises(ValueError, match="to learn from"):
        train(spark, odd_dir, cutoff=datetime(1900, 1, 1))


def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    spark, any_dir
):
    train_by_buyer = defaultdict(set)
    test_by_buyer = defaultdict(set)
    for buyer, restaurant, ordered_at in visits(any_dir):
        (train_by_buyer if ordered_at < TRAINING_CUTOFF else test_by_buyer)[buyer].add(
            restaurant
        )
    buyer_counts = Counter(
        restaurant for seen in train_by_buyer.values() for restaurant in seen
    )
    popularity_ranking = sorted(
        buyer_counts, key=lambda restaurant: (-buyer_counts[restaurant], restaurant)
    )

    recs_df, evaluation = recommendations.recommend_restaurants(
        read_table(spark, any_dir, "food_orders"), TRAINING_CUTOFF
    )
    recs_by_buyer = defaultdict(dict)
    for buyer, rank, restaurant, score in collect_sorted_tuples(recs_df):
        assert rank == len(recs_by_buyer[buyer]) + 1 and score <= min(
            recs_by_buyer[buyer].values(), default=math.inf
        )
        recs_by_buyer[buyer][restaurant] = score

    outcomes = []
    for buyer, seen in train_by_buyer.items():
        unseen = [
            restaurant for restaurant in popularity_ranking if restaurant not in seen
        ]
        assert recs_by_buyer[buyer].keys() <= set(unseen) and len(
            recs_by_buyer[buyer]
        ) == min(5, len(unseen))
        if relevant := test_by_buyer[buyer] & set(unseen):
            outcomes.append(
                (
                    1,
                    bool(relevant & recs_by_buyer[buyer].keys()),
                    bool(relevant & set(unseen[:5])),
                )
            )
    assert recs_by_buyer.keys() == train_by_buyer.keys()
    assert evaluation == recommendations.Evaluation(*map(sum, zip(*outcomes)))
    assert (
        evaluation.buyers < 100
        or evaluation.model_hits > 1.5 * evaluation.baseline_hits
    )
