"""Recommend restaurants that a buyer is likely to try next.

Delivery is local, so buyers cluster into markets that share restaurants. Markets are inferred by label
propagation on the buyer-restaurant graph. Recommendations are ranked by popularity within the buyer's
market, smoothed with global popularity, and exclude restaurants the buyer has already tried.

No step computes user-user or item-item pairs, or scores every restaurant for every buyer, so the cost
stays linear in the number of visits.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from marmita.models.training import is_before
from marmita.operators.dedup import keep_last
from marmita.operators.joins import lookup, lookup_all
from marmita.operators.ordered import with_position
from marmita.operators.profiling import observe_counts
from marmita.plans.orders import get_dated_orders
from marmita.workspace import materialize

log = logging.getLogger(__name__)

BUYER, RESTAURANT = "user_id", "restaurant_cnpj"

# Restaurants visited by more than this share of all buyers carry no signal about a buyer's market.
_UBIQUITOUS_SHARE = 0.25
_PROPAGATION_PASSES = 2
# Smoothing prior: add this many average buyers to every market to stabilize scores in small markets.
_PRIOR_BUYERS = 10
# ID of the global market, which every buyer belongs to in addition to their local one.
_GLOBAL_MARKET = 0
_POSITIONS_PER_BLOCK = 1000


@dataclass(frozen=True)
class Evaluation:
    """Model and baseline hit counts among the ``buyers`` who tried a new restaurant in the holdout period."""

    buyers: int
    model_hits: int
    baseline_hits: int

    @property
    def hit_rates(self) -> tuple[float, float]:
        """Hit rates of the model and the popularity baseline, in that order."""
        return self.model_hits / max(self.buyers, 1), self.baseline_hits / max(
            self.buyers, 1
        )


def recommend_restaurants(
    orders: DataFrame, cutoff: datetime, top_k: int = 5
) -> tuple[DataFrame, Evaluation]:
    """Train on orders before ``cutoff``, recommend ``top_k`` restaurants per buyer, and evaluate on the rest."""
    valid_orders = get_dated_orders(orders.dropna(subset=[BUYER, RESTAURANT]))
    is_past = is_before(F.min("ordered_at"), cutoff)
    first_visits = materialize(
        valid_orders.groupBy(BUYER, RESTAURANT).agg(is_past.alias("is_past")), "visits"
    )
    visits, holdout_visits = (
        first_visits.filter(split).drop("is_past")
        for split in ("is_past", "NOT is_past")
    )

    buyers, counts = observe_counts(
        visits.groupBy(BUYER).agg(count("*").alias("tried"))
    )
    buyers = materialize(buyers, "buyers")
    popularity = materialize(
        visits.groupBy(RESTAURANT).agg(count("*").alias("buyers")), "restaurants"
    )
    shares = popularity.withColumn("share", col("buyers") / (counts.get["rows"] + 1))

    markets = _infer_markets(
        lookup(
            visits,
            shares.filter(col("share") <= _UBIQUITOUS_SHARE),
            RESTAURANT,
            "inner",
        )
    )
    rankings = _rank_restaurants(visits, markets, shares)
    candidates = materialize(
        _generate_candidates(
            buyers.join(markets, BUYER, "left"), visits, rankings, top_k
        ),
        "offers",
    )
    recommendations = _select_top_k(candidates, "score", top_k)

    ground_truth = lookup_all(
        holdout_visits, {RESTAURANT: shares, BUYER: buyers}, "left_semi"
    )
    evaluation = _evaluate(
        ground_truth, recommendations, _select_top_k(candidates, "share", top_k)
    )
    log.info("Hit rate %.3f against %.3f for plain popularity", *evaluation.hit_rates)
    return recommendations, evaluation


def _infer_markets(visits: DataFrame) -> DataFrame:
    """Infer each buyer's ``market`` by label propagation, seeded with the most popular restaurant they visited."""
    visits = materialize(visits.drop("share"), "visits")
    seed_label = max_by(xxhash64(RESTAURANT), struct("buyers", RESTAURANT))
    markets = visits.groupBy(BUYER).agg(seed_label.alias("market"))
    for _ in range(_PROPAGATION_PASSES):
        markets = _assign_buyer_markets(
            visits, _assign_restaurant_markets(visits, markets)
        )
    return markets


def _assign_restaurant_markets(
    visits: DataFrame, buyer_markets: DataFrame
) -> DataFrame:
    """Assign each restaurant a market by weighted vote of its buyers, with the vote share as ``certainty``."""
    votes = (
        lookup(visits, buyer_markets, BUYER)
        .groupBy(RESTAURANT, "buyers", "market")
        .count()
    )
    # Halve the weight of a seed restaurant's own label, or it would always outvote neighbouring labels.
    support = when(col("market") == xxhash64(RESTAURANT), 0.5).otherwise(1.0) * col(
        "count"
    )
    # Cast to decimal so that sums do not depend on aggregation order.
    certainty = (
        (col("count") / (col("buyers") + 1)).cast("decimal(7,6)").alias("certainty")
    )
    candidates = votes.select(RESTAURANT, "market", certainty, support.alias("support"))
    return materialize(
        keep_last(candidates, [RESTAURANT], struct("support", "market")), "markets"
    )


def _assign_buyer_markets(
    visits: DataFrame, restaurant_markets: DataFrame
) -> DataFrame:
    """Assign each buyer the market with the highest total certainty across the restaurants they visited."""
    votes = lookup(visits, restaurant_markets, RESTAURANT).groupBy(BUYER, "market")
    candidates = votes.agg(F.sum("certainty").alias("support"))
    return materialize(
        keep_last(candidates, [BUYER], struct("support", "market")).drop("support"),
        "markets",
    )


def _rank_restaurants(
    visits: DataFrame, markets: DataFrame, shares: DataFrame
) -> DataFrame:
    """Sort restaurants by market and descending score, and assign consecutive ``position`` values.

    The score is the number of buyers in the market who have tried the restaurant, plus the smoothing prior.
    """
    enriched = lookup_all(visits, {BUYER: markets, RESTAURANT: shares}, "inner")
    local_counts = enriched.groupBy("market", RESTAURANT, "share").count()
    global_prior = shares.selectExpr(
        f"{_GLOBAL_MARKET}L AS market", RESTAURANT, "share", "0L AS count"
    )
    score = col("count") + _PRIOR_BUYERS * col("share")
    scored = local_counts.unionByName(global_prior).withColumns(
        {"score": score, "shortfall": -score}
    )
    return with_position(scored, ["market", "shortfall", RESTAURANT]).rows.drop(
        "shortfall"
    )


def _generate_candidates(
    buyers: DataFrame, visits: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Return the unvisited restaurants that could be in a buyer's top k by market score or global share.

    For a buyer who has tried n restaurants, the best unvisited ones are within the first n + ``top_k``
    positions of a ranking, so truncating there is exact. Long ranges are split into blocks for parallelism.
    """
    memberships = buyers.select(
        BUYER, "tried", explode(array("market", lit(_GLOBAL_MARKET))).alias("market")
    )
    bounds = rankings.groupBy("market").agg(
        F.min("position").alias("top"), F.max("position").alias("bottom")
    )
    end = least("bottom", col("top") + col("tried") + (top_k - 1))
    starts = explode(sequence("top", end, lit(_POSITIONS_PER_BLOCK)))
    blocks = lookup(memberships, bounds, "market", "inner").select(
        BUYER, starts.alias("first"), end.alias("last")
    )
    block_range = sequence(
        "first", least("last", col("first") + (_POSITIONS_PER_BLOCK - 1))
    )
    positions = blocks.repartition(BUYER, "first").select(
        BUYER, explode(block_range).alias("position")
    )
    candidates = lookup(positions, rankings, "position").groupBy(BUYER, RESTAURANT)
    candidates = candidates.agg(
        F.max("score").alias("score"), F.max("share").alias("share")
    )
    return candidates.join(visits, [BUYER, RESTAURANT], "left_anti")


def _select_top_k(candidates: DataFrame, score_col: str, top_k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(BUYER).orderBy(desc(score_col), RESTAURANT)
    )
    return candidates.select(BUYER, rank.alias("place"), RESTAURANT, score_col).filter(
        col("place") <= top_k
    )


def _evaluate(
    ground_truth: DataFrame, model: DataFrame, baseline: DataFrame
) -> Evaluation:
    keys = [BUYER, RESTAURANT]
    joined = ground_truth.join(model.drop("place"), keys, "left").join(
        baseline.drop("place"), keys, "left"
    )
    buyers = joined.groupBy(BUYER).agg(
        F.max("score").alias("score"), F.max("share").alias("share")
    )
    return Evaluation(*buyers.agg(count("*"), count("score"), count("share")).first())
