"""Frequent itemset mining with a maximum itemset size.

Spark's FP-growth has no size limit, so a few duplicate baskets of thirty items are enough to yield
a billion itemsets. This module extends only frequent itemsets, one item at a time (Apriori).
Baskets stay in long format, and large baskets are joined in tiles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorcost.operators.joins import lookup_join, tiled_join
from floorcost.workspace import materialize, materialize_and_measure

MASK_BITS = 63


@dataclass(frozen=True)
class FrequentItemsets:
    """``by_size[n]`` has columns ``item_1`` to ``item_n``, in ascending order, and ``support``."""

    basket_count: int
    by_size: dict[int, DataFrame]


def find_frequent_itemsets(
    basket_items: DataFrame,
    max_size: int,
    min_support: int,
    min_share: Fraction = Fraction(0),
) -> FrequentItemsets:
    """Find itemsets that occur in at least ``min_support`` baskets and ``min_share`` of all baskets.

    ``basket_items`` must have distinct (basket, item) rows. An itemset with support n must occur in
    a basket outside the n - 1 largest, so those are excluded from candidate generation. Each item
    has a bitmask of the largest baskets that contain it, which keeps support counts exact.
    """
    basket_items = basket_items.toDF("basket", "item")
    basket_sizes, metrics = materialize_and_measure(
        basket_items.groupBy("basket").count(), baskets=F.count("*")
    )
    support_threshold = max(min_support, math.ceil(metrics["baskets"] * min_share), 1)
    largest_baskets = (
        basket_sizes.orderBy(F.desc("count"), "basket")
        .limit(min(support_threshold - 1, MASK_BITS))
        .agg(F.sort_array(F.collect_list("basket")).alias("baskets"))
        .select(F.posexplode("baskets").alias("bit", "basket"))
    )
    basket_items = basket_items.join(F.broadcast(largest_baskets), "basket", "left")
    mask = F.expr("coalesce(bit_or(shiftleft(1L, bit)), 0) AS mask")
    item_support = basket_items.groupBy("item").agg(F.count("*").alias("support"), mask)
    item_support = materialize(
        item_support.filter(F.col("support") >= support_threshold)
    )

    by_size = {1: item_support.selectExpr("item AS item_1", "support")}
    occurrences = lookup_join(basket_items.filter("bit IS NULL"), item_support, "item")
    occurrences = occurrences.selectExpr("basket", "item AS item_1", "mask")
    for size in range(2, max_size + 1):
        item_cols = [f"item_{i}" for i in range(1, size + 1)]
        occurrences = _generate_candidates(materialize(occurrences), item_cols)
        itemset_support = occurrences.groupBy(*item_cols).agg(
            F.expr("count(*) + bit_count(max(mask)) AS support")
        )
        by_size[size] = materialize(
            itemset_support.filter(F.col("support") >= support_threshold)
        )
        occurrences = lookup_join(occurrences, by_size[size], item_cols, "semi")
    return FrequentItemsets(metrics["baskets"], by_size)


def _generate_candidates(occurrences: DataFrame, item_cols: list[str]) -> DataFrame:
    """Merge each pair of frequent itemsets in a basket that differ only in their last item."""
    *prefix_cols, last_col, new_col = item_cols
    left = occurrences.select(
        F.struct("basket", *prefix_cols).alias("stem"), last_col, "mask"
    )
    pairs = tiled_join(left, left.toDF("stem", new_col, "other_mask"), "stem")
    return pairs.filter(F.col(last_col) < F.col(new_col)).selectExpr(
        "stem.*", last_col, new_col, "mask & other_mask AS mask"
    )
