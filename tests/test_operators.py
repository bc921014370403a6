"""Tests of the generic operators against brute-force results, using many partitions."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from floorcost.operators.edit_distance import find_similar_pairs
from floorcost.operators.graphs import connected_components, roll_up
from floorcost.operators.grouping import top_n_with_total
from floorcost.operators.itemsets import find_frequent_itemsets
from floorcost.operators.joins import (
    TILE_KEYS,
    lookup_join,
    salt_into_tiles,
    tiled_join,
)
from floorcost.operators.margins import fit_margins
from floorcost.operators.neighbors import nearest_neighbors
from floorcost.operators.ordered import add_window_columns
from floorcost.operators.quantiles import estimated_quantiles, exact_quantiles
from floorcost.operators.similar_sets import find_similar_sets
from tests.comparing import assert_same_rows


@pytest.fixture(autouse=True)
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def draw() -> random.Random:
    return random.Random(5)


@pytest.fixture
def skewed(spark, draw):
    keys = ["hot"] * 6 + [None] * 3 + ["a", "b", "c"]
    rows = [
        (draw.choice(keys), i, draw.choice([None, -3, 0, 5, 8, 8, 40]))
        for i in range(400)
    ]
    return spark.createDataFrame(
        [*rows, ("alone", 400, None)], "key string, at int, value long"
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_add_window_columns_matches_native_window(skewed, by):
    order = [F.desc_nulls_first("value"), "at"]
    group_window = Window.partitionBy(*by)
    ordered_window = group_window.orderBy(*order)
    expected_df = skewed.withColumns(
        {
            "position": F.row_number().over(ordered_window).cast("long"),
            "group_size": F.count("*").over(group_window),
            "value_running": F.coalesce(F.sum("value").over(ordered_window), F.lit(0)),
            "value_overall": F.coalesce(F.sum("value").over(group_window), F.lit(0)),
            "value_before": F.lag("value").over(ordered_window),
            "value_after": F.lead("value").over(ordered_window),
        }
    )
    assert_same_rows(
        add_window_columns(skewed, by, order, sums=["value"], neighbors=["value"]),
        expected_df,
    )


def test_add_window_columns_splits_hot_key_across_partitions(skewed):
    ranked_df = add_window_columns(skewed, ["key"], ["at"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert len({row.task for row in ranked_df.collect() if row.key == "hot"}) > 1


def test_exact_quantiles_match_builtin_percentile(skewed):
    values_df = skewed.dropna(subset="value")
    quantiles = {"low": 0.0, "p37": 0.37, "high": 1.0}
    builtin_aggs = [
        F.percentile("value", quantile).alias(name)
        for name, quantile in quantiles.items()
    ]
    result_df = exact_quantiles(values_df, ["key"], "value", "at", quantiles)
    assert_same_rows(result_df, values_df.groupBy("key").agg(*builtin_aggs))


def test_estimated_quantiles_are_accurate_across_uneven_partitions(spark):
    small_df = spark.range(0, 70, 1, 20)
    large_df = spark.range(70, 200_000, 1, 3)
    values_df = small_df.union(large_df).withColumn("key", F.lit(None).cast("string"))
    (result,) = estimated_quantiles(
        values_df, ["key"], "id", {"p10": 0.1, "p99": 0.99}
    ).collect()
    assert result[:4] == (None, 200_000, 0, 199_999)
    assert result[4:] == pytest.approx((20_000, 198_000), abs=200)


def test_top_n_rows_include_full_group_total(skewed):
    order = [F.desc("value"), "at"]
    window = Window.partitionBy("key")
    expected_df = skewed.withColumn("value_overall", F.sum("value").over(window))
    expected_df = expected_df.withColumn(
        "position", F.row_number().over(window.orderBy(*order))
    )
    assert_same_rows(
        top_n_with_total(skewed, ["key"], order, 3, "value"),
        expected_df.where("position <= 3"),
    )


def test_lookup_join_uses_skew_join_between_aggregations_on_join_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        }
    )
    df = spark.range(0, 60_000, 1, 12).selectExpr(
        "if(id % 4 > 0, 0, id % 500) AS key", "id"
    )
    joined_df = lookup_join(df, df.groupBy("key").agg(F.max("id").alias("last")), "key")
    result_df = joined_df.groupBy("key").agg(F.sum(F.col("last") - F.col("id")))
    result_df.collect()
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


def test_tiled_join_matches_inner_join_and_limits_tile_size(skewed):
    left_df = skewed.select("key", "at")
    right_df = skewed.where("at > 300").selectExpr("key", "at AS other")
    assert_same_rows(
        tiled_join(left_df, right_df, "key", rows_per_tile=20),
        left_df.join(right_df, "key"),
    )
    tiles_df = (
        salt_into_tiles(left_df.dropna(), right_df, "key", rows_per_tile=20)[0]
        .groupBy("key", *TILE_KEYS)
        .count()
    )
    assert max(row["count"] for row in tiles_df.collect()) < 40


def edits(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[i + 1] + 1, row[i] + 1, prev_row[i] + (char != target_char)
                )
            )
    return row[-1]


@pytest.mark.parametrize(("limit", "crowd"), [(1, 3), (2, 8), (2, 1000)])
def test_similar_pairs_match_brute_force_including_oversized_blocks(
    spark, draw, limit, crowd
):
    # Synthetic strings over a small alphabet, with shared prefixes and suffixes.
    def make_row() -> tuple[int, str]:
        middle = "".join(draw.choices("ab🚧", k=draw.randrange(6)))
        prefix = draw.choice(["", "order no ", "ordr no "])
        suffix = draw.choice(["", "\n."])
        return draw.randrange(2), prefix + middle + suffix

    left, right = ({make_row() for _ in range(250)} for _ in range(2))
    distances = {
        (g, a, b): edits(a, b) for (g, a), (h, b) in product(left, right) if g == h
    }
    input_dfs = (
        spark.createDataFrame(sorted(side), "group int, text string")
        for side in (left, right)
    )
    result = find_similar_pairs(*input_dfs, ["group"], limit, crowd).collect()
    assert sorted(result) == sorted(
        (*pair, d) for pair, d in distances.items() if 0 < d <= limit
    )


def test_connected_components_on_chain_star_and_ring(spark, draw):
    nodes = draw.sample(range(1000), 360)
    chain = nodes[:200]
    star = nodes[200:350]
    ring = nodes[350:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    result_df = connected_components(
        spark.createDataFrame([*edges, (-1, -1)], "a int, b int")
    )
    members = (
        result_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(row[1] for row in members) == sorted(map(sorted, (chain, star, ring)))


@pytest.mark.parametrize(("chain", "loop"), [(33, 1), (3, 37)])
def test_roll_up_handles_deep_hierarchies_and_long_cycles(spark, draw, chain, loop):
    nodes = draw.sample(range(1000), chain + loop + 12)
    branch = nodes[:chain]
    cycle = nodes[chain : chain + loop]
    parents = dict(zip(branch, [None, *branch])) | dict(
        zip(cycle, cycle[1:] + cycle[:1])
    )
    parents |= {-1: -2, -2: -1, -3: None}
    for node in nodes[chain + loop :]:
        parents[node] = draw.choice(list(parents))

    def get_ancestor_path(node: int) -> list[int]:
        seen = [node]
        while parents[seen[-1]] is not None and parents[seen[-1]] not in seen:
            seen.append(parents[seen[-1]])
        return seen

    expected = {}
    for node, path in ((node, get_ancestor_path(node)) for node in parents):
        root_and_depth = (
            (path[-1], len(path) - 1) if parents[path[-1]] is None else (None, None)
        )
        expected[node] = (
            *root_and_depth,
            sum(n for n in parents if node in get_ancestor_path(n)),
        )
    rows = [(node, parent, node) for node, parent in parents.items()]
    nodes_df = spark.createDataFrame(rows, "node int, parent int, value long")
    result = roll_up(nodes_df, ["value"]).collect()
    assert (
        len(result) == len(expected)
        and {node: tuple(rest) for node, *rest in result} == expected
    )


def test_similar_sets_include_all_duplicates_and_no_false_positives(spark, draw):
    originals = [set(draw.sample(range(60), 12)) for _ in range(12)]
    sets = [
        base ^ set(draw.sample(range(60), draw.randrange(6))) for base in originals * 6
    ]
    sets += [originals[0]] * 15 + [{1, 2}] * 2
    pairs = combinations(range(len(sets) - 2), 2)
    jaccard = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in pairs
    }
    expected = {
        (a, b, len(sets[a] & sets[b]), j) for (a, b), j in jaccard.items() if j >= 0.6
    }
    rows = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    result = find_similar_sets(spark.createDataFrame(rows), 0.6, min_size=3).collect()
    missed = expected - set(map(tuple, result))
    assert len(result) == len(expected) - len(missed)
    assert len(missed) <= len(expected) / 100 and all(pair[3] < 1 for pair in missed)


def test_nearest_neighbors_recall_with_deep_tree(spark):
    points = np.random.default_rng(3).gamma(1.0, size=(6000, 6))
    points[:2000] = points[0]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    similarity = points @ points.T
    np.fill_diagonal(similarity, -1)
    vectors_df = spark.createDataFrame(
        [(str(i), point) for i, point in enumerate(points.tolist())]
    )
    vectors_df = vectors_df.select("_1", F.posexplode("_2"))
    result = nearest_neighbors(
        vectors_df, 3, cell_size=40, probes=6, max_children=12
    ).toPandas()
    query_ids = result["id"].astype(int)
    neighbor_ids = result["neighbor"].astype(int)
    assert len(set(zip(query_ids, neighbor_ids))) == len(result) == 3 * len(points)
    assert result["similarity"].to_numpy() == pytest.approx(
        similarity[query_ids, neighbor_ids]
    )
    third_best = np.partition(similarity, -3)[:, -3]
    assert np.mean(result["similarity"] >= third_best[query_ids] - 1e-9) > 0.95


def test_frequent_itemsets_match_brute_force(spark, draw):
    baskets = [
        sorted(draw.sample("abcdefghij", draw.randrange(1, 7))) for _ in range(90)
    ]
    rows = [(i, item) for i, basket in enumerate(baskets) for item in basket]
    result = find_frequent_itemsets(
        spark.createDataFrame(rows), 3, min_support=2, min_share=Fraction(1, 15)
    )
    assert result.basket_count == 90
    for size, itemsets_df in result.by_size.items():
        counts = Counter(
            items for basket in baskets for items in combinations(basket, size)
        )
        expected = [(*items, count) for items, count in counts.items() if count >= 6]
        assert sorted(itemsets_df.collect()) == sorted(expected)


def test_fitted_rates_are_multiplicative_and_match_all_margins(spark, draw):
    grid = draw.sample(
        list(product(["m1", "m2", "m3", None], ["t1", "t2", None], [1, 2, 3])), 24
    )
    cells = [
        (*cell, 10 ** draw.uniform(0, 4), 10 ** draw.uniform(0, 6)) for cell in grid
    ]
    cells.append(("unconnected", "unconnected", 9, 2.0, 0.01))
    cells_df = spark.createDataFrame(
        cells, "market string, kind string, year int, area double, paid double"
    )
    fitted = fit_margins(cells_df, ["market", "kind", "year"], "area", "paid").collect()
    levels = sorted({(i, str(row[i])) for row in fitted for i in range(3)})
    design = np.array(
        [[str(row[i]) == level for i, level in levels] for row in fitted], float
    )
    area, paid, rate = np.array([row[3:] for row in fitted]).T
    assert (area * rate) @ design == pytest.approx(paid @ design, rel=1e-9)
    assert design @ np.linalg.lstsq(design, np.log(rate))[0] == pytest.approx(
        np.log(rate)
    )
