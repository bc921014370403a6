"""Link job costs to their corresponding budget lines without manually labeled data.

Exact matches provide both positive and negative examples: the matching budget line is a true
match, and every other similar line in the project is a non-match. These labels are used to estimate
the likelihood ratio of the amount comparison, as in Fellegi-Sunter record linkage.

Exact matches can't show how often wording or category differs in true matches. They do show how
often a difference occurs by chance, so any excess among unmatched lines is attributed to matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorcost.analytics.harmonized import harmonize
from floorcost.functions.text import DEFAULT_CATEGORY, extract_order_number, wording
from floorcost.operators.edit_distance import find_similar_pairs
from floorcost.operators.grouping import top_n_per_group
from floorcost.operators.joins import lookup_join, union_by_name, bloom_prefilter
from floorcost.plans.comparison import LINE_ITEM_KEYS
from floorcost.sources import ReportSources
from floorcost.workspace import materialize, materialize_and_measure

# "project" is a 64-bit hash of the project UUID, which would otherwise dominate the shuffle size.
COST_LINE_KEYS = ["project", "cpi", "line_item"]
MAX_EDITS = 2
MIN_PROBABILITY = 0.5
# A cost line is within tolerance if its own budget is at most this multiple of the budget line's.
AMOUNT_TOLERANCE_FACTOR = 1.25

# Difference type -> whether to drop a word from the (budget, cost) text to make them match.
WORD_DIFFERENCES = {
    "words: same": (False, False),
    "words: one more": (False, True),
    "words: one fewer": (True, False),
}
WORD_SUBSTITUTION = "words: swapped one"

# Prior pseudocount of links for each level of text agreement.
PRIOR_LINKS = {"text": 8.0, "order number": 4.0, "wording": 2.0, "less": 1.0}


def _build_blocking_keys(
    texts: DataFrame, side: str, drop_word: bool, *extra_cols: str
) -> DataFrame:
    """Hash each text's words into a blocking ``key``, or one key per omitted word if ``drop_word``.

    ``place`` records whether the omitted word came first, because a leading word usually
    identifies a different room while a later one is usually a remark.
    """
    word_hashes = F.transform(F.split("text", " "), lambda word: F.xxhash64(word))
    text_hash = F.aggregate(
        word_hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    keyed = texts.withColumns({side: F.col("text"), "key": text_hash})
    if not drop_word:
        return keyed.select("project", side, "key", *extra_cols)
    return keyed.select("*", F.posexplode(word_hashes).alias("at", "word")).selectExpr(
        "project",
        side,
        "key ^ word AS key",
        "if(at = 0, 'leading', 'later') AS place",
        *extra_cols,
    )


def _find_word_substitutions(lines: DataFrame, cost_texts: DataFrame) -> DataFrame:
    """Find pairs of texts with at least three words that differ in one non-numeric word.

    Only the largest budget line is kept per category and blocking key, since it is the best fit.
    """
    block_keys = ["project", "numbers", "key"]
    has_min_words = F.size(F.split("text", " ")) > 2
    budget_lines = (
        lines.filter("budgeted")
        .withColumn("text", F.col("wording"))
        .filter(has_min_words)
    )
    budget_index = (
        _build_blocking_keys(budget_lines, "left", True, "numbers", "cpi", "budget")
        .groupBy(*block_keys, "cpi")
        .agg(F.max(F.struct("budget", "left"))["left"].alias("left"))
    )
    matches = lookup_join(
        _build_blocking_keys(
            cost_texts.filter(has_min_words), "right", True, "numbers"
        ),
        budget_index,
        block_keys,
    )
    return matches.filter(F.col("left") != F.col("right")).withColumn(
        "difference", F.lit(WORD_SUBSTITUTION)
    )


def find_similar_descriptions(lines: DataFrame) -> DataFrame:
    """Return similar (``budget_wording``, ``wording``) pairs per project with their ``difference``.

    A different number identifies a different product, so it is not a typo or a word substitution.
    """
    # Sorting by text lets duplicates across projects compress well in every downstream shuffle.
    texts = materialize(
        lines.filter("wording != ''")
        .groupBy("project", "numbers", F.col("wording").alias("text"))
        .agg(F.max("budgeted").alias("budgeted"), F.max("spent").alias("spent"))
        .sortWithinPartitions("text")
    )
    budget_texts = texts.filter("budgeted")
    cost_texts = texts.filter("spent")
    typo_pairs = find_similar_pairs(
        budget_texts, cost_texts, ["project", "numbers"], MAX_EDITS
    )
    pair_dfs = [
        typo_pairs.withColumn("difference", F.concat(F.lit("edits: "), "distance"))
    ]
    for difference, (drop_budget_word, drop_cost_word) in WORD_DIFFERENCES.items():
        budget_index = _build_blocking_keys(budget_texts, "left", drop_budget_word)
        matches = lookup_join(
            _build_blocking_keys(cost_texts, "right", drop_cost_word),
            budget_index,
            ["project", "key"],
        )
        pair_dfs.append(matches.withColumn("difference", F.lit(difference)))
    min_difference = F.min(F.concat_ws(", ", "difference", "place"))
    pairs = union_by_name(
        *pair_dfs, _find_word_substitutions(lines, cost_texts)
    ).groupBy("project", "left", "right")
    return pairs.agg(min_difference).toDF(
        "project", "budget_wording", "wording", "difference"
    )


def _with_match_keys(lines: DataFrame) -> DataFrame:
    """Explode each line by match key: an empty wildcard, the order number if any, and the full text."""
    match_keys = F.array(F.lit(""), extract_order_number("line_item"), "line_item")
    return lines.select("*", F.posexplode(match_keys).alias("kind", "mark")).dropna(
        subset="mark"
    )


def _select_match_targets(lines: DataFrame) -> DataFrame:
    """Assign each budget line the least specific match key for which it has the largest budget.

    One key is enough: a cost line that shares a more specific key also has the assigned one.
    """
    group_keys = ["project", "budget_wording", "cpi"]

    def is_largest(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("budget"), F.desc("line_item")
        )
        return F.row_number().over(window) == 1

    is_largest_in_order = F.isnotnull("number") & is_largest(*group_keys, "number")
    return (
        lines.filter("budgeted")
        .withColumnRenamed("wording", "budget_wording")
        .repartition("project", "budget_wording")
        .withColumn("number", extract_order_number("line_item"))
        .withColumn(
            "kind",
            F.when(is_largest(*group_keys), 0)
            .when(is_largest_in_order, 1)
            .otherwise(2),
        )
        .selectExpr(
            "project",
            "budget_wording",
            "kind",
            "array('', number, line_item)[kind] AS mark",
            "struct(budget, cpi AS budget_cpi, line_item AS budget_item) AS target",
        )
    )


def compare_candidates(lines: DataFrame) -> DataFrame:
    """Pair each cost line with similar budget lines (``target``) and compute comparison features.

    Every budget line can be matched by its text and by its order number. Among candidates with
    identical features, none can outscore the one with the largest budget, so the rest are pruned.
    """
    targets = _select_match_targets(lines)
    join_keys = ["project", "wording", "kind", "mark"]
    budget_index = targets.join(
        find_similar_descriptions(lines), ["project", "budget_wording"]
    )
    # Few budget lines use a specific match key, so prefiltering drops most cost rows for those keys.
    cost_lines = _with_match_keys(lines.filter("spent"))
    is_specific = F.col("kind") > 0
    key_hash = F.xxhash64("project", "kind", "mark")
    probe_df, build_df = (
        df.filter(is_specific).withColumn("slot", key_hash)
        for df in (cost_lines, targets)
    )
    candidates = lookup_join(
        union_by_name(
            cost_lines.filter(~is_specific), bloom_prefilter(probe_df, build_df, "slot")
        ),
        budget_index,
        join_keys,
    )
    cost_cpi = F.col("cpi")
    budget_cpi = F.col("target.budget_cpi")
    text_agreement = (
        F.when(F.col("line_item") == F.col("target.budget_item"), "text")
        .when(
            extract_order_number("line_item")
            == extract_order_number("target.budget_item"),
            "order number",
        )
        .when(F.col("wording") == F.col("budget_wording"), "wording")
        .otherwise("less")
    )
    category_agreement = (
        F.when(cost_cpi == budget_cpi, "same")
        .when(F.lit(DEFAULT_CATEGORY.lower()).isin(cost_cpi, budget_cpi), "unfiled")
        .otherwise("different")
    )
    amount_agreement = (
        F.when(F.isnull("w_budget"), "unknown")
        .when(F.col("w_budget") <= 0, "unbudgeted")
        .when(
            F.col("w_budget") <= AMOUNT_TOLERANCE_FACTOR * F.col("target.budget"),
            "within",
        )
        .otherwise("beyond")
    )
    label = F.when(
        F.col("budgeted"), (text_agreement == "text") & (cost_cpi == budget_cpi)
    )
    return candidates.select(
        *COST_LINE_KEYS,
        "target",
        "difference",
        text_agreement.alias("shared"),
        category_agreement.alias("category"),
        amount_agreement.alias("amount"),
        label.alias("truth"),
    )


def _prior_links() -> Column:
    priors = F.map_from_arrays(
        F.lit(list(PRIOR_LINKS)), F.lit(list(PRIOR_LINKS.values()))
    )
    return priors[F.col("shared")]


def score_candidates(
    candidates: DataFrame, unmatched_to_exact_ratio: float
) -> DataFrame:
    """Estimate the match ``probability`` of candidates with null ``truth`` from the labeled ones."""
    is_match = F.col("truth")
    is_non_match = ~F.col("truth")
    is_unlabeled = F.isnull("truth")
    candidates, label_counts = materialize_and_measure(
        candidates, true=F.count_if(is_match), false=F.count_if(is_non_match)
    )

    def smoothed_frequency(condition: Column, total: int) -> Column:
        return (F.count_if(condition) + 1) / (total + 2)

    amount_odds = smoothed_frequency(
        is_match, label_counts["true"]
    ) / smoothed_frequency(is_non_match, label_counts["false"])
    expected_non_matches = F.count_if(is_non_match) * unmatched_to_exact_ratio + 0.5
    text_odds = (
        F.greatest(F.count_if(is_unlabeled) - expected_non_matches, F.lit(0))
        + _prior_links()
    ) / expected_non_matches

    scored = candidates.filter(is_unlabeled).withColumn("odds", F.lit(1.0))
    text_feature_cols = ["difference", "shared", "category"]
    for feature_cols, factor in (
        (text_feature_cols, text_odds),
        (["amount"], amount_odds),
    ):
        # Safe to broadcast: the features have a small, fixed set of values.
        factors = F.broadcast(
            candidates.groupBy(*feature_cols).agg(factor.alias("factor"))
        )
        scored = lookup_join(scored, factors, feature_cols).withColumn(
            "odds", F.expr("odds * factor")
        )
        scored = scored.drop("factor")
    return scored.withColumn("probability", F.expr("odds / (1 + odds)"))


def link_lines(harmonized: DataFrame) -> DataFrame:
    """Link each harmonized line that has costs to at most one budget line (many-to-one).

    ``link`` is exact, refiled (same text, different category), reworded or none. ``probability`` is
    that of the best candidate, even when it is below the threshold for a link.
    """
    budget = F.coalesce(F.col("a_budget").cast("double"), "s_budget")
    derived_cols = {
        "project": F.when(F.isnotnull("project_uuid"), F.xxhash64("project_uuid")),
        "wording": wording("line_item"),
        "numbers": F.trim(F.regexp_replace(wording("line_item"), r"\P{N}+", " ")),
        "budget": budget,
        "budgeted": budget.isNotNull(),
        "spent": F.coalesce("w_budget", "w_projected", "w_paid").isNotNull(),
    }
    lines, metrics = materialize_and_measure(
        harmonized.withColumns(derived_cols),
        exact=F.count_if(F.expr("spent AND budgeted")),
        open=F.count_if(F.expr("spent AND NOT budgeted")),
    )
    scored = score_candidates(
        compare_candidates(lines), metrics["open"] / max(metrics["exact"], 1)
    )
    is_exact = F.col("budgeted")
    is_likely = F.col("probability") >= MIN_PROBABILITY
    # Among candidates that meet the threshold, text agreement takes precedence over probability.
    order_by = [
        F.when(is_likely, _prior_links()).desc(),
        F.desc("probability"),
        F.desc("target"),
    ]
    best_matches = top_n_per_group(scored, COST_LINE_KEYS, order_by, 1)

    exact_target = F.expr("struct(budget, cpi AS budget_cpi, line_item AS budget_item)")
    is_same_text = F.col("target.budget_item") == F.col("line_item")
    link_type = (
        F.when(is_exact, "exact")
        .when(is_likely & is_same_text, "refiled")
        .when(is_likely, "reworded")
    )
    link_cols = {
        "link": link_type.otherwise("none"),
        "probability": F.when(is_exact, 1.0).otherwise(F.col("probability")),
        "target": F.when(is_exact, exact_target).when(is_likely, F.col("target")),
    }
    cost_lines = lines.filter("spent")
    return (
        union_by_name(
            cost_lines.filter(is_exact),
            cost_lines.filter(~is_exact).join(best_matches, COST_LINE_KEYS, "left"),
        )
        .withColumns(link_cols)
        .select(
            "project_uuid",
            *LINE_ITEM_KEYS,
            "w_projected",
            "w_paid",
            "link",
            "probability",
            "target.*",
        )
    )


def learned_line_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link job costs to budget lines, including reworded, split or recategorized costs."""
    return link_lines(harmonize(ReportSources.read(spark, source_dir)))
