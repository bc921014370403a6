"""Predict an item description's cost category using naive Bayes over word and subword features.

The model is a table of counts and is applied by a join, so neither the vocabulary nor the set
of categories has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorcost.functions.text import DEFAULT_CATEGORY, normalize_category_label, words
from floorcost.operators.joins import lookup_join
from floorcost.sources import read_tables
from floorcost.workspace import materialize

SMOOTHING = 0.5
AFFIX_LENGTH = 4


def extract_text_features(text_col: str) -> Column:
    """Extract each word with its prefix and suffix; a typo usually leaves one affix intact."""

    def expand_word(word: Column) -> Column:
        prefix = F.left(word, F.lit(AFFIX_LENGTH))
        suffix = F.right(word, F.lit(AFFIX_LENGTH))
        return F.array(word, F.concat(prefix, F.lit("-")), F.concat(F.lit("-"), suffix))

    return F.flatten(F.transform(words(text_col), expand_word))


def count_labeled_items(job_costs: DataFrame) -> DataFrame:
    """Count ``entries`` per ``line_item`` and ``label``, excluding the default category."""
    return (
        job_costs.filter("purchase_item != ''")
        .select(
            F.lower("purchase_item").alias("line_item"),
            normalize_category_label("cpi").alias("label"),
        )
        .filter(F.col("label") != DEFAULT_CATEGORY)
        .groupBy("line_item", "label")
        .agg(F.count("*").alias("entries"))
    )


def classify_items(items: DataFrame, training_df: DataFrame) -> DataFrame:
    """Add ``predicted_cpi`` and ``confidence`` to distinct ``line_item`` rows.

    Each item is scored only for labels that co-occur with one of its features in training. Items
    with no known features fall back to the most frequent label, with its prior as the confidence.
    """
    training_df = materialize(training_df)
    feature_counts = materialize(
        training_df.withColumn(
            "feature", F.explode_outer(extract_text_features("line_item"))
        )
        .dropna()
        .groupBy("feature", "label")
        .agg(F.sum("entries").alias("seen"))
    )
    prior = F.sum("entries") / training_df.agg(F.sum("entries")).scalar()
    priors = training_df.groupBy("label").agg(prior.alias("prior"))
    vocab_size = feature_counts.agg(F.count_distinct("feature")).scalar()
    unseen_log_prob = F.log(SMOOTHING / (F.sum("seen") + SMOOTHING * vocab_size)).alias(
        "log_unseen"
    )
    label_stats = (
        feature_counts.groupBy("label").agg(unseen_log_prob).join(priors, "label")
    )

    features = items.select(
        "line_item", extract_text_features("line_item").alias("features")
    ).select(
        "line_item",
        F.size("features").alias("size"),
        F.explode_outer("features").alias("feature"),
    )
    # Each word yields three highly correlated features, so divide by 3 to count it once.
    log_likelihood = (F.col("gain") + F.col("size") * F.col("log_unseen")) / 3
    item_window = Window.partitionBy("line_item")
    gains = (
        lookup_join(features, feature_counts, "feature")
        .groupBy("line_item", "size", "label")
        .agg(F.sum(F.log1p(F.col("seen") / SMOOTHING)).alias("gain"))
    )
    predictions = (
        lookup_join(gains, label_stats, "label", "left")
        .withColumn("score", F.round(F.log("prior") + log_likelihood, 9))
        .withColumn("odds", F.exp(F.col("score") - F.max("score").over(item_window)))
        .groupBy("line_item")
        .agg(
            F.max_by("label", F.struct("score", "label")).alias("label"),
            (1 / F.sum("odds")).alias("chance"),
        )
    )
    majority_class = priors.agg(F.max(F.struct("prior", "label"))).scalar()
    return items.join(predictions, "line_item", "left").select(
        *items.columns,
        F.coalesce("label", majority_class["label"]).alias("predicted_cpi"),
        F.coalesce("chance", majority_class["prior"]).alias("confidence"),
    )


def propose_categories(job_costs: DataFrame, a_budgets: DataFrame) -> DataFrame:
    """Train on the job costs and classify each distinct system A description."""
    descriptions = a_budgets.filter("description != ''").selectExpr(
        "lower(description) AS line_item"
    )
    items = descriptions.groupBy("line_item").agg(F.count("*").alias("line_count"))
    return classify_items(items, count_labeled_items(job_costs))


def predict_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict a cost category for every budget description, including uncategorized ones."""
    return propose_categories(*read_tables(spark, source_dir, "job_costs", "a_budgets"))
