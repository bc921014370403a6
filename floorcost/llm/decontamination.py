"""Detect benchmark passages that have leaked into training documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.llm.containment import (
    find_containment_blocks,
    join_patterns,
    build_match_criteria,
    shingle_texts,
    find_exact_matches,
)
from floorcost.llm.corpus import (
    DOCUMENT_KEYS,
    read_table,
    checkpoint,
    exclude_documents,
)
from floorcost.operators.joins import lookup_join, union_by_name


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Report each document row's overlap with a ``benchmark`` of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. In
    addition to ``DOCUMENT_KEYS`` and ``n_words``, each row has:

    * ``hit_words``: the zero-based positions of the words in any exact match, defined as
      ``window_words`` consecutive words of an item, or all the words of a shorter item;
    * ``quoted_items``: the ids of the items with an exact match, as sorted strings;
    * ``contained_items``: the ids of the items for which a window of the item's own length contains
      at least a ``threshold`` fraction of its distinct shingles, in any order;
    * ``containment``: the largest such fraction, or 0 if no item is contained.

    Null texts, empty texts and an empty benchmark produce no matches. Long texts are not truncated.
    Duplicate rows and rows with null ids each get their own output row. Items that share an id are
    listed once, and an item with a null id produces hits but is not listed. Other columns are
    ignored.
    """
    if not 0 < shingle_words <= window_words:
        raise ValueError("shingle_words must lie between 1 and window_words")
    patterns = checkpoint(
        _build_benchmark_patterns(benchmark, window_words, shingle_words, threshold)
    )
    joined = join_patterns(documents, patterns)
    ngram_patterns, item_patterns = (
        patterns.filter(predicate).select("pattern", "item_id")
        for predicate in ("is_quote", "NOT is_quote")
    )

    exact_matches = checkpoint(
        find_exact_matches(
            lookup_join(joined.shared, ngram_patterns, "pattern", "semi")
        )
    )
    blocks = find_containment_blocks(
        lookup_join(joined.shared, item_patterns, "pattern", "semi")
    )
    quoted_items = lookup_join(
        exact_matches.select("row", "pattern").distinct(), ngram_patterns, "pattern"
    )
    matches = union_by_name(
        exact_matches.select(
            "row", F.explode(F.sequence("first_word", "last_word")).alias("word")
        ),
        quoted_items.selectExpr("row", "item_id AS quoted"),
        lookup_join(blocks, item_patterns, "pattern").selectExpr(
            "row", "item_id AS contained", "containment"
        ),
    )
    array_cols = {
        "hit_words": "word",
        "quoted_items": "quoted",
        "contained_items": "contained",
    }
    matches_by_row = matches.groupBy("row").agg(
        *(
            F.sort_array(F.collect_set(source_col)).alias(name)
            for name, source_col in array_cols.items()
        ),
        F.max("containment").alias("containment"),
    )
    return joined.documents.join(matches_by_row, "row", "left").select(
        *DOCUMENT_KEYS,
        "n_words",
        *(F.coalesce(name, F.array()).alias(name) for name in array_cols),
        F.coalesce("containment", F.lit(0.0)).alias("containment"),
    )


def _build_benchmark_patterns(
    benchmark: DataFrame, window_words: int, width: int, threshold: float
) -> DataFrame:
    """Build a pattern for each item and each of its n-grams. Identical patterns share an id."""
    items = shingle_texts(
        benchmark.select(F.col("item_id").cast("string"), "text"), width
    )
    n_words = F.col("n_words")
    shingles = F.col("shingles")
    ngram_starts = F.sequence(
        F.lit(1), F.greatest(n_words - window_words + 1, F.lit(1))
    )
    pattern_starts = F.array_append(ngram_starts, F.lit(None).cast("int"))
    is_ngram = F.isnotnull("start")
    ngram_shingles = F.slice(shingles, F.col("start"), window_words - width + 1)
    ngram_criteria = F.when(
        is_ngram,
        build_match_criteria(shingles, F.least(n_words, F.lit(window_words)), 1),
    )
    return (
        items.withColumn("start", F.explode(pattern_starts))
        .withColumn("shingles", F.when(is_ngram, ngram_shingles).otherwise(shingles))
        .withColumn(
            "shape",
            ngram_criteria.otherwise(
                build_match_criteria(shingles, n_words, threshold)
            ),
        )
        .withColumns({"is_quote": is_ngram, "pattern": F.xxhash64(shingles, "shape")})
        .drop("start", "n_words")
    )


def decontaminate(documents: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop documents with an exact or containment match; see ``find_contamination``."""
    contamination = find_contamination(documents, benchmark, **kwargs)
    return exclude_documents(
        documents, contamination.filter("size(hit_words) > 0 OR containment > 0")
    )


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report, per document, how many words match the benchmark exactly and which items match."""
    tables = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("quoted_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("quoted_items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
