"""License notice detection that tolerates line wrapping, rewording and reordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorcost.llm.containment import (
    find_containment_blocks,
    join_patterns,
    assign_block_ids,
    build_match_criteria,
    shingle_texts,
    find_exact_matches,
)
from floorcost.llm.corpus import DOCUMENT_KEYS, read_table, checkpoint
from floorcost.llm.license_texts import PHRASES, TEMPLATES
from floorcost.operators.joins import lookup_join, union_by_name

# Score for a document that mentions a license by name but contains no notice.
NAME_ONLY_SCORE = 0.5


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str, str]] = TEMPLATES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    threshold: float = 0.8,
    window_ratio: float = 1.25,
) -> DataFrame:
    """Return the document keys, ``n_words``, ``mentions`` and ``notices`` for each input row.

    ``mentions`` lists ``first_word``, ``last_word`` (zero-based) and ``label`` for each exact match
    of one of the ``phrases``. ``notices`` lists the same fields, plus ``containment``, for each
    block where a window of ``window_ratio`` times a template's length contains at least
    ``threshold`` of the template's distinct words. Among overlapping notices of the same family,
    ``best`` flags the top match by matched word count, then by containment; all ties are flagged.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null or
    empty text yields two empty arrays, and long texts are not truncated. Duplicate rows and rows
    with null ids each get their own output row. Other columns are ignored.
    """
    pattern_rows = dict.fromkeys(
        [*templates, *((None, label, phrase) for label, phrase in phrases)]
    )
    pattern_texts = documents.sparkSession.createDataFrame(
        list(pattern_rows), "family string, label string, text string"
    )
    words = F.col("shingles")
    n_words = F.col("n_words")
    criteria = F.when(F.isnull("family"), build_match_criteria(words, n_words, 1))
    patterns = checkpoint(
        shingle_texts(pattern_texts.repartition(1), width=1)
        .withColumn(
            "shape",
            criteria.otherwise(
                build_match_criteria(words, n_words, threshold, window_ratio)
            ),
        )
        .withColumn("pattern", F.xxhash64(words, "shape"))
    )
    joined = join_patterns(documents, patterns)
    labels = patterns.select("pattern", "family", "label")

    mentions = lookup_join(
        find_exact_matches(joined.shared), labels.filter("family IS NULL"), "pattern"
    )
    blocks = lookup_join(
        find_containment_blocks(joined.shared),
        labels.filter("family IS NOT NULL"),
        "pattern",
    )
    block_window = Window.partitionBy("row", "family", "block")
    is_best = (
        F.rank().over(block_window.orderBy(F.desc("overlap"), F.desc("containment")))
        == 1
    )
    blocks = assign_block_ids(blocks, ["row", "family"]).withColumn("best", is_best)

    span_columns = ["first_word", "last_word", "label"]
    array_columns = ["mentions", "notices"]
    matches = union_by_name(
        mentions.select("row", F.struct(*span_columns).alias("mentions")),
        blocks.select(
            "row", F.struct(*span_columns, "containment", "best").alias("notices")
        ),
    )
    matches_by_row = matches.groupBy("row").agg(
        *(F.sort_array(F.collect_list(name)).alias(name) for name in array_columns)
    )
    return joined.documents.join(matches_by_row, "row", "left").select(
        *DOCUMENT_KEYS,
        "n_words",
        *(F.coalesce(name, F.array()).alias(name) for name in array_columns),
    )


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's license labels, from mentions and notices, with a confidence score."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    mention_labels = F.col("mentions.label")
    notice_labels = F.filter("notices", lambda notice: notice.best).label
    fallback_score = F.when(F.size(mention_labels) > 0, NAME_ONLY_SCORE).otherwise(0.0)
    return scan_licenses(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(mention_labels).cast("long").alias("n_base"),
        F.array_min("mentions.first_word").cast("long").alias("first_word"),
        F.array_max("mentions.first_word").cast("long").alias("last_word"),
        format_labels(mention_labels).alias("base_labels"),
        format_labels(F.concat(mention_labels, notice_labels)).alias("labels"),
        F.coalesce(F.array_max("notices.containment"), fallback_score).alias("score"),
    )
