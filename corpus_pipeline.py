"""Build a training data mixture from raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py SOURCE_DIR OUTPUT_DIR

``SOURCE_DIR`` contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Each stage
takes the previous stage's output and returns documents with the same columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.llm.corpus import read_table, checkpoint
from floorcost.llm.decontamination import decontaminate
from floorcost.llm.line_dedup import drop_duplicate_lines
from floorcost.llm.mixing import sample_mixture
from floorcost.llm.near_duplicates import drop_near_duplicates
from floorcost.llm.quality import (
    fit_log_ratios,
    filter_by_quality,
    filter_trusted_labels,
)
from floorcost.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or unlike those labelled as good."""
    trusted_labels = filter_trusted_labels(read_table(spark, sf_dir, "labels"))
    return filter_by_quality(docs, fit_log_ratios(docs, trusted_labels))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate near-identical lines and recompute ``n_chars``."""
    return drop_duplicate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents using five-word shingles and an 80% similarity threshold."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, rebalancing across sources, languages and topics."""
    return sample_mixture(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, checkpointing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source_dir", help="folder that holds the tables as NAME.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the mixture")
    args = parser.parse_args()
    run(build_session(), args.source_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
