"""Exact set-containment join between patterns and sliding word windows of documents.

A pattern is a set of shingles, and a window matches if it contains at least ``need`` of them. With
shingles ordered by corpus frequency, a matching window must contain one of the pattern's
``size - need + 1`` rarest shingles (its prefix), so only those are joined (Xiao, Wang, Lin and Yu,
"Efficient similarity joins for near duplicate detection", 2008). Patterns stay in a DataFrame, so
their number is unbounded. Texts are never shuffled: size-capped Bloom filters select the few
candidate shingles, and the joins remove false positives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floorcost.llm.corpus import DOCUMENT_KEYS, with_document_keys, checkpoint
from floorcost.llm.hashing import (
    ALPHANUMERIC_TABLE,
    to_list_array,
    hash_shingles,
    hash_words,
    map_texts,
    iter_text_chunks,
    encode_text_as_last_column,
)
from floorcost.operators.joins import lookup_join

# Caps each Bloom filter at 32 MB. A saturated filter passes more rows to the joins but does not
# affect results.
MAX_FILTER_CELLS = 1 << 22
# Offsets of the four 6-bit fields of a shingle's hash. Each selects a bit in the same 64-bit cell.
FILTER_FIELDS = (34, 40, 46, 52)

PAIR_KEYS = ["row", "pattern"]


@dataclass(frozen=True)
class PatternJoinResult:
    """Documents and the shingles they share with their candidate patterns.

    ``documents`` has ``DOCUMENT_KEYS``, ``n_words`` and a unique ``row`` id for every input row.
    ``shared`` has one row per ``PAIR_KEYS`` and shared shingle, with its ``positions`` in the
    document, its ``offsets`` in the pattern, and the fields of the pattern's ``shape`` struct.
    """

    documents: DataFrame
    shared: DataFrame


def shingle_texts(df: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with ``n_words`` and ``shingles``, dropping rows that have no words."""

    def compute_shingles(texts: list[bytes]) -> list:
        words = hash_words(texts, ALPHANUMERIC_TABLE)
        hashes, bounds = hash_shingles(words, width)
        return [
            np.diff(words.bounds).astype(np.int32),
            to_list_array(hashes.view(np.int64), bounds),
        ]

    return map_texts(df, "n_words int, shingles array<long>", compute_shingles).filter(
        "n_words > 0"
    )


def build_match_criteria(
    shingles: Column, n_words: Column, threshold: float, window_factor: float = 1
) -> Column:
    """Build the ``shape`` struct that holds a pattern's match criteria.

    A match requires a ``threshold`` fraction of the distinct shingles within a window of
    ``window_factor * n_words`` words.
    """
    if not 0 < threshold <= 1 <= window_factor:
        raise ValueError("threshold must lie in (0, 1] and stretch must be at least 1")
    size = F.size(F.array_distinct(shingles))
    width = n_words - F.size(shingles) + 1
    return F.struct(
        size.alias("size"),
        F.ceil(size * F.lit(Decimal(str(threshold)))).cast("int").alias("need"),
        F.size(shingles).alias("length"),
        width.alias("width"),
        (
            F.ceil(n_words * F.lit(Decimal(str(window_factor)))).cast("int") - width + 1
        ).alias("reach"),
    )


def join_patterns(documents: DataFrame, patterns: DataFrame) -> PatternJoinResult:
    """Join documents to their candidate patterns using prefix filtering.

    ``patterns`` must have ``pattern`` (an id), ``shingles`` in text order and ``shape``.
    """
    documents = with_document_keys(documents)
    pattern_shingles = checkpoint(
        patterns.select(
            "pattern", "shape", F.posexplode("shingles").alias("offset", "shingle")
        )
        .groupBy("pattern", "shape", "shingle")
        .agg(F.collect_set("offset").alias("offsets"))
    )
    n_shingles, widths = pattern_shingles.agg(
        F.count("*"), F.collect_set("shape.width")
    ).first()
    cells = min(1 << (4 * n_shingles).bit_length(), MAX_FILTER_CELLS)
    pattern_filter = _build_bloom_filter(pattern_shingles, cells)

    rank = F.row_number().over(
        Window.partitionBy("pattern").orderBy("frequency", "shingle")
    )
    pattern_shingles = checkpoint(
        lookup_join(
            pattern_shingles,
            _count_shingle_frequencies(documents, widths, pattern_filter),
            "shingle",
            "left",
        )
        .fillna(0, "frequency")
        .withColumn("in_prefix", rank <= F.col("shape.size") - F.col("shape.need") + 1)
        .filter("frequency > 0")
    )
    prefixes = pattern_shingles.filter("in_prefix").select(
        "shingle", "pattern", "shape"
    )
    scanned = checkpoint(
        _find_shingle_occurrences(
            documents, widths, pattern_filter, _build_bloom_filter(prefixes, cells)
        )
    )
    doc_shingles = checkpoint(_rank_shingles_by_frequency(scanned, pattern_shingles))

    length_filter = F.col("n_words") >= F.col("shape.need") + F.col("shape.width") - 1
    positional_filter = F.col("from_here_on") >= F.col("shape.need")
    candidates = lookup_join(doc_shingles, prefixes, "shingle").filter(
        length_filter & positional_filter
    )
    shared = lookup_join(
        candidates.select(PAIR_KEYS).distinct(), pattern_shingles, "pattern"
    ).join(doc_shingles, ["row", "shingle"])
    shared = (
        shared.withColumn("common", F.count("*").over(Window.partitionBy(PAIR_KEYS)))
        .filter("common >= shape.need")
        .select(*PAIR_KEYS, "shape.*", "offsets", "positions")
    )
    return PatternJoinResult(
        scanned.select("row", *DOCUMENT_KEYS, "n_words"), checkpoint(shared)
    )


def _build_bloom_filter(df: DataFrame, cells: int) -> Broadcast:
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
        for shift in FILTER_FIELDS
    )
    cell_masks = (
        df.groupBy(F.pmod("shingle", F.lit(cells)))
        .agg(F.bit_or(F.expr(mask_expr)))
        .toArrow()
    )
    table = np.zeros(cells, np.int64)
    table[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return df.sparkSession.sparkContext.broadcast(table.view(np.uint64))


def _probe_bloom_filter(table: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Return the indices of the shingles that the Bloom filter might contain."""
    cells = table[shingles.view(np.int64) & (len(table) - 1)]
    candidates = np.flatnonzero(cells)
    for shift in FILTER_FIELDS:
        bit = (shingles[candidates] >> np.uint64(shift)) & np.uint64(63)
        candidates = candidates[(cells[candidates] >> bit) & np.uint64(1) == 1]
    return candidates


def _filter_shingles(
    texts: list[bytes], widths: Sequence[int], table: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingle the texts and keep the shingles that pass the Bloom filter.

    Returns the word count per text, then the text index, position and hash of each kept shingle.
    """
    words = hash_words(texts, ALPHANUMERIC_TABLE)
    matches = []
    n_words = np.diff(words.bounds)
    for width in widths or [1]:
        hashes, bounds = hash_shingles(words, width)
        hit_idx = _probe_bloom_filter(table, hashes)
        text_idx = np.searchsorted(bounds, hit_idx, "right") - 1
        is_full_width = n_words[text_idx] >= width
        matches.append(
            (
                text_idx[is_full_width],
                (hit_idx - bounds[text_idx])[is_full_width],
                hashes[hit_idx[is_full_width]],
            )
        )
    return n_words, *map(np.concatenate, zip(*matches))


def _count_shingle_frequencies(
    documents: DataFrame, widths: Sequence[int], bloom_filter: Broadcast
) -> DataFrame:
    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in iter_text_chunks(batches):
            hashes = _filter_shingles(texts, widths, bloom_filter.value)[-1].view(
                np.int64
            )
            yield pa.record_batch(
                [*np.unique(hashes, return_counts=True)], names=["shingle", "n"]
            )

    counts = encode_text_as_last_column(documents.select("text")).mapInArrow(
        count_shingles, "shingle long, n long"
    )
    return counts.groupBy("shingle").agg(F.sum("n").alias("frequency"))


def _find_shingle_occurrences(
    documents: DataFrame,
    widths: Sequence[int],
    pattern_filter: Broadcast,
    prefix_filter: Broadcast,
) -> DataFrame:
    """Return every document with the positions and hashes of its candidate pattern shingles.

    Both arrays are empty unless one of those shingles also passes ``prefix_filter``.
    """

    def find_occurrences(texts: list[bytes]) -> list:
        n_words, text_idx, positions, hashes = _filter_shingles(
            texts, widths, pattern_filter.value
        )
        selected = np.flatnonzero(
            np.isin(
                text_idx, text_idx[_probe_bloom_filter(prefix_filter.value, hashes)]
            )
        )
        selected = selected[np.argsort(text_idx[selected], kind="stable")]
        bounds = np.searchsorted(text_idx[selected], np.arange(len(texts) + 1))
        values = positions[selected].astype(np.int32), hashes[selected].view(np.int64)
        return [n_words, *(to_list_array(column, bounds) for column in values)]

    occurrences = map_texts(
        documents,
        "n_words long, position array<int>, shingle array<long>",
        find_occurrences,
    )
    return occurrences.withColumn("row", F.monotonically_increasing_id())


def _rank_shingles_by_frequency(
    scanned: DataFrame, pattern_shingles: DataFrame
) -> DataFrame:
    """Rank each document's distinct shingles by descending frequency, as ``from_here_on``."""
    occurrences = scanned.select(
        "row", "n_words", F.inline(F.arrays_zip("position", "shingle"))
    )
    rank_window = Window.partitionBy("row").orderBy(
        F.desc("frequency"), F.desc("shingle")
    )
    return (
        lookup_join(
            occurrences,
            pattern_shingles.select("shingle", "frequency").distinct(),
            "shingle",
        )
        .repartition("row")
        .groupBy("row", "n_words", "shingle", "frequency")
        .agg(F.sort_array(F.collect_list("position")).alias("positions"))
        .withColumn("from_here_on", F.row_number().over(rank_window))
    )


def find_exact_matches(shared: DataFrame) -> DataFrame:
    """Return ``PAIR_KEYS``, ``first_word`` and ``last_word`` for each verbatim pattern match."""
    start = (F.col("position") - F.col("offset")).alias("first_word")
    return (
        shared.withColumn("position", F.explode("positions"))
        .withColumn("offset", F.explode("offsets"))
        .groupBy(*PAIR_KEYS, "length", "width", start)
        .count()
        .filter("count = length")
        .selectExpr(
            *PAIR_KEYS, "first_word", "first_word + length + width - 2 AS last_word"
        )
    )


def find_containment_blocks(shared: DataFrame) -> DataFrame:
    """Find the windows that meet a pattern's threshold and merge overlapping ones into blocks.

    Each block has ``PAIR_KEYS``, ``first_word`` and ``last_word``, plus the ``overlap`` (in
    distinct shingles) and ``containment`` of its best window. A single sweep-line pass scores all
    windows: an occurrence counts toward those that include it and start after the shingle's
    previous occurrence.
    """
    entry_positions = F.transform(
        "positions",
        lambda pos, i: F.greatest(F.get("positions", i - 1), pos - F.col("reach")) + 1,
    )
    event_pair = F.expr(
        "array(struct(entry AS at, 1 AS change), struct(positions AS at, -1 AS change))"
    )
    pair_cols = [*PAIR_KEYS, "size", "need", "width"]
    occurrences = shared.select(
        *pair_cols, F.inline(F.arrays_zip(entry_positions.alias("entry"), "positions"))
    )
    events = occurrences.select(
        *pair_cols, F.col("positions").alias("first_word"), F.inline(event_pair)
    )
    running_window = (
        Window.partitionBy(PAIR_KEYS)
        .orderBy("at", F.desc("change"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matching_spans = events.withColumns(
        {
            "overlap": F.sum("change").over(running_window) + 1,
            "last_word": F.max("first_word").over(running_window) + F.col("width") - 1,
        }
    ).filter("change = -1 AND overlap >= need")
    return (
        assign_block_ids(matching_spans, PAIR_KEYS)
        .groupBy(*PAIR_KEYS, "block")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
            F.max("overlap").alias("overlap"),
            F.max(F.col("overlap") / F.col("size")).alias("containment"),
        )
        .drop("block")
    )


def assign_block_ids(spans: DataFrame, by: Sequence[str]) -> DataFrame:
    """Assign the same ``block`` id to spans in a group that overlap directly or transitively."""
    span_window = Window.partitionBy(*by).orderBy("first_word")
    prev_max_end = F.max("last_word").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = spans.withColumn("block", F.col("first_word") > prev_max_end)
    return with_start_flags.withColumn("block", F.count_if("block").over(span_window))
