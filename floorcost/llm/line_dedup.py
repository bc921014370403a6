"""Corpus-wide removal of exact and near-duplicate lines.

The signature is a one-permutation MinHash, densified by rotation (Shrivastava and Li, 2014): all of
a line's character shingles are hashed onto a ring, and an LSH band is the next few hashes after a
fixed point. Two lines collide in a band if they share all of those hashes, as in standard MinHash,
but each shingle is hashed only once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import pairwise
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorcost.llm.columns import (
    NON_WHITESPACE_PATTERN,
    bind_once,
    index_range,
    with_column_no_inline,
)
from floorcost.llm.corpus import (
    DOCUMENT_KEYS,
    join_on_document_keys,
    configured,
    with_document_keys,
    checkpoint_lookup_table,
    read_table,
    document_sort_key,
    checkpoint,
)
from floorcost.llm.linking import JaccardThreshold, cluster_similar_nodes
from floorcost.llm.union_find import map_to_roots
from floorcost.operators.joins import lookup_join

WHITESPACE_CHARS = " \t\x0b\x0c\r"
# UTF-16 allows shingles to be sliced by byte offset, without scanning from the start of the line.
# The rare characters above U+FFFF count as two.
CHAR_BYTES = 2
# Codegen hashes this many shingles per row, several times faster than looping over an array.
SHINGLES_PER_ROW = 32
# A whole ring is deduplicated if at least a quarter of this many leading hashes are duplicates.
PROBED_HASHES = 12
SEARCH_STEPS = 12
BUCKETS_PER_LIST = 32_000
# Sample one in this many lines to detect skew. Much larger buckets are almost certain to be found.
LINES_PER_PROBE = 256
# Let AQE use a shuffled hash join, with no sorting, when all build-side partitions are this small.
HASH_JOIN_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
}


def find_duplicate_lines(
    documents: DataFrame,
    shingle_chars: int = 8,
    threshold: float = 0.8,
    bands: int = 12,
    band_rows: int = 4,
) -> DataFrame:
    """Return each duplicate's document keys, zero-based ``line_no`` and ``kept`` line location.

    Lines are split on ``\\n``, trimmed, lowercased and represented as sets of shingles of
    ``shingle_chars`` characters. A shorter line is a single shingle, and blank lines are ignored.
    Two lines match if the Jaccard similarity of their full sets is at least ``threshold``. The
    false negative rate at similarity s is about (1 - s ** band_rows) ** bands: 0.2% at 0.8, and
    higher for lines with fewer than 20 shingles, because their bands overlap.

    Each connected component keeps the first line of its smallest ``doc_id``, including in all
    duplicate rows of that document. Null ids sort last, and ties are broken by text hash.
    Null text has no lines, long lines are not truncated, and other columns are ignored.
    """
    if min(shingle_chars, bands, band_rows) < 1:
        raise ValueError("shingle_chars, bands and band_rows must be positive")
    similarity = _LineJaccard(threshold, shingle_chars)
    lines = (
        with_document_keys(documents)
        .select(
            *DOCUMENT_KEYS, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .withColumn("line", _trim_line(F.col("line")))
        .filter(F.col("line") != "")
        .withColumn("node", F.xxhash64("line"))
    )
    copy_count = F.count("*").alias("copies")
    distinct_lines = lines.groupBy("node").agg(
        F.first("line").alias("line"), copy_count
    )
    bucket_entries = checkpoint(
        _compute_lsh_buckets(
            _build_hash_rings(distinct_lines, shingle_chars), bands, band_rows
        )
    )
    members = checkpoint(
        bucket_entries.join(
            checkpoint_lookup_table(_find_shared_buckets(bucket_entries)), "bucket"
        )
    )

    # Lines with no exact duplicate and no bucket collision are always kept, so skip them.
    exact_duplicates = bucket_entries.filter("copies > 1").selectExpr(
        "node", "false AS shared"
    )
    candidates = members.selectExpr("node", "true AS shared").union(exact_duplicates)
    candidates = checkpoint_lookup_table(
        candidates.groupBy("node").agg(F.max("shared").alias("shared"))
    )
    occurrences = lines.join(candidates, "node")
    occurrences = checkpoint(
        occurrences.withColumn("line", F.when(F.col("shared"), F.col("line")))
    )
    contents = checkpoint(
        occurrences.filter("shared")
        .groupBy("node")
        .agg(F.first("line").alias("content"))
    )

    # Most shared buckets contain two lines and need only one comparison.
    pair_columns = F.min("node").alias("a"), F.max("node").alias("b")
    pairs = members.filter("pair").groupBy("bucket").agg(*pair_columns).drop("bucket")
    remaining_members = members.filter("NOT pair").drop("pair")
    with configured(documents.sparkSession, HASH_JOIN_CONF):
        roots = cluster_similar_nodes(
            remaining_members,
            pairs.union(_find_likely_originals(remaining_members)),
            contents,
            similarity,
        )

    occurrences = map_to_roots(
        occurrences.select("node", document_sort_key("line_no").alias("place")),
        "node",
        roots,
    )
    first_occurrences = occurrences.groupBy("node").agg(
        F.min("place").alias("kept"), F.count("*").alias("lines")
    )
    duplicates = lookup_join(
        occurrences, first_occurrences.filter("lines > 1"), "node"
    ).filter("place != kept")
    kept_location = F.col("kept").dropFields("unnamed").alias("kept")
    return duplicates.select("place.*", kept_location).drop("unnamed")


def _trim_line(line: Column) -> Column:
    # Trimming scans the whole line, so only trim the few lines that need it.
    needs_trim = reduce(
        or_, map(line.endswith, WHITESPACE_CHARS), F.ascii(line) <= ord(" ")
    )
    return F.when(needs_trim, F.btrim(line, F.lit(WHITESPACE_CHARS))).otherwise(line)


def _find_shared_buckets(bucket_entries: DataFrame) -> DataFrame:
    """Return each ``bucket`` with multiple lines; ``pair`` flags those known to have exactly two.

    Nearly all buckets contain one line, so bucket ids are shuffled in arrays, not one per row.
    Skewed buckets are detected in a sample and excluded first, which keeps the arrays small.
    """

    def find_adjacent_duplicates(sorted_buckets: Column) -> Column:
        return F.filter(
            sorted_buckets, lambda bucket, i: bucket == F.get(sorted_buckets, i + 1)
        )

    sampled_entries = bucket_entries.filter(F.col("node") % LINES_PER_PROBE == 0)
    skewed_buckets = checkpoint_lookup_table(
        sampled_entries.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return (
        bucket_entries.join(skewed_buckets, "bucket", "anti")
        .groupBy(
            F.pmod("bucket", F.lit(bucket_entries.count() // BUCKETS_PER_LIST + 1))
        )
        .agg(
            bind_once(
                F.sort_array(F.collect_list("bucket")), find_adjacent_duplicates
            ).alias("repeats")
        )
        # A plain explode would recompute each array to check whether it is empty.
        .select(F.explode_outer("repeats").alias("bucket"))
        .dropna()
        .groupBy("bucket")
        .agg((F.count("*") == 1).alias("pair"))
        .union(skewed_buckets.withColumn("pair", F.lit(False)))
    )


def _find_likely_originals(members: DataFrame) -> DataFrame:
    """Pair each line with the most frequent line in its buckets, which is likely the original."""
    representatives = members.withColumn(
        "rank", F.col("copies") + F.col("node") / 2.0**65
    ).groupBy("bucket")
    representatives = representatives.agg(
        F.max_by("node", "rank").alias("head"), F.max("rank").alias("rank")
    )
    by_line = lookup_join(members, representatives, "bucket").groupBy(
        F.col("node").alias("a")
    )
    return by_line.agg(F.max_by("head", "rank").alias("b"))


def _encode_lower_utf16(line: Column) -> Column:
    return F.encode(F.lower(line), "UTF-16LE")


def _count_shingles(encoded: Column, shingle_chars: int) -> Column:
    return F.greatest(
        (F.length(encoded) / CHAR_BYTES).cast("int") - shingle_chars + 1, F.lit(1)
    )


def _shingle_offsets(count: Column, step: int) -> Column:
    return F.sequence(F.lit(1), count * CHAR_BYTES, F.lit(step * CHAR_BYTES))


def _extract_shingle(
    encoded: Column, start: Column | int, shingle_chars: int
) -> Column:
    return F.substring(encoded, start, shingle_chars * CHAR_BYTES)


def _hash_line_shingles(line: Column, shingle_chars: int) -> Column:
    def hash_shingles(encoded: Column) -> Column:
        offsets = _shingle_offsets(_count_shingles(encoded, shingle_chars), 1)
        return F.transform(
            offsets,
            lambda offset: F.xxhash64(_extract_shingle(encoded, offset, shingle_chars)),
        )

    return bind_once(_encode_lower_utf16(line), hash_shingles)


def _with_shingle_hashes(
    lines: DataFrame, shingle_chars: int, hash_fn: Callable[[Column], Column]
) -> DataFrame:
    """Replace ``line`` with its shingle ``hashes``. Input partitioned by node needs no shuffle."""
    encoded, chunk = F.col("wide"), F.col("stretch")
    other_columns = [name for name in lines.columns if name not in ("node", "line")]
    hashes = [
        hash_fn(_extract_shingle(chunk, i * CHAR_BYTES + 1, shingle_chars))
        for i in range(SHINGLES_PER_ROW)
    ]
    remaining_count = F.col("count") - ((F.col("start") - 1) / CHAR_BYTES).cast("int")
    chunk_bytes = (SHINGLES_PER_ROW + shingle_chars - 1) * CHAR_BYTES
    return (
        lines.select(
            "node", *other_columns, _encode_lower_utf16(F.col("line")).alias("wide")
        )
        .withColumn("count", _count_shingles(encoded, shingle_chars))
        .withColumn(
            "start", F.explode(_shingle_offsets(F.col("count"), SHINGLES_PER_ROW))
        )
        .withColumn("stretch", F.substring(encoded, F.col("start"), chunk_bytes))
        # Make the column non-nullable to avoid a null check for every hash.
        .withColumn("stretch", F.coalesce(chunk, F.lit(b"")))
        .select(
            "node",
            *other_columns,
            F.array(*hashes).alias("hashes"),
            remaining_count.alias("left"),
        )
        .withColumn(
            "hashes", F.expr("if(left < size(hashes), slice(hashes, 1, left), hashes)")
        )
        # With a known ordering, Spark aggregates rows in one pass instead of sorting them twice.
        .sortWithinPartitions("node")
        .groupBy("node")
        .agg(F.flatten(F.collect_list("hashes")), *map(F.first, other_columns))
        .toDF("node", "hashes", *other_columns)
    )


class _LineJaccard(JaccardThreshold):
    """Jaccard threshold that compares lines by the 64-bit hashes of their shingles."""

    def __init__(self, threshold: float, shingle_chars: int):
        super().__init__(
            threshold, lambda line: _hash_line_shingles(line, shingle_chars)
        )
        self.chars = shingle_chars

    def sets(self, contents: DataFrame) -> DataFrame:
        hashed = _with_shingle_hashes(
            contents.withColumnRenamed("content", "line"), self.chars, F.xxhash64
        )
        return hashed.select("node", F.array_distinct("hashes").alias("set"))


def _build_hash_rings(distinct_lines: DataFrame, shingle_chars: int) -> DataFrame:
    """Return each line's sorted 32-bit shingle hashes as ``ring``."""
    ring = F.col("ring")
    sample = F.slice(ring, 1, PROBED_HASHES)
    has_many_duplicates = F.size(F.array_distinct(sample)) * 4 <= F.size(sample) * 3
    return (
        _with_shingle_hashes(distinct_lines, shingle_chars, F.hash)
        .select("node", "copies", F.sort_array("hashes").alias("ring"))
        .withColumn(
            "ring", F.when(has_many_duplicates, F.array_distinct(ring)).otherwise(ring)
        )
    )


def _compute_lsh_buckets(rings: DataFrame, bands: int, band_rows: int) -> DataFrame:
    """Return each line's distinct LSH buckets, hashing ``band_rows`` distinct hashes per band."""
    boundaries = [(band << 32) // bands - (1 << 31) for band in range(bands + 1)]
    band_ranges = (
        F.struct(F.lit(start), F.lit(end - 1)) for start, end in pairwise(boundaries)
    )
    # Count the hashes before the band start by binary search, or by sorting for very long lines.
    fallback_index = F.expr(
        "int(array_position(sort_array(concat(ring, array(point))), point)) - 1"
    )
    line_bands = rings.select(
        "*", F.inline(F.array(*band_ranges)).alias("point", "last")
    ).withColumn(
        "at", F.when(F.size("ring") >= 1 << SEARCH_STEPS, fallback_index).otherwise(0)
    )
    for step in (1 << power for power in reversed(range(SEARCH_STEPS))):
        next_index_expr = (
            f"at | if(get(ring, at | {step - 1}) < point, {step}, 0) AS at"
        )
        line_bands = line_bands.selectExpr(
            "node", "copies", "ring", "point", "last", next_index_expr
        )
    # Drop bands with no hash in their range, since they would duplicate the next band.
    line_bands = with_column_no_inline(line_bands, "at", F.col("at")).filter(
        "get(ring, at) <= last"
    )

    band_hashes = [F.get("ring", F.col("at") + offset) for offset in range(band_rows)]
    is_full_and_distinct = reduce(
        and_, (a < b for a, b in pairwise(band_hashes)), band_hashes[-1].isNotNull()
    )
    wrapped_hashes = F.concat(
        F.slice("ring", F.col("at") + 1, 4 * band_rows),
        F.slice("ring", 1, 4 * band_rows),
    )
    distinct_hashes = F.slice(F.array_distinct(wrapped_hashes), 1, band_rows)
    bucket = F.when(is_full_and_distinct, F.xxhash64(*band_hashes)).otherwise(
        F.xxhash64(distinct_hashes)
    )
    return line_bands.select("node", "copies", bucket.alias("bucket"))


def _rewrite_documents(documents: DataFrame, **settings) -> DataFrame:
    """Return each ``document`` struct, its ``removed`` line numbers and remaining text ``rest``."""
    removals = (
        find_duplicate_lines(documents, **settings)
        .groupBy(DOCUMENT_KEYS)
        .agg(F.sort_array(F.collect_set("line_no")).alias("removed"))
    )
    with configured(documents.sparkSession, HASH_JOIN_CONF):
        joined = join_on_document_keys(
            documents,
            checkpoint_lookup_table(removals, 1 + F.size("removed") / 8),
            "left",
        )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(index_range(F.size(lines)), "removed")
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    text = F.col("document.text")
    deduplicated_text = F.when(F.isnull("removed"), text).otherwise(
        bind_once(F.split(text, "\n"), join_remaining_lines)
    )
    return with_column_no_inline(joined, "rest", deduplicated_text).withColumn(
        "removed", F.coalesce("removed", F.array())
    )


def drop_duplicate_lines(documents: DataFrame, **settings) -> DataFrame:
    """Remove the lines found by ``find_duplicate_lines``, leaving everything else unchanged.

    Documents that become blank are dropped. Those that were already blank or null are kept.
    """
    rewritten = _rewrite_documents(documents, **settings)
    retained = rewritten.filter(
        (F.size("removed") == 0) | F.col("rest").rlike(NON_WHITESPACE_PATTERN)
    )
    updated_document = F.col("document").withField("text", F.col("rest"))
    return retained.select(updated_document.alias("document")).select("document.*")


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's text after line deduplication, along with the removed line numbers."""
    return _rewrite_documents(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        F.size("removed").cast("long").alias("n_removed"),
        F.array_join(F.col("removed").cast("array<string>"), ",").alias(
            "removed_lines"
        ),
        F.col("rest").alias("text"),
    )
