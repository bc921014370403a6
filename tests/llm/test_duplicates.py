"""Tests for near-duplicate document and line detection against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import pairwise

from pyspark.sql import functions as F

from floorcost.llm import corpus, line_dedup, linking
from floorcost.llm.line_dedup import drop_duplicate_lines, find_duplicate_lines
from floorcost.llm.linking import JaccardThreshold, cluster_similar_nodes
from floorcost.llm.near_duplicates import find_near_duplicates, near_duplicate_groups
from floorcost.llm.union_find import union_find
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    collect_by_id,
    mutate_words,
    cluster_by_brute_force,
    make_document_rows,
    random_words,
    make_ngrams,
    split_on_whitespace,
)
from tests.traffic import (
    NO_BROADCAST_CONF,
    measure_shuffle_bytes,
    measure_shuffle_records,
)


def hard_cases(num_words: int, num_edits: int) -> list[list[str]]:
    """Generate groups where comparing each text to a single candidate would miss matches."""
    base = random_words(1, num_words)
    boilerplate = random_words(2, num_words)
    chain_words = random_words(3, 5 * num_words)
    # All variants are near-duplicates of the base, but rarely of each other.
    star = [mutate_words(base, seed, num_edits) for seed in range(100, 220)] + [base]
    # Many distinct texts share the same boilerplate, and a few have a near-duplicate.
    boilerplate_texts = [
        boilerplate + random_words(seed, num_words // 6) for seed in range(300, 420)
    ]
    near_duplicates = [[*words, "more"] for words in boilerplate_texts[::10]]
    chain = [
        chain_words[i : i + num_words] for i in range(0, 4 * num_words, num_words // 15)
    ]
    texts = (
        star
        + boilerplate_texts
        + near_duplicates
        + chain
        + [random_words(4, num_words)] * 150
    )
    return random.Random(0).sample(texts, len(texts))


def test_union_find_on_long_chains_without_broadcasts(table, monkeypatch):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 0)
    shuffled_nodes = random.Random(1).sample(range(1_000, 1_020), 20)
    edges = [*pairwise(range(120)), *pairwise(shuffled_nodes), (7, 7), (5_000, 5_000)]
    roots = dict(union_find(table(edges, "a long, b long")).collect())
    assert roots == dict.fromkeys(range(1, 120), 0) | dict.fromkeys(
        range(1_001, 1_020), 1_000
    )


def test_bucket_clustering_matches_brute_force_without_candidate_pairs(
    table, monkeypatch
):
    monkeypatch.setattr(linking, "SETS_PER_TILE", 16)
    rng = random.Random(2)
    sets = {node: set(rng.sample(range(13), rng.randint(7, 10))) for node in range(90)}
    contents = table(
        enumerate(map(list, sets.values())), "node long, content array<long>"
    )
    members = contents.select("node", F.explode(F.lit([1, 2])).alias("bucket"))
    empty_pairs = table([], "a long, b long")
    roots = dict(
        cluster_similar_nodes(
            members, empty_pairs, contents, JaccardThreshold(0.8)
        ).collect()
    )
    assert 10 < len(roots) < 80
    assert {node: roots.get(node, node) for node in sets} == cluster_by_brute_force(
        sets
    )


def test_finds_matches_in_overlapping_small_and_large_buckets(table, monkeypatch):
    monkeypatch.setattr(linking, "SETS_PER_TILE", 16)
    sets = {
        node: {*range(5), *range(100 * node, 100 * node + 20)} for node in range(1, 40)
    }
    # Node 25's elements are mostly unique in the large bucket. Its match is only in the small one.
    sets |= {2: sets[1] - {0}, 39: sets[25] - {0}}
    contents = table(
        zip(sets, map(list, sets.values())), "node long, content array<long>"
    )
    bucket_rows = [(node, 1) for node in range(1, 30)] + [
        (node, 2) for node in range(25, 40)
    ]
    members = table(bucket_rows, "node long, bucket long")
    empty_pairs = table([], "a long, b long")
    roots = dict(
        cluster_similar_nodes(
            members, empty_pairs, contents, JaccardThreshold(0.8)
        ).collect()
    )
    assert roots == {2: 1, 39: 25}


def test_clusters_small_bucket_without_shuffling_set_elements(spark, table, configure):
    configure(NO_BROADCAST_CONF)
    num_nodes, num_shared, num_unique = 60, 300, 800

    def generate_elements(seed):
        positions = F.sequence(F.lit(1), F.lit(num_shared + num_unique))
        return F.transform(
            positions, lambda pos: F.xxhash64(pos, F.when(pos > num_shared, seed))
        )

    contents = table(
        [(node, max(node, 1)) for node in range(num_nodes)], "node long, content long"
    )
    members = contents.selectExpr("node", "1L AS bucket")
    empty_pairs = table([], "a long, b long")
    roots = {}

    def run_clustering():
        roots.update(
            cluster_similar_nodes(
                members, empty_pairs, contents, JaccardThreshold(0.8, generate_elements)
            ).collect()
        )

    shuffle_bytes = measure_shuffle_bytes(spark, run_clustering)
    assert roots == {1: 0}
    assert 0 < shuffle_bytes < num_nodes * num_unique * 8


def test_jaccard_threshold_is_exact_for_very_large_sets(table):
    set_size, overlap = 1_799_999_000, 1_599_998_000
    overlaps = table(
        [(overlap - 1, set_size), (overlap, set_size)], "common int, size int"
    )
    meets_threshold = JaccardThreshold(0.799_999).reached_by(
        F.col("common"), F.col("size"), F.col("size")
    )
    assert [row.common for row in overlaps.filter(meets_threshold).collect()] == [
        overlap
    ]


def test_near_duplicates_match_brute_force(table):
    borderline = random_words(9, 14)
    edge_cases = [
        None,
        "",
        " \n",
        "One",
        "one\t",
        "ÉA b",
        "éa B",
        "a b c",
        borderline,
        borderline[:12],
    ]
    documents = make_document_rows(edge_cases + hard_cases(120, 2))
    shingles = {
        doc_id: set(make_ngrams(split_on_whitespace(text), 5))
        for doc_id, text in documents
    }
    actual = collect_by_id(find_near_duplicates(table(documents, files=3)))
    expected = cluster_by_brute_force(shingles)
    assert [expected[doc_id] for doc_id in range(10)] == [0, 1, 2, 3, 3, 5, 6, 7, 8, 8]
    for doc_id, group_id in expected.items():
        assert actual[doc_id][2:] == (
            len(shingles[doc_id]),
            group_id,
            group_id == doc_id,
        )


def test_groups_match_reference_sql_after_shuffle_output_loss(
    spark, sample_dir, by_sql
):
    groups = near_duplicate_groups(spark, sample_dir)
    groups.collect()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(groups, by_sql("near_duplicate_groups"))


def test_duplicate_lines_match_brute_force(table):
    cjk_text = "".join(chr(0x4E00 + 7 * i % 997) for i in range(300))
    edge_cases = ["la " * 50, "LA " * 400, "ok", " OK\r", "ok!", cjk_text, cjk_text[3:]]
    lines = edge_cases + [" ".join(words) for words in hard_cases(60, 2)]
    lines_by_position = {divmod(i, 5): line for i, line in enumerate(lines)}
    documents = make_document_rows(
        "\n".join(lines[i : i + 5]) for i in range(0, len(lines), 5)
    )
    shingles = {
        pos: set(make_ngrams(line.strip().lower(), 8))
        for pos, line in lines_by_position.items()
    }
    expected = {
        pos: root
        for pos, root in cluster_by_brute_force(shingles).items()
        if pos != root
    }
    actual = find_duplicate_lines(table(documents, files=3)).collect()
    assert {
        (r.doc_id, r.line_no): (r.kept.doc_id, r.kept.line_no) for r in actual
    } == expected


def test_lsh_recall_for_lines_at_similarity_threshold(table):
    documents = []
    for seed in range(900):
        num_shingles = (30, 100, 400)[seed % 3]
        line = "".join(random_words(seed, 140))[: num_shingles + 7]
        documents.append((seed, f"{line}\n{line[: 4 * num_shingles // 5 + 7]}"))
    assert find_duplicate_lines(table(documents)).count() >= 0.98 * len(documents)


def test_unrelated_lines_are_not_shuffled_once_per_band(spark, table):
    lines = [" ".join(random_words(seed, 30)) for seed in range(2_000)]
    documents = table(make_document_rows([*lines, f"{lines[7]}!"]))
    actual = []
    shuffle_records = measure_shuffle_records(
        spark, lambda: actual.extend(find_duplicate_lines(documents).collect())
    )
    assert [(row.doc_id, row.kept.doc_id) for row in actual] == [(len(lines), 7)]
    assert 0 < shuffle_records < 2 * len(lines)


def test_finds_shared_buckets_for_probed_and_unprobed_lines(table, monkeypatch):
    monkeypatch.setattr(line_dedup, "BUCKETS_PER_LIST", 500)
    probe_node = line_dedup.LINES_PER_PROBE
    buckets = {
        -5: [1, 2],
        0: [1, probe_node],
        1: [1, 2, 3],
        2: [-probe_node, probe_node],
        3: range(3_000),
    }
    buckets |= {bucket: [bucket] for bucket in range(10, 900)}
    rows = [(node, bucket) for bucket, nodes in buckets.items() for node in nodes]
    shared_buckets = line_dedup._find_shared_buckets(
        table(rows, "node long, bucket long", files=3)
    )
    assert sorted(shared_buckets.collect()) == [
        (-5, True),
        (0, True),
        (1, False),
        (2, False),
        (3, False),
    ]


def test_deduplication_preserves_order_of_remaining_lines(table, built_in_only):
    menu = "Home | About us | Products | Contact | Imprint"
    texts = [
        f"one\n\n{menu}\n",
        f"{menu}.\n\ntwo\n  \ntwo\nthree",
        f"{menu}\n\none",
        None,
        " ",
    ]
    texts += [
        " ".join(random_words(1, 3_000)),
        " ".join(mutate_words(random_words(1, 3_000), 1, 40)),
    ]
    deduplicated = built_in_only(
        drop_duplicate_lines(table(make_document_rows(texts)))
    ).collect()
    assert dict(deduplicated) == {
        0: texts[0],
        1: "\ntwo\n  \nthree",
        3: None,
        4: " ",
        5: texts[5],
    }
