"""Test the per-line shuffle volume of the record linkage model."""

from __future__ import annotations

from floorcost.matching.linkage import link_lines
from tests.traffic import NO_BROADCAST_CONF, measure_shuffle_bytes


def test_candidate_shuffle_excludes_project_uuid(spark, configure):
    configure(NO_BROADCAST_CONF)
    num_lines, num_digests = 400, 32
    # Use oversized synthetic UUIDs so any shuffle that includes them shows in the total bytes.
    long_uuid_expr = " || ".join(
        f"sha2(concat(id, '/{n}'), 512)" for n in range(num_digests)
    )
    lines_df = spark.range(num_lines).selectExpr(
        f"{long_uuid_expr} AS project_uuid",
        "'it' AS cpi",
        "'ergonomic task chair' AS line_item",
        *(
            f"50D AS {name}"
            for name in ("a_budget", "s_budget", "w_budget", "w_projected")
        ),
        "50D AS w_paid",
    )
    links = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: links.extend(link_lines(lines_df).collect())
    )
    assert [row.link for row in links] == ["exact"] * num_lines
    assert 0 < shuffle_bytes < num_lines * num_digests * 128
