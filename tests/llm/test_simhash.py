"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import pytest
import xxhash

from careops.llm.queries import near_copy_groups
from careops.llm.simhash import drop_near_duplicates, link_fingerprints
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    table,
    with_conflicting_columns,
    write_table,
)
from tests.support import sort_rows, rows


def reference_simhash(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = (
        [
            b" ".join(tokens[start : start + 3])
            for start in range(max(len(tokens) - 2, 1))
        ]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                components[src] | components[dst], components[src] | components[dst]
            )
    return components


def reference_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_report_matches_brute_force(spark, tmp_path):
    rng = Random(1)
    mutated_words = random_text(rng, 600).split()
    texts = []
    for _ in range(30):
        mutated_words[rng.randrange(600)] = "EDIT"
        texts += [" ".join(mutated_words), random_text(rng, 30)]
    texts += [
        texts[0].upper(),
        texts[0],
        random_text(rng, 70_000),
        "same " * 70_000,
        *EDGE_CASE_TEXTS,
    ]
    docs = [
        *enumerate(texts),
        (None, texts[1]),
        (None, "without any id"),
        (3, texts[3]),
        (3, "another text"),
    ]

    fingerprints = [reference_simhash(text) for _, text in docs]
    components = reference_components(
        fingerprints, reference_close_pairs(set(fingerprints), 3)
    )
    assert max(map(len, components.values())) > 3
    fingerprints_with_id = [
        (doc_id, value)
        for (doc_id, _), value in zip(docs, fingerprints, strict=True)
        if doc_id is not None
    ]
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                (
                    other_id
                    for other_id, value in fingerprints_with_id
                    if value in components[fingerprint]
                ),
                default=None,
            ),
        )
        for (doc_id, _), fingerprint in zip(docs, fingerprints, strict=True)
    ]
    assert rows(
        near_copy_groups(spark, write_table(tmp_path, "documents", docs))
    ) == sort_rows(expected)


@pytest.mark.parametrize(("distance", "bucket_size"), [(3, 16), (4, 512)])
def test_splitting_skewed_buckets_preserves_connected_components(
    spark, distance, bucket_size
):
    rng = Random(2)
    bit_ranges = [range(64), range(32, 64), range(0, 20), range(24, 40)]
    unsigned = {
        sum(1 << bit for bit in rng.sample(bits, rng.randint(2, 7)))
        for bits in bit_ranges * 70
    }
    fingerprints = [value - 2**64 * (value >> 63) for value in unsigned]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    ).coalesce(2)
    edges = rows(link_fingerprints(fingerprints_df, distance, bucket_size))
    reference_edges = reference_close_pairs(fingerprints, distance)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, reference_edges
    )
    assert (
        20
        < len(set(reference_components(fingerprints, reference_edges).values()))
        < len(fingerprints) - 20
    )


def test_keeps_one_row_per_duplicate_group(spark, tmp_path):
    docs = [
        (2, "a b c d"),
        (1, "A B  c d"),
        (1, "A B  c d"),
        (None, "x y z"),
        (None, "X y z"),
        (5, None),
        (6, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            table(spark, tmp_path, "documents", docs), "identity fingerprint doc_key"
        )
    )
    assert rows(deduplicated_df, "doc_id identity fingerprint") == [
        (doc_id, "mine", "mine") for doc_id in (1, 5, None)
    ]


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert near_copy_groups(spark, write_table(tmp_path, "documents", [])).isEmpty()
