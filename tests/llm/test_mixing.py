"""Tests for source mixing: capped targets, shard allocation and sampling."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
import xxhash

from careops.llm.batches import splitmix64_mix
from careops.llm.mixing import (
    compute_capped_targets,
    sample_hypergeometric,
    join_mix_text,
    permute,
    plan_mix,
    allocate_shard_draws,
)
from careops.llm.queries import source_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    table,
    with_conflicting_columns,
    words,
    write_table,
)
from tests.support import sort_rows, rows, disable_broadcast_joins


def test_excess_over_cap_is_redistributed_by_weight():
    assert compute_capped_targets([10, 100, 890], [3, 2, 1], 1000, 3) == [30, 300, 670]
    assert compute_capped_targets([10, 0, 50], [1, 1, 0], 60, 3) == [30, 0, 0]
    with pytest.raises(ValueError, match="negative"):
        compute_capped_targets([1], [-1], 1, 3)


@pytest.mark.parametrize("scale", [1, 10**10])
def test_draws_have_hypergeometric_means_and_variances(scale):
    rng = np.random.default_rng(0)
    group_sizes = np.array([5, 0, 15, 30]) * scale
    sample_size = 20 * scale
    draws = np.array(
        [sample_hypergeometric(rng, group_sizes, sample_size) for _ in range(2000)]
    )
    total = float(group_sizes.sum())
    shares = group_sizes / group_sizes.sum()
    assert (draws.sum(axis=1) == sample_size).all() and (draws <= group_sizes).all()
    assert draws.mean(axis=0) == pytest.approx(sample_size * shares, rel=0.05)
    assert draws.var(axis=0) == pytest.approx(
        sample_size * shares * (1 - shares) * (total - sample_size) / (total - 1),
        rel=0.12,
    )


def test_shard_ranges_are_contiguous_and_exhaust_quotas():
    quotas = np.array([500, 0, 37, 1, 200])
    allocated = np.zeros(5, int)
    for shard in range(12):
        offsets, counts = allocate_shard_draws(quotas, shard, 64, seed=3)
        assert (offsets == allocated).all() and counts.sum() == (
            64 if shard < 11 else 34
        )
        allocated += counts
    assert (allocated == quotas).all()


@pytest.mark.parametrize("size", [1, 2, 7, 64, 1000])
def test_blocks_are_permuted(size):
    permuted = permute(
        np.arange(size + 1), np.full(size + 1, size), np.full(size + 1, 9, np.uint64)
    )
    assert sorted(permuted[:-1]) == list(range(size)) and permuted[-1] == size
    assert size < 64 or (permuted == np.arange(size + 1)).mean() < 0.2


def test_sources_meet_targets_regardless_of_partitioning(spark, tmp_path):
    rng = Random(1)
    docs = [
        (
            n,
            random_text(rng, rng.randrange(900)),
            None,
            rng.choice(["B", "B", "a", None]),
        )
        for n in range(60)
    ]
    docs += [(70, random_text(rng, 20), None, "z"), (71, "", None, "é"), docs[0]]
    docs += [
        (None, random_text(rng, 30_000), None, source) for source in ("B", "a", None)
    ]
    docs += [(80, text, None, "a") for text in EDGE_CASE_TEXTS]
    report = source_mix(
        spark, write_table(tmp_path / "one", "documents", docs)
    ).collect()
    assert sort_rows(report) == rows(
        source_mix(
            spark, write_table(tmp_path / "two", "documents", docs[::-1], files=1)
        )
    )
    assert sort_rows((row.doc_id, row.size) for row in report) == sort_rows(
        (doc[0], len(words(doc[1]))) for doc in docs
    )

    unit = (sum(row.size for row in report) - 60) / 5
    for source, target in {
        "B": unit,
        "a": 2 * unit,
        "z": 60,
        "é": 0,
        None: 2 * unit,
    }.items():
        source_rows = [row for row in report if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (sum(row.size for row in source_rows), target)
        }
        assert sum(row.taken for row in source_rows) == round(target)
    assert all(0 <= row.taken <= 3 * row.size for row in report)


def test_shards_contain_each_word_at_most_once_per_epoch(spark, tmp_path):
    docs = [
        (
            n,
            " ".join(f"{n}:{position}" for position in range(20 + n)),
            None,
            "ab"[n < 10],
        )
        for n in range(40)
    ]
    docs_df = with_conflicting_columns(
        table(spark, tmp_path, "documents", docs), "size target shard start name"
    )
    mix = plan_mix(docs_df, {"a": 2, "b": 1}, block_words=16, shard_blocks=10)
    chunks = join_mix_text(docs_df, mix).collect()

    for chunk in chunks:
        assert (
            words(chunk.text)
            == words(docs[chunk.doc_id][1])[chunk.first_word :][: chunk.n_words]
        )
    assert set(
        Counter(
            (chunk.epoch, word) for chunk in chunks for word in words(chunk.text)
        ).values()
    ) == {1}
    sampled_counts = Counter(
        chunk.doc_id for chunk in chunks for _ in range(chunk.n_words)
    )
    assert rows(mix.documents, "doc_id taken") == [
        (n, sampled_counts[n]) for n in range(40)
    ]
    slots = [(chunk.slot, chunk.offset) for chunk in chunks if chunk.shard == 0]
    assert slots == sorted(slots) and {slot for slot, _ in slots} == set(range(10))
    assert len({(chunk.shard, chunk.source) for chunk in chunks}) > 1.5 * len(
        {chunk.shard for chunk in chunks}
    )


def test_sampled_word_counts_match_reference(spark, tmp_path):
    rng, block_words = Random(2), 16
    docs = [
        (n, random_text(rng, rng.randrange(60)), None, "ab"[n % 4 == 0])
        for n in range(50)
    ]
    docs_df = table(spark, tmp_path, "documents", docs)
    mix = plan_mix(docs_df, {"a": 1, "b": 1}, block_words=block_words, shard_blocks=7)

    def chained_hash(*fields: bytes) -> int:
        value = 42
        for field in fields:
            value = xxhash.xxh64_intdigest(field, value)
        return value - (value >> 63 << 64)

    def get_sort_key(doc: tuple, num_buckets: int) -> tuple:
        key = chained_hash(doc[0].to_bytes(8, "little"), doc[1].encode()).to_bytes(
            8, "little", signed=True
        )
        seed = bytes(4)
        return chained_hash(key, seed) % num_buckets, chained_hash(seed, key)

    sampled_counts = Counter()
    target = round(sum(len(words(doc[1])) for doc in docs) / 2)
    for source_index, source in enumerate("ab"):
        source_docs = [doc for doc in docs if doc[3] == source]
        sorted_docs = sorted(
            (get_sort_key(doc, math.ceil(math.sqrt(len(source_docs)))), doc)
            for doc in source_docs
        )
        word_doc_ids = [doc[0] for _, doc in sorted_docs for _ in words(doc[1])]
        block_indices = np.arange(math.ceil(len(word_doc_ids) / block_words))
        sampled_ids = []
        for epoch in range(3):
            keys = splitmix64_mix(
                splitmix64_mix(np.full(len(block_indices), source_index, np.uint64))
                + epoch
            )
            for block in permute(
                block_indices,
                np.full(len(block_indices), len(word_doc_ids) // block_words),
                keys,
            ):
                sampled_ids += word_doc_ids[block * block_words :][:block_words]
        sampled_counts.update(sampled_ids[:target])
    assert rows(mix.documents, "doc_id taken") == [
        (n, sampled_counts[n]) for n in range(50)
    ]


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert source_mix(spark, write_table(tmp_path, "documents", [])).isEmpty()


def test_text_is_shuffled_only_for_join_and_sharding(spark, tmp_path):
    docs_df = table(spark, tmp_path, "documents", [(1, "a few words", None, "a")])
    with disable_broadcast_joins(spark):
        plan = (
            join_mix_text(docs_df, plan_mix(docs_df, {"a": 1}))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    # The third exchange shuffles the chunk metadata, which has no text yet.
    assert plan.count("Exchange") == 3
