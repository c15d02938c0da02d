"""Tests for phrase mining against a brute-force Python reference implementation."""

import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from careops.llm import collocations
from careops.llm.collocations import frequent_phrases, rank_collocations
from careops.llm.occurrence_runs import Occurrences, join_adjacent
from careops.llm.queries import set_phrases
from careops.operators.shaping import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import sort_rows, rows


def reference_collocations(
    docs: list[tuple], min_count: int, top_k: int, absorbed_percent: int = 100
) -> list[tuple]:
    counts_by_lang = defaultdict(Counter)
    for text, lang in docs:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in range(1, 6):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*(words[n:] for n in range(size)), strict=False)
                )
    ranked = []
    for lang, counts in counts_by_lang.items():
        total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = {
            phrase: freq
            for phrase, freq in counts.items()
            if len(phrase) > 1 and freq >= min_count
        }
        subsumed = {
            subphrase
            for phrase, freq in candidates.items()
            for subphrase in (
                phrase[start:end] for start in range(5) for end in range(start + 2, 6)
            )
            if subphrase != phrase
            and 100 * freq >= absorbed_percent * counts[subphrase]
        }
        scored = []
        for phrase in candidates.keys() - subsumed:
            freq, splits = counts[phrase], [
                (k, counts[phrase[:k]], counts[phrase[k:]])
                for k in range(1, len(phrase))
            ]
            score, _, left, right = min(
                (1000 * freq * total_words // (left * right), k, left, right)
                for k, left, right in splits
            )
            scored.append((" ".join(phrase), freq, left, right, total_words, score))
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        ranked += [
            (lang, rank, *row) for rank, row in enumerate(scored[:top_k], start=1)
        ]
    return sort_rows(ranked)


def generate_documents() -> list[tuple]:
    rng = Random(5)
    fragments = [
        "a",
        "B",
        "c",
        "É",
        "é",
        "😀",
        "￮",
        "no\xa0break",
        "New York City Hall of fame",
        "ad hoc",
        "İ K",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\x0b", "!?"]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(60))
        for _ in range(90)
    ]
    texts += [*EDGE_CASE_TEXTS, *["?! " * 900] * 3, "la " * 30_000, *texts[:20]]
    return [
        (rng.choice([None, 1, 2]), text, rng.choice(["en", "en", "und", None, ""]))
        for text in texts
    ]


@pytest.mark.parametrize(("top", "absorbed_percent"), [(2000, 100), (25, 40)])
def test_collocations_match_reference(spark, tmp_path, top, absorbed_percent):
    records = generate_documents()
    docs_df = with_conflicting_columns(
        table(spark, tmp_path, "documents", records),
        "piece position phrase phrase_id frequency",
    )
    ranked_df = rank_collocations(
        frequent_phrases(docs_df, min_count=4),
        top=top,
        absorbed_percent=absorbed_percent,
    )
    assert rows(ranked_df) == reference_collocations(
        [row[1:] for row in records], 4, top, absorbed_percent
    )


@pytest.mark.parametrize("either_join", ["shuffle"], indirect=True)
def test_collocations_match_reference_with_small_runs_and_shuffle_joins(
    spark, tmp_path, either_join
):
    records = generate_documents()
    docs_df = table(spark, tmp_path, "documents", records)
    ranked_df = rank_collocations(
        frequent_phrases(docs_df, min_count=9, run_bytes=1000)
    )
    assert rows(ranked_df) == reference_collocations(
        [row[1:] for row in records], 9, 2000
    )


def test_collocations_match_reference_on_sample_data(spark, data_dir):
    docs = pq.read_table(data_dir / "sf0.01" / "documents.parquet").to_pydict()
    expected = reference_collocations(
        list(zip(docs["text"], docs["lang"], strict=True)), 100, 2000
    )
    assert expected
    assert rows(set_phrases(spark, str(data_dir / "sf0.01"))) == expected


def test_merge_join_pairs_only_adjacent_positions_within_a_segment():
    run = Occurrences(
        *np.array(
            [(0, 0, 7), (0, 1, 8), (0, 3, 7), (1, 4, 7), (1, 5, 8), (1, 6, 8)]
        ).T.copy()
    )
    candidates, partial_counts = join_adjacent(
        Occurrences.unpack(run.pack()[0]), shares=1
    )
    assert np.transpose(candidates).tolist() == [[0, 0, 0], [1, 4, 0], [1, 5, 1]]
    assert partial_counts.to_pylist() == [
        {
            "share": 0,
            "first_no": 0,
            "left_id": [7, 8],
            "right_id": [8, 8],
            "count": [2, 1],
        }
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 7 * 10**11 + 1
    left = 9 * 10**12 + 7
    right = 8 * 10**12 + 3
    total_words = 10**14 + 9
    schema = """lang string, phrase_id long, n_words int, phrase string, frequency long, left_id long, right_id long,
        lang_words long"""
    phrases = [
        ("en", 1, 1, "x", left, 0, 0, total_words),
        ("en", 2, 1, "y", right, 0, 0, total_words),
        ("en", 1, 2, "x y", freq, 1, 2, total_words),
    ]
    expected = [
        (
            "en",
            1,
            "x y",
            freq,
            left,
            right,
            total_words,
            1000 * freq * total_words // (left * right),
        )
    ]
    assert (
        rows(rank_collocations(create_literal_df(spark, schema, phrases))) == expected
    )


@pytest.mark.parametrize("records", [[], [(1, None, None), (2, "too rare", "en")]])
def test_returns_no_rows_without_frequent_phrases(spark, tmp_path, records):
    assert (
        rows(
            rank_collocations(
                frequent_phrases(table(spark, tmp_path, "documents", records))
            )
        )
        == []
    )


def test_partition_is_split_into_runs_with_one_row_group_each(spark, monkeypatch):
    original_store_runs = collocations._store_runs
    parquet_stats = []

    def store_runs_spy(*args):
        stored_df = original_store_runs(*args)
        footers = [pq.read_metadata(path) for path in stored_df.inputFiles()]
        parquet_stats.append(
            (
                sum(footer.num_rows for footer in footers),
                sum(footer.num_row_groups for footer in footers),
            )
        )
        return stored_df

    monkeypatch.setattr(collocations, "_store_runs", store_runs_spy)
    docs_df = spark.range(20, numPartitions=1).selectExpr(
        "repeat('so it is. ', 60) AS text", "'en' AS lang"
    )
    assert frequent_phrases(docs_df, max_words=2, run_bytes=1000).count() == 5
    assert parquet_stats == [(10, 10)] * 3
