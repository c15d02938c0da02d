"""Tests for decontamination against a brute-force sliding-window reference implementation."""

import re
from random import Random

from careops.llm.decontamination import (
    build_benchmark_windows,
    build_index,
    group_matches_by_item_set,
    mark_contamination,
    search,
    prefilter_postings,
)
from careops.llm.frames import store
from careops.llm.queries import benchmark_leaks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    digest,
    random_text,
    uses_python_workers,
    table,
    with_conflicting_columns,
    write_table,
)
from tests.support import sort_rows, rows, disable_broadcast_joins


def terms(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(
    doc_id: int | None, text: str | None, benchmark: list[tuple]
) -> tuple:
    doc_terms = terms(text)
    hit_positions = set()
    hit_item_ids = set()
    for item_id, item_terms in (
        (item_id, terms(item_text))
        for item_id, item_text in benchmark
        if terms(item_text)
    ):
        window_size = min(len(item_terms), 10)
        windows = {
            item_terms[start : start + window_size]
            for start in range(len(item_terms) - window_size + 1)
        }
        for start in (
            start
            for start in range(len(doc_terms))
            if doc_terms[start : start + window_size] in windows
        ):
            hit_positions |= set(range(start, start + window_size))
            hit_item_ids |= {item_id} - {None}
    return (
        doc_id,
        len(doc_terms),
        len(hit_positions),
        len(hit_item_ids),
        digest(",".join(sorted(map(str, hit_item_ids)))),
        bool(hit_positions),
    )


def test_contamination_report_matches_reference(spark, tmp_path):
    rng = Random(1)
    item = random_text(rng, 25)
    benchmark = [
        (2, item),
        (10, item),
        (2, item),
        (3, "Émile's CAT"),
        (4, "solo"),
        (5, "?!"),
        (6, None),
    ]
    benchmark += [
        (None, "two words"),
        (7, "never seen anywhere"),
        *((n, random_text(rng, 12, 2)) for n in range(20, 30)),
    ]
    texts = [
        f"{random_text(rng, 40)} {item.upper().replace(' ', ', ')}_{random_text(rng, 5)}",
        " ".join(item.split()[3:12]),
        " ".join(item.split()[3:13]),
        "Émile s cat; émile's cat",
        "solo solo-SOLO",
        "solo x " * 30_000,
        f"{random_text(rng, 20_000)} {item}",
        *(random_text(rng, 30, 2) for _ in range(20)),
        *EDGE_CASE_TEXTS,
    ]
    docs = [*enumerate(texts), (None, item), (1, item), (1, item)]
    write_table(tmp_path, "benchmark", benchmark)
    report_df = benchmark_leaks(spark, write_table(tmp_path, "documents", docs))
    assert rows(report_df.drop("n_near_items")) == sort_rows(
        reference_contamination(*doc, benchmark) for doc in docs
    )


def test_distinguishes_proximity_from_exact_matches_without_broadcast_joins(
    spark, tmp_path
):
    texts = ["x a b c d e x", "a b x c d e", "a c b d e", "a b x x x c d e", "a b d e"]
    docs_df = with_conflicting_columns(
        table(spark, tmp_path, "documents", list(enumerate(texts))),
        "found term position hit_items",
    )
    with disable_broadcast_joins(spark):
        marked_df = mark_contamination(
            docs_df, table(spark, tmp_path, "benchmark", [(9, "a b c d e")]), slop=2
        )
        assert rows(marked_df, "doc_id hit_spans hit_items near_items term") == [
            (0, [(1, 6)], [9], [], "mine"),
            (1, [], [], [9], "mine"),
            (2, [], [], [9], "mine"),
            (3, [], [], [], "mine"),
            (4, [], [], [], "mine"),
        ]
    assert not uses_python_workers(marked_df) and not uses_python_workers(
        build_index(docs_df)
    )


def test_prefilter_keeps_all_matches_with_few_false_positives_and_no_shuffle(spark):
    postings_df = spark.range(50_000).selectExpr("id", "xxhash64(id) AS term")
    with disable_broadcast_joins(spark):
        filtered_df = prefilter_postings(
            postings_df, postings_df.filter("id < 1000"), "term", sieve_words=1024
        )
        retained_ids = {row.id for row in filtered_df.collect()}
    assert set(range(1000)) <= retained_ids and len(retained_ids) < 2000
    assert (
        "hashpartitioning"
        not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_saturated_prefilter_does_not_change_matches(spark, tmp_path):
    rng = Random(2)
    texts = [random_text(rng, 60, 300) for _ in range(400)]
    items = [
        (item_id, " ".join(text.split()[5:15]))
        for item_id, text in enumerate(texts[:300])
    ]
    index_df = store(
        build_index(table(spark, tmp_path, "documents", list(enumerate(texts))))
    )
    windows_df = store(
        build_benchmark_windows(table(spark, tmp_path, "benchmark", items))
    )
    matches_df = search(index_df, windows_df, sieve_words=1)
    assert rows(matches_df, "doc_id start end distance") == [
        (doc_id, 5, 15, 0) for doc_id in range(300)
    ]


def test_text_shared_by_many_items_does_not_fan_out_per_item(spark, tmp_path):
    shared_text = random_text(Random(3), 11)
    docs_df = table(
        spark,
        tmp_path,
        "documents",
        [(n, f"{shared_text} own{n}") for n in range(1000)],
    )
    benchmark_df = table(
        spark,
        tmp_path,
        "benchmark",
        [(n, f"{shared_text} question{n}") for n in range(1000)],
    )
    windows_df = store(build_benchmark_windows(benchmark_df))
    item_sets_df = group_matches_by_item_set(
        store(search(store(build_index(docs_df)), windows_df)), windows_df
    )
    assert rows(item_sets_df, "doc_id size(items) size(spans)") == [
        (n, 1000, 2) for n in range(1000)
    ]


def test_handles_empty_benchmark_or_corpus(spark, tmp_path):
    docs_df, benchmark_df = (
        table(spark, tmp_path, name, [(1, "some words")])
        for name in ("documents", "benchmark")
    )
    assert rows(
        mark_contamination(docs_df, benchmark_df.limit(0)), "doc_id hit_spans hit_items"
    ) == [(1, [], [])]
    assert mark_contamination(docs_df.limit(0), benchmark_df).isEmpty()
