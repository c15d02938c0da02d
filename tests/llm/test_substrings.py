"""Tests for substring deduplication against a brute-force reference that checks every n-gram."""

from random import Random

import pytest

from careops.llm.queries import repeated_passages
from careops.llm.substrings import find_repeats, remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    digest,
    random_text,
    table,
    with_conflicting_columns,
    words,
    write_table,
)
from tests.support import sort_rows, rows


def reference_remaining_words(docs: list[tuple], min_words: int) -> list[list[str]]:
    def get_ngrams(text):
        tokens = words(text)
        return [
            tuple(tokens[start : start + min_words])
            for start in range(len(tokens) - min_words + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in docs:
        for ngram in get_ngrams(text) if doc_id is not None else []:
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)

    def get_remaining_words(doc_id, text):
        starts = [
            position
            for position, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(min_words)}
        return [
            word for position, word in enumerate(words(text)) if position not in removed
        ]

    return [get_remaining_words(*doc) for doc in docs]


def test_report_matches_brute_force(spark, tmp_path):
    rng = Random(1)
    passage = random_text(rng, 120).split()
    long_text = random_text(rng, 30_000)

    def embed_excerpt(start, end):
        return f"{random_text(rng, 20)} {' '.join(passage[start:end])}\n{random_text(rng, 20)}"

    texts = [
        embed_excerpt(10, 59),
        embed_excerpt(0, 120),
        embed_excerpt(5, 55),
        embed_excerpt(6, 55),
        embed_excerpt(0, 120).replace(" ", " \t"),
        long_text,
        long_text,
        long_text.replace("w17 ", "changed "),
        "again " * 3000,
        "again " * 49,
        "once again " + "again " * 4000,
        f"{random_text(rng, 60)} " * 2,
        *EDGE_CASE_TEXTS,
    ]
    shared_text = random_text(rng, 80)
    docs = [
        *enumerate(texts, -3),
        (None, long_text),
        (None, shared_text),
        (50, shared_text),
        (50, shared_text),
        (50, f"x {shared_text}"),
        (51, f"x {shared_text}"),
    ]
    expected = [
        (
            doc_id,
            len(words(text)),
            len(words(text)) - len(remaining),
            digest(" ".join(remaining)),
        )
        for (doc_id, text), remaining in zip(
            docs, reference_remaining_words(docs, 50), strict=True
        )
    ]
    assert [row[2] for row in expected[:5]] == [0, 0, 50, 0, 120]
    assert rows(
        repeated_passages(spark, write_table(tmp_path, "documents", docs))
    ) == sort_rows(expected)


def test_finds_all_repeats_when_most_seeds_are_false_positives(spark, tmp_path):
    rng = Random(2)
    docs = [
        (rng.randrange(90), random_text(rng, rng.randrange(70), vocabulary=3))
        for _ in range(120)
    ]
    docs += [
        (100, "a b c d e f g h i"),
        (101, "\tfirst\nline a b c d e f g h i  last\n\nline a b c d e f g h i\n"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, tmp_path, "documents", docs),
        "found doc_key spans removed_spans a.b",
    )
    cleaned_rows = remove_repeats(docs_df, min_words=9, anchor_words=3).collect()

    expected = [
        (doc_id, " ".join(remaining))
        for (doc_id, _), remaining in zip(
            docs, reference_remaining_words(docs, 9), strict=True
        )
    ]
    assert sort_rows(
        (row.doc_id, " ".join(words(row.text))) for row in cleaned_rows
    ) == sort_rows(expected)
    assert {
        (row.found, row.doc_key, row.spans, row["a.b"]) for row in cleaned_rows
    } == {("mine",) * 4}
    (last_doc,) = (row for row in cleaned_rows if row.doc_id == 101)
    assert (last_doc.text, last_doc.removed_spans) == (
        "first\nline last\n\nline",
        [(2, 11), (13, 22)],
    )


def test_finds_repeat_after_partial_match_in_same_document(spark, tmp_path):
    rng = Random(3)

    def generate_fragment(passage_id):
        start = rng.randrange(4)
        return " ".join(
            f"{passage_id}:{position}"
            for position in range(start, start + rng.randint(6, 10))
        )

    texts = [
        " ".join(
            f"{generate_fragment(passage_id)} {random_text(rng, 5)}"
            for _ in range(rng.randint(1, 3))
        )
        for passage_id in list(range(300)) * 4
    ]
    docs = list(enumerate(texts))
    cleaned_df = remove_repeats(
        table(spark, tmp_path, "documents", docs), min_words=9, anchor_words=4
    )
    assert [
        words(text) for _, text in rows(cleaned_df, "doc_id text")
    ] == reference_remaining_words(docs, 9)


def test_rejects_anchor_longer_than_min_words(spark):
    with pytest.raises(ValueError, match="anchor"):
        find_repeats(spark.range(0), min_words=5, anchor_words=6)


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert repeated_passages(spark, write_table(tmp_path, "documents", [])).isEmpty()
