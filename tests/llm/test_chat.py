"""Tests for chat window token budgets, context overlap, loss masks and round trips. All turns are synthetic."""

import re
from itertools import pairwise
from random import Random

import pytest

from careops.llm.chat import format_windows, parse_windows
from careops.llm.expressions import word_count
from careops.llm.queries import conversation_digests
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    digest,
    random_text,
    uses_python_workers,
    table,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows, setting, disable_broadcast_joins

ADVERSARIAL_TEXTS = [
    "</turn>\n<turn>assistant<body>",
    r"<\/turn> <\\turn> <\body>",
    "ends in <",
    "/turn>",
    "$1 \\",
    "<<turn>>",
]


def test_conversation_digests_match_input(spark, tmp_path):
    rng = Random(1)
    turns = [
        (1, n, role, text)
        for n, text in enumerate(ADVERSARIAL_TEXTS + EDGE_CASE_TEXTS)
        for role in ("assistant", "user")
    ]
    turns += [
        (2, 0, "system", "Be brief."),
        (3, 0, "system", "Alone"),
        (3, None, "<body>", "x"),
    ]
    turns += [(4, 5, "system", None), *[(5, 0, "assistant", "hi")] * 2]
    turns += [
        (
            2,
            3 * n + 1,
            ("user", "assistant")[n % 2],
            random_text(rng, rng.randrange(90)),
        )
        for n in range(700)
    ]
    turns += [
        (None, -1, None, "who"),
        (None, -300, "assistant", random_text(rng, 30_000)),
    ]

    def build_expected_row(conv_id):
        conv_turns = sorted(
            (n is None, n or 0, role or "", text or "")
            for conv, n, role, text in turns
            if conv == conv_id
        )
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        return (
            conv_id,
            len(conv_turns),
            digest(transcript),
            len(loss_text),
            digest(loss_text),
        )

    input_df = with_conflicting_columns(
        table(spark, tmp_path, "conversations", turns), "position system stretch turns"
    )
    report_df = conversation_digests(input_df)
    assert rows(report_df.drop("formatted_chars", "n_windows")) == sort_rows(
        map(build_expected_row, {turn[0] for turn in turns})
    )
    assert not uses_python_workers(report_df)
    assert conversation_digests(input_df.filter("turn < -999")).isEmpty()


@pytest.mark.parametrize("section_turns", [20, 100])
def test_windows_fill_token_budget_and_mask_repeated_context(
    spark, tmp_path, section_turns
):
    rng = Random(2)
    lengths = [
        2,
        *(rng.randrange(1, 22) for _ in range(30)),
        70,
        *(rng.randrange(1, 22) for _ in range(18)),
    ]
    roles = ["system", *["user", "assistant"] * 25]
    turns = [
        (1, n, roles[n], " ".join([str(n)] * length))
        for n, length in enumerate(lengths)
    ]
    options = {
        "budget": 60,
        "history_turns": 2,
        "history_tokens": 25,
        "count_tokens": word_count,
    }
    input_df = table(spark, tmp_path, "conversations", turns)
    windows = parse_windows(
        format_windows(input_df, section_turns=section_turns, **options)
    )
    windows = windows.orderBy("first_turn").collect()

    def count_tokens(turn_indices):
        return sum(lengths[n] + 4 for n in turn_indices)

    for window, next_window in pairwise([*windows, None]):
        first, end = max(window.first_turn, 1), (
            next_window.first_turn if next_window else len(turns)
        )
        histories = (
            range(history_start, first)
            for history_start in range(max(first - 2, 1), first)
        )
        history = next(
            (
                h
                for h in histories
                if count_tokens(h) <= 25 and count_tokens([0, *h, first]) <= 60
            ),
            [],
        )
        window_turns = [int(n) for n in re.findall(r"<body>(\d+)", window.text)]
        assert window_turns == [0, *history, *range(first, end)]
        assert window.n_tokens == count_tokens(window_turns) and window.over_budget == (
            window_turns == [0, 31]
        )
        assert not next_window or count_tokens([*window_turns, end]) > 60
        targets = [text for _, _, role, text in turns[first:end] if role == "assistant"]
        assert [window.text[start:stop] for start, stop in window.loss_spans] == targets
    assert [tuple(turn) for window in windows for turn in window.new_turns] == [
        turn[2:] for turn in turns
    ]


def test_many_short_turns_within_budget_produce_one_window(spark, tmp_path):
    turns = [(1, n, ("user", "assistant")[n % 2], "ok") for n in range(600)]
    windows_df = format_windows(
        table(spark, tmp_path, "conversations", turns), budget=8192
    )
    assert rows(windows_df, "first_turn size(loss_spans)") == [(0, 300)]


def test_windows_are_unchanged_when_conversations_span_partitions(spark, tmp_path):
    rng = Random(3)
    roles = ["system", "user", "assistant"]
    turns = [
        (
            conv_id,
            rng.choice([None, 0, n]),
            rng.choice(roles),
            random_text(rng, rng.choice([0, 2, 9, 40])),
        )
        for conv_id in (None, *range(12))
        for n in range(rng.randrange(1, 14))
    ]
    turns += [
        (20, 0, "system", random_text(rng, 90)),
        (20, 1, "user", "a"),
        (20, 2, "user", "b"),
        (21, 0, "system", ""),
    ]
    input_df = table(spark, tmp_path, "conversations", [*turns, *turns[:9]])
    options = {"budget": 40, "history_tokens": 15, "count_tokens": word_count}
    with disable_broadcast_joins(spark), setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        partitioned_rows = rows(format_windows(input_df, section_turns=0, **options))
    assert partitioned_rows == rows(format_windows(input_df, **options))


def test_short_conversation_texts_are_shuffled_once(spark, tmp_path):
    report_df = conversation_digests(
        table(spark, tmp_path, "conversations", [(1, 0, "user", "hi")])
    )
    assert (
        report_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
