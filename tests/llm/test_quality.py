"""Tests for quality metrics (against a Python reference) and rule ordering. The low-quality texts are synthetic."""

from collections import Counter
from random import Random

from careops.llm.quality import apply_quality_rules, order_rules, plan_rule_order
from careops.llm.queries import quality_verdicts, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    uses_python_workers,
    table,
    with_conflicting_columns,
    words,
    write_table,
)
from tests.support import sort_rows, rows


def measures(doc_id: int | None, text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_brute_force(spark, tmp_path):
    rng = Random(1)
    texts = [
        random_text(rng, rng.randrange(120), rng.choice([2, 5, 9, 900]))
        for _ in range(60)
    ]
    texts += [
        "a a a",
        "a a a a",
        "x\n \nx\n \nx\r\n\n",
        "<a> & #b | 5% $*",
        random_text(rng, 50_000, 60),
        *EDGE_CASE_TEXTS,
    ]
    docs = [*enumerate(texts), (None, texts[0]), (0, texts[0])]
    report_df = quality_verdicts(spark, write_table(tmp_path, "documents", docs))
    actual = rows(report_df)
    assert [row[:-1] for row in actual] == sort_rows(measures(*doc) for doc in docs)
    assert not any(
        failed and kept for *_, failed, kept in actual
    ) and not uses_python_workers(report_df)


def test_drops_low_quality_and_keeps_clean_documents(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    verdicts_df = quality_verdicts(spark, sf_dir).join(
        read_table(spark, sf_dir, "labels"), "doc_id"
    )
    kept_by_label = dict(
        rows(
            verdicts_df.filter("quality = 0 OR NOT base_failed")
            .groupBy("quality")
            .agg({"kept": "collect_list"})
        )
    )
    assert sum(kept_by_label[1]) >= 0.99 * len(kept_by_label[1]) and sum(
        kept_by_label[0]
    ) <= 0.1 * len(kept_by_label[0])


def test_rules_are_ordered_by_marginal_rejection_rate_per_cost():
    outcomes = [({"strict", "twin"}, 50), ({"cheap"}, 10), ({"rare"}, 1), (set(), 39)]
    order = order_rules({"twin": 11, "rare": 10, "strict": 10, "cheap": 1}, outcomes)
    assert [step[:2] for step in order] == [
        ("cheap", 0.1),
        ("strict", 50 / 90),
        ("rare", 1 / 40),
        ("twin", 0),
    ]


def test_cheaper_equivalent_rule_runs_first(spark, tmp_path):
    rng = Random(2)
    docs_df = table(
        spark,
        tmp_path,
        "documents",
        [(n, "xy"[n % 2] + random_text(rng, 8000)) for n in range(30)],
    )
    rules = {
        "slow": "{n_repeat_words} >= 0 AND text LIKE 'x%'",
        "quick": "text LIKE 'x%'",
        "unsure": "NULL = 1",
    }
    assert plan_rule_order(docs_df, rules)[0].rule == "quick"
    verdicts_df = apply_quality_rules(
        with_conflicting_columns(docs_df, "tokens sorted n_repeat_words rejected_by"),
        rules,
    )
    assert Counter(rows(verdicts_df, "rejected_by tokens")) == {
        ("quick", "mine"): 15,
        (None, "mine"): 15,
    }


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert quality_verdicts(spark, write_table(tmp_path, "documents", [])).isEmpty()


def test_only_metric_placeholders_are_substituted_in_rules(spark, tmp_path):
    docs_df = table(
        spark,
        tmp_path,
        "documents",
        [(1, "code 12345"), (2, "code 1234"), (3, "the code 12345")],
    )
    verdicts_df = apply_quality_rules(
        docs_df, {"bare_code": "text RLIKE '[0-9]{5}' AND {n_words} < 3"}
    )
    assert rows(verdicts_df, "doc_id rejected_by") == [
        (1, "bare_code"),
        (2, None),
        (3, None),
    ]
