"""Evaluates text quality rules in a short-circuit cascade, using only Spark SQL expressions and no shuffle.

A text is rejected by the first rule that it fails, and the remaining rules are skipped. The rules are profiled on a
sample and ordered by rejection rate per unit of cost, with each rate measured on the rows that pass the earlier rules.
The order affects the cost and which failed rule is reported, but never whether a text is kept.
"""

import re
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import compress
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.functions import literal
from careops.llm.expressions import WHITE_SPACE, let, word_count, words
from careops.llm.frames import DOC_KEY
from careops.operators.shaping import project, summarize

SAMPLE_ROWS = 2000


def _repeated_words_sql() -> str:
    """Build SQL that counts the words in repeated trigrams. Sorting the trigrams makes duplicates adjacent."""
    shifted_slices = ", ".join(
        f"slice(tokens, {start}, size(tokens) - 2)" for start in (1, 2, 3)
    )
    trigrams = f"arrays_zip({shifted_slices}, sequence(1, size(tokens) - 2))"
    equals_previous = " AND ".join(
        f"sorted[i].`{field}` = sorted[i - 1].`{field}`" for field in (2, 1, 0)
    )
    pair_positions = ", ".join(
        f"sorted[{index}].`3` + {offset}"
        for index in ("i - 1", "i")
        for offset in range(3)
    )
    repeated_positions = f"flatten(transform(filter(sequence(1, size(sorted) - 1), i -> {equals_previous}), i -> array({pair_positions})))"
    count = let(
        "sorted",
        f"sort_array({trigrams})",
        f"size(array_distinct({repeated_positions}))",
    )
    return let("tokens", words("text"), f"if(size(tokens) < 4, 0, {count})")


def _char_count_sql(pattern: str) -> str:
    return (
        f"coalesce(length(text) - length(regexp_replace(text, r'{pattern}+', '')), 0)"
    )


_NON_BLANK_LINES = (
    rf"filter(split(coalesce(text, ''), '\n'), line -> line RLIKE r'[^{WHITE_SPACE}]')"
)

# Text metrics that rules can reference. All are 0 for a null text.
METRICS = {
    "n_words": word_count("text"),
    "word_chars": f"coalesce(length(text), 0) - {_char_count_sql(f'[{WHITE_SPACE}]')}",
    "n_symbols": _char_count_sql("[#*$%&|<>]"),
    "n_capitals": _char_count_sql(r"\p{Lu}"),
    "n_letters": _char_count_sql(r"[\p{L}\p{M}]"),
    "n_lines": f"size({_NON_BLANK_LINES})",
    "n_dup_lines": let(
        "lines", _NON_BLANK_LINES, "size(lines) - size(array_distinct(lines))"
    ),
    "n_repeat_words": _repeated_words_sql(),
}

# Each rule is a SQL predicate that is true when a text fails. It can reference ``text`` and metric names in braces.
BASE_RULES = {
    "too_short": "{n_words} < 50",
    "repeated_phrases": "100 * {n_repeat_words} > 50 * {n_words}",
}
RULES = BASE_RULES | {
    "many_symbols": "100 * {n_symbols} > 10 * {n_words}",
    "repeated_lines": "100 * {n_dup_lines} > 50 * {n_lines}",
    "odd_word_length": "try_divide({word_chars}, {n_words}) NOT BETWEEN 2 AND 15",
    "shouting": "100 * {n_capitals} > 30 * {word_chars}",
    "few_letters": "100 * {n_letters} < 60 * {word_chars}",
    "placeholder_text": "text RLIKE '[Ll]orem [Ii]psum'",
}


class RuleEstimate(NamedTuple):
    """A rule's rejection rate on the sampled texts that reach it, and its estimated cost per text."""

    rule: str
    rejection_rate: float
    nanoseconds: float


def _with_metrics(df: DataFrame, metric_names: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {name: F.expr(f"CAST({METRICS[name]} AS BIGINT)") for name in metric_names}
    )


def _build_rule_conditions(
    rules: Mapping[str, str], reported: Sequence[str]
) -> dict[str, str]:
    metric_exprs = {
        name: name if name in reported else f"CAST({expr} AS BIGINT)"
        for name, expr in METRICS.items()
    }
    substitute_metrics = partial(
        re.sub, rf"{{({'|'.join(METRICS)})}}", lambda match: metric_exprs[match[1]]
    )
    return {
        name: f"coalesce({substitute_metrics(condition)}, false)"
        for name, condition in rules.items()
    }


def order_rules(
    costs: Mapping[str, float], outcomes: Sequence[tuple[set[str], int]]
) -> list[RuleEstimate]:
    """Order rules greedily by rejection rate per cost. ``outcomes`` pairs each set of failed rules with its row count."""
    remaining_costs, ordered_rules = dict(costs), []
    while remaining_costs:
        remaining_rows = max(sum(count for _, count in outcomes), 1)
        rejection_rates = {
            rule: sum(count for failed, count in outcomes if rule in failed)
            / remaining_rows
            for rule in remaining_costs
        }
        best_rule = max(
            remaining_costs,
            key=lambda rule: (
                rejection_rates[rule] / remaining_costs[rule],
                -remaining_costs[rule],
            ),
        )
        ordered_rules.append(
            RuleEstimate(
                best_rule, rejection_rates[best_rule], remaining_costs.pop(best_rule)
            )
        )
        outcomes = [
            (failed, count) for failed, count in outcomes if best_rule not in failed
        ]
    return ordered_rules


def plan_rule_order(
    docs: DataFrame,
    rules: Mapping[str, str] = RULES,
    reported: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Return the rules in evaluation order, estimated from about ``sample_rows`` rows sampled across the whole table.

    Executors time each rule on each sampled text. Only the totals per set of failed rules are collected to the driver.
    """
    sample_modulus = max(docs.count() // sample_rows, 1)
    sample_df = _with_metrics(
        docs.filter(f"pmod({DOC_KEY}, {sample_modulus}) = 0").select("text"), reported
    )
    nano_time = "CAST(reflect('java.lang.System', 'nanoTime') AS BIGINT)"
    # Wrap each rule in a conditional branch so that, as in the cascade, rules share no common subexpressions.
    timing_exprs = ", ".join(
        f"struct({nano_time} AS began, if({nano_time} IS NULL, NULL, {condition}) AS failed, {nano_time} AS ended)"
        for condition in _build_rule_conditions(rules, reported).values()
    )
    timings_df = project(
        project(sample_df, trials=f"array({timing_exprs})"),
        "trials",
        failed="trials.failed",
    )
    elapsed_exprs = ", ".join(
        f"sum(trials[{index}].ended - trials[{index}].began)"
        for index in range(len(rules))
    )
    groups = summarize(
        timings_df, "failed", texts="count(*)", spent=f"array({elapsed_exprs})"
    ).collect()

    sample_size = max(sum(group.texts for group in groups), 1)
    costs = {
        rule: max(sum(group.spent[index] for group in groups) / sample_size, 1)
        for index, rule in enumerate(rules)
    }
    outcomes = [(set(compress(rules, group.failed)), group.texts) for group in groups]
    return order_rules(costs, outcomes)


def apply_quality_rules(
    docs: DataFrame,
    rules: Mapping[str, str] = RULES,
    reported: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add a ``rejected_by`` column with the first rule in the cascade that each text fails, or null if it passes all.

    Each row is evaluated independently on its full, untruncated text; a null text has zero words. A rule that evaluates
    to null does not reject. The metrics named in ``reported`` are computed for every row and returned as columns, which
    makes rules that use them nearly free.
    """
    if not rules:
        raise ValueError("There must be at least one rule")
    conditions = _build_rule_conditions(rules, reported)
    ordered_rules = plan_rule_order(docs, rules, reported, sample_rows)
    when_clauses = " ".join(
        f"WHEN {conditions[estimate.rule]} THEN {literal(estimate.rule)}"
        for estimate in ordered_rules
    )
    return _with_metrics(docs, reported).withColumn(
        "rejected_by", F.expr(f"CASE {when_clauses} END")
    )
