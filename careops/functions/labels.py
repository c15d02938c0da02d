"""Expressions for flags, controlled vocabularies and bucketing."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from careops.functions.literals import literal

DEFAULT_RANK = 99


def holds(condition: str) -> str:
    """Evaluate the condition as a boolean flag, treating null as false."""
    return f"coalesce({condition}, false)"


def indicator(condition: str) -> str:
    """Return 1 when the condition is true, otherwise 0."""
    return f"if({condition}, 1, 0)"


def one_of(code: str, values: Iterable[str | date]) -> str:
    """Check whether the code is in ``values``. A null code yields null, unless ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"({code} IN ({in_list}))" if in_list else "false"


def null_safe_one_of(code: str, values: Iterable[str | date | None]) -> str:
    """Check whether the code is in ``values``, which may include None to match nulls."""
    values = set(values)
    non_null_match = one_of(code, sorted(values - {None}))
    return f"({non_null_match} OR {code} IS NULL)" if None in values else non_null_match


def vocabulary(
    code: str,
    allowed: Iterable[str],
    *,
    missing: str = "UNKNOWN",
    unlisted: str = "OTHER",
) -> str:
    """Keep allowed codes, mapping nulls to ``missing`` and all other codes to ``unlisted``."""
    return f"if({code} IS NULL, {literal(missing)}, if({one_of(code, allowed)}, {code}, {literal(unlisted)}))"


def lookup(
    code: str, mapping: Mapping[str, str | int], default: str | int | None
) -> str:
    """Translate a code using a small static mapping, falling back to ``default``."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {code} {branches} ELSE {literal(default)} END"


def rank_of(code: str, order: Sequence[str]) -> str:
    """Return the code's 1-based position in ``order``. Unlisted codes rank last."""
    return lookup(
        code, {value: rank for rank, value in enumerate(order, start=1)}, DEFAULT_RANK
    )


def first_match(conditions: Mapping[str, str], default: str) -> str:
    """Return the first label whose condition is true, or ``default``. Null conditions do not match."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(default)} END"


def value_flags(code: str, values: Iterable[str]) -> dict[str, str]:
    """Build one ``is_<value>_flag`` expression per value. Each flag is null when the code is null."""
    return {
        f"is_{value.lower()}_flag": f"{code} = {literal(value)}" for value in values
    }
