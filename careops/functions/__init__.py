"""SQL expression builders for row-level transformations.

Each function takes and returns Spark SQL expression strings, so expressions compose, read like the SQL that analysts
review, and need one JVM call per column instead of one per operator. All of them compile to built-in expressions that
support whole-stage code generation, and none depends on the session time zone or ANSI mode.

Arguments are column names or expressions defined in this library. Quote values with :func:`literal`.
"""

from careops.functions.keys import millisecond_text, surrogate_key
from careops.functions.labels import (
    first_match,
    holds,
    indicator,
    lookup,
    null_safe_one_of,
    one_of,
    rank_of,
    value_flags,
    vocabulary,
)
from careops.functions.literals import literal, today
from careops.functions.numbers import parse_whole_number, ratio, rounded_ratio
from careops.functions.text import clean, digits, has_text, part_count, title
from careops.functions.times import (
    days_between,
    falls_within,
    hour_number,
    hour_start,
    hours_between,
    microsecond_number,
    minutes_between,
    parse_timestamp,
)

__all__ = [
    "clean",
    "days_between",
    "digits",
    "falls_within",
    "first_match",
    "has_text",
    "holds",
    "hour_number",
    "hour_start",
    "hours_between",
    "indicator",
    "literal",
    "lookup",
    "microsecond_number",
    "millisecond_text",
    "minutes_between",
    "null_safe_one_of",
    "one_of",
    "parse_timestamp",
    "parse_whole_number",
    "part_count",
    "rank_of",
    "ratio",
    "rounded_ratio",
    "surrogate_key",
    "title",
    "today",
    "value_flags",
    "vocabulary",
]
