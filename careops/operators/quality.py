"""Not-null and uniqueness data quality checks, evaluated in a single pass."""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame

from careops.functions import literal
from careops.operators.joins import salted_join
from careops.operators.shaping import (
    create_literal_df,
    project,
    union_by_name,
    summarize,
)

NOT_NULL = "not_null"
UNIQUE = "unique"

CHECK_COLUMNS = "dataset column_name check_name"


@dataclass(frozen=True)
class Check:
    """A not-null or uniqueness constraint on one column. Uniqueness checks ignore nulls."""

    dataset: str
    column: str
    kind: str

    def __post_init__(self):
        if self.kind not in (NOT_NULL, UNIQUE):
            raise ValueError(f"Unknown kind of check: {self.kind}")


class ChecksFailedError(RuntimeError):
    """Raised when at least one data quality check fails."""


def offending_rows(df: DataFrame, check: Check) -> DataFrame:
    """Return the full rows that violate a check."""
    if check.kind == NOT_NULL:
        return df.filter(f"{check.column} IS NULL")
    duplicates = summarize(df, check.column, _occurrences="count(*)").filter(
        "_occurrences > 1"
    )
    return salted_join(df, duplicates, check.column).select(*df.columns)


def find_violations(
    datasets: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check and violating ``value`` (null for a not-null check), with its ``occurrences`` count.

    Each dataset is scanned once, reading only the checked columns, and all checks share one shuffle. Values are
    shuffled with just the check's index; the dataset, column and check names are added to the violations afterwards.
    """
    indexed_checks = list(enumerate(dict.fromkeys(checks)))

    def build_check_expr(index: int, check: Check) -> str:
        if check.kind == NOT_NULL:
            return f"struct(if({check.column} IS NULL, {index}, NULL) AS number, CAST(NULL AS STRING) AS value)"
        return f"struct(if({check.column} IS NULL, NULL, {index}) AS number, CAST({check.column} AS STRING) AS value)"

    scans = []
    for name in dict.fromkeys(check.dataset for check in checks):
        check_exprs = ", ".join(
            build_check_expr(index, check)
            for index, check in indexed_checks
            if check.dataset == name
        )
        scans.append(datasets[name].selectExpr(f"inline(array({check_exprs}))"))
    value_counts = summarize(
        union_by_name(scans).filter("number IS NOT NULL"),
        "number value",
        occurrences="count(*)",
    )
    labels = zip(*(astuple(check) for _, check in indexed_checks), strict=True)
    label_exprs = [
        f"array({', '.join(map(literal, values))})[number] AS {column}"
        for column, values in zip(CHECK_COLUMNS.split(), labels, strict=True)
    ]
    return value_counts.filter("value IS NULL OR occurrences > 1").selectExpr(
        *label_exprs, "value", "occurrences"
    )


def build_check_report(violations: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, including passing checks. ``failures`` counts null rows or duplicated values."""
    failure_counts = project(
        violations,
        CHECK_COLUMNS,
        failures=f"if(check_name = '{NOT_NULL}', occurrences, 1)",
    )
    all_checks = create_literal_df(
        violations.sparkSession,
        "dataset string, column_name string, check_name string",
        map(astuple, checks),
    )
    return summarize(
        union_by_name([failure_counts, all_checks]),
        CHECK_COLUMNS,
        failures="coalesce(sum(failures), 0)",
        passed="count(failures) = 0",
    )


def raise_on_failed_checks(report: DataFrame) -> None:
    """Raise :class:`ChecksFailedError` listing every failed check in the report, if there are any."""
    failed = sorted(report.filter("NOT passed").collect())
    if failed:
        details = "; ".join(
            f"{row.dataset}.{row.column_name} {row.check_name} ({row.failures})"
            for row in failed
        )
        raise ChecksFailedError(f"{len(failed)} checks failed: {details}")
