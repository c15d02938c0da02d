"""Tests for not-null and uniqueness checks on rows with known violations."""

import pytest

from careops.operators.quality import (
    NOT_NULL,
    UNIQUE,
    Check,
    ChecksFailedError,
    raise_on_failed_checks,
)
from careops.plans.checks import VIOLATIONS_TABLE, CheckRun
from tests.support import rows

ID_NOT_NULL = Check("stg_task_template", "task_template_id", NOT_NULL)
ID_UNIQUE = Check("stg_task_template", "task_template_id", UNIQUE)
NAME_UNIQUE = Check("stg_task_template", "task_name", UNIQUE)


@pytest.fixture
def run(landing) -> CheckRun:
    ids = ["A", "A", "A", "B", None, None]
    landing.deliver(
        "task_template",
        *({"task_template_id": key, "task_name": str(n)} for n, key in enumerate(ids))
    )
    return CheckRun(
        landing.warehouse(), [ID_NOT_NULL, ID_UNIQUE, NAME_UNIQUE, NAME_UNIQUE]
    )


def test_report_counts_null_rows_and_duplicate_values(run, landing):
    report_df = run.report()
    assert rows(report_df, "column_name check_name failures passed") == [
        ("task_name", UNIQUE, 0, True),
        ("task_template_id", NOT_NULL, 2, False),
        ("task_template_id", UNIQUE, 1, False),
    ]
    assert rows(
        landing.warehouse().table(VIOLATIONS_TABLE).read(), "value occurrences"
    ) == [("A", 3), (None, 2)]
    raise_on_failed_checks(report_df.filter("passed"))
    with pytest.raises(ChecksFailedError, match="2 checks failed"):
        raise_on_failed_checks(report_df)


def test_offending_rows_returns_full_records(run):
    assert rows(run.offending_rows(ID_UNIQUE), "task_name") == [("0",), ("1",), ("2",)]
    assert rows(run.offending_rows(ID_NOT_NULL), "task_name") == [("4",), ("5",)]


def test_rejects_unknown_check_kind():
    with pytest.raises(ValueError, match="positive"):
        Check("stg_center", "center_id", "positive")
