"""Tests for run settings."""

from datetime import date

import pytest

from careops import Settings
from tests.support import at


def test_month_start_crosses_year_boundaries():
    settings = Settings(as_of=at("2024-02-29 13:00"))
    assert [settings.month_start(months_ago) for months_ago in (0, 2, 14)] == [
        at("2024-02-01"),
        at("2023-12-01"),
        at("2022-12-01"),
    ]


@pytest.mark.parametrize("as_of", [date(2024, 2, 1), at("2024-02-01 00:00+01:00")])
def test_as_of_must_be_naive_datetime(as_of):
    with pytest.raises(ValueError, match="without a zone"):
        Settings(as_of=as_of)
