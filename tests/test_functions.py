"""Tests for the SQL expression helpers against hand-computed values."""

from datetime import date
from hashlib import sha256

import pytest

from careops import functions as fn
from tests.support import at


@pytest.fixture
def evaluate(spark):
    def evaluate_expr(function, *values, **options):
        return spark.sql(
            f"SELECT {function(*map(fn.literal, values), **options)}"
        ).first()[0]

    return evaluate_expr


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash'", "two\nlines", 0.1, -3, date(1899, 12, 30), None]
)
def test_literal_round_trips(evaluate, value):
    assert evaluate(str, value) == value


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("  mary-jane o'NEIL ", "Mary-Jane O'neil"),
        ("ÖSTA\tde  la/cruz", "Östa\tDe  La/Cruz"),
        ("wow! yes!! no !", "Wow! Yes!! No !"),
        ("3rd_floor", "3rd_Floor"),
        ("", ""),
    ],
)
def test_title(evaluate, name, expected):
    assert evaluate(fn.title, name) == expected


def test_clean_trims_only_spaces(evaluate):
    assert evaluate(fn.clean, " active\t ") == "ACTIVE\t"


@pytest.mark.parametrize(
    ("text", "parts"), [("", 1), ("a|b", 2), ("||", 3), ("é|散", 2)]
)
def test_part_count(evaluate, text, parts):
    assert evaluate(fn.part_count, text) == parts


@pytest.mark.parametrize(
    ("start", "end", "minutes", "hours"),
    [
        ("2024-01-01 10:00:59", "2024-01-01 10:16:00", 16, 0),
        ("2024-01-01 11:00:00", "2024-01-01 10:59:59.999999", -1, -1),
        ("1969-12-31 23:59:30", "1970-01-01 00:00:10", 1, 1),
        ("2023-03-12 01:30:00", "2023-03-12 02:30:00", 60, 1),
    ],
)
def test_time_differences_count_unit_boundaries_crossed(
    evaluate, start, end, minutes, hours
):
    assert evaluate(fn.minutes_between, at(start), at(end)) == minutes
    assert evaluate(fn.hours_between, at(start), at(end)) == hours


def test_timestamps_in_dst_gap_are_not_shifted(evaluate):
    assert evaluate(fn.hour_start, at("2023-03-12 02:30:15")) == at("2023-03-12 02:00")
    assert (
        evaluate(fn.millisecond_text, at("2023-03-12 02:30:15.120999"))
        == "2023-03-12 02:30:15.120"
    )
    assert (
        evaluate(fn.millisecond_text, at("2023-03-12 02:30:15"))
        == "2023-03-12 02:30:15.000"
    )


@pytest.mark.parametrize(
    ("text", "number"),
    [(" 12.5 ", 13), ("-12.5", -13), ("12.49", 12), ("007", 7)]
    + [
        (text, None)
        for text in ("45 min", "12,5", "1e2", "", ".", "30\t", "30\n", "99999999999")
    ],
)
def test_parse_whole_number(evaluate, text, number):
    assert evaluate(fn.parse_whole_number, text) == number


@pytest.mark.parametrize(
    ("text", "time"),
    [(" 2023-03-12T02:30:00 ", at("2023-03-12 02:30"))]
    + [
        (text, None)
        for text in (
            "2023-02-30 10:00:00",
            "2023-03-12",
            "2023-03-12 10:00:00Z",
            "unknown",
        )
    ],
)
def test_parse_timestamp(evaluate, text, time):
    assert evaluate(fn.parse_timestamp, text) == time


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [(201, 200, 1.01), (-201, 200, -1.01), (1, 3, 0.33), (1, 0, None), (1, -2, None)],
)
def test_rounded_ratio_rounds_half_away_from_zero(evaluate, part, whole, expected):
    assert evaluate(fn.rounded_ratio, part, whole, decimals=2) == expected


def test_surrogate_key(evaluate):
    assert evaluate(fn.surrogate_key, "é", "b") == sha256("é||b".encode()).hexdigest()
    assert evaluate(fn.surrogate_key, "a", None) is None
