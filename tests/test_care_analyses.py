"""Tests for timelines, credentials, refills and score trends on hand-computed cases. IDs and names are synthetic."""

import math
import random
from datetime import date
from itertools import accumulate

import pytest

from careops.jobs.clinical import assessment_trends
from careops.jobs.compliance import credential_lapse_audit
from careops.jobs.medication import refill_supply_gaps
from careops.jobs.participants import participant_timeline
from careops.operators import running
from careops.operators.shaping import create_literal_df
from careops.sources.scratch import materialize
from tests.support import at, sort_rows, rows, setting, disable_broadcast_joins


def test_running_aggregates_span_partitions_and_split_skewed_keys(spark, monkeypatch):
    values = random.Random(1).choices([None, *range(-50, 50)], k=900)
    series = {"busy": values[:800], None: values[800:899], "alone": values[899:]}
    records = [
        (key, pos or None, n)
        for key, group in series.items()
        for pos, n in enumerate(group, -len(group) + 1)
    ]
    captured_dfs = []
    monkeypatch.setattr(
        running,
        "materialize",
        lambda df: captured_dfs.append(materialize(df)) or captured_dfs[0],
    )
    with disable_broadcast_joins(spark), setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        df = create_literal_df(spark, "key string, place int, n int", records)
        actual = rows(
            running.with_preceding_aggregates(
                df, "key", "place", count=("sum", "1"), best=("max", "n")
            )
        )

    def null_safe_max(acc, n):
        return n if acc is None else acc if n is None else max(acc, n)

    maxima = (
        accumulate([None, *group[:-1]], null_safe_max) for group in series.values()
    )
    expected = [
        (count or None, running_max)
        for group in maxima
        for count, running_max in enumerate(group)
    ]
    assert actual == sort_rows(
        record + aggregates
        for record, aggregates in zip(records, expected, strict=True)
    )
    assert (
        max(count for _, count in captured_dfs[0].groupBy("_slice").count().collect())
        < 200
    )


def test_timeline_breaks_ties_and_sorts_undated_events_last(landing, either_join):
    landing.add_empty_tables()
    landing.deliver(
        "clinical_visit",
        {"visit_id": "v", "participant_id": " p", "visit_date": at("2024-01-03")},
    )
    landing.deliver(
        "meal_delivery",
        {"meal_delivery_id": "m", "participant_id": "P", "meal_date": date(2024, 1, 3)},
    )
    activities = (
        {"participant_id": participant_id} for participant_id in ("P", "p", None)
    )
    landing.deliver("care_plan_activity", *activities, care_plan_activity_id="a")
    tasks = (
        {"performed_at": time}
        for time in ("2024-01-01 23:59:00", "2024-01-01T23:59:00", "unknown")
    )
    null_id_task = {"task_instance_id": None}
    landing.deliver(
        "task_instance",
        *tasks,
        null_id_task,
        task_instance_id="t ",
        care_plan_activity_id="A",
    )
    assert rows(
        landing.run(participant_timeline),
        "participant_id event_no event_type raw_id days_since_previous",
    ) == [
        ("P", 1, "TASK", "t ", None),
        ("P", 2, "MEAL", "m", 2),
        ("P", 3, "VISIT", "v", 0),
        ("P", 4, "TASK", "t ", None),
    ]


def test_credential_audit_uses_registration_as_of_service_date(landing):
    landing.add_empty_tables()
    nurse = {"caregiver_id": "g ", "hire_date": date(2023, 2, 1)}
    landing.deliver(
        "caregiver", nurse, license_expiry_date=date(2023, 6, 30), loaded="2023-03-01"
    )
    landing.deliver(
        "caregiver",
        nurse,
        license_expiry_date=date(2025, 6, 30),
        loaded="2023-07-10 23:59",
    )
    landing.deliver(
        "provider",
        {"provider_id": "D", "provider_name": "Made up"},
        {"provider_id": "NAMELESS"},
    )
    days = ("2023-01-31", "2023-02-01", "2023-06-30", "2023-07-09", "2023-07-10")
    visits = [
        {"visit_id": day, "visit_date": at(f"{day} 08:00"), "caregiver_id": "G"}
        for day in days
    ]
    visits += [
        {"visit_id": key, "visit_date": at("2023-05-01"), "provider_id": key}
        for key in ("D", "G", "NAMELESS")
    ]
    landing.deliver(
        "clinical_visit",
        *visits,
        {"visit_id": "UNDATED", "provider_id": "D"},
        participant_id="P",
    )
    assert rows(landing.run(credential_lapse_audit), "raw_id role finding") == [
        ("2023-01-31", "caregiver", "NOT_EMPLOYED"),
        ("2023-07-09", "caregiver", "LICENSE_EXPIRED"),
        ("D", "provider", "CONTRACT_INACTIVE"),
        ("G", "provider", "UNREGISTERED"),
        ("NAMELESS", "provider", "UNREGISTERED"),
    ]


def test_supply_gaps_match_daily_simulation(landing):
    rng, expected = random.Random(2), []
    fills = [
        (f"P{n % 25}", rng.randint(1, 31), rng.choice([1, 2, 5, 14])) for n in range(90)
    ]
    records = [
        {
            "participant_id": participant_id,
            "last_refill_date": at(f"2024-01-{day:02d} 12:00"),
            "days_supply": supply,
        }
        for participant_id, day, supply in fills
    ]
    records += [
        records[0] | ignored
        for ignored in ({"days_supply": 0}, {"last_refill_date": at("2024-02-01")})
    ]
    landing.deliver(
        "medication",
        *(row | {"medication_id": str(n)} for n, row in enumerate(records)),
        drug_class="x",
    )

    for participant_id in {fill[0] for fill in fills}:
        refills = [fill[1:] for fill in fills if fill[0] == participant_id]
        stock, days = 0, ""
        for day in range(min(refills)[0], 32):
            stock += sum(supply for fill_day, supply in refills if fill_day == day)
            days = days + ("c" if stock else "-")
            stock = max(stock - 1, 0)
        first_fill = date(2024, 1, min(refills)[0])
        covered = days.count("c")
        max_gap = max(map(len, days.split("c")))
        expected.append(
            (
                participant_id,
                "X",
                len(refills),
                first_fill,
                covered,
                covered / len(days),
                max_gap,
                stock,
            )
        )
    assert rows(landing.run(refill_supply_gaps)) == sort_rows(expected)


def test_score_trends(landing):
    scores = [
        ("01", 85.0, 50.0),
        ("11", 90.0, math.nan),
        ("21", 45.0, math.inf),
        ("31", 60.0, None),
    ]
    records = [
        {
            "assessment_id": n,
            "assessment_date": at(f"2024-01-{n}"),
            "cognitive_score": cognitive,
            "functional_score": functional,
        }
        for n, cognitive, functional in scores
    ]
    landing.deliver(
        "clinical_assessment",
        *records,
        {"assessment_id": "?", "cognitive_score": 0.0},
        participant_id="p",
    )
    assert rows(landing.run(assessment_trends)) == [
        ("P", "cognitive", 4, 85.0, 60.0, 45.0, pytest.approx(-1.2 * 365), "DECLINED"),
        ("P", "functional", 1, 50.0, 50.0, 0.0, None, "STABLE"),
    ]
