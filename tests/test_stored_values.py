"""Check stored tables that no job returns in full against hand-calculated values, as of 2024-02-01.

All names, IDs, phone numbers and email addresses are synthetic test data.
"""

from datetime import date
from decimal import Decimal

from tests.support import at, rows

LOADED_AT = at("2024-01-15")


def stored(landing, table_name: str) -> list[tuple]:
    return rows(landing.warehouse().publish(table_name).drop("processed_at"))


def test_caregiver_utilization(landing):
    durations = [("T1", "30"), ("T2", "500"), ("T3", "n/a"), (None, "10")]
    tasks = (
        {"task_instance_id": task_id, "actual_duration_minutes": minutes}
        for task_id, minutes in durations
    )
    landing.deliver("task_instance", *tasks, care_plan_activity_id="A")
    landing.deliver(
        "care_plan_activity", {"care_plan_activity_id": "A", "participant_id": "P"}
    )
    landing.deliver("participant", {"participant_id": "P", "center_id": "c"})
    assignments = [{"assignment_id": "1"}, {"assignment_id": "2"}]
    landing.deliver(
        "caregiver_assignment", *assignments, caregiver_id="G", participant_id="P"
    )
    assert stored(landing, "mart_caregiver_utilization") == [("G", "C", 6, 1080, 180.0)]


def test_medication_cost_and_safety(landing):
    landing.deliver(
        "medication",
        {
            "medication_id": "1",
            "total_cost": Decimal("500.00"),
            "is_controlled_substance": True,
            "dea_schedule": "ii",
        },
        {
            "medication_id": "2",
            "total_cost": Decimal("500.50"),
            "is_controlled_substance": True,
            "dea_schedule": "IV",
        },
        {
            "medication_id": "3",
            "interaction_alerts": "with food",
            "adverse_reactions": " ",
            "dea_schedule": "II",
        },
        {
            "medication_id": "4",
            "interaction_alerts": "with milk",
            "adverse_reactions": "rash",
        },
        participant_id="P",
    )
    assert stored(landing, "mart_medication_cost") == [
        ("P", 4, Decimal("1000.50"), 500.25, 1, 0.25)
    ]
    assert stored(landing, "mart_medication_safety") == [
        ("P", 4, 2, 1, 2, 1, 0.5, 0.25)
    ]


def test_vitals_risk(landing):
    columns = ("vitals_heart_rate", "vitals_temperature", "vitals_o2_saturation")
    readings = [
        (60, 100.4, 95.0),
        (59, 96.7, 94.9),
        (101, 100.5, None),
        (120, None, None),
        (None, None, None),
    ]
    visits = (
        {"visit_id": str(n), **dict(zip(columns, values, strict=True))}
        for n, values in enumerate(readings)
    )
    landing.deliver("clinical_visit", *visits, participant_id="P")
    assert stored(landing, "mart_vitals_risk") == [("P", 5, 6, 3, 2, 1)]


def test_participant_tables_and_count_kpi(landing):
    landing.deliver(
        "participant",
        {"participant_id": "p", "first_name": "earlier"},
        loaded="2024-01-01",
    )
    participant = {
        "participant_id": "p",
        "first_name": " ada ",
        "last_name": "Test",
        "gender": "f",
    }
    landing.deliver(
        "participant",
        participant | {"phone_number": "(555) 010-0001"},
        {"program_status": "on_leave"},
    )
    landing.deliver(
        "legacy_participant",
        participant,
        email=" Ada@Example.org",
        phone="555-0100",
        status="DECEASED",
    )
    assert stored(landing, "basic_participant") == [
        ("p", "f", LOADED_AT, "ADA", "TEST", None, "5550100001", "ACTIVE"),
        (None, None, LOADED_AT, None, None, None, None, "on_leave"),
    ]
    assert stored(landing, "kpi_participants") == [(2,)]
    assert stored(landing, "legacy_participant") == [
        ("p", "f", LOADED_AT, "ADA", "TEST", " ada@example.org", "5550100", "DECEASED")
    ]


def test_basic_caregivers(landing):
    statuses = (
        {"employment_status": status} for status in ("active", " active", "Inactive")
    )
    landing.deliver(
        "caregiver",
        *statuses,
        caregiver_id="g",
        first_name=" bo ",
        last_name="test",
        specialty="wounds "
    )
    assert stored(landing, "basic_caregiver") == [
        ("g", "BO TEST", "WOUNDS", None, "ACTIVE", 0, 0, LOADED_AT),
        ("g", "BO TEST", "WOUNDS", None, "ACTIVE", 1, 0, LOADED_AT),
        ("g", "BO TEST", "WOUNDS", None, "INACTIVE", 0, 1, LOADED_AT),
    ]


def test_basic_visits_and_providers(landing):
    visit = {
        "visit_id": "v",
        "participant_id": "p",
        "provider_id": "d",
        "visit_date": at("2024-01-09 23:59"),
    }
    landing.deliver("clinical_visit", visit, visit_type="earlier", loaded="2024-01-01")
    landing.deliver(
        "clinical_visit", visit, visit_type=" routine", primary_diagnosis_code="i10 "
    )
    provider = {
        "provider_name": " Made-up Clinic",
        "specialty": "eyes",
        "phone_number": "555.010.0002 x3",
    }
    landing.deliver("provider", {"provider_name": "earlier"}, provider, provider_id="d")
    assert stored(landing, "basic_visit") == [
        ("v", "p", "d", date(2024, 1, 9), LOADED_AT, "ROUTINE", "I10", "COMPLETED")
    ]
    assert stored(landing, "basic_provider") == [
        ("d", None, LOADED_AT, "MADE-UP CLINIC", "EYES", "55501000023", "ACTIVE")
    ]


def test_basic_governance_rules(landing):
    cases = [
        ("1", date(2024, 2, 1), True),
        ("2", date(2024, 2, 2), True),
        ("3", date(2024, 1, 1), False),
    ]
    rules = (
        {"rule_id": rule_id, "effective_date": day, "is_active": is_active}
        for rule_id, day, is_active in cases
    )
    landing.deliver(
        "governance_rule",
        *rules,
        rule_name=" sign in",
        rule_category="cms",
        rule_description=" Do it "
    )
    assert stored(landing, "basic_governance_rule") == [
        (
            "1",
            date(2024, 2, 1),
            "SIGN IN",
            "CMS",
            "Do it",
            "ACTIVE",
            1,
            0,
            "CURRENT",
            0,
            LOADED_AT,
        ),
        (
            "2",
            date(2024, 2, 2),
            "SIGN IN",
            "CMS",
            "Do it",
            "ACTIVE",
            1,
            0,
            "FUTURE",
            -1,
            LOADED_AT,
        ),
        (
            "3",
            date(2024, 1, 1),
            "SIGN IN",
            "CMS",
            "Do it",
            "INACTIVE",
            0,
            1,
            "EXPIRED",
            31,
            LOADED_AT,
        ),
    ]


def test_basic_meal_deliveries(landing):
    past = date(2024, 1, 30)
    today = date(2024, 2, 1)
    future = date(2024, 2, 4)
    cases = enumerate(
        [
            (past, "delivered"),
            (past, "delivered "),
            (today, "PENDING"),
            (future, "Cancelled"),
        ]
    )
    meals = (
        {"meal_delivery_id": str(n), "meal_date": day, "delivery_status": status}
        for n, (day, status) in cases
    )
    landing.deliver("meal_delivery", *meals, participant_id="p", meal_type=" lunch")
    assert stored(landing, "basic_meal_delivery") == [
        ("0", "p", past, "LUNCH", "DELIVERED", 1, 0, 0, "COMPLETED", 2, LOADED_AT),
        ("1", "p", past, "LUNCH", "DELIVERED", 0, 0, 0, "MISSED", 2, LOADED_AT),
        ("2", "p", today, "LUNCH", "PENDING", 0, 1, 0, "TODAY", 0, LOADED_AT),
        ("3", "p", future, "LUNCH", "CANCELLED", 0, 0, 1, "UPCOMING", -3, LOADED_AT),
    ]
