"""Boundary tests for business rules, with hand-calculated expected values as of 2024-02-01.

All names, IDs, phone numbers and email addresses are synthetic test data.
"""

from datetime import date, timedelta
from decimal import Decimal
from hashlib import sha256

import pytest

from careops.sources.feeds import FEEDS
from tests.support import at, rows

TODAY = date(2024, 2, 1)
NOON = at("2024-01-07 12:00")


def days_from_today(days: int) -> date:
    return TODAY + timedelta(days=days)


@pytest.fixture
def outcomes(landing):
    """Deliver records with sequential IDs and required fields filled in; return selected columns in input order."""

    def run(
        feed: str,
        dataset: str,
        columns: str,
        *records: dict,
        order: str = "raw_id",
        **common,
    ) -> list[tuple]:
        id_field, *other_fields = FEEDS[feed].required
        defaults = {
            field: NOON if field == "scheduled_date" else "X" for field in other_fields
        }
        landing.deliver(
            feed,
            *({id_field: f"{n:02d}"} | record for n, record in enumerate(records)),
            **defaults | common,
        )
        return [
            row[1:]
            for row in rows(landing.warehouse().read(dataset), f"{order} {columns}")
        ]

    return run


def test_deduplicates_on_raw_ids_before_normalizing(landing):
    landing.deliver(
        "participant", {"participant_id": "p1 ", "city": "old"}, loaded="2024-01-01"
    )
    landing.deliver(
        "participant",
        {"participant_id": "p1 ", "city": "st. new"},
        {"participant_id": "P1"},
    )
    assert rows(
        landing.warehouse().read("silver_participant"),
        "raw_id participant_id city participant_sk",
    ) == [
        ("P1", "P1", None, sha256(b"P1||2024-01-15 00:00:00.000").hexdigest()),
        ("p1 ", "P1", "St. New", sha256(b"p1 ||2024-01-15 00:00:00.000").hexdigest()),
    ]


def test_participant_validation_and_segments(outcomes):
    assert outcomes(
        "participant",
        "silver_participant",
        "date_of_birth age_band secondary_diagnosis_count complexity_tier zip_code zip5 is_valid_state_flag",
        {
            "date_of_birth": date(1959, 12, 31),
            "secondary_diagnoses": "",
            "zip_code": " 12345-6789",
            "state": " gu",
        },
        {
            "date_of_birth": date(1900, 1, 1),
            "secondary_diagnoses": "NA",
            "zip_code": "12345\n",
            "state": "ZZ",
        },
        {},
    ) == [
        (date(1959, 12, 31), "65-74", 0, "LOW", "12345-6789", "12345", True),
        (None, "85+", 1, "HIGH", None, "12345", False),
        (None, "85+", 0, "HIGH", None, None, None),
    ]


def test_participant_enrollment(outcomes):
    assert outcomes(
        "participant",
        "silver_participant",
        "full_name is_active_enrolled_flag enrollment_age_days is_care_review_overdue_flag",
        {
            "program_status": "active",
            "first_name": " ana ",
            "last_name": "de-la ",
            "date_of_birth": date(1939, 6, 1),
        },
        {"program_status": "ACTIVE", "first_name": "bo", "disenrollment_date": TODAY},
        {"enrollment_date": days_from_today(-91)},
        enrollment_date=days_from_today(-31),
    ) == [
        ("Ana  De-La", True, 31, True),
        (None, False, 31, False),
        (None, None, None, True),
    ]


def test_appointment_type_and_late_start(outcomes):
    assert outcomes(
        "appointment",
        "silver_appointment",
        "appointment_type appointment_status is_completed_flag late_start_minutes is_late_start_flag",
        {
            "appointment_type": "medical transport",
            "actual_start_time": at("2024-01-07 10:16"),
        },
        {
            "appointment_type": "",
            "appointment_status": "DONE",
            "actual_start_time": at("2024-01-07 10:15:59"),
        },
        scheduled_date=at("2024-01-07 10:00:59"),
    ) == [
        ("MEDICAL_VISIT", "UNKNOWN", None, 16, True),
        ("OTHER", "UNKNOWN", False, 15, False),
    ]


def test_license_expiry_thresholds(outcomes):
    records = [
        {"license_expiry_date": day}
        for day in (
            days_from_today(-1),
            days_from_today(0),
            days_from_today(30),
            days_from_today(31),
            None,
        )
    ]
    assert outcomes(
        "caregiver",
        "silver_caregiver",
        "license_status is_license_expiring_soon_flag",
        *records,
    ) == [
        ("EXPIRED", False),
        ("EXPIRING_SOON", True),
        ("VALID", True),
        ("VALID", False),
        ("NO_LICENSE", False),
    ]


def test_visit_codes_and_vital_signs(outcomes):
    assert outcomes(
        "clinical_visit",
        "silver_visit",
        "primary_diagnosis_code primary_diagnosis_chapter procedure_count is_temperature_abnormal_flag is_o2_low_flag",
        {
            "primary_diagnosis_code": "i10",
            "procedures_performed": "",
            "vitals_temperature": 100.4,
        },
        {
            "primary_diagnosis_code": "I10",
            "procedures_performed": "a|b",
            "vitals_temperature": 96.79,
        },
        {"vitals_o2_saturation": 94.9},
    ) == [
        ("I10", "OTHER", 1, False, False),
        ("I10", "CIRCULATORY", 2, True, False),
        (None, "UNKNOWN", 0, None, True),
    ]


def test_cost_tiers(outcomes):
    costs = [
        {"total_cost": Decimal(cost)}
        for cost in ("-1", "0", "49.99", "50", "500", "500.01")
    ]
    tiers = outcomes("medication", "silver_medication", "cost_tier", *costs)
    assert [tier for (tier,) in tiers] == [
        "LOW",
        "ZERO_COST",
        "LOW",
        "MEDIUM",
        "MEDIUM",
        "HIGH",
    ]


def test_prior_authorization_coverage_and_refills(outcomes):
    assert outcomes(
        "medication",
        "silver_medication",
        "prior_authorization_status is_prior_auth_at_risk_flag coverage_type is_refill_due_soon_flag",
        {
            "prior_authorization_required": False,
            "prior_authorization_status": "?",
            "days_supply": 32,
        },
        {
            "prior_authorization_required": True,
            "coverage_type": "program_plan",
            "days_supply": 33,
        },
        {
            "prior_authorization_status": "denied",
            "coverage_type": "COUPON",
            "days_supply": -(2**31),
        },
        last_refill_date=NOON,
    ) == [
        ("NOT_REQUIRED", False, "UNKNOWN", True),
        ("UNKNOWN", None, "PROGRAM_PLAN", False),
        ("DENIED", None, "OTHER", True),
    ]


def test_meal_delivery_is_flagged_late_from_3am(outcomes):
    records = [
        {"delivered_at": at(time)}
        for time in ("2024-01-31 23:59", "2024-02-01 02:59", "2024-02-01 03:00")
    ]
    columns = "hours_after_meal_date is_late_delivery_flag"
    assert outcomes(
        "meal_delivery", "silver_meal_delivery", columns, *records, meal_date=TODAY
    ) == [
        (-1, False),
        (2, False),
        (3, True),
    ]


def test_trip_on_time_and_sla_flags(outcomes):
    pickups = [
        {"actual_pickup_time": NOON + timedelta(minutes=delay)}
        for delay in (-61, -60, 15, 30, 31)
    ]
    assert outcomes(
        "transportation",
        "silver_trip",
        "is_on_time_flag is_sla_breached_flag",
        *pickups,
        {},
        scheduled_pickup_time=NOON,
        transport_type="ambulance",
    ) == [
        (False, False),
        (True, False),
        (True, False),
        (False, False),
        (False, True),
        (None, False),
    ]


def test_trip_mileage_equipment_and_cancellation(outcomes):
    assert outcomes(
        "transportation",
        "silver_trip",
        "mileage mileage_band special_equipment_needed requires_special_equipment_flag is_cancelled_with_reason_flag",
        {
            "mileage": -1.0,
            "special_equipment_needed": " ",
            "cancellation_reason": "ill",
        },
        {
            "mileage": 30.0,
            "special_equipment_needed": "ramp",
            "cancellation_reason": " ",
        },
        {"transport_status": None, "cancellation_reason": "ill"},
        {"transport_id": "  "},
        transport_status="cancelled",
    ) == [
        (None, "<5 MI", "OTHER", False, True),
        (30.0, "30+ MI", "OTHER", True, False),
        (None, "UNKNOWN", "NONE", False, None),
    ]


def test_contact_details_are_masked_and_raw_columns_dropped(outcomes, landing):
    assert outcomes(
        "notification",
        "silver_notification",
        "recipient_phone_masked recipient_email_masked",
        {"recipient_phone": "555-0100 ", "recipient_email": "a@Example.org@x"},
        {"recipient_phone": "12", "recipient_email": "abc"},
        {},
    ) == [("***-***-0100", "***@Example.org"), ("***-***-12", "***@"), (None, None)]
    assert {"recipient_phone", "recipient_email"}.isdisjoint(
        landing.warehouse().publish("silver_notification").columns
    )


def test_violation_open_age_and_sla_breach(outcomes):
    assert outcomes(
        "violation",
        "silver_violation",
        "open_age_days is_sla_breached_flag",
        {"status": "OPEN", "violation_date": at("2024-01-31 00:00")},
        {"status": "OPEN"},
        {"status": None},
        {"status": "WAIVED"},
        severity="critical",
        violation_date=at("2024-01-30 23:59"),
    ) == [(1, False), (2, True), (None, True), (None, False)]


def test_service_area_capacity_and_audits(outcomes):
    assert (
        outcomes(
            "service_area",
            "silver_organization",
            """enrollment_utilisation_rate enrollment_capacity_status is_at_capacity_flag is_cms_audit_overdue_flag
        days_since_cms_audit""",
            {
                "enrolled_count": 0,
                "enrollment_capacity": 0,
                "last_cms_audit_date": date(2023, 2, 1),
            },
            {
                "enrolled_count": 27,
                "enrollment_capacity": 30,
                "last_cms_audit_date": date(2023, 1, 31),
            },
            {"enrolled_count": 1, "enrollment_capacity": 32},
        )
        == [
            (None, "UNKNOWN", True, False, 365),
            (0.9, "NEAR_CAPACITY", False, True, 366),
            (0.0313, "LOW_UTILISATION", False, True, None),
        ]
    )


def test_utilization_rank_allows_ties_and_sorts_nulls_first(landing):
    enrolled_by_center = {"A": [None], "B": [1, 2, 3], "C": [2], "D": [1]}
    service_areas = [
        {"center_id": center, "service_area_id": str(n), "enrolled_count": count}
        for center, counts in enrolled_by_center.items()
        for n, count in enumerate(counts)
    ]
    landing.deliver(
        "service_area", *service_areas, organization_id="O", enrollment_capacity=10
    )
    ranks = rows(
        landing.warehouse().read("mart_center_comparison"), "center_id utilization_rank"
    )
    assert ranks == [("A", 1), ("B", 2), ("C", 2), ("D", 4)]


def test_identity_match_confidence(landing):
    scores = (0.9, 0.8, 0.7, None)
    records = [
        {"participant_id": str(n), "match_confidence_score": score}
        for n, score in enumerate(scores)
    ]
    landing.deliver("identity_link", *records)
    links_df = landing.warehouse().read("silver_identity_link")
    assert rows(
        links_df, "participant_id match_confidence_level is_strong_match_flag"
    ) == [
        ("0", "HIGH", True),
        ("1", "MEDIUM", True),
        ("2", "MEDIUM", False),
        ("3", "LOW", None),
    ]


def test_all_dispenser_decision_reasons(landing):
    scores = {"A": None, "B": 39.9, "C": 65.1, "D": 40.0, "E": 65.0, "F": 55.5}
    landing.deliver(
        "participant",
        *({"participant_id": participant_id} for participant_id in scores),
    )
    landing.deliver(
        "clinical_assessment",
        *(
            {"participant_id": participant_id, "cognitive_score": score}
            for participant_id, score in scores.items()
        ),
        {"participant_id": "F", "cognitive_score": 99.0, "assessment_date": NOON},
        assessment_id="S",
    )
    landing.deliver(
        "medication",
        {"participant_id": "D", "frequency": "as needed"},
        {"participant_id": "D", "drug_class": "Statin"},
        {"participant_id": "E"},
        {"participant_id": "F"},
        medication_id="M",
        drug_class="Long-acting INSULIN",
        frequency="Twice a day",
    )
    landing.deliver(
        "family_support",
        {"participant_id": "E", "can_administer_meds": "YES"},
        {"participant_id": "F", "can_administer_meds": " yes"},
        support_id="R",
    )
    warehouse = landing.warehouse()
    assert rows(
        warehouse.read("mart_dispenser_candidates"),
        "participant_id decision_reason priority_band",
    ) == [
        ("A", "missing_cognitive", "low_priority"),
        ("B", "invalid_range", "high_priority"),
        ("C", "too_high_function", "medium_priority"),
        ("D", "no_med_risk", "high_priority"),
        ("E", "has_family_support", "medium_priority"),
        ("F", "eligible", "low_priority"),
    ]
    assert rows(warehouse.read("mart_dispenser_summary")) == [(6, 1, 16.67)]


def test_assessment_latency_includes_earlier_same_day_visit(landing):
    landing.deliver(
        "clinical_assessment",
        {"assessment_id": "S", "assessment_date": NOON},
        participant_id="P",
    )
    landing.deliver(
        "clinical_visit",
        {"visit_id": "1", "visit_date": at("2024-01-06 23:59")},
        {"visit_id": "2", "visit_date": at("2024-01-07 00:00")},
        participant_id="P",
    )
    latency_df = landing.warehouse().read("mart_assessment_latency")
    assert rows(latency_df, "first_visit_date days_to_first_visit") == [
        (at("2024-01-07 00:00"), 0)
    ]


def test_marts_count_duplicates_without_materializing_join_fanout(landing):
    num_duplicates = 20_000
    task = {
        "task_instance_id": "T",
        "actual_duration_minutes": "30",
        "performed_at": "2024-01-07 09:00:00",
    }
    landing.deliver(
        "task_instance", *[task] * num_duplicates, care_plan_activity_id="A"
    )
    activity = {
        "care_plan_activity_id": "a",
        "participant_id": "P",
        "program_year": 2024,
    }
    landing.deliver("care_plan_activity", *[activity] * num_duplicates)
    landing.deliver("participant", {"participant_id": "P", "center_id": "C"})
    landing.deliver("task_template")
    landing.deliver(
        "caregiver_assignment",
        *({"assignment_id": str(n), "caregiver_id": f"G{n % 2}"} for n in range(1000)),
        participant_id="P",
    )
    warehouse = landing.warehouse()
    num_pairs = num_duplicates * num_duplicates
    assert rows(warehouse.read("mart_center_operations")) == [
        ("C", 2, 1000 * num_pairs, 30_000 * num_pairs)
    ]
    assert rows(warehouse.read("mart_task_daily")) == [
        (date(2024, 1, 7), num_pairs, 30.0, 30, 30)
    ]
    assert rows(
        warehouse.read("mart_homecare_share"), "total_minutes pct_of_total_minutes"
    ) == [(30 * num_pairs, 100.0)]


def test_overlapping_assignments_of_same_caregiver_are_not_shared_coverage(landing):
    periods = [("G1", 2, 4), ("G1", 3, 5), ("G2", 5, 5), ("G3", 6, 1)]
    landing.deliver(
        "caregiver_assignment",
        *(
            {
                "assignment_id": str(n),
                "caregiver_id": caregiver_id,
                "effective_date": days_from_today(start),
                "end_date": days_from_today(end),
            }
            for n, (caregiver_id, start, end) in enumerate(periods)
        ),
        {"assignment_id": "no start", "caregiver_id": "G4"},
        {
            "assignment_id": "open",
            "caregiver_id": "G5",
            "effective_date": days_from_today(7),
            "end_date": date.max,
        },
        participant_id="P",
    )
    landing.deliver(
        "care_plan_activity", {}, {}, care_plan_activity_id="A", participant_id="P"
    )
    tasks = [
        {"performed_at": f"{days_from_today(day)} 23:59:59"} for day in range(1, 8)
    ]
    landing.deliver(
        "task_instance", *tasks, {"performed_at": "unknown"}, care_plan_activity_id="A"
    )
    assert rows(landing.warehouse().read("task_assignment_coverage")) == [
        ("P", 7, 2, 1, days_from_today(1))
    ]


def test_basic_flags_ignore_case_but_not_whitespace(outcomes):
    assert outcomes(
        "notification",
        "basic_notification",
        "notification_status sent_flag notification_outcome sms_flag channel_category",
        {"delivery_status": "sent", "channel": "sms"},
        {"delivery_status": "SENT ", "channel": "PORTAL"},
        {},
        order="notification_id",
    ) == [
        ("SENT", 1, "SUCCESS", 1, "SMS"),
        ("SENT", 0, "PENDING", 0, "OTHER"),
        (None, 0, "PENDING", 0, None),
    ]


def test_basic_kpi_tables(landing):
    statuses = [
        {"appointment_status": status}
        for status in ("completed", "COMPLETED ", "CANCELLED")
    ]
    landing.deliver(
        "appointment",
        *statuses,
        scheduled_date=NOON,
        provider_id="V",
        appointment_type=" dental",
    )
    warehouse = landing.warehouse()
    assert rows(
        warehouse.read("kpi_appointments"), "appointment_date completed overdue_count"
    ) == [(NOON.date(), 1, 2)]
    assert rows(warehouse.read("kpi_providers")) == [("V", 3, 2, 1, 66.67, 33.33, 2)]
    assert rows(warehouse.read("kpi_services")) == [("DENTAL", 3, 1, 33.33)]


def test_tasks_are_attributed_to_all_assignments_and_enriched_from_templates(landing):
    landing.deliver(
        "task_template",
        {"task_template_id": "W", "task_name": "Wash"},
        {"task_template_id": "x"},
    )
    landing.deliver(
        "task_instance",
        {
            "task_instance_id": "T1",
            "task_template_id": "w",
            "actual_duration_minutes": "480.5",
        },
        {"task_instance_id": "T2", "task_template_id": "x"},
        care_plan_activity_id="A",
    )
    landing.deliver(
        "care_plan_activity",
        {"care_plan_activity_id": "A", "participant_id": "p", "program_year": 2023},
    )
    landing.deliver("participant")
    landing.deliver(
        "caregiver_assignment",
        {"assignment_id": "1", "caregiver_id": "NOW", "end_date": TODAY},
        {"assignment_id": "2", "caregiver_id": "PAST", "end_date": days_from_today(-1)},
        participant_id="P",
        is_active=True,
    )
    warehouse = landing.warehouse()
    activity_df = warehouse.read("fact_caregiver_activity")
    assert rows(
        activity_df,
        "task_instance_id caregiver_id is_active_flag is_long_task_flag task_name",
    ) == [
        ("T1", "NOW", True, True, "Wash"),
        ("T1", "PAST", False, True, "Wash"),
        ("T2", "NOW", True, None, None),
        ("T2", "PAST", False, None, None),
    ]
    assert rows(
        warehouse.read("int_homecare_task"),
        "task_instance_id participant_id program_year task_name",
    ) == [
        ("T1", "P", 2023, "Wash"),
        ("T2", "P", 2023, None),
    ]


def test_center_and_organization_marts_compute_each_max_independently(landing):
    landing.deliver(
        "service_area",
        {
            "service_area_id": "1",
            "quality_rating": 5.0,
            "enrolled_count": 10,
            "enrollment_capacity": 10,
        },
        {
            "service_area_id": "2",
            "quality_rating": 4.0,
            "enrolled_count": 2,
            "enrollment_capacity": 30,
        },
        {
            "service_area_id": "3",
            "quality_rating": 4.5,
            "last_cms_audit_date": days_from_today(-400),
            "contract_status": "active",
        },
        organization_id="O",
        center_id="C",
        eligible_population=50,
        last_cms_audit_date=days_from_today(-100),
        accreditation_expiry_date=days_from_today(90),
    )
    read = landing.warehouse().read
    quality_cols = "quality_rating_tier is_cms_audit_overdue_flag avg_days_since_cms_audit avg_days_since_state_audit"
    assert rows(read("mart_center_quality"), quality_cols) == [
        ("GOOD", True, 200.0, None)
    ]
    capacity_cols = "enrollment_capacity utilization_rate eligible_not_enrolled_count is_at_capacity_flag"
    assert rows(read("mart_center_utilization"), capacity_cols) == [(30, 1.0, 48, True)]
    compliance_cols = "is_accredited_flag is_expired is_expiring_soon is_contract_active cms_audit_overdue"
    assert rows(read("mart_organization_compliance"), compliance_cols) == [
        (None, False, True, True, True)
    ]
    assert rows(
        read("mart_organization_performance"), "total_service_areas utilization_rate"
    ) == [(3, 0.3)]


def test_read_rate_can_exceed_one(landing):
    statuses = enumerate(["READ", "read", "DELIVERED"])
    landing.deliver(
        "notification",
        *(
            {"notification_id": str(n), "delivery_status": status}
            for n, status in statuses
        ),
    )
    assert rows(
        landing.warehouse().read("mart_notification_engagement"),
        "read_rate unread_rate",
    ) == [(2.0, 1.0)]
