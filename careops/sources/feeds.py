"""Raw feed definitions: source table, declared schema and required fields."""

import re
from dataclasses import dataclass

# Trailing metadata columns on every raw row: source system, load timestamp and "<delivery day>/<file name>".
METADATA_SCHEMA = "source_system string, _loaded_at timestamp_ntz, _source_file string"


def _parse_column_names(ddl: str) -> list[str]:
    return re.findall(r"(\w+) \w+", ddl)


@dataclass(frozen=True)
class Feed:
    """The definition of a raw feed.

    Attributes:
        name: The feed name. A feed with a dedicated table arrives in ``raw_<name>``.
        columns: The feed's schema as DDL, excluding the metadata columns.
        required: Required fields. Staging drops rows that are missing any of them.
        shared_table: For a small feed, the shared raw table that stores it as a struct column.
    """

    name: str
    columns: str
    required: tuple[str, ...] = ()
    shared_table: str | None = None

    @property
    def table(self) -> str:
        """The name of the raw table that contains the feed."""
        return self.shared_table or f"raw_{self.name}"

    @property
    def table_schema(self) -> str:
        """The DDL schema used to read this feed from its raw table."""
        if self.shared_table:
            return f"record_no bigint, {self.name} struct<{self.columns}>, {METADATA_SCHEMA}"
        return f"{self.columns}, {METADATA_SCHEMA}"

    @property
    def column_paths(self) -> list[str]:
        """The dotted path of every column that the raw table must have."""
        if self.shared_table:
            return [
                "record_no",
                *(f"{self.name}.{name}" for name in _parse_column_names(self.columns)),
                *_parse_column_names(METADATA_SCHEMA),
            ]
        return _parse_column_names(self.table_schema)


_FEEDS = (
    Feed(
        "participant",
        """participant_id string, center_id string, insurance_id string, medicare_id string, medicaid_id string,
        first_name string, last_name string, date_of_birth date, gender string, preferred_language string,
        enrollment_date date, disenrollment_date date, program_status string, primary_diagnosis string,
        secondary_diagnoses string, address_line1 string, address_line2 string, city string, state string,
        zip_code string, phone_number string, emergency_contact_name string, emergency_contact_phone string,
        emergency_contact_relation string""",
        required=("participant_id",),
    ),
    Feed(
        "caregiver_assignment",
        """assignment_id string, caregiver_id string, participant_id string, assignment_type string,
        is_active boolean, effective_date date, end_date date""",
        required=("assignment_id", "caregiver_id", "participant_id"),
    ),
    Feed(
        "task_instance",
        """task_instance_id string, care_plan_activity_id string, task_template_id string,
        actual_duration_minutes string, performed_at string""",
    ),
    Feed(
        "appointment",
        """appointment_id string, participant_id string, caregiver_id string, provider_id string, center_id string,
        parent_appointment_id string, appointment_type string, appointment_status string,
        cancellation_reason string, location_type string, location_address string, recurrence_pattern string,
        notes string, scheduled_date timestamp_ntz, actual_start_time timestamp_ntz,
        actual_end_time timestamp_ntz""",
        required=("appointment_id", "participant_id", "scheduled_date"),
    ),
    Feed(
        "clinical_visit",
        """visit_id string, appointment_id string, participant_id string, provider_id string, caregiver_id string,
        center_id string, visit_type string, location_type string, chief_complaint string,
        primary_diagnosis_code string, primary_diagnosis_desc string, secondary_diagnosis_codes string,
        procedures_performed string, medications_prescribed string, vitals_blood_pressure string,
        vitals_heart_rate int, vitals_temperature double, vitals_weight_lbs double, vitals_o2_saturation double,
        clinical_notes string, follow_up_required boolean, follow_up_timeframe_days int, visit_date timestamp_ntz,
        visit_duration_minutes int""",
        required=("visit_id", "participant_id"),
    ),
    Feed(
        "medication",
        """medication_id string, participant_id string, provider_id string, visit_id string, pharmacy_id string,
        center_id string, medication_name string, generic_name string, brand_name string, ndc_code string,
        drug_class string, dosage string, dosage_unit string, frequency string, route_of_administration string,
        prescribed_date date, start_date date, end_date date, medication_status string, refills_authorized int,
        refills_remaining int, last_refill_date timestamp_ntz, days_supply int, dispensed_quantity double,
        pharmacy_name string, pharmacy_npi string, pharmacy_phone string, pharmacy_address string,
        is_controlled_substance boolean, dea_schedule string, prior_authorization_required boolean,
        prior_authorization_status string, adverse_reactions string, contraindications string,
        interaction_alerts string, administration_instructions string, special_handling_notes string,
        is_formulary boolean, formulary_tier string, cost_per_unit decimal(18,2), total_cost decimal(18,2),
        coverage_type string""",
        required=("medication_id", "participant_id"),
    ),
    Feed(
        "meal_delivery",
        """meal_delivery_id string, participant_id string, meal_plan_id string, delivery_caregiver_id string,
        vendor_id string, center_id string, meal_type string, dietary_restriction string, calorie_count int,
        delivery_type string, delivery_status string, refused_reason string, temperature_on_delivery string,
        participant_acceptance string, notes string, meal_date date, delivered_at timestamp_ntz""",
        required=("meal_delivery_id", "participant_id"),
    ),
    Feed(
        "transportation",
        """transport_id string, participant_id string, appointment_id string, driver_id string, vehicle_id string,
        vendor_id string, center_id string, transport_type string, trip_direction string, transport_status string,
        cancellation_reason string, special_equipment_needed string, pickup_address string, dropoff_address string,
        scheduled_pickup_time timestamp_ntz, actual_pickup_time timestamp_ntz, actual_dropoff_time timestamp_ntz,
        mileage double""",
        required=("transport_id", "participant_id"),
    ),
    Feed(
        "notification",
        """notification_id string, participant_id string, caregiver_id string, center_id string,
        related_entity_type string, related_entity_id string, notification_type string,
        notification_category string, channel string, delivery_status string, recipient_phone string,
        recipient_email string, message_subject string, message_body string, scheduled_send_at timestamp_ntz,
        sent_at timestamp_ntz, read_at timestamp_ntz, retry_count int""",
        required=("notification_id",),
    ),
    Feed(
        "audit_log",
        """audit_log_id string, event_timestamp timestamp_ntz, actor_id string, actor_type string,
        actor_role string, actor_name string, action string, entity_type string, entity_id string,
        participant_id string, event_description string, field_changed string, old_value string, new_value string,
        change_reason string, ip_address string, user_agent string, session_id string, request_id string,
        module string, center_id string, is_phi_access boolean, is_sensitive boolean""",
    ),
    Feed(
        "care_plan_activity",
        "care_plan_activity_id string, participant_id string, program_year int, activity_type string",
        shared_table="raw_registry",
    ),
    Feed(
        "clinical_assessment",
        """assessment_id string, participant_id string, assessment_date timestamp_ntz, cognitive_score double,
        functional_score double, assessment_type string, clinician_id string""",
        required=("assessment_id", "participant_id"),
        shared_table="raw_registry",
    ),
    Feed(
        "family_support",
        """support_id string, participant_id string, relationship string, can_administer_meds string,
        support_frequency string""",
        required=("support_id", "participant_id"),
        shared_table="raw_registry",
    ),
    Feed(
        "identity_link",
        "participant_id string, ehr_id string, platform_id string, match_type string, match_confidence_score double",
        shared_table="raw_registry",
    ),
    Feed(
        "caregiver",
        """caregiver_id string, center_id string, supervisor_id string, first_name string, last_name string,
        caregiver_type string, specialty string, license_number string, license_state string,
        license_expiry_date date, hire_date date, termination_date date, employment_status string,
        max_participant_load int""",
        required=("caregiver_id",),
        shared_table="raw_registry",
    ),
    Feed(
        "provider",
        """provider_id string, npi_number string, tax_id string, center_id string, provider_name string,
        provider_type string, provider_subtype string, specialty string, network_status string,
        contract_start_date date, contract_end_date date, address_line1 string, city string, state string,
        zip_code string, phone_number string, fax_number string, accepts_telehealth boolean,
        accepts_program_patients boolean""",
        required=("provider_id", "provider_name"),
        shared_table="raw_registry",
    ),
    Feed(
        "violation",
        """violation_id string, rule_id string, entity_id string, center_id string, entity_type string,
        violation_description string, severity string, status string, resolved_by string,
        violation_date timestamp_ntz, resolved_at timestamp_ntz""",
        required=("violation_id", "rule_id"),
        shared_table="raw_registry",
    ),
    Feed(
        "task_template",
        "task_template_id string, task_name string, task_category string",
        shared_table="raw_catalog",
    ),
    Feed(
        "governance_rule",
        """rule_id string, rule_name string, rule_category string, rule_subcategory string, rule_description string,
        rule_logic string, applies_to_domain string, enforcement_level string, regulatory_reference string,
        is_active boolean, effective_date date, expiry_date date, created_by string, created_at timestamp_ntz,
        last_updated_by string, last_updated_at timestamp_ntz""",
        required=("rule_id",),
        shared_table="raw_catalog",
    ),
    Feed(
        "center",
        "center_id string, center_name string, region string",
        required=("center_id",),
        shared_table="raw_catalog",
    ),
    Feed(
        "service_area",
        """organization_id string, parent_organization_id string, center_id string, service_area_id string,
        organization_name string, organization_type string, tax_id string, npi_number string,
        cms_certification_number string, state_license_number string, accreditation_status string,
        accreditation_body string, accreditation_expiry_date date, center_name string, center_address_line1 string,
        center_address_line2 string, center_city string, center_state string, center_zip_code string,
        center_county string, center_phone string, center_fax string, center_email string,
        center_operating_hours string, center_capacity int, center_status string, service_area_name string,
        service_area_type string, coverage_radius_miles double, zip_codes_served string, counties_served string,
        state_served string, population_served int, eligible_population int, enrolled_count int,
        enrollment_capacity int, contract_start_date date, contract_end_date date, contract_status string,
        services_offered string, transportation_available boolean, meal_service_available boolean,
        pharmacy_on_site boolean, adult_day_care boolean, home_care_available boolean,
        inpatient_partnership boolean, specialty_services string, primary_contact_name string,
        primary_contact_title string, primary_contact_phone string, primary_contact_email string,
        medical_director_name string, medical_director_npi string, fiscal_intermediary string,
        medicare_agreement_id string, medicaid_agreement_id string, funding_model string,
        capitation_rate_monthly decimal(18,2), last_cms_audit_date date, last_state_audit_date date,
        quality_rating double""",
        required=("organization_id", "center_id"),
        shared_table="raw_catalog",
    ),
)

FEEDS = {feed.name: feed for feed in _FEEDS}

# These four feeds are also delivered in a legacy schema, which has fields that the main feeds lack.
_LEGACY_SCHEMAS = {
    "participant": """participant_id string, first_name string, last_name string, gender string, email string,
        phone string, status string""",
    "caregiver": "caregiver_id string, caregiver_name string, phone string, specialization string, status string",
    "clinical_visit": """visit_id string, participant_id string, provider_id string, visit_date date,
        service_type string, diagnosis_code string, status string""",
    "provider": """provider_id string, provider_name string, specialty string, license_number string, phone string,
        status string""",
}

ALL_FEEDS = FEEDS | {
    f"legacy_{name}": Feed(name, columns, shared_table="raw_basic")
    for name, columns in _LEGACY_SCHEMAS.items()
}
