"""Organisation, center and service area transforms: capacity, accreditation, audits and quality.

The feed has one record per service area, so center metrics are aggregated over the center's service areas. Where a
mart applies ``max`` to a string column, the result is the alphabetically last value.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from careops.domains.cleansing import LOAD_TIMESTAMP, cleanse_latest_records
from careops.functions import (
    days_between,
    falls_within,
    first_match,
    holds,
    ratio,
    rounded_ratio,
    today,
    vocabulary,
)
from careops.operators.graphs import find_ancestors
from careops.operators.latest import latest_per_key
from careops.operators.shaping import derive_columns, project, summarize

# Controlled vocabularies of the service-area feed.
ACCREDITATION_STATUSES = ("ACCREDITED", "PROVISIONAL", "PENDING", "EXPIRED", "REVOKED")
CENTER_STATUSES = ("ACTIVE", "INACTIVE", "PENDING", "SUSPENDED", "CLOSED")
CONTRACT_STATUSES = (
    "ACTIVE",
    "PENDING",
    "EXPIRED",
    "TERMINATED",
    "RENEWAL_IN_PROGRESS",
)

# Boolean source columns that indicate whether a core service is offered.
CORE_SERVICES = (
    "transportation_available",
    "meal_service_available",
    "pharmacy_on_site",
    "adult_day_care",
    "home_care_available",
    "inpatient_partnership",
)

CAPACITY_STATUSES = {
    "UNKNOWN": "coalesce(enrollment_capacity, 0) = 0",
    "AT_CAPACITY": "enrolled_count >= enrollment_capacity",
    "NEAR_CAPACITY": "enrolled_count >= 0.9 * enrollment_capacity",
    "MODERATE": "enrolled_count >= 0.5 * enrollment_capacity",
}
QUALITY_TIERS = {
    "UNRATED": "quality_rating IS NULL",
    "EXCELLENT": "quality_rating >= 4.5",
    "GOOD": "quality_rating >= 3.5",
    "AVERAGE": "quality_rating >= 2.5",
}
EXPIRY_WARNING_DAYS = 90


def cleanse_service_areas(staged: DataFrame) -> DataFrame:
    """Return the latest cleansed record for each organisation, center and service area."""
    areas = cleanse_latest_records(
        staged,
        ["organization_id", "center_id", "service_area_id"],
        "organization_sa_sk",
        key_parts=[
            "organization_id",
            "center_id",
            "coalesce(service_area_id, 'NO_SA')",
            LOAD_TIMESTAMP,
        ],
        codes="""parent_organization_id organization_type tax_id npi_number cms_certification_number
            state_license_number accreditation_status center_state center_status service_area_type state_served
            contract_status medical_director_npi medicare_agreement_id medicaid_agreement_id funding_model""",
        text="""accreditation_body center_zip_code center_phone center_fax center_email center_operating_hours
            services_offered specialty_services primary_contact_title primary_contact_phone primary_contact_email
            fiscal_intermediary""",
        names="""organization_name center_name center_city center_county service_area_name primary_contact_name
            medical_director_name""",
    )
    street = "center_address_line1 || coalesce(', ' || center_address_line2, '')"
    return derive_columns(
        areas,
        is_child_organization_flag="parent_organization_id IS NOT NULL",
        center_address_line1="trim(center_address_line1)",
        center_address_line2="trim(center_address_line2)",
        center_full_address=f"trim(concat({street}, ', ', center_city, ', ', center_state, ' ', center_zip_code))",
        center_email="lower(center_email)",
        primary_contact_email="lower(primary_contact_email)",
        center_status=vocabulary("center_status", CENTER_STATUSES),
        is_center_active_flag="center_status = 'ACTIVE'",
        enrollment_utilisation_rate=rounded_ratio(
            "enrolled_count", "enrollment_capacity", 4
        ),
        enrollment_capacity_status=first_match(CAPACITY_STATUSES, "LOW_UTILISATION"),
        is_at_capacity_flag=CAPACITY_STATUSES["AT_CAPACITY"],
        eligible_not_enrolled_count="CAST(eligible_population AS BIGINT) - enrolled_count",
        **{f"is_{service}_flag": holds(service) for service in CORE_SERVICES},
        core_service_count=" + ".join(
            f"if({service}, 1, 0)" for service in CORE_SERVICES
        ),
        quality_rating_tier=first_match(QUALITY_TIERS, "BELOW_AVERAGE"),
        accreditation_status=vocabulary("accreditation_status", ACCREDITATION_STATUSES),
        is_accredited_flag="accreditation_status = 'ACCREDITED'",
        contract_status=vocabulary("contract_status", CONTRACT_STATUSES),
        is_contract_active_flag="contract_status = 'ACTIVE'",
        contract_duration_days=days_between("contract_start_date", "contract_end_date"),
    ).drop(*CORE_SERVICES)


def age_service_areas(areas: DataFrame, as_of: datetime) -> DataFrame:
    """Add accreditation expiry, contract expiry and audit columns relative to ``as_of``.

    An audit is overdue if none is recorded in the past 12 months.
    """
    as_of_date = today(as_of)
    column_exprs = {
        "is_accreditation_expired_flag": holds(
            f"accreditation_expiry_date < {as_of_date}"
        ),
        "is_accreditation_expiring_soon_flag": falls_within(
            "accreditation_expiry_date", as_of_date, EXPIRY_WARNING_DAYS
        ),
        "is_contract_expiring_soon_flag": falls_within(
            "contract_end_date", as_of_date, EXPIRY_WARNING_DAYS
        ),
    }
    for auditor in ("cms", "state"):
        last_audit_col = f"last_{auditor}_audit_date"
        column_exprs[f"is_{auditor}_audit_overdue_flag"] = (
            f"coalesce({last_audit_col} < add_months({as_of_date}, -12), true)"
        )
        column_exprs[f"days_since_{auditor}_audit"] = days_between(
            last_audit_col, as_of_date
        )
    return derive_columns(areas, **column_exprs)


def center_master(centers: DataFrame, areas: DataFrame) -> DataFrame:
    """Build the center directory, with one row per service area, or a single row for a center that has none."""
    details = project(
        areas,
        """center_id organization_id organization_name organization_type center_city center_state center_zip_code
        center_full_address center_status is_center_active_flag""",
    )
    return project(centers, "center_id center_name region").join(
        details, "center_id", "left"
    )


def service_coverage(areas: DataFrame) -> DataFrame:
    """Select the geographic coverage of each center's service areas."""
    return project(
        areas,
        """center_id service_area_id service_area_name service_area_type coverage_radius_miles zip_codes_served
        counties_served state_served""",
    )


def center_comparison(areas: DataFrame) -> DataFrame:
    """Rank the centers within each organisation by utilisation, descending with nulls first."""
    # Rates have four decimal places. Sum them as scaled integers so that floating-point error cannot break ties.
    scaled_rate_sum = "sum(CAST(round(10000 * enrollment_utilisation_rate) AS BIGINT))"
    center_metrics = summarize(
        areas,
        "organization_id center_id",
        utilization_rate=ratio(
            scaled_rate_sum, "10000 * count(enrollment_utilisation_rate)"
        ),
        avg_quality_rating="avg(quality_rating)",
        record_count="count(*)",
    )
    rank_expr = "rank() OVER (PARTITION BY organization_id ORDER BY utilization_rate DESC NULLS FIRST)"
    return derive_columns(center_metrics, utilization_rank=rank_expr)


def _max_aggregates(columns: str) -> dict[str, str]:
    return {column: f"max({column})" for column in columns.split()}


def _capacity_aggregates() -> dict[str, str]:
    return {
        **_max_aggregates(
            """enrollment_capacity enrolled_count population_served eligible_population eligible_not_enrolled_count
            is_at_capacity_flag"""
        ),
        "utilization_rate": "max(enrollment_utilisation_rate)",
        "capacity_status": "max(enrollment_capacity_status)",
    }


def center_scorecard(areas: DataFrame) -> DataFrame:
    """Aggregate capacity, quality and audit metrics per center.

    Each maximum is computed independently, so the values may come from different service areas.
    """
    return summarize(
        areas,
        "center_id",
        **_capacity_aggregates(),
        **_max_aggregates(
            "quality_rating_tier is_cms_audit_overdue_flag is_state_audit_overdue_flag"
        ),
        avg_quality_rating="avg(quality_rating)",
        avg_days_since_cms_audit="avg(days_since_cms_audit)",
        avg_days_since_state_audit="avg(days_since_state_audit)",
    )


def center_quality(scorecard: DataFrame) -> DataFrame:
    """Select the quality and audit columns of the center scorecard."""
    return project(
        scorecard,
        """center_id avg_quality_rating quality_rating_tier is_cms_audit_overdue_flag is_state_audit_overdue_flag
        avg_days_since_cms_audit avg_days_since_state_audit""",
    )


def center_utilization(areas: DataFrame) -> DataFrame:
    """Aggregate the capacity metrics of the center scorecard, which do not depend on the as-of date."""
    return summarize(areas, "center_id", **_capacity_aggregates())


def organization_scorecard(areas: DataFrame) -> DataFrame:
    """Aggregate size, utilisation, quality and compliance metrics per organisation.

    A flag is true if it is true for any of the organisation's service areas.
    """
    return summarize(
        areas,
        "organization_id",
        total_centers="count(DISTINCT center_id)",
        total_service_areas="count(DISTINCT service_area_id)",
        total_enrolled="sum(enrolled_count)",
        total_capacity="sum(enrollment_capacity)",
        utilization_rate=ratio("sum(enrolled_count)", "sum(enrollment_capacity)"),
        avg_quality_rating="avg(quality_rating)",
        is_expiring_soon="max(is_accreditation_expiring_soon_flag)",
        **_max_aggregates(
            """accreditation_status is_accredited_flag is_accreditation_expired_flag is_contract_active_flag
            is_cms_audit_overdue_flag is_state_audit_overdue_flag"""
        ),
    )


def organization_compliance(scorecard: DataFrame) -> DataFrame:
    """Select and rename the organisation scorecard columns used for compliance reporting."""
    return project(
        scorecard,
        "organization_id accreditation_status is_accredited_flag is_expiring_soon",
        is_expired="is_accreditation_expired_flag",
        is_contract_active="is_contract_active_flag",
        cms_audit_overdue="is_cms_audit_overdue_flag",
        state_audit_overdue="is_state_audit_overdue_flag",
    )


def organization_performance(scorecard: DataFrame) -> DataFrame:
    """Return the organisation scorecard columns used for management reporting."""
    return scorecard.drop("is_accredited_flag", "is_expiring_soon")


def organization_rollup(areas: DataFrame) -> DataFrame:
    """Roll up centers, enrolment and capacity over each organisation and all of its descendants."""
    latest_orgs = latest_per_key(
        areas, ["organization_id"], ["loaded_timestamp", "record_no"]
    )
    ancestors = find_ancestors(
        project(latest_orgs, node="organization_id", parent="parent_organization_id")
    )
    center_totals = summarize(
        derive_columns(areas, node="organization_id"),
        "node center_id",
        enrolled="sum(enrolled_count)",
        capacity="sum(enrollment_capacity)",
    )
    return summarize(
        ancestors.join(center_totals, "node").withColumnRenamed(
            "ancestor", "organization_id"
        ),
        "organization_id",
        family_organizations="count(DISTINCT node)",
        family_centers="count(DISTINCT center_id)",
        family_enrolled="sum(enrolled)",
        family_capacity="sum(capacity)",
    )
