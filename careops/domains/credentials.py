"""Credentialing checks: verify that providers and caregivers held valid credentials on each service date."""

from pyspark.sql import DataFrame

from careops.functions import clean, first_match, literal
from careops.operators.shaping import derive_columns, project, union_by_name, summarize
from careops.operators.timeline import asof_join

# Findings, most severe first. Providers have no employment or licence dates, and caregivers have no contract dates.
FINDING_RULES = {
    "UNREGISTERED": "known IS NULL",
    "CONTRACT_INACTIVE": """role = 'provider' AND (
        (known.contract_start_date <= service_date) IS NOT TRUE OR known.contract_end_date < service_date)""",
    "NOT_EMPLOYED": "known.hire_date > service_date OR known.termination_date < service_date",
    "LICENSE_EXPIRED": "known.license_expiry_date < service_date",
}

_CREDENTIAL_COLUMNS = {
    "provider": "contract_start_date contract_end_date",
    "caregiver": "hire_date termination_date license_expiry_date",
}


def _explode_service_staff(
    records: DataFrame, dataset: str, date_column: str, *roles: str
) -> DataFrame:
    """Explode services into one row per service and ``staff`` member, dropping null dates and null staff IDs."""
    staff_structs = ", ".join(
        f"struct({literal(role)} AS role, {role}_id AS id)" for role in roles
    )
    services = project(
        records.filter(f"{date_column} IS NOT NULL"),
        "raw_id participant_id",
        dataset=literal(dataset),
        service_date=f"to_date({date_column})",
        staff=f"explode(array({staff_structs}))",
    )
    return services.filter("staff.id IS NOT NULL")


def _build_credential_history(**feeds: DataFrame) -> DataFrame:
    """Return the latest credential ``record`` per staff member and load ``day``.

    Each staff member's earliest record is also backdated to cover all earlier dates.
    """
    records = union_by_name(
        project(
            feeds[role],
            f"_loaded_at record_no {date_columns}",
            staff=f"struct({literal(role)} AS role, {clean(f'{role}_id')} AS id)",
        )
        for role, date_columns in _CREDENTIAL_COLUMNS.items()
    )
    fields = ", ".join(
        ["_loaded_at", "record_no", *" ".join(_CREDENTIAL_COLUMNS.values()).split()]
    )
    versions = project(
        records, "staff", day="to_date(_loaded_at)", record=f"struct({fields})"
    )
    backdated = derive_columns(
        summarize(versions, "staff", record="min(record)"), day="DATE '0001-01-01'"
    )
    return union_by_name(
        [summarize(versions, "staff day", record="max(record)"), backdated]
    )


def lapses(
    visits: DataFrame,
    appointments: DataFrame,
    medications: DataFrame,
    providers: DataFrame,
    caregivers: DataFrame,
) -> DataFrame:
    """Return services delivered without a valid registration, contract, employment or licence.

    Each row reports the first matching finding. Credentials are evaluated as of the end of the service date, so a
    later renewal does not clear a finding.
    """
    completed = appointments.filter("appointment_status = 'COMPLETED'")
    services = [
        _explode_service_staff(
            visits, "clinical_visit", "visit_date", "provider", "caregiver"
        ),
        _explode_service_staff(
            completed, "appointment", "scheduled_date", "provider", "caregiver"
        ),
        _explode_service_staff(
            medications, "medication", "prescribed_date", "provider"
        ),
    ]
    joined = asof_join(
        union_by_name(services),
        _build_credential_history(provider=providers, caregiver=caregivers),
        "staff",
        time="service_date",
        event_time="day",
        value="record",
        output="known",
    )
    classified = derive_columns(
        derive_columns(joined, role="staff.role", staff_id="staff.id"),
        finding=first_match(FINDING_RULES, "NONE"),
    )
    violations = classified.filter("finding != 'NONE'")
    return project(
        violations, "dataset raw_id role staff_id participant_id service_date finding"
    )
