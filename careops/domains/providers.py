"""External provider transforms: network status, contracts and compliance risk."""

from datetime import datetime

from pyspark.sql import DataFrame

from careops.domains.cleansing import cleanse_latest_records
from careops.functions import (
    days_between,
    falls_within,
    first_match,
    holds,
    surrogate_key,
    today,
    value_flags,
    vocabulary,
)
from careops.operators.shaping import derive_columns, project, summarize

# Controlled vocabularies of the provider feed.
TYPES = ("SPECIALIST", "HOSPITAL", "LAB", "PHARMACY", "SNF")
SUBTYPES = (
    "CARDIOLOGY",
    "ORTHOPEDICS",
    "DIALYSIS",
    "NEUROLOGY",
    "ONCOLOGY",
    "RADIOLOGY",
    "PRIMARY_CARE",
)
NETWORK_STATUSES = ("IN_NETWORK", "OUT_OF_NETWORK", "PREFERRED")

CONTRACT_EXPIRY_WARNING_DAYS = 30

NETWORK_COUNTS = {
    "provider_count": "count(*)",
    "in_network_count": "count_if(is_in_network_flag)",
    "preferred_count": "count_if(is_preferred_flag)",
    "accepting_providers": "count_if(accepts_program_patients_flag)",
    "active_providers": "count_if(is_contract_active_flag)",
}


def cleanse_providers(staged: DataFrame) -> DataFrame:
    """Return the latest cleansed record for each provider. A preferred provider is not also flagged as in network."""
    providers = cleanse_latest_records(
        staged,
        ["provider_id"],
        "provider_sk",
        codes="npi_number tax_id center_id provider_type provider_subtype network_status state",
        text="provider_name specialty address_line1 city zip_code phone_number fax_number",
    )
    return derive_columns(
        providers,
        provider_type=vocabulary("provider_type", TYPES),
        provider_subtype=vocabulary("provider_subtype", SUBTYPES),
        network_status=vocabulary("network_status", NETWORK_STATUSES),
        **value_flags("network_status", NETWORK_STATUSES),
        contract_duration_days=days_between("contract_start_date", "contract_end_date"),
        accepts_telehealth_flag=holds("accepts_telehealth"),
        accepts_program_patients_flag=holds("accepts_program_patients"),
    ).drop("accepts_telehealth", "accepts_program_patients")


def age_providers(providers: DataFrame, as_of: datetime) -> DataFrame:
    """Add contract status and expiry columns relative to ``as_of``."""
    has_ended = holds(f"contract_end_date < {today(as_of)}")
    has_started = holds(f"contract_start_date <= {today(as_of)}")
    return derive_columns(
        providers,
        is_contract_active_flag=f"{has_started} AND NOT {has_ended}",
        days_until_contract_expiry=f"if({has_ended}, NULL, {days_between(today(as_of), 'contract_end_date')})",
        is_contract_expiring_soon_flag=falls_within(
            "contract_end_date", today(as_of), CONTRACT_EXPIRY_WARNING_DAYS
        ),
        is_preferred_active_flag=f"is_preferred_flag AND accepts_program_patients_flag AND NOT {has_ended}",
    )


def contract_compliance(providers: DataFrame) -> DataFrame:
    """Classify each provider's compliance risk: high if the contract is inactive, medium if expiring soon, else low."""
    is_inactive = "NOT is_contract_active_flag"
    is_expiring = "is_contract_expiring_soon_flag"
    return project(
        providers,
        """raw_id provider_id provider_name center_id network_status contract_start_date contract_end_date
        source_system loaded_timestamp is_in_network_flag is_preferred_flag is_contract_active_flag
        days_until_contract_expiry is_contract_expiring_soon_flag""",
        provider_sk=surrogate_key("provider_id"),
        compliance_status=first_match(
            {"INACTIVE": is_inactive, "EXPIRING_SOON": is_expiring}, "ACTIVE"
        ),
        compliance_risk_level=first_match(
            {"HIGH": is_inactive, "MEDIUM": is_expiring}, "LOW"
        ),
        is_compliance_at_risk_flag=f"{is_inactive} OR {is_expiring}",
        is_fully_compliant_flag=f"NOT ({is_inactive} OR {is_expiring})",
    )


def network(providers: DataFrame) -> DataFrame:
    """Aggregate network composition and contract coverage per center and provider type."""
    counts = summarize(providers, "center_id provider_type", **NETWORK_COUNTS)
    return derive_columns(
        counts, active_provider_ratio="active_providers / provider_count"
    )


def coverage(network_by_type: DataFrame) -> DataFrame:
    """Roll up the :func:`network` metrics to one row per center."""
    counts = summarize(
        network_by_type,
        "center_id",
        **{name: f"sum({name})" for name in NETWORK_COUNTS},
    )
    return derive_columns(
        counts, active_provider_ratio="active_providers / provider_count"
    ).withColumnsRenamed(
        {"provider_count": "total_providers", "preferred_count": "preferred_providers"}
    )
