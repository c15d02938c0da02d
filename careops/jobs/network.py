"""Jobs for organizations, centers and external providers."""

from pyspark.sql import DataFrame, SparkSession

from careops.operators.shaping import project
from careops.plans.warehouse import Warehouse
from careops.settings import DEFAULT_SETTINGS, Settings


def silver_organization(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the silver organization table and coverage mart, and return service area utilization and expiry flags."""
    service_areas = Warehouse.from_raw(spark, raw_dir, settings).publish(
        "silver_organization", "mart_center_coverage"
    )
    return project(
        service_areas,
        """organization_id parent_organization_id center_id service_area_id enrollment_utilisation_rate
        enrollment_capacity_status eligible_not_enrolled_count core_service_count is_accreditation_expiring_soon_flag
        is_contract_expiring_soon_flag coverage_radius_miles zip_codes_served counties_served""",
    )


def center_master(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the center directory with region, organization, address and status."""
    centers = Warehouse.from_raw(spark, raw_dir, settings).read("mart_center_master")
    return project(
        centers,
        "center_id center_name region organization_id center_full_address center_status",
    )


def center_service_coverage(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each center's service areas with their coverage radius, ZIP codes and counties."""
    service_areas = Warehouse.from_raw(spark, raw_dir, settings).read(
        "mart_center_coverage"
    )
    return project(
        service_areas,
        """center_id service_area_id service_area_name service_area_type coverage_radius_miles zip_codes_served
        counties_served state_served""",
    )


def center_comparison(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return centers ranked by enrollment capacity utilization within each organization."""
    centers = Warehouse.from_raw(spark, raw_dir, settings).read(
        "mart_center_comparison"
    )
    return project(
        centers,
        "organization_id center_id utilization_rate avg_quality_rating record_count utilization_rank",
    )


def center_scorecard(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return capacity, utilization, quality and audit status per center."""
    centers = Warehouse.from_raw(spark, raw_dir, settings).read("int_center_scorecard")
    return project(
        centers,
        """center_id enrollment_capacity enrolled_count utilization_rate capacity_status quality_rating_tier
        avg_quality_rating is_cms_audit_overdue_flag is_state_audit_overdue_flag""",
    )


def organization_scorecard(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return size, utilization, quality, accreditation and audit status per organization."""
    organizations = Warehouse.from_raw(spark, raw_dir, settings).read(
        "int_organization_scorecard"
    )
    return project(
        organizations,
        """organization_id total_centers total_service_areas total_enrolled total_capacity utilization_rate
        avg_quality_rating accreditation_status is_accreditation_expired_flag is_expiring_soon is_contract_active_flag
        is_cms_audit_overdue_flag is_state_audit_overdue_flag""",
    )


def organization_rollup(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return center counts, enrollment and capacity rolled up the organization hierarchy."""
    return Warehouse.from_raw(spark, raw_dir, settings).read("organization_rollup")


def silver_provider(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the silver provider table and return each provider's subtype, network status and contract terms."""
    providers = Warehouse.from_raw(spark, raw_dir, settings).publish("silver_provider")
    return project(
        providers,
        """raw_id provider_id provider_subtype is_in_network_flag is_preferred_flag contract_duration_days
        is_contract_expiring_soon_flag accepts_telehealth_flag is_preferred_active_flag""",
    )


def provider_compliance(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the silver provider table and compliance mart, and return the compliance risk per contract."""
    contracts = Warehouse.from_raw(spark, raw_dir, settings).publish(
        "mart_provider_compliance", "silver_provider"
    )
    return project(
        contracts,
        """raw_id provider_id provider_name center_id network_status days_until_contract_expiry compliance_status
        compliance_risk_level is_compliance_at_risk_flag""",
    )


def provider_network(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the provider network mart and its per-center totals, and return counts per center and provider type."""
    network = Warehouse.from_raw(spark, raw_dir, settings).publish(
        "mart_provider_network", "mart_provider_coverage"
    )
    return project(
        network,
        """center_id provider_type provider_count in_network_count preferred_count accepting_providers active_providers
        active_provider_ratio""",
    )


def provider_coverage(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return provider counts per center, including the number with an active contract."""
    coverage = Warehouse.from_raw(spark, raw_dir, settings).read(
        "mart_provider_coverage"
    )
    return project(
        coverage,
        """center_id total_providers in_network_count preferred_providers accepting_providers active_providers
        active_provider_ratio""",
    )
