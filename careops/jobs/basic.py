"""Jobs for the basic (first-generation) build."""

from pyspark.sql import DataFrame, SparkSession

from careops.functions import literal
from careops.operators.shaping import project, union_by_name, summarize
from careops.plans.catalog import BASIC, LEGACY, stored, with_inputs
from careops.plans.warehouse import Warehouse
from careops.settings import DEFAULT_SETTINGS, Settings

# Maps each first-generation feed to its cleansed table, status column and category expression.
CLEANSED_TABLES = {
    "appointment": ("basic_appointment", "appointment_status", "appointment_category"),
    "caregiver": ("legacy_caregiver", "caregiver_status", "NULL"),
    "clinical_visit": ("legacy_visit", "visit_status", "NULL"),
    "governance_rule": (
        "basic_governance_rule",
        "rule_status",
        "rule_lifecycle_status",
    ),
    "meal_delivery": ("basic_meal_delivery", "meal_status", "delivery_category"),
    "notification": (
        "basic_notification",
        "notification_status",
        "notification_outcome",
    ),
    "participant": ("legacy_participant", "participant_status", "NULL"),
    "provider": ("legacy_provider", "provider_status", "NULL"),
    "transportation": ("basic_trip", "trip_status", "NULL"),
}


def basic_cleansed_tables(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the nine first-generation tables and return their row counts by status and category."""
    warehouse = Warehouse.from_raw(spark, raw_dir, settings)
    warehouse.publish(*(table for table, _, _ in CLEANSED_TABLES.values()))
    rows = union_by_name(
        project(
            warehouse.read(table),
            dataset=literal(feed),
            status=status,
            category=f"CAST({category} AS STRING)",
        )
        for feed, (table, status, category) in CLEANSED_TABLES.items()
    )
    return summarize(rows, "dataset status category", row_count="count(*)")


def legacy_feed_tables(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cleanse and write the four legacy feeds, and return each record's contact details and status."""
    warehouse = Warehouse.from_raw(spark, raw_dir, settings)
    warehouse.publish(*stored(LEGACY))
    detail_columns = {
        "participant": "email phone",
        "caregiver": "phone",
        "visit": "",
        "provider": "phone license_number",
    }
    records = union_by_name(
        project(
            warehouse.read(f"legacy_{entity}"),
            columns,
            kind=literal(entity),
            id=f"{entity}_id",
            status=f"{entity}_status",
        )
        for entity, columns in detail_columns.items()
    )
    return project(records, "kind id status email phone license_number")


def basic_kpi_build(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write all KPI tables and their upstream basic tables, and return the single-row dashboard."""
    tables = stored(with_inputs(name for name in BASIC if name.startswith("kpi_")))
    return (
        Warehouse.from_raw(spark, raw_dir, settings)
        .publish("kpi_dashboard", *tables)
        .drop("processed_at")
    )


def basic_appointment_kpis(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return appointment outcomes by day, by provider and by service type, computed over all ingested rows."""
    return (
        Warehouse.from_raw(spark, raw_dir, settings)
        .read("kpi_appointment_breakdowns")
        .drop("processed_at")
    )


def basic_participant_engagement(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each participant's engagement level across appointments, trips and meals."""
    return (
        Warehouse.from_raw(spark, raw_dir, settings)
        .read("kpi_engagement")
        .drop("processed_at")
    )


def basic_participant_trips(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each participant's trip outcomes, computed over all ingested rows."""
    return (
        Warehouse.from_raw(spark, raw_dir, settings)
        .read("kpi_participant_trips")
        .drop("processed_at")
    )
