"""Data quality reporting jobs for the source feeds and the built tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from careops.domains.feed_health import (
    check_referential_integrity,
    count_skipped_by_watermark,
    reconcile_staging_counts,
)
from careops.operators.quality import (
    NOT_NULL,
    UNIQUE,
    Check,
    ChecksFailedError,
    raise_on_failed_checks,
)
from careops.plans.build import build, is_built
from careops.plans.catalog import STAGED_FEEDS
from careops.plans.checks import CheckRun, declared_checks
from careops.plans.warehouse import Warehouse
from careops.settings import DEFAULT_SETTINGS, Settings

log = logging.getLogger(__name__)

# The key quality checks for a delivery. They are named by feed because failures are reported to the data providers.
FEED_CHECKS = (
    Check("audit_log", "audit_log_id", NOT_NULL),
    Check("audit_log", "event_timestamp", NOT_NULL),
    Check("care_plan_activity", "care_plan_activity_id", NOT_NULL),
    Check("care_plan_activity", "care_plan_activity_id", UNIQUE),
    Check("care_plan_activity", "participant_id", NOT_NULL),
    Check("center", "center_id", UNIQUE),
    Check("center", "center_name", NOT_NULL),
    Check("clinical_assessment", "assessment_id", UNIQUE),
    Check("clinical_assessment", "assessment_date", NOT_NULL),
    Check("clinical_visit", "visit_id", UNIQUE),
    Check("family_support", "support_id", UNIQUE),
    Check("medication", "medication_id", UNIQUE),
    Check("task_instance", "task_instance_id", NOT_NULL),
    Check("task_instance", "task_instance_id", UNIQUE),
    Check("task_instance", "care_plan_activity_id", NOT_NULL),
    Check("task_instance", "task_template_id", NOT_NULL),
    Check("task_template", "task_template_id", UNIQUE),
)

# Checks run on the staging tables. Feeds that repeat an ID for each record version use their fact table instead.
CHECKED_TABLE_BY_FEED = {
    feed: table_name for table_name, feed in STAGED_FEEDS.items()
} | {
    "clinical_visit": "fact_visit",
    "medication": "fact_medication",
}


def staging_validation(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile raw row counts with the rows kept and dropped in staging. Fails if a feed lacks a declared column."""
    return reconcile_staging_counts(Warehouse.from_raw(spark, raw_dir, settings).raw)


def orphan_reference_report(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the foreign keys that match, match only after cleansing, or are orphaned and silently dropped by joins."""
    return check_referential_integrity(Warehouse.from_raw(spark, raw_dir, settings).raw)


def high_water_skipped_rows(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the late-arriving visit rows that daily incremental loads would skip, to show when a full build is due."""
    return count_skipped_by_watermark(
        Warehouse.from_raw(spark, raw_dir, settings).read("stg_visit")
    )


def data_quality_report(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the feed checks, write the failing values and return one row per check. Does not require a build."""
    return CheckRun(
        Warehouse.from_raw(spark, raw_dir, settings), FEED_CHECKS, CHECKED_TABLE_BY_FEED
    ).report()


def published_table_checks(
    spark: SparkSession,
    raw_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    strict: bool = False
) -> DataFrame:
    """Run all declared checks against the warehouse, building it first if it has no completed build.

    Returns one row per check. Failed checks log a warning, or raise ``ChecksFailedError`` if ``strict`` is set.
    """
    warehouse = Warehouse(spark, raw_dir, settings)
    if not is_built(warehouse):
        build(warehouse)
    report_df = CheckRun(warehouse, declared_checks()).report()
    try:
        raise_on_failed_checks(report_df)
    except ChecksFailedError as error:
        if strict:
            raise
        log.warning("%s", error)
    return report_df
