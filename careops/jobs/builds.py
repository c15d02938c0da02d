"""Jobs that build or refresh the entire warehouse."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from careops.functions import literal, one_of
from careops.operators.merging import filter_loaded_after
from careops.operators.shaping import (
    create_literal_df,
    project,
    union_by_name,
    summarize,
)
from careops.plans.backfill import dated_monthly_runs, monthly_runs
from careops.plans.build import build
from careops.plans.catalog import DATASETS, MAIN
from careops.plans.clock import LOG_TABLE, advance_clock, find_flag_changes
from careops.plans.cycle import CONTROL_TOTALS, TOTALS_TABLE, run_in_turn
from careops.plans.repair import repair_late_rows
from careops.plans.warehouse import Warehouse
from careops.settings import DEFAULT_SETTINGS, Settings

# Maps each feed to the table that holds its current records.
RECORD_TABLES = {
    "participant": "silver_participant",
    "caregiver": "silver_caregiver",
    "caregiver_assignment": "silver_caregiver_assignment",
    "provider": "silver_provider",
    "appointment": "silver_appointment",
    "clinical_visit": "silver_visit",
    "clinical_assessment": "fact_assessment",
    "medication": "silver_medication",
    "meal_delivery": "silver_meal_delivery",
    "transportation": "silver_trip",
    "notification": "silver_notification",
    "governance_rule": "silver_governance_rule",
    "violation": "silver_violation",
    "identity_link": "silver_identity_link",
    "audit_log": "silver_audit_log",
}

# Feeds included in the monthly backfill. Appointments, trips and the audit log have their own backfill jobs.
MONTHLY_FEEDS = (
    "medication",
    "notification",
    "clinical_visit",
    "meal_delivery",
    "participant",
    "caregiver_assignment",
    "caregiver",
    "provider",
    "violation",
)


def warehouse_full_build(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebuild all cleansed tables, dimensions, facts and marts, and return each feed's row count and last load time."""
    warehouse = Warehouse(spark, raw_dir, settings)
    build(warehouse)
    records = [
        project(
            warehouse.read(name),
            dataset=literal(feed),
            stamp=getattr(DATASETS[name], "stamp", "loaded_timestamp"),
        )
        for feed, name in RECORD_TABLES.items()
    ]
    all_feeds = create_literal_df(
        spark, "dataset string", [(feed,) for feed in RECORD_TABLES]
    )
    return summarize(
        union_by_name([*records, all_feeds]),
        "dataset",
        row_count="count(stamp)",
        newest_load="max(stamp)",
    )


def warehouse_incremental_refresh(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Incrementally load the cleansed tables over the last three monthly runs, and return metrics per feed and run."""
    warehouse = Warehouse(spark, raw_dir, settings)
    runs = dict(enumerate(monthly_runs(warehouse), start=1))
    audit_rows = warehouse.concurrently(
        lambda feed: union_by_name(
            _load_feed(run, run_no, feed) for run_no, run in runs.items()
        ),
        MONTHLY_FEEDS,
    )
    all_runs = create_literal_df(
        spark,
        "dataset string, run_no int",
        [(feed, run_no) for feed in MONTHLY_FEEDS for run_no in runs],
    )
    return summarize(
        union_by_name([*audit_rows, all_runs]),
        "dataset run_no",
        rows_taken="count(taken)",
        rows_merged="count_if(merged)",
        target_rows="count(stamp)",
        high_water="max(stamp)",
    )


def _load_feed(run: Warehouse, run_no: int, feed: str) -> DataFrame:
    """Incrementally load one feed, and return an audit row for each ingested row and each resulting target row."""
    table = run.table(RECORD_TABLES[feed])
    dataset = DATASETS[table.name]
    watermark = dataset.mark(table)
    dataset.load_after(watermark, run, table)

    labels = {"dataset": literal(feed), "run_no": literal(run_no)}
    new_rows = filter_loaded_after(
        run.read(dataset.inputs), dataset.input_stamp, watermark
    )
    is_merged = f"coalesce({dataset.stamp} > {literal(watermark)}, true)"
    return union_by_name(
        [
            project(new_rows, **labels, taken="true"),
            project(table.read(), **labels, stamp=dataset.stamp, merged=is_merged),
        ]
    )


def warehouse_refresh_cycle(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refresh the entire warehouse over the last three monthly runs, and return each run's control totals.

    The ``run_totals`` and ``run_status`` tables record each run's totals and per-output status. On an existing
    warehouse, the last run ingests any newly arrived data. If the raw files were replaced, all runs start from scratch.
    """
    warehouse = Warehouse(spark, raw_dir, settings)
    runs = dated_monthly_runs(warehouse)
    run_in_turn(runs)
    run_times = enumerate((run.settings.as_of for run in runs), start=1)
    run_numbers = create_literal_df(
        spark, "run_no int, run_at timestamp_ntz", run_times
    )
    return run_numbers.join(warehouse.read(TOTALS_TABLE), "run_at").select(
        "run_no", *CONTROL_TOTALS
    )


def warehouse_clock_advance(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the warehouse, advance its as-of date to the next day and month without new data, and return the changes.

    Reruns skip the build and any completed advances, unless the raw files or the starting date have changed.
    """
    warehouse = Warehouse(spark, raw_dir, settings)
    log = warehouse.table(LOG_TABLE)
    previous_as_of = settings.as_of
    build_fingerprint = f"{warehouse.input_digest(MAIN)} at {previous_as_of}"
    if log.note("start") != build_fingerprint:
        build(warehouse)
        log.append(
            find_flag_changes(warehouse, previous_as_of).limit(0),
            start=build_fingerprint,
            reached=previous_as_of.isoformat(),
        )
    target_days = sorted(
        {
            previous_as_of + timedelta(days=1),
            max(settings.month_start(-1), previous_as_of + timedelta(days=1)),
        }
    )
    for day in target_days:
        if log.note("reached") < day.isoformat():
            advance_clock(warehouse.at(day), previous_as_of)
        previous_as_of = day
    return log.read().filter(one_of("as_of", (day.date() for day in target_days)))


def late_row_repair(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the cleansed tables over the last three monthly runs, recover late-arriving rows, and return the repair log."""
    warehouse = Warehouse(spark, raw_dir, settings)
    tables = {
        feed: RECORD_TABLES[feed]
        for feed in (*MONTHLY_FEEDS, "appointment", "transportation")
    }
    for run in monthly_runs(warehouse):
        run.refresh(*tables.values())
    repair_log = repair_late_rows(warehouse, tables)
    warehouse.refresh("fact_appointment", "fact_trip")
    return repair_log
