"""Advance an existing warehouse to a later as-of date when no new files have been delivered."""

from datetime import datetime

from pyspark.sql import DataFrame

from careops.functions import literal, today
from careops.operators.shaping import derive_columns, project, union_by_name
from careops.plans.build import build
from careops.plans.catalog import DATASETS, MAIN, stored, upstream
from careops.plans.warehouse import Warehouse

LOG_TABLE = "clock_log"

# Flags whose changes are logged, mapped to their source table and column.
LOGGED_FLAGS = {
    "follow_up_overdue": ("silver_visit", "is_follow_up_overdue_flag"),
    "refill_due_soon": ("silver_medication", "is_refill_due_soon_flag"),
    "stale_active": ("silver_medication", "is_stale_active_flag"),
    "license_expired": ("silver_caregiver", "is_license_expired_flag"),
    "contract_active": ("silver_provider", "is_contract_active_flag"),
}

# These tables use as_of only to filter out later deliveries, so they do not change on a day with no new files.
_DELIVERY_DRIVEN_TABLES = {"history_participant", "history_roster"}


def day_dependent_tables() -> list[str]:
    """Return tables whose stored values can change with the date alone. Other tables derive such values on read."""
    date_dependent = {
        name for name, dataset in MAIN.items() if dataset.dated or dataset.aged
    } - _DELIVERY_DRIVEN_TABLES
    return [name for name in stored(MAIN) if date_dependent & {name, *upstream(name)}]


def find_flag_changes(warehouse: Warehouse, since: datetime) -> DataFrame:
    """Return one row per stored record and flag whose value differs between ``since`` and ``as_of``. Needs no shuffle."""
    as_of, change_dfs = warehouse.settings.as_of, []
    for flag, (table, column) in LOGGED_FLAGS.items():
        previous_df = derive_columns(
            warehouse.at(since).current(table), old_value=column
        )
        changed_df = (
            DATASETS[table].ageing(previous_df, as_of).filter(f"{column} != old_value")
        )
        change_dfs.append(
            project(
                changed_df,
                as_of=today(as_of),
                flag=literal(flag),
                raw_id="raw_id",
                new_value=column,
            )
        )
    return union_by_name(change_dfs)


def advance_clock(warehouse: Warehouse, since: datetime) -> None:
    """Refresh the date-dependent tables to ``as_of`` and log the flags that changed after ``since``.

    This includes taking a caregiver snapshot and publishing newly enforceable governance rules. No other tables are
    modified. Each step overwrites any earlier attempt for the same day, so an interrupted run is safe to retry.
    """
    as_of = warehouse.settings.as_of
    if as_of.date() <= since.date():
        raise ValueError(
            f"The clock cannot advance from {since} to {as_of}, which is not a later day"
        )
    build(warehouse, day_dependent_tables(), incremental=True)
    changes_df = find_flag_changes(warehouse, since)
    warehouse.table(LOG_TABLE).replace_partitions(
        [as_of.date()], changes_df, reached=as_of.isoformat()
    )
