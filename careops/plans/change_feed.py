"""Publish a per-run change feed of the weekly workload for downstream systems that replicate it."""

from careops.domains.workload import WEEKLY_KEY_COLUMNS, diff_weekly_workload
from careops.functions import literal
from careops.operators.shaping import derive_columns, summarize
from careops.plans.warehouse import Warehouse

FEED_TABLE = "workload_changes"
WEEKLY_TABLE = "mart_caregiver_weekly"

# Tables refreshed to propagate newly delivered files into the caregiver credit journal.
CREDIT_TABLES = (
    "int_task",
    "int_care_plan_activity",
    "int_care_team",
    "int_caregiver_days",
)


def get_last_published_run(warehouse: Warehouse) -> int:
    """Return the last run number published to the change feed, or 0 if there is none."""
    return int(warehouse.table(FEED_TABLE).note("run_no") or 0)


def publish_workload_changes(warehouse: Warehouse) -> None:
    """Ingest new files, refresh the weekly workload, and append its changes to the feed as the next run.

    The processed version of the workload table is checkpointed atomically with the feed's rows, so an interrupted run
    neither loses nor duplicates changes, and a run with no new files writes nothing. Only rewritten months are diffed.
    """
    warehouse.refresh(*CREDIT_TABLES, WEEKLY_TABLE)
    feed_table = warehouse.table(FEED_TABLE)
    weekly_table = warehouse.table(WEEKLY_TABLE)
    checkpoint = {
        "input": warehouse.input_digest([WEEKLY_TABLE]),
        "workload": weekly_table.edition,
    }
    if all(feed_table.note(name) == value for name, value in checkpoint.items()):
        return
    if changes := weekly_table.since(feed_table.note("workload")):
        before_df = changes.removed
        after_df = changes.added
    elif feed_table.exists():
        before_df = summarize(
            feed_table.read(),
            WEEKLY_KEY_COLUMNS,
            weekly_tasks="sum(tasks_after - tasks_before)",
        )
        after_df = weekly_table.read()
    else:
        before_df = weekly_table.read().limit(0)
        after_df = weekly_table.read()
    run_no = get_last_published_run(warehouse) + 1
    feed_table.append(
        derive_columns(
            diff_weekly_workload(before_df, after_df), run_no=literal(run_no)
        ),
        run_no=str(run_no),
        **checkpoint,
    )
