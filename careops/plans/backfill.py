"""Backfill past scheduled runs to populate record versions and history in a new warehouse."""

from collections.abc import Iterator

from careops.plans.warehouse import Warehouse


def monthly_runs(warehouse: Warehouse, num_runs: int = 3) -> Iterator[Warehouse]:
    """Yield a view of the warehouse for each of the latest monthly runs, oldest first.

    Each earlier run reads only files delivered before the first of its month. The last run reads all files.
    """
    for months_back in range(num_runs - 1, 0, -1):
        yield warehouse.with_deliveries_before(
            f"{warehouse.settings.month_start(months_back):%Y-%m}"
        )
    yield warehouse


def dated_monthly_runs(warehouse: Warehouse, num_runs: int = 3) -> list[Warehouse]:
    """Return :func:`monthly_runs` with each earlier run's ``as_of`` set to the first of its month."""
    run_times = [
        *map(warehouse.settings.month_start, range(num_runs - 1, 0, -1)),
        warehouse.settings.as_of,
    ]
    return [
        run.at(as_of)
        for run, as_of in zip(monthly_runs(warehouse, num_runs), run_times, strict=True)
    ]


def pending_monthly_runs(warehouse: Warehouse, table_name: str) -> list[Warehouse]:
    """Return all :func:`monthly_runs` for a new table, or only the last for an existing one to avoid rolling it back."""
    return (
        [warehouse]
        if warehouse.table(table_name).exists()
        else list(monthly_runs(warehouse))
    )


def take_quarterly_snapshots(
    warehouse: Warehouse, history_table: str, num_snapshots: int = 4
) -> None:
    """Apply the latest quarterly snapshots to a history table, ending at ``as_of`` and skipping any already applied."""
    for quarters_back in range(num_snapshots - 1, 0, -1):
        warehouse.at(warehouse.settings.month_start(3 * quarters_back)).refresh(
            history_table
        )
    warehouse.refresh(history_table)
