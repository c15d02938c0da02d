"""Run configuration, excluding the location of the raw feeds."""

from dataclasses import dataclass
from datetime import datetime

DEFAULT_AS_OF = datetime(2024, 2, 1)


@dataclass(frozen=True)
class Settings:
    """Options shared by all jobs.

    Attributes:
        warehouse_dir: Root directory of the stored tables. If unset, the run uses a new directory under
            ``spark.checkpoint.dir`` and therefore starts from an empty warehouse.
        as_of: The reference time that rules use as "now". No rule reads the wall clock, so runs are reproducible.
        keep_versions: Whether an incremental load retains record versions from earlier loads. If false, new
            versions are upserted over old ones. Facts and marts see only the latest version either way.
        files_per_batch: Maximum number of files per streaming micro-batch. Remaining files go into later batches.
        take_late_rows: Whether an incremental load selects new rows by unseen source file instead of load timestamp.
            This picks up all late-arriving rows, at the cost of reading every row's file name.
    """

    warehouse_dir: str | None = None
    as_of: datetime = DEFAULT_AS_OF
    keep_versions: bool = True
    files_per_batch: int = 256
    take_late_rows: bool = False

    def __post_init__(self):
        if not isinstance(self.as_of, datetime) or self.as_of.tzinfo:
            raise ValueError(
                f"as_of must be a datetime without a zone, like the times in the feeds: {self.as_of!r}"
            )

    def month_start(self, months_back: int) -> datetime:
        """Return midnight on the first day of the month ``months_back`` months before ``as_of``."""
        year, month = divmod(
            self.as_of.year * 12 + self.as_of.month - 1 - months_back, 12
        )
        return datetime(year, month + 1, 1)


DEFAULT_SETTINGS = Settings()
