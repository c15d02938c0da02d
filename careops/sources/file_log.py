"""Track source files so that each is loaded exactly once, and record when each was first seen."""

from datetime import datetime

from pyspark.sql import DataFrame

from careops.functions import literal
from careops.operators.merging import lookup_by_keys
from careops.operators.shaping import derive_columns, project, summarize
from careops.sources.scratch import materialize_with_metrics
from careops.sources.tables import StoredTable


def _get_file_column(df: DataFrame) -> str:
    return "source_file" if "source_file" in df.columns else "_source_file"


def _count_rows_per_file(df: DataFrame) -> DataFrame:
    return summarize(
        project(df, source_file=_get_file_column(df)),
        "source_file",
        row_count="count(*)",
    )


class FileLog:
    """An ingestion log of each ``source_file`` seen by a target table, with its ``row_count`` and ``load_no``.

    Files are identified by the file name stored in their rows, so the raw table can be compacted or moved. The log is
    written before the target table, which records its last committed load. A load that fails between the two writes
    stays pending.
    """

    def __init__(self, log_table: StoredTable, as_of: datetime):
        self._log = log_table
        self._as_of = as_of

    @property
    def first_load(self) -> int:
        """The load number at which the log was last reset."""
        return int(self._log.note("first_load") or 0)

    @property
    def last_load(self) -> int:
        """The latest load number, or 0 before the first load."""
        return int(self._log.note("last_load") or 0)

    def start(self, df: DataFrame) -> None:
        """Reset the log and record the source files of ``df`` as a new load."""
        load_no = str(self.last_load + 1)
        self._log.replace(
            self._entries(_count_rows_per_file(df), load_no),
            first_load=load_no,
            last_load=load_no,
        )

    def extend(self, df: DataFrame) -> bool:
        """Record unseen source files as a new load, and return whether all logged row counts still match."""
        if not self.last_load:
            self.start(df)
            return True
        logged_df = project(self._log.read(), "source_file", logged="row_count")
        diff_df, metrics = materialize_with_metrics(
            _count_rows_per_file(df)
            .join(logged_df, "source_file", "full")
            .filter("NOT row_count <=> logged"),
            unknown="count_if(logged IS NULL)",
            restated="count(logged)",
        )
        if metrics["unknown"]:
            load_no = str(self.last_load + 1)
            self._log.append(
                self._entries(diff_df.filter("logged IS NULL").drop("logged"), load_no),
                last_load=load_no,
            )
        return not metrics["restated"]

    def pending(self, df: DataFrame, committed_load: int) -> DataFrame | None:
        """Extend the log and return rows from loads after ``committed_load``, or None if the feed was restated."""
        if 0 < self.first_load <= committed_load and self.extend(df):
            return self.of_loads(df, f"load_no > {committed_load}")
        return None

    def of_loads(self, df: DataFrame, load_filter: str) -> DataFrame:
        """Return the rows from source files whose ``load_no`` satisfies the SQL predicate ``load_filter``."""
        file_col = _get_file_column(df)
        return lookup_by_keys(
            df,
            project(self._log.read().filter(load_filter), **{file_col: "source_file"}),
            file_col,
        )

    def _entries(self, file_counts: DataFrame, load_no: str) -> DataFrame:
        return derive_columns(
            file_counts, load_no=load_no, processed_at=literal(self._as_of)
        )
