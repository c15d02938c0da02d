"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from careops.sources.files import Folder

_tracked_step_dirs: ContextVar[list[str] | None] = ContextVar("made_here", default=None)
_materialized_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local sessions with no checkpoint directory. It is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="careops-", ignore_cleanup_errors=True)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = _get_local_root().name
    return f"{root.rstrip('/')}/careops"


def _delete_dirs(spark: SparkSession, location: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """A path that nothing uses yet, under the folder that the cluster names in ``spark.checkpoint.dir``."""
    return f"{_get_scratch_root(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def new_step_dir(spark: SparkSession) -> str:
    """Return a unique path for an intermediate result. An enclosing :func:`discarding_steps` deletes it on exit."""
    path = new_scratch_dir(spark, "step")
    if (step_dirs := _tracked_step_dirs.get()) is not None:
        step_dirs.append(path)
    return path


def materialize(rows: DataFrame, **parquet_options: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so that it is computed only once.

    This truncates the lineage like ``checkpoint()`` and also gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_step_dir(spark)
    rows.write.options(**parquet_options).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_dirs[materialized_df] = path
    return materialized_df


def discard_materialized(*dfs: DataFrame) -> None:
    """Delete the directories backing these DataFrames.

    Pass the exact objects returned by :func:`materialize`. They must not be read afterwards.
    """
    for df in dfs:
        _delete_dirs(df.sparkSession, _materialized_dirs.pop(df))


def materialize_with_metrics(rows: DataFrame, **metrics: str) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute aggregate metrics over it in the same pass."""
    observation = Observation()
    df = materialize(
        rows.observe(
            observation,
            *(F.expr(f"{expr} AS {name}") for name, expr in metrics.items()),
        )
    )
    return df, observation.get


@contextmanager
def discarding_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories allocated by :func:`new_step_dir` inside the block.

    Use this only for work whose final result is written before the block exits.
    """
    step_dirs: list[str] = []
    token = _tracked_step_dirs.set(step_dirs)
    try:
        yield
    finally:
        _tracked_step_dirs.reset(token)
        for location in step_dirs:
            _delete_dirs(spark, location)


def run_checkpointed_steps(
    rows: DataFrame,
    steps: Sequence[Callable[[DataFrame], DataFrame]],
    checkpoint_id: str,
) -> DataFrame:
    """Apply steps in order, checkpointing each result to scratch storage as the input of the next step.

    An interrupted run resumes after its last completed step when restarted with the same ``checkpoint_id``, even after
    a driver failure. The ID must change whenever the input or the steps do, and concurrent runs must not share it. A
    run deletes each checkpoint it wrote as soon as the next one is complete.
    """
    spark = rows.sparkSession
    folder = Folder(spark, f"{_get_scratch_root(spark)}/chains/{checkpoint_id}")
    last_step = 0
    previous_path = None
    if checkpoints := [
        name for name in folder.glob("*") if folder.glob(f"{name}/_SUCCESS")
    ]:
        last_step = int(checkpoints[-1].partition("-")[0])
        rows = spark.read.parquet(folder.path(checkpoints[-1]))
    for step_number, step in enumerate(steps[last_step:], start=last_step + 1):
        path = (
            folder.path(f"{step_number:03d}-{uuid.uuid4().hex}")
            if step_number < len(steps)
            else new_step_dir(spark)
        )
        with discarding_steps(spark):
            result_df = step(rows)
            result_df.write.parquet(path)
        if previous_path:
            _delete_dirs(spark, previous_path)
        rows = spark.read.schema(result_df.schema).parquet(path)
        previous_path = path
    return rows
