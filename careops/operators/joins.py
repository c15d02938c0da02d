"""A salted equi-join for skewed keys, with helpers for broadcast and partition sizing."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.operators.shaping import project, summarize
from careops.sources.scratch import materialize, materialize_with_metrics

# A key with more rows than this is salted across several tasks.
ROWS_PER_SALT_BUCKET = 50_000

# Spark estimates a broadcast from its Parquet size, but a hash table of IDs takes about 40x that on the driver, and
# tables are written concurrently. A join side that grows with the data is limited to this fraction of the threshold.
SMALL_LOOKUP_FRACTION = 1 / 16

# Minimum size ratio of the other join side to the lookup for a larger broadcast to be worthwhile.
MIN_BROADCAST_SIZE_RATIO = 8

# Approximate ratio of in-memory size during a sort to Parquet size, for rows of IDs and timestamps.
DECOMPRESSION_FACTOR = 32


def _conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def _plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _estimated_bytes(df: DataFrame) -> int:
    return _plan_size_bytes(df._jdf.queryExecution().optimizedPlan())


def _input_bytes(df: DataFrame) -> int:
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_plan_size_bytes(scans.apply(index)) for index in range(scans.size()))


def fits_broadcast(df: DataFrame, fraction: float = 1) -> bool:
    """Whether Spark's size estimate of the rows is within ``spark.sql.autoBroadcastJoinThreshold``, or its share."""
    return _estimated_bytes(df) <= fraction * _conf(df).autoBroadcastJoinThreshold()


def has_small_inputs(df: DataFrame) -> bool:
    """Return whether the combined size of all inputs to ``df`` is within the broadcast threshold."""
    return _input_bytes(df) <= _conf(df).autoBroadcastJoinThreshold()


def should_broadcast(lookup: DataFrame, df: DataFrame) -> bool:
    """Return whether the lookup is small, or broadcasting it would avoid shuffling a much larger ``df``."""
    return fits_broadcast(
        lookup, SMALL_LOOKUP_FRACTION
    ) or MIN_BROADCAST_SIZE_RATIO * _estimated_bytes(lookup) <= _input_bytes(df)


def estimate_num_partitions(df: DataFrame) -> int | None:
    """How many tasks the rows need for each to hold, unpacked, about ``spark.sql.files.maxPartitionBytes`` of them.

    Spark sizes tasks by compressed bytes, and makes no more than there are shuffle partitions. None means that it may:
    one task per core is enough, or the size of the rows is unknown.
    """
    input_bytes, conf = _input_bytes(df), _conf(df)
    num_partitions = math.ceil(
        input_bytes * DECOMPRESSION_FACTOR / conf.filesMaxPartitionBytes()
    )
    is_size_known = input_bytes < conf.defaultSizeInBytes()
    return (
        num_partitions
        if is_size_known
        and num_partitions > df.sparkSession.sparkContext.defaultParallelism
        else None
    )


def repartition_if_needed(df: DataFrame, tasks: int | None, *columns: str) -> DataFrame:
    """Repartition by ``columns`` into ``tasks`` partitions, or do nothing if None. See :func:`estimate_num_partitions`."""
    return df.repartition(tasks, *columns) if tasks else df


def find_skewed_keys(
    sizes: DataFrame, key: str, rows_per_slice: int
) -> DataFrame | None:
    """Return the keys with too many ``_rows`` for one task as ``_busy_key``, with a salt bucket count in ``_slices``.

    The result is materialized eagerly so that downstream plans do not recompute the counts. Returns None if no key is
    skewed. The result is capped at one key per shuffle partition to bound the broadcast size. The cap is safe: an
    omitted key has no more rows than an average partition and is simply processed unsalted.
    """
    num_partitions = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_keys = (
        sizes.filter(f"_rows > {rows_per_slice}")
        .orderBy(F.desc("_rows"), key)
        .limit(num_partitions)
    )
    num_buckets = f"least(ceil(_rows / {rows_per_slice}), {8 * num_partitions})"
    skewed_keys, metrics = materialize_with_metrics(
        project(top_keys, _busy_key=key, _slices=num_buckets), keys="count(*)"
    )
    return F.broadcast(skewed_keys) if metrics["keys"] else None


def count_rows_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the row count for each key value as ``_rows``."""
    return summarize(df, key, _rows="count(*)")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    measure: bool = False,
    sizes: DataFrame | None = None,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
    tasks: int | None = None,
) -> DataFrame:
    """Return the same rows as ``df.join(lookup, key, how)``, salting the skewed keys of ``df`` across many tasks.

    Salting is skipped if ``df`` is small or the lookup can be broadcast. Otherwise each skewed key is split into salt
    buckets, and its lookup rows are replicated once per bucket. Adaptive query execution (AQE) is not enough here: it
    does not split a join whose lookup comes directly from an aggregation or window. It can still split the salted
    inner join when the skew is on the lookup side.

    Args:
        df: The potentially skewed side. It is scanned once to count keys, and twice more if any are skewed.
        lookup: The other side. May have multiple rows per key.
        key: The join key. Null matches nothing, but can still be the most skewed key in a left join.
        how: ``inner`` or ``left``.
        measure: Materialize the lookup first to get its actual size. Spark greatly overestimates the size of a join,
            so this helps when the lookup is itself a join and ``df`` is much larger. The lookup is then broadcast only
            if :func:`should_broadcast` is true.
        sizes: Precomputed :func:`count_rows_per_key` result for ``df``. Keys that cannot be skewed may be omitted.
        rows_per_slice: Row count above which a key is salted.
        tasks: Number of output partitions, for callers that sort the result next. By default Spark chooses.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"Cannot spread a join of type {how}")
    is_small = has_small_inputs(df) and not tasks
    if measure and not is_small and not fits_broadcast(lookup):
        lookup = materialize(lookup)
    allow_broadcast = not measure or should_broadcast(lookup, df)

    def join_on(left: DataFrame, right: DataFrame, *join_keys: str) -> DataFrame:
        return left.join(
            right if allow_broadcast else right.hint("merge"), list(join_keys), how
        )

    if is_small or (allow_broadcast and fits_broadcast(lookup)):
        return join_on(
            repartition_if_needed(df, tasks, *df.columns),
            F.broadcast(lookup) if tasks else lookup,
            key,
        )
    skewed_keys = find_skewed_keys(
        count_rows_per_key(df, key) if sizes is None else sizes, key, rows_per_slice
    )
    if skewed_keys is None:
        return join_on(repartition_if_needed(df, tasks, key), lookup, key)

    # Assign salts round-robin so that even exact duplicates are spread across buckets. Sort by row content first to
    # keep the assignment deterministic when a task is retried after executor loss.
    is_skewed = F.expr(f"{key} <=> _busy_key")
    sort_exprs = [
        F.expr(f"{function}({', '.join(df.columns)})")
        for function in ("xxhash64", "struct")
    ]
    skewed_df = df.join(skewed_keys, is_skewed).sortWithinPartitions(*sort_exprs)
    salted_df = skewed_df.selectExpr(
        *df.columns, "pmod(monotonically_increasing_id(), _slices) AS _slice"
    )
    unskewed_df = df.join(skewed_keys, is_skewed, "left_anti").selectExpr(
        *df.columns, "0L AS _slice"
    )
    replicated_lookup = lookup.join(skewed_keys, is_skewed, "left").selectExpr(
        *lookup.columns, "explode(sequence(0L, coalesce(_slices, 1) - 1)) AS _slice"
    )
    return join_on(
        repartition_if_needed(unskewed_df.union(salted_df), tasks, key, "_slice"),
        replicated_lookup,
        key,
        "_slice",
    ).drop("_slice")
