"""SparkSession setup with the recommended configuration for the jobs. None of these settings affects results."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, which codegen for the widest cleansed tables would exceed.
    HUGE_METHOD_LIMIT_KEY: "8000",
    # Avoid launching a Spark job just to list a few months of daily partitions.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Recording the Python call site of every column costs several round trips to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_method_limit_ref_counts: Counter[SparkSession] = Counter()
_method_limit_lock = threading.Lock()


def create_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start or join a session. Master, memory, partitions and ``spark.checkpoint.dir`` are left to the cluster."""
    return (
        SparkSession.builder.appName("careops")
        .config(map={**RECOMMENDED_CONF, **(overrides or {})})
        .getOrCreate()
    )


@contextmanager
def compilable_methods(spark: SparkSession) -> Iterator[None]:
    """Apply the recommended codegen method size limit if the session has none, until the last thread exits."""
    with _method_limit_lock:
        if (
            acquired := spark in _method_limit_ref_counts
            or spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None
        ):
            spark.conf.set(
                HUGE_METHOD_LIMIT_KEY, RECOMMENDED_CONF[HUGE_METHOD_LIMIT_KEY]
            )
            _method_limit_ref_counts[spark] += 1
    try:
        yield
    finally:
        if acquired:
            with _method_limit_lock:
                _method_limit_ref_counts[spark] -= 1
                if not _method_limit_ref_counts[spark]:
                    del _method_limit_ref_counts[spark]
                    spark.conf.unset(HUGE_METHOD_LIMIT_KEY)
