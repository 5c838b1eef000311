"""SparkSession builder with project defaults, and configuration helpers that work with any session."""

import math
import re
import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A stored rating takes about six bytes, so even a small file is worth splitting across several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # A study generates several hundred classes, and any class evicted from the cache must warm up again.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

BROADCAST_CONF_KEY = "spark.reelfit.broadcastBytes"
_DEFAULT_BROADCAST_THRESHOLD = "64m"
_ALWAYS_BROADCAST_BYTES = 2**20
_MAX_CONCURRENT_JOBS = 6


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName("reelfit").config(
        map={**DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    apply_defaults(spark, local_defaults(spark))
    return spark


def local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return local-mode defaults: one shuffle partition per core, which suits one machine better than Spark's 200."""
    sc = spark.sparkContext
    is_local = sc.master.startswith("local")
    return (
        {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)} if is_local else {}
    )


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply ``defaults`` to config keys that are not already set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast.

    ``spark.reelfit.broadcastBytes`` takes precedence, then Spark's own threshold if the session
    sets one, then 64 MiB. A table as small as the calendar is never worth a shuffle, so
    Spark's threshold is raised to at least 1 MiB.
    """
    if override := spark.conf.get(BROADCAST_CONF_KEY, None):
        return _parse_byte_size(override)
    threshold = (
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
        or _DEFAULT_BROADCAST_THRESHOLD
    )
    return max(_parse_byte_size(threshold), _ALWAYS_BROADCAST_BYTES)


def compute_num_tasks(spark: SparkSession, total_size: int, size_per_task: int) -> int:
    """Return the number of tasks needed to stay within ``size_per_task``, with at least one task per core."""
    return max(
        math.ceil(total_size / size_per_task), spark.sparkContext.defaultParallelism
    )


def run_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Call ``func`` on each item in a bounded thread pool, so that independent Spark jobs can use idle cores."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so that executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _parse_byte_size(size: str) -> int:
    match = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower())
    if match is None:
        raise ValueError(f"expected a size such as 64m, not {size!r}")
    return int(match[1]) * 1024 ** ["", *"kmgtp"].index(match[2])
