"""Keeping the cluster busy: partition counts, and independent Spark jobs submitted side by side."""

import math
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import wraps
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_CONCURRENT_STEPS = 8
MAX_TASKS = 100_000


def get_core_count(spark: SparkSession) -> int:
    """How many tasks the cluster runs at once."""
    return spark.sparkContext.defaultParallelism


def task_count(spark: SparkSession, work: float, work_per_task: float) -> int:
    """Partitions for a stage whose work is far larger than its input, which Spark would coalesce."""
    return min(max(get_core_count(spark), math.ceil(work / work_per_task)), MAX_TASKS)


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Deal a Parquet scan out to all cores if it would leave most of them idle; a large one is left alone.

    Parsing text costs several times more than moving it, and a row group is read by one task.
    """
    available = get_core_count(scan.sparkSession)
    if 2 * scan.rdd.getNumPartitions() >= available:
        return scan
    return scan.repartition(available, F.expr("_metadata.row_index DIV 16"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps at once and return their results in order.

    Each step inherits the caller's job group. If one fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        running = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [step.result() for step in running]


def once(method: Callable) -> Callable:
    """Cache a method's result per object and positional arguments. Concurrent steps share one call."""

    @wraps(method)
    def cached(self, *args):
        calls = vars(self).setdefault("_calls", {})
        call = calls.setdefault((method.__name__, *args), {"lock": threading.Lock()})
        with call["lock"]:
            if "result" not in call:
                call["result"] = method(self, *args)
        return call["result"]

    return cached
