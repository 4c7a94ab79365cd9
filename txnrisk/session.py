"""SparkSession setup and runtime helpers used by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results, so jobs can also run in an externally created session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
CONCURRENCY_SETTING = "spark.txnrisk.concurrentJobs"
CONCURRENT_JOBS = 8


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("txnrisk").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the input size of ``df`` from plan statistics, without running a job. Unknown sizes count as very large."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(i).computeStats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Whether ``df`` reads no more than ``spark.sql.autoBroadcastJoinThreshold``, and so fits into any task."""
    return (
        estimate_input_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    single_task_jobs: bool = False,
) -> list[Result]:
    """Run independent Spark actions in a thread pool so that short jobs don't leave the cluster idle.

    With ``single_task_jobs``, allow two jobs per core, because some wait for the executor holding their cached data.
    """
    default_workers = (
        max(CONCURRENT_JOBS, 2 * spark.sparkContext.defaultParallelism)
        if single_task_jobs
        else CONCURRENT_JOBS
    )
    pool = ThreadPoolExecutor(
        int(spark.conf.get(CONCURRENCY_SETTING, str(default_workers)))
    )
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
