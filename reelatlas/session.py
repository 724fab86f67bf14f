"""Spark session setup and concurrency helpers for the library's jobs."""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_STEPS = 8
_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the call site of every column expression makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs cycle through more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Tables are committed through their version files, so the _SUCCESS marker is not needed.
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Local batch jobs need GC throughput rather than short pauses, and a large code cache for generated code.
# Without its native library, Hadoop spawns a process for every local file, so process launches should be cheap.
_LOCAL_JAVA_OPTIONS = (
    "-XX:+UseParallelGC -Xmn1g -XX:ReservedCodeCacheSize=512m"
    + " -Djdk.lang.Process.launchMechanism=VFORK" * (sys.platform == "linux")
)


def build_session(
    local_cores: int | None = None,
    local_memory: str = "8g",
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, in local mode if ``local_cores`` is set and otherwise as configured by spark-submit."""
    builder = SparkSession.builder.appName("reelatlas").config(map=_SPARK_CONF)
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.driver.memory", local_memory)
            .config("spark.driver.defaultJavaOptions", _LOCAL_JAVA_OPTIONS)
            .config("spark.sql.shuffle.partitions", local_cores)
        )
    return builder.config(map=options or {}).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for a CPU-bound stage."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently, so that one Spark job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
