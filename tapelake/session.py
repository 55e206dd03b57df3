"""Spark session setup and runtime utilities shared by jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tapelake.errors import ConfigurationError

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Windows and text parsing are CPU-heavy per shuffled byte, so keep small stages parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Let jobs and restarted streams share generated code instead of recompiling it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Precedence: `settings`, `SESSION_SETTINGS`, then spark-submit."""
    builder = SparkSession.builder.appName("tapelake")
    builder = builder.config(map={**SESSION_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark):
        # In local mode, listing partitions on the driver is faster than running a task for each.
        spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", 2**30)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in a single JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a compute-heavy stage, at least one per core."""
    cores = spark.sparkContext.defaultParallelism
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
    num_tasks = max(
        cores, int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    )
    # A cluster may still add executors, but local mode does not benefit from hundreds of tasks.
    return min(num_tasks, 2 * cores) if is_local(spark) else num_tasks


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` into a fixed number of partitions before a compute-heavy stage.

    By default Spark sizes partitions by shuffle bytes, which gives too little parallelism when
    narrow rows feed many window functions or expand into a day's titles or hundreds of terms.
    """
    return rows.repartition(task_count(rows.sparkSession), *keys)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise ConfigurationError(
                f"Set {CHECKPOINT_SETTING} to a folder on shared storage."
            )
        folder = tempfile.mkdtemp(prefix="tapelake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{shared_folder(spark)}/tapelake-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage so that executor loss cannot change the result."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame, keep_partitioning: bool = False) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions in a `with` block, and unpersist on exit.

    By default Spark does not coalesce a cached plan's small partitions, so they are coalesced
    here unless `keep_partitioning` is set.
    """
    if not keep_partitioning:
        rows = rows.coalesce(task_count(rows.sparkSession))
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
