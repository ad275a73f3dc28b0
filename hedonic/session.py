"""Spark session defaults and lineage helpers.

The library never creates machine-local scratch folders. Anything it has to
write (materialised intermediates, streaming checkpoints, result tables) goes
under the shared folder the cluster names in ``spark.checkpoint.dir`` or under
an output folder the caller passes in.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs are tuned for. Callers on a cluster should size
# spark.sql.shuffle.partitions to their data; AQE coalesces small shuffles
# and splits skewed partitions at run time.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "hedonic",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/hedonic/{job}/{uuid.uuid4().hex}"



# Cached intermediates kept per session; older ones are released so a
# long-lived session does not accumulate caches. A DataFrame built on a
# released intermediate still evaluates correctly, from its lineage.
MAX_CACHED = 4
_cached: dict[int, list[DataFrame]] = {}


def cache_for_passes(df: DataFrame) -> DataFrame:
    """Cache an intermediate with a short lineage that several passes re-read.

    A lost cached partition is rebuilt from its lineage (a scan and a join),
    so no reliable checkpoint is needed. The first action fills the cache.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    held = _cached.setdefault(id(df.sparkSession), [])
    held.append(cached)
    while len(held) > MAX_CACHED:
        held.pop(0).unpersist()
    return cached


def is_small(df: DataFrame) -> bool:
    """Whether a scan has fewer splits than there are cores (known before running)."""
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def spread(df: DataFrame) -> DataFrame:
    """Use every core on an input read into fewer partitions than cores.

    A scan of large data already has at least one split per core and is
    returned unchanged; only a small input pays the (small) round-robin
    shuffle, which lets per-row work such as text parsing run in parallel.
    """
    if is_small(df):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


# Tasks that sort the rows of one scan split. Rows take several times the room in
# memory that they take in files, so a task gets a fraction of a split.
SORT_TASKS_PER_SPLIT = 4


def spread_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deal a large input by ``key``, for a join whose result is cached.

    Such a join has the session's number of shuffle partitions whatever the input's
    size, and sorting spills to disk those that outgrow memory. Here their number
    grows with the scan. Inputs that need no more than the session's are returned unchanged.
    """
    tasks = SORT_TASKS_PER_SPLIT * df.rdd.getNumPartitions()
    if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(tasks, key)
    return df


def keep(df: DataFrame) -> DataFrame:
    """Cache a small, cheap-to-recompute intermediate for reuse in one job."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


T = TypeVar("T")


def concurrently(tasks: Sequence[Callable[[], T]], workers: int = 4) -> list[T]:
    """Run independent pieces of work from driver threads; results in task order.

    Each piece submits its own Spark jobs, so small jobs that would leave
    cores idle one after another share the cluster instead. An exception in
    any piece is raised here.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]
