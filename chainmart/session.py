"""Session and shared-folder helpers.

Jobs never assume a session time zone: every timestamp is ``timestamp_ntz``
and literals are built from text. Intermediate and output tables go under
the shared folder named by ``spark.checkpoint.dir``; only when a session has
none and runs on one machine is a private one created.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "chainmart", driver_memory: str | None = None) -> SparkSession:
    """Create or reuse a session with settings suited to these jobs.

    ``driver_memory`` only takes effect when this call starts the JVM (local
    runs); on a cluster the submit configuration decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). If
    neither is set, a single-machine session gets a private folder; on a
    cluster, where executors would not see it, that is an error.
    """
    sc = spark.sparkContext
    current = None
    try:
        current = sc.getCheckpointDir()
    except Exception:
        current = None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            current = tempfile.mkdtemp(prefix="chainmart-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/chainmart-out/{name}-{uuid.uuid4().hex[:12]}"


def side_by_side(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Results of jobs that don't need each other, run at the same time.

    The last tasks of one job then leave no executors idle, and many small
    jobs don't wait for each other. The first failure is raised.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [started.result() for started in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]
