"""Spark session settings the warehouse relies on, and the shared work folder.

The warehouse is defined in UTC: trip texts are wall-clock UTC times and every
derived date and hour is a UTC calendar value.  Adaptive execution is on so
that joins against small dimensions become broadcasts once their real size is
known, skewed shuffle partitions are split, and small ones are coalesced.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

WAREHOUSE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.mergeSchema": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "meterwise",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the warehouse settings applied."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**WAREHOUSE_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    apply_warehouse_conf(spark)
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def apply_warehouse_conf(spark: SparkSession) -> None:
    """Apply the runtime settings the warehouse needs to an existing session."""
    for key, value in WAREHOUSE_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables.

    Jobs that cut lineage or stage intermediate tables write below this
    folder, which every executor can reach.  It is read from the session
    (``spark.checkpoint.dir`` or the context's checkpoint directory).  Only a
    local-mode session, whose tasks all share one disk, gets a folder of its
    own when none is set; on a cluster a job refuses to run without one
    rather than fall back to a machine-local path.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own disk is shared by every task.
        path = tempfile.mkdtemp(prefix="meterwise-")
    if not path:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir on the session to a path all executors can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared folder for one job's own output."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def staged(table: DataFrame, label: str) -> DataFrame:
    """``table`` written to a new folder of its own and read back.

    Later steps start from the files instead of the plan behind them, and
    Spark knows the table's size when it picks joins.
    """
    path = f"{fresh_dir(table.sparkSession, 'tables')}/{label}"
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def run_concurrently(tasks: dict[str, Callable[[], T]], max_workers: int = 8) -> dict[str, T]:
    """Run independent Spark actions (e.g. writes of separate tables) as concurrent jobs.

    Each task is submitted from its own driver thread, so the scheduler can
    overlap their stages; the first failure is raised after all tasks end.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
    errors = [f.exception() for f in futures.values() if f.exception() is not None]
    if errors:
        raise errors[0]
    return {name: f.result() for name, f in futures.items()}
