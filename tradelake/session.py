"""Session settings and the shared work folder that jobs write their tables into."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Event times arrive as ISO-8601 text without an offset and mean UTC; dates and hours of
    every report are UTC days and hours. A host in another zone would otherwise shift them.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply SQL settings for the duration of a block, then restore the previous values."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


# Keeps streaming state on the executors' disks instead of their heaps.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


def cluster_settings(total_cores: int, shuffle_bytes_per_core: int = 2 << 30) -> dict[str, str]:
    """Settings for large runs, to pass to ``SparkSession.builder.config``.

    Adaptive execution re-plans joins from measured sizes, coalesces small shuffle
    partitions and splits skewed ones; the initial shuffle partition count is set to a few
    per core so each task's share of a large shuffle stays within memory. Scans read
    256 MB splits. ``shuffle_bytes_per_core`` caps the advisory partition size.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(min(256 << 20, shuffle_bytes_per_core)),
        "spark.sql.shuffle.partitions": str(max(200, 3 * total_cores)),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.session.timeZone": UTC,
        **ROCKSDB_STATE,
    }


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and tables that jobs derive.

    Uses the folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode session
    without one gets a fresh temporary folder, since there the machine is the cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tradelake-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
