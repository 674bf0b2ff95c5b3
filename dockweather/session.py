"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins from
# measured sizes (broadcasting only what is measured small), coalesces small
# shuffle partitions and splits skewed ones; a UTC session keeps displayed
# timestamps equal to the stored wall-clock values.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, else the one given to ``setCheckpointDir``.

    Raises when there is neither: the jobs never fall back to a
    machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/dockweather/{name}-{uuid.uuid4().hex[:12]}"


def saved_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder under the checkpoint folder where job ``name`` keeps what it saved for the tables in ``source``."""
    return f"{checkpoint_dir(spark)}/dockweather/saved/{name}-{hashlib.sha256(source.encode()).hexdigest()[:16]}"


# Target bytes per shuffle partition and per file split on a large cluster.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def suggested_shuffle_partitions(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES, minimum: int = 200) -> int:
    """Initial shuffle partition count for jobs reading ``input_bytes``.

    The largest shuffles here (trip enrichment without a broadcast, and the
    dedupe) move about as many bytes as the trip columns they read, so one
    partition per ``target_bytes`` of input keeps each reducer's share in
    memory; adaptive execution then coalesces the many small shuffles of the
    dock-day and station tables.
    """
    return max(minimum, -(-int(input_bytes) // int(target_bytes)))


def cluster_conf(input_bytes: int) -> dict[str, str]:
    """Session settings for a run over ``input_bytes`` of input tables."""
    conf = dict(RECOMMENDED_CONF)
    conf.update(
        {
            "spark.sql.shuffle.partitions": str(suggested_shuffle_partitions(input_bytes)),
            "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * TARGET_PARTITION_BYTES),
        }
    )
    return conf
