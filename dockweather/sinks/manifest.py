"""Small completion manifests written next to saved results.

A manifest is a one-line text table holding a fingerprint of the parameters
and inputs that produced a result. It is written only after the result's
own write has committed, and overwritten with a pending marker before a
result is replaced, so a run stopped part-way never leaves a result that
counts as complete.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PENDING = "pending"


def write_manifest(spark: SparkSession, path: str, fingerprint: str) -> None:
    """Record ``fingerprint`` as the completed state of the result at ``path``."""
    spark.createDataFrame([(fingerprint,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_manifest(spark: SparkSession, path: str) -> str | None:
    """The recorded fingerprint, or None when there is no complete manifest."""
    try:
        row = spark.read.text(path).first()
    except AnalysisException:
        return None
    return None if row is None else row["value"]


def file_facts(spark: SparkSession, frames: list[DataFrame]) -> list[tuple]:
    """Path, size and modification time of every input file of ``frames``.

    The facts come from a ``binaryFile`` listing that never reads content,
    so the check costs one listing, not a scan.
    """
    files = sorted({p for df in frames for p in df.inputFiles()})
    if not files:
        return []
    listing = (
        spark.read.format("binaryFile")
        .load(files)
        .select("path", "length", F.col("modificationTime").cast("string").alias("mtime"))
        .orderBy("path")
        .collect()
    )
    return [(r["path"], r["length"], r["mtime"]) for r in listing]


def fingerprint(facts: list[tuple], params: dict) -> str:
    """Hash of input file facts and parameters."""
    text = json.dumps({"params": params, "files": facts}, sort_keys=True, default=str)
    return hashlib.sha256(text.encode()).hexdigest()


def input_fingerprint(spark: SparkSession, frames: list[DataFrame], params: dict) -> str:
    """Hash of the parameters and of every input file's path, size and time."""
    return fingerprint(file_facts(spark, frames), params)
