"""The landed-trip file stream and versioned state tables."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from dockweather import schemas
from dockweather.sinks.manifest import read_manifest, write_manifest


def trip_stream(spark: SparkSession, landing: str, files_per_batch: int = 1, fmt: str = "parquet") -> DataFrame:
    """Stream of trip lines from files landing in ``landing``.

    The file source orders new files by modification time and takes
    ``files_per_batch`` per micro-batch, so each landed file is one batch.
    """
    return (
        spark.readStream.schema(schemas.TRIPS)
        .option("maxFilesPerTrigger", int(files_per_batch))
        .format(fmt)
        .load(landing)
    )


class VersionedTables:
    """Tables rewritten once per micro-batch under ``<base>/<name>/v<batch>``.

    A manifest names the current and the previous complete version; it is
    written only after every table of a version has committed. A batch that
    is replayed after a stop starts again from the version before it, so the
    result is the same whether or not the first attempt got far.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def _state(self) -> dict:
        text = read_manifest(self.spark, f"{self.base}/_manifest")
        return json.loads(text) if text else {"current": None, "previous": None}

    def base_version(self, batch_id: int) -> int | None:
        """The complete version a batch must build on."""
        state = self._state()
        if state["current"] is not None and state["current"] >= batch_id:
            return state["previous"] if state["current"] == batch_id else state["current"]
        return state["current"]

    def current_version(self) -> int | None:
        return self._state()["current"]

    def path(self, name: str, version: int) -> str:
        return f"{self.base}/{name}/v{version:010d}"

    def read(self, name: str, version: int | None, empty_schema: str) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], empty_schema)
        return self.spark.read.parquet(self.path(name, version))

    def write(self, name: str, df: DataFrame, version: int) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(name, version))
        return self.spark.read.parquet(self.path(name, version))

    def commit(self, version: int, previous: int | None) -> None:
        write_manifest(self.spark, f"{self.base}/_manifest", json.dumps({"current": version, "previous": previous}))
