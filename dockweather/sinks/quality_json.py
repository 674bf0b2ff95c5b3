"""The quality report as one nested JSON object: dataset -> metric -> value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quality_json(report: DataFrame) -> DataFrame:
    """One row, column ``report``: the JSON text of the nested report.

    The report is a fixed, small set of metrics, so the two levels of
    ``map_from_entries(collect_list(...))`` gather a bounded number of rows.
    NULL values become JSON null.
    """
    per_dataset = report.groupBy("dataset").agg(
        F.map_from_entries(F.collect_list(F.struct("metric", "value"))).alias("metrics")
    )
    nested = per_dataset.agg(F.map_from_entries(F.collect_list(F.struct("dataset", "metrics"))).alias("m"))
    return nested.select(F.to_json("m", {"ignoreNullFields": "false"}).alias("report"))


def write_quality_json(report: DataFrame, path: str) -> DataFrame:
    """Write the nested report as a single JSON text file; return it as a row."""
    text = quality_json(report)
    text.coalesce(1).write.mode("overwrite").text(path)
    return text
