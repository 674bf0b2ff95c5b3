"""Header-bound CSV ingestion of delivered files.

Delivered files may list their columns in different orders. Each file's
header is its first line, found in one distributed text pass; names are
compared in lower case with underscores for spaces. Files are
then grouped by header layout, each layout is read with Spark's CSV reader
and a schema in that layout's order, columns are selected by name and cast
with ``try_cast`` (a field that does not parse becomes NULL), and the layouts
are stacked with ``unionByName``. The number of scans grows with the number
of distinct layouts, not with the number of files.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockweather import schemas
from dockweather.functions import parse_date_text

# CSV options that keep text exactly as delivered: no trimming, and quotes
# inside a quoted field are doubled.
CSV_TEXT_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}


class HeaderError(ValueError):
    """A delivered file has no header or lacks an expected column."""


def column_name(field: str) -> str:
    """A delivered column name in this library's spelling: ``Start Station ID`` is start_station_id."""
    return field.strip().lower().replace(" ", "_")


def file_headers(spark: SparkSession, folder: str, glob: str) -> dict[str, list[str]]:
    """Map each matching file to the column names of its first line."""
    located = F.col("_metadata.file_path").alias("located")
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", located)
    # Row numbers rise within a file, as a file's splits are read in order.
    lines = (
        spark.read.option("pathGlobFilter", glob)
        .text(folder)
        .select(located, F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"), "value")
        .where("block = 0")
        .groupBy("located")
        .agg(F.min_by("value", "row").alias("header"))
    )
    out = {}
    for row in files.join(lines, "located", "left").orderBy("path").collect():
        if not row["header"]:
            raise HeaderError(f"{row['path']}: no header line")
        out[row["path"]] = [column_name(field) for field in next(csv.reader([row["header"].lstrip("\ufeff")]))]
    return out


def read_delivered_csv(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    glob: str = "*.csv",
    casts: dict[str, Column] | None = None,
) -> DataFrame:
    """Read every ``glob`` file in ``folder``, binding columns by header name.

    Returns the columns of ``schema`` in its order and types. ``casts`` may
    give a column's parsing expression over its text (default ``try_cast``).
    Raises ``HeaderError`` naming the first file whose header lacks an
    expected column.
    """
    expected = [f.name for f in schema.fields]
    headers = file_headers(spark, folder, glob)
    if not headers:
        raise HeaderError(f"{folder}: no files match {glob}")
    layouts: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for path, cols in headers.items():
        missing = [c for c in expected if c not in cols]
        if missing:
            raise HeaderError(f"{path}: header lacks {', '.join(missing)}")
        layouts[tuple(cols)].append(path)
    casts = casts or {}
    frames = []
    for cols, paths in sorted(layouts.items()):
        text_schema = T.StructType([T.StructField(c, T.StringType()) for c in cols])
        raw = spark.read.options(**CSV_TEXT_OPTIONS).option("header", True).schema(text_schema).csv(paths)
        frames.append(
            raw.select(
                *[
                    (casts[f.name](F.col(f.name)) if f.name in casts else F.col(f.name).try_cast(f.dataType)).alias(f.name)
                    for f in schema.fields
                ]
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def ingest_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly trip CSV files as a typed trip table; start and stop stay text."""
    return read_delivered_csv(spark, folder, schemas.TRIPS, "*.csv")


def ingest_weather_daily_files(spark: SparkSession, folder: str) -> DataFrame:
    """Saved yearly ``weather_*.csv`` files as typed daily weather.

    Other files in the folder, such as the regional station list, are
    ignored. ``obs_date`` is parsed from strict ``yyyy-MM-dd`` text.
    """
    return read_delivered_csv(
        spark, folder, schemas.WEATHER_DAILY, "weather_*.csv", casts={"obs_date": parse_date_text}
    )


# Rows per output file when saving ingested tables, so a task that decoded a
# large archive still writes files of a manageable size.
MAX_RECORDS_PER_FILE = 5_000_000


def write_typed_table(df: DataFrame, path: str) -> None:
    """Save ingested rows as a Parquet table."""
    df.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path)
