"""Whole CSV files held in a column, read record by record."""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockweather import schemas
from dockweather.sources.csv_files import column_name

RECORDS_AT_ONCE = 20_000
PARSED = "file string, record_no long, fields array<string>, outcome string, problem string"
PARSED_SCHEMA = pa.schema(
    [("file", pa.string()), ("record_no", pa.int64()), ("fields", pa.list_(pa.string())), ("outcome", pa.string()), ("problem", pa.string())]
)


def split_records(content: str) -> Iterator[list[str]]:
    """The fields of each record of a CSV text.

    Records end in LF or CR LF. Fields may stand in double quotes, in which
    commas and line breaks are text and two quotes mean one. All else is text,
    backslashes and single CRs too.
    """
    csv.field_size_limit(sys.maxsize)
    lines = (line + "\n" for line in content.removesuffix("\n").split("\n")) if content else iter(())
    if "\r" not in content.replace("\r\n", ""):
        yield from csv.reader(lines)
        return
    # The csv module takes a single CR for a line's end, so another character stands in for it.
    stand_in = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in content)
    for fields in csv.reader(line[:-2].replace("\r", stand_in) + line[-2:] for line in lines):
        yield [field.replace(stand_in, "\r") for field in fields]


def csv_records(files: DataFrame, id_column: str, content_column: str, columns: list[str], required: list[str] | None = None) -> DataFrame:
    """Every record of every file, its fields in the order of ``columns``.

    A file's first record names its columns, in any order and with spaces or
    underscores; others than ``columns`` are left out. Records after it are
    numbered from 1. Returns (file, record_no, fields, outcome, problem) with the
    outcomes

    - 'read': a record with its fields, empty ones NULL;
    - 'wrong_length': a record with more or fewer fields than the header, all of
      them as they stand;
    - 'rejected': a file that lacks a ``required`` column (by default any),
      without record number; ``problem`` names the column. A missing or empty
      content lacks all of them.
    """
    required = columns if required is None else required

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                file, content = (column[row].as_py() for column in batch.columns)
                rows = _file_rows(file, content or "", columns, required)
                while some := list(islice(rows, RECORDS_AT_ONCE)):
                    yield pa.RecordBatch.from_pylist(some, PARSED_SCHEMA)

    return files.select(F.col(id_column).cast("string").alias("file"), F.col(content_column).alias("content")).mapInArrow(parse, PARSED)


def _file_rows(file: str, content: str, columns: list[str], required: list[str]) -> Iterator[dict]:
    records = split_records(content.removeprefix("﻿"))
    header = [column_name(field) for field in next(records, [])]
    missing = [name for name in required if name not in header]
    if missing:
        yield {"file": file, "outcome": "rejected", "problem": f"lacks {', '.join(missing)}"}
        return
    places = [header.index(name) if name in header else len(header) for name in columns]
    for number, fields in enumerate(records, 1):
        if len(fields) == len(header):
            yield {"file": file, "record_no": number, "fields": [fields[place] or None if place < len(fields) else None for place in places], "outcome": "read"}
        else:
            problem = f"has {len(fields)} fields, its header {len(header)}"
            yield {"file": file, "record_no": number, "fields": fields, "outcome": "wrong_length", "problem": problem}


def typed_fields(schema: T.StructType) -> list:
    """The columns of ``schema`` from ``fields``; text that isn't of a column's type is NULL."""
    return [F.get("fields", F.lit(place)).try_cast(field.dataType).alias(field.name) for place, field in enumerate(schema.fields)]


def save_delivered_trips(files: DataFrame, out: str) -> DataFrame:
    """Turn trip files as delivered (file_id, file_name, content) into a typed trip table.

    Only files whose name ends in '.csv' are read, each once. Under ``out``,
    ``outcome=read`` holds the trips, ``outcome=wrong_length`` records that were
    cut short, with their fields, and ``outcome=rejected`` the files that lack a
    column, with its name. Times stay text. ``file_id`` keeps its type. Returns the trips.
    """
    id_type = files.schema["file_id"].dataType
    parsed = csv_records(files.where(F.col("file_name").endswith(".csv")), "file_id", "content", schemas.DELIVERED_TRIP.names)
    read = F.col("outcome") == "read"
    saved = parsed.select(
        F.col("file").cast(id_type).alias("file_id"),
        "record_no",
        *(F.when(read, column).alias(field.name) for field, column in zip(schemas.DELIVERED_TRIP, typed_fields(schemas.DELIVERED_TRIP))),
        F.when(~read, F.col("fields")).alias("fields"),
        "problem",
        "outcome",
    )
    saved.write.partitionBy("outcome").parquet(out)
    return delivered_rows(saved.sparkSession, out, "read", id_type).drop("fields", "problem")


def delivered_rows(spark: SparkSession, out: str, outcome: str, id_type: T.DataType = T.LongType()) -> DataFrame:
    """The saved rows with one outcome: 'read', 'wrong_length' or 'rejected'."""
    fields = T.StructField("fields", T.ArrayType(T.StringType()))
    keys = [T.StructField("file_id", id_type), T.StructField("record_no", T.LongType())]
    notes = [T.StructField(name, T.StringType()) for name in ("problem", "outcome")]
    schema = T.StructType([*keys, *schemas.DELIVERED_TRIP, fields, *notes])
    return spark.read.schema(schema).parquet(out).where(F.col("outcome") == outcome).drop("outcome")


def read_station_list(spark: SparkSession, path: str, id_name: str = "id") -> DataFrame:
    """A saved station list (CSV with a header) as a typed table, with its column ``id_name`` as weather_station_id.

    A coordinate that is no number is NULL, as is empty text; other text stays
    as it is. Other columns may be absent; without ids the file raises an error.
    """
    files = spark.read.format("binaryFile").load(path).select(F.lit(path).alias("file"), F.decode("content", "UTF-8").alias("content"))
    columns = [id_name, *schemas.WEATHER_STATIONS.names[1:]]
    parsed = csv_records(files, "file", "content", columns, [id_name])
    whole = F.when(F.col("outcome") == "rejected", F.raise_error(F.concat(F.lit(f"{path} "), "problem"))).otherwise(F.col("outcome") == "read")
    stations = parsed.where(whole).select(*typed_fields(schemas.WEATHER_STATIONS))
    return stations.withColumnRenamed("station_id", "weather_station_id")
