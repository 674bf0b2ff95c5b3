"""Trip rows from ZIP archives of CSV files, decoded on the executors.

``binaryFile`` lists the archives and tasks list their members. The CSV members
are dealt out over the tasks, each of which opens its member in place and yields
its rows in bounded chunks, so that no archive or member is ever held whole.
Columns are bound by each member's header, in which spaces may stand for
underscores. Members that are not CSV are ignored. The rows are then cast by
Spark and can be repartitioned and saved as Parquet.
"""

from __future__ import annotations

import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockweather import schemas
from dockweather.sources.csv_files import column_name

CHUNK_ROWS = 50_000


@contextmanager
def _opened(located: str) -> Iterator[zipfile.ZipFile]:
    """The archive at a URI, read in place."""
    files, path = fs.FileSystem.from_uri(located)
    with files.open_input_file(path) as held, zipfile.ZipFile(held) as archive:
        yield archive


def _csv_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            with _opened(row["located"]) as archive:
                members = [row | {"member": i.filename} for i in archive.infolist() if not i.is_dir() and i.filename.lower().endswith(".csv")]
            if members:
                yield pa.RecordBatch.from_pylist(members)


def _member_rows(columns: list[str]):
    def decode(batches):
        for batch in batches:
            for path, located, member in zip(batch["path"], batch["located"], batch["member"]):
                with _opened(located) as archive, archive.open(member) as handle:
                    reader = pd.read_csv(
                        handle,
                        dtype=str,
                        keep_default_na=False,
                        na_values=[""],
                        chunksize=CHUNK_ROWS,
                    )
                    for chunk in reader:
                        chunk.columns = map(column_name, chunk.columns)
                        missing = [c for c in columns if c not in chunk.columns]
                        if missing:
                            raise ValueError(f"{path}!{member}: header lacks {', '.join(missing)}")
                        out = chunk[columns].astype(object).where(chunk[columns].notna(), None)
                        out.insert(0, "_member", f"{path}!{member}")
                        yield out

    return decode


def scan_zipped_trips(spark: SparkSession, folder: str, glob: str = "*.zip") -> DataFrame:
    """Every CSV member of every archive in ``folder`` as typed trip rows."""
    columns = [f.name for f in schemas.TRIPS.fields]
    text_schema = T.StructType(
        [T.StructField("_member", T.StringType())] + [T.StructField(c, T.StringType()) for c in columns]
    )
    archives = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    listed = archives.select("path", F.col("_metadata.file_path").alias("located"))
    members = listed.mapInArrow(_csv_members, "path string, located string, member string")
    # A fixed number, as adaptive execution would put these few short rows into one task.
    spread = members.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path", "member")
    rows = spread.mapInPandas(_member_rows(columns), text_schema)
    return rows.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schemas.TRIPS.fields])


def archive_members(spark: SparkSession, folder: str, suffix: str = ".csv", glob: str = "*.zip") -> DataFrame:
    """The text files in every archive in ``folder`` whose names end in ``suffix``, one row each.

    Returns (file_id, file_name, content): ``file_id`` is the archive's path and the
    member's, joined by '!', ``file_name`` the member's alone. Bytes that aren't
    UTF-8 become replacement characters.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                path, content = (column[row] for column in batch.columns)
                with zipfile.ZipFile(pa.BufferReader(content.as_buffer())) as archive:
                    for name in archive.namelist():
                        if name.endswith(suffix):
                            text = archive.read(name).decode("utf-8", "replace")
                            yield pa.RecordBatch.from_pylist([{"file_id": f"{path}!{name}", "file_name": name, "content": text}])

    archives = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")
    return archives.mapInArrow(unpack, "file_id string, file_name string, content string")
