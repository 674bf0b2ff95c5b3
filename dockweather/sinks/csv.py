"""Header-first CSV exports that replace earlier exports in full."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Quotes inside a field are doubled, as other CSV readers expect.
_QUOTING = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Stands for a quoted empty field while reading, to tell it from NULL.
_EMPTY = "\x00"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of CSV parts, each with a header line.

    There is no index column; NULL becomes an empty field and empty text a
    quoted one. An earlier export is deleted first, so after a failed run
    there may be none.
    """
    df.write.mode("overwrite").options(**_QUOTING).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export back with the given types, binding columns by name.

    Text comes back unchanged, line breaks included. That takes a reader that
    doesn't split files, which suits exports written in parts.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.options(**_QUOTING, multiLine="true", emptyValue=_EMPTY, enforceSchema="false").schema(texts).csv(path)
    return raw.select(
        *[F.when(F.col(f.name) == _EMPTY, "").otherwise(F.col(f.name)).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    )
