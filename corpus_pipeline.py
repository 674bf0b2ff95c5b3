"""Turns the documents table into packed training sequences.

Each stage takes the documents that the one before it kept, without any other
state, and may be run on its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockweather.llm import decontamination, toxicity
from dockweather.llm.exact_dedup import exact_duplicates
from dockweather.llm.jaccard_join import similar_groups
from dockweather.llm.packing import pack_documents
from dockweather.llm.queries import END_TOKEN, TOKENIZER, read
from dockweather.session import work_dir

ROW = "_pipeline_row"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model, trained on all labels, finds toxic."""
    model = toxicity.toxicity_model(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"), F.lit(True))
    return docs.filter(toxicity.toxicity_score(F.col("text"), model) < 0.7)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, that with the smallest id."""
    rows = docs.withColumn(ROW, F.monotonically_increasing_id())
    keyed = rows.select(F.struct("doc_id", ROW).alias("key"), "text")
    kept = exact_duplicates(keyed, "key").filter("kept").select(F.col(f"key.{ROW}").alias(ROW))
    return rows.join(kept, ROW, "left_semi").select(docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80% of its five-word runs."""
    rows = docs.withColumn(ROW, F.monotonically_increasing_id())
    groups = similar_groups(rows, words=5, percent=80, id_column=ROW)
    dropped = groups.filter(F.col(ROW) != F.col("component_id")).select(ROW)
    return rows.join(dropped, ROW, "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    for index in decontamination.benchmark_indexes(read(spark, sf_dir, "benchmark")):
        docs = docs.filter(F.size(decontamination.leaks(F.col("text"), index)) == 0)
    return docs


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of at most 4,096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_TOKEN)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("ngram_jaccard_join", drop_similar),
    ("benchmark_decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents of a folder; each stage's result is stored as Parquet for the next."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
