"""The operators over a folder of tables: each function takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockweather.llm import decontamination, exact_dedup, packing, quality, repeated_bytes, sharding, toxicity, warc
from dockweather.llm.clustering import cluster_vectors
from dockweather.llm.jaccard_join import similar_groups
from dockweather.llm.mixing import mix_sources
from dockweather.llm.token_alignment import align_tokens
from dockweather.session import work_dir

TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = "byte_bpe_50k.json", "piece_bpe_32k.model"
END_TOKEN = 2
SHARDS = 8


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def remainder(id_column: str, divisor: int) -> Column:
    """An id's fold: the checksum of its text modulo ``divisor``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % divisor


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and read the records back."""
    archives = warc.write_warc(read(spark, folder, "pages"), work_dir(spark, "warc"), "page_id", "url", F.col("html"))
    return warc.read_warc(archives).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "target_uri",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into eight shards of nearly equal bytes, cut along language, source and length."""
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        "lang",
        "source",
        "n_chars",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    dimensions = {
        "lang": sharding.alphabetical_position(F.col("lang")),
        "source": sharding.alphabetical_position(F.col("source")),
        "length": F.log2(F.greatest(F.col("n_chars"), F.lit(0)) + 1),
    }
    sharded = sharding.kd_shards(rows, "doc_id", "size", dimensions, -(-total // SHARDS))
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packing.pack_documents(read(spark, folder, "documents"), tokenizer, END_TOKEN)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality, learning from four fifths of the labels."""
    documents = read(spark, folder, "documents")
    model = quality.quality_model(documents, read(spark, folder, "labels"), remainder("doc_id", 5) != 0)
    return _scored(documents, quality.quality_score(F.col("text"), model), remainder("doc_id", 5) == 0, 0.3)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, learning from two thirds of the labels."""
    documents = read(spark, folder, "documents")
    model = toxicity.toxicity_model(documents, read(spark, folder, "labels"), remainder("doc_id", 3) != 1)
    return _scored(documents, toxicity.toxicity_score(F.col("text"), model), remainder("doc_id", 3) == 1, 0.7)


def _scored(documents: DataFrame, score: Column, held_out: Column, threshold: float) -> DataFrame:
    scored = documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the document with the largest id of each group of equal texts."""
    return exact_dedup.exact_duplicates(read(spark, folder, "documents"), keep="largest")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 85% of their four-word runs."""
    return similar_groups(read(spark, folder, "documents"), words=4, percent=85)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 400-byte string that occurs more than once."""
    return repeated_bytes.remove_repeats(read(spark, folder, "documents"), length=400)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List the benchmark items that each document holds."""
    return decontamination.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Choose documents so that their sources reach their target sizes in words."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    mixed = mix_sources(read(spark, folder, "documents"), words, F.array("source"))
    return mixed.select(
        "doc_id", "size", F.get("source_sizes", F.lit(0)).alias("source_size"), F.get("targets", F.lit(0)).alias("target"), "taken"
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of two tokenizers on all documents, and count their pairs."""
    return align_tokens(read(spark, folder, "documents"), *(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_TOKENIZERS))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all embeddings around 40 centroids."""
    return cluster_vectors(read(spark, folder, "embeddings"))
