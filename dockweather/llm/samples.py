"""Labelled training samples of bounded size, and models fitted in one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = 0.5  # the score of every text where nothing could be learned

def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, rows_per_class: int) -> DataFrame:
    """Texts (``text``, ``label``) of up to ``rows_per_class`` documents of either label.

    ``usable`` says which ids may be learned from. Ids are taken in the order
    of their hash, so the choice doesn't depend on how the files are split.
    Rows without a label or id are left out.
    """
    known = labels.filter(usable).select("doc_id", F.col(label).cast("int").alias("label")).distinct()
    chosen = [
        known.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for value in (0, 1)
    ]
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen[0].union(chosen[1]), "doc_id")


def fitted(sample: DataFrame, fit: Callable[[list[str], np.ndarray], dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """Run ``fit(texts, labels)`` in one task over the bounded sample; returns its arrays of float32.

    A sample without both labels teaches nothing and gives an empty model.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((row for batch in batches for row in batch.to_pylist()), key=lambda row: (row["doc_id"], row["text"]))
        if len({row["label"] for row in rows}) < 2:
            return
        model = fit([row["text"] for row in rows], np.array([row["label"] for row in rows], int))
        yield pa.RecordBatch.from_pylist([{"name": k, "data": np.asarray(v, np.float32).tobytes()} for k, v in model.items()])

    rows = sample.select("doc_id", "text", "label").repartition(1).mapInArrow(run, "name string, data binary").collect()
    return {row["name"]: np.frombuffer(row["data"], np.float32) for row in rows}
