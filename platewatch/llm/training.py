"""Size-limited samples of labelled texts for training the classifiers."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.operators.execution import materialize, union_all


class TrainingSample(NamedTuple):
    """Distinct texts, their binary labels, and the positive rate across all labelled documents."""

    texts: list[bytes]
    labels: np.ndarray
    base_rate: float

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.labels.sum() < len(self.labels)


def is_held_out(doc_id: Column) -> Column:
    """Flag a deterministic 20% of ids as the holdout set for model evaluation."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> TrainingSample:
    """Sample whole texts within ``max_rows`` and ``max_bytes``, allowing half of each per label.

    ``labels`` has ``doc_id`` and ``label``. Documents are sampled in order of their id hash, so
    the sample does not depend on partitioning. Labels other than 0 and 1, null ids and null texts
    are excluded, and an id with both labels counts as 1.
    """
    doc_labels = labels.filter(F.col("label").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max("label").cast("int").alias("label"))
    doc_labels = materialize(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    num_positive, total = doc_labels.select(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()

    sort_key = F.xxhash64("doc_id").alias("lot")
    sampled_ids = union_all(
        doc_labels.filter(F.col("label") == label)
        .orderBy(sort_key)
        .limit(max_rows // 2)
        for label in (0, 1)
    )
    texts_df = docs.select("doc_id", F.col("text").cast("binary"))
    texts_df = texts_df.filter(F.octet_length("text") <= max_bytes // 2)
    sampled_df = texts_df.join(F.broadcast(sampled_ids), "doc_id").groupBy(
        "label", "text"
    )
    sampled_df = materialize(
        sampled_df.agg(F.min(F.xxhash64("doc_id", "text")).alias("lot"))
    )

    texts_by_label = [
        _collect_texts_within_limits(
            sampled_df.filter(F.col("label") == label), max_rows // 2, max_bytes // 2
        )
        for label in (0, 1)
    ]
    sample_labels = np.repeat([0, 1], [len(texts) for texts in texts_by_label])
    return TrainingSample(
        texts_by_label[0] + texts_by_label[1],
        sample_labels,
        (num_positive + 1) / (total + 2),
    )


def _collect_texts_within_limits(
    sampled_df: DataFrame, max_rows: int, max_bytes: int
) -> list[bytes]:
    """Check text sizes first, then collect texts in hash order up to the row and byte limits."""
    sizes = (
        sampled_df.orderBy("lot").select("lot", F.octet_length("text")).take(max_rows)
    )
    num_selected = np.searchsorted(
        np.cumsum([size for _, size in sizes]), max_bytes, "right"
    )
    if not num_selected:
        return []
    rows = (
        sampled_df.filter(F.col("lot") <= sizes[num_selected - 1].lot)
        .select("lot", "text")
        .collect()
    )
    return [bytes(text) for _, text in sorted(rows)]


def sigmoid(logits):
    return 0.5 + 0.5 * np.tanh(logits / 2)


def logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))
