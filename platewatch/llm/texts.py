"""The join key for texts, and helpers for joining findings back to their source texts.

``doc_id`` alone is not a valid key: it may be null, duplicated, or shared by many different texts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.operators.execution import fits_broadcast
from platewatch.operators.joins import Split

# ``version`` is a content hash that distinguishes different texts with the same id.
TEXT_KEY = ["doc_id", "version"]


def select_keyed_texts(docs: DataFrame, *extra_cols) -> DataFrame:
    """Select ``TEXT_KEY``, ``text`` and any ``extra_cols`` from ``docs``."""
    return docs.select(
        "doc_id", F.xxhash64("text").alias("version"), "text", *extra_cols
    )


def join_findings(texts: DataFrame, findings: DataFrame) -> DataFrame:
    """Inner join ``texts`` with the materialized ``findings`` on ``TEXT_KEY``."""
    return split_by_findings(texts, findings).matched.join(findings, TEXT_KEY)


def split_by_findings(texts: DataFrame, findings: DataFrame) -> Split:
    """Split texts into those that may match the materialized ``findings`` and those that cannot.

    Texts are never shuffled. If the ids in ``findings`` are too large to broadcast, all texts are
    treated as matched, since prefiltering would cost as much as the join it is meant to avoid.
    """
    doc_ids = findings.select("doc_id")
    if not fits_broadcast(doc_ids):
        return Split(texts, texts.limit(0))
    return Split(
        *(texts.join(F.broadcast(doc_ids), "doc_id", how) for how in ("semi", "anti"))
    )
