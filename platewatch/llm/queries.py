"""Predefined ``(spark, data_dir) -> DataFrame`` queries that run each operator on full tables.

``data_dir`` is a directory containing one ``NAME.parquet`` for each table in ``SCHEMAS``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.llm import quality_rules
from platewatch.llm.decontamination import find_benchmark_overlaps
from platewatch.llm.language import identify_languages
from platewatch.llm.language_model import fit_language_model
from platewatch.llm.licenses import scan_licenses
from platewatch.llm.minhash import MinHash
from platewatch.llm.near_duplicates import find_near_duplicate_groups
from platewatch.llm.packing import pack_pieces
from platewatch.llm.quality_classifier import fit_quality_classifier, score_quality
from platewatch.llm.substring_dedup import remove_duplicate_spans
from platewatch.llm.tokens import tokenize_into_pieces
from platewatch.llm.toxicity import fit_toxicity, score_toxicity
from platewatch.llm.training import is_held_out
from platewatch.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules
from platewatch.operators.joins import join_lookup
from platewatch.sources.datasets import get_table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Return ``doc_id`` and ``label_col`` aliased as ``label``, excluding the 20% holdout set."""
    labels = read(spark, data_dir, "labels").filter(~is_held_out(F.col("doc_id")))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def token_pieces_with_checksum(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``tokenize_into_pieces`` and add an ``ids_crc32`` checksum column.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page using a model trained on the documents table."""
    model = fit_language_model(read(spark, data_dir, "documents"))
    return identify_languages(read(spark, data_dir, "pages"), model)


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return their positions and checksums."""
    pieces = token_pieces_with_checksum(read(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document."""
    return scan_licenses(read(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those held out of training."""
    docs = read(spark, data_dir, "documents")
    model = fit_toxicity(docs, load_training_labels(spark, data_dir, "toxic"))
    return _with_held_out(score_toxicity(docs, model))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and flag those held out of training."""
    docs = read(spark, data_dir, "documents")
    model = fit_quality_classifier(
        docs, load_training_labels(spark, data_dir, "quality")
    )
    return _with_held_out(score_quality(docs, model))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules, using labels to select trusted documents and fit the threshold."""
    docs = read(spark, data_dir, "documents")
    labels = load_training_labels(spark, data_dir, "quality")
    trusted_ids = labels.filter("label = 1").select("doc_id")
    trusted_docs = join_lookup(docs, trusted_ids, ["doc_id"], "left_semi")
    log_ratios = quality_rules.fit_log_ratios(trusted_docs, docs)
    min_log_ratio = quality_rules.fit_min_log_ratio(docs, labels, log_ratios)
    return quality_rules.apply_quality_rules(docs, log_ratios, min_log_ratio)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matching item ids."""
    docs, benchmark = (
        read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_overlaps(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that already appear in an earlier document."""
    return remove_duplicate_spans(read(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page's URL against ``URL_RULES``. URLs that match no rule are allowed."""
    return apply_url_rules(read(spark, data_dir, "pages"), URL_RULES)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on five-word shingles."""
    return find_near_duplicate_groups(
        read(spark, data_dir, "documents"), MinHash(threshold=0.85)
    )


def _with_held_out(scores: DataFrame) -> DataFrame:
    held_out = is_held_out(F.col("doc_id")).alias("held_out")
    return scores.select("doc_id", held_out, "score", "predicted")
