"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input
tables. Every stage except the last preserves its input columns, including any extra ones.
Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.llm import queries
from platewatch.llm.decontamination import drop_contaminated
from platewatch.llm.near_duplicates import drop_near_duplicates
from platewatch.llm.packing import pack_pieces
from platewatch.llm.quality_classifier import drop_low_quality, fit_quality_classifier
from platewatch.llm.scratch import saved, scratch_tables
from platewatch.llm.substring_dedup import deduplicate_substrings


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Null text is treated as empty."""
    model = fit_quality_classifier(
        docs, queries.load_training_labels(spark, sf_dir, "quality")
    )
    return drop_low_quality(docs, model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id.

    Rows with no words or no id are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long duplicate substrings, drop documents this empties, and update ``n_chars``."""
    deduplicated = deduplicate_substrings(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose benchmark overlap reaches 5% of their words. Empty ones are kept."""
    return drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its position in a sequence and its token ``ids``.

    Null text is treated as empty. Use ``packing.assemble_sequences`` to get one row per sequence.
    """
    packed = pack_pieces(
        queries.token_pieces_with_checksum(docs), queries.SEQUENCE_TOKENS
    )
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_text),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ``STAGES`` on the documents, saving each result as Parquet in the shared folder."""
    docs = queries.read(spark, sf_dir, "documents")
    *filters, (_, pack) = STAGES
    with scratch_tables(spark, "corpus-stages") as save:
        for _, stage in filters:
            docs = save(stage(spark, docs, sf_dir))
        return saved(pack(spark, docs, sf_dir), "corpus")
