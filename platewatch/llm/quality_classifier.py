"""Score document quality with a byte-level CNN and filter out low-quality documents."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.llm import byte_cnn
from platewatch.llm.byte_cnn import ByteCnn
from platewatch.llm.training import sample_labelled_texts
from platewatch.llm.words import text_function

# Below 0.5 because dropping a high-quality document costs more than keeping a low-quality one.
THRESHOLD = 0.3


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6000,
    max_bytes: int = 16 * 1024**2,
) -> ByteCnn:
    """Train the classifier on at most ``max_rows`` documents and ``max_bytes`` of text.

    Training data is drawn by ``sample_labelled_texts``. ``labels`` has ``doc_id`` and ``label``,
    where 1 means high quality. Unless both classes are present, the model predicts the smoothed
    positive rate for every text.
    """
    return byte_cnn.train(sample_labelled_texts(docs, labels, max_rows, max_bytes))


def score_quality(
    docs: DataFrame, model: ByteCnn, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if ``score >= threshold``, else 0).

    The score depends only on the text, which is never truncated. Null texts are scored as empty
    texts, i.e. as a single chunk of padding. Every row is scored regardless of its id. Other
    columns are not read, and empty input produces an empty result. No shuffle is required.
    """
    scored = docs.select("doc_id", _score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: ByteCnn, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows for which ``score_quality`` predicts 1, with all their columns."""
    return docs.filter(_score(docs, model) >= threshold)


def _score(docs: DataFrame, model: ByteCnn) -> Column:
    def score_batch(batch: list[bytes]) -> pa.Array:
        return pa.array(model.probabilities(batch))

    return text_function(docs.sparkSession, score_batch, "double")("text")
