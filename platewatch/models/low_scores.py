"""Predict the probability of a low score from information available before the visit."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewatch.operators.execution import materialize
from platewatch.operators.joins import join_lookup
from platewatch.schemas import DOUBLE

_VISIT_KEY = ["permit_number", "inspection_date"]
_CATEGORICAL_COLUMNS = ["purpose", "risk_type"]
_CATEGORY_HASH_BUCKETS = 256
# Pseudo-count of average visits, used to shrink short histories towards the overall mean.
_PRIOR_VISITS = 1.0


def predict_low_scores(
    inspections: DataFrame, cutoff_date: date, score_threshold: int
) -> DataFrame:
    """Return ``is_low`` and its ``probability`` for each scored visit on or after ``cutoff_date``.

    A logistic regression is trained on the earlier visits. Its features are the restaurant's
    history before the visit date, the two previous scores reported by the source, the purpose and
    the risk type. Scores stored on or after ``cutoff_date`` never leak into the model.
    """
    visits = inspections.dropna(subset=["inspection_date", "score"]).withColumns(
        {
            "is_low": F.col("score") < score_threshold,
            "is_past": F.col("inspection_date") < cutoff_date,
        }
    )
    label = F.col("is_low").cast(DOUBLE)
    means = visits.filter("is_past").agg(F.avg(label), F.avg(_score("score")))
    base_rate, mean_score = means.first()
    if base_rate in (None, 0, 1):
        # Training needs examples of both classes, so fall back to a constant prediction.
        fallback = F.lit(0.5 if base_rate is None else base_rate).alias("probability")
        return visits.filter("NOT is_past").select("inspection_id", "is_low", fallback)

    features_df = materialize(_with_features(visits, base_rate, mean_score))
    estimator = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4)
    model = estimator.fit(features_df.filter("is_past").withColumn("label", label))
    return model.transform(features_df.filter("NOT is_past")).select(
        "inspection_id",
        "is_low",
        vector_to_array("probability")[1].alias("probability"),
    )


def _score(name: str) -> Column:
    """Clip a score column to [0, 100] so that a single outlier cannot skew the model."""
    return (
        F.when(F.col(name) < 0, 0).when(F.col(name) > 100, 100).otherwise(F.col(name))
    )


def _with_features(visits: DataFrame, base_rate: float, mean_score: float) -> DataFrame:
    """Build each visit's ``features``. Numeric features are mean-centered, so nulls become 0."""
    centered_cols = {
        "record_score": _score("score") - mean_score,
        "record_lows": F.col("is_low").cast(DOUBLE) - base_rate,
    }
    # One row per permit and day bounds each window partition by the number of calendar days.
    daily_df = visits.groupBy(*_VISIT_KEY).agg(
        F.count_if("is_past").alias("visits"),
        *(
            F.sum(F.when(F.col("is_past"), value)).alias(name)
            for name, value in centered_cols.items()
        ),
    )
    history_window = Window.partitionBy("permit_number").orderBy("inspection_date")
    history_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    smoothed_count = F.sum("visits").over(history_window) + _PRIOR_VISITS
    history_df = daily_df.select(
        *_VISIT_KEY,
        (_PRIOR_VISITS / smoothed_count).alias("novelty"),
        *(
            (F.sum(name).over(history_window) / smoothed_count).alias(name)
            for name in centered_cols
        ),
    )

    reported_cols = ["last_inspection_score", "prior_inspection_score"]
    inputs_df = visits.select(
        "inspection_id",
        "is_low",
        "is_past",
        *_VISIT_KEY,
        *reported_cols,
        *_CATEGORICAL_COLUMNS,
    )
    numeric_features = {name: F.coalesce(name, F.lit(0.0)) for name in centered_cols}
    for name in reported_cols:
        numeric_features[f"{name}_excess"] = F.coalesce(
            _score(name) - mean_score, F.lit(0.0)
        )
        # Reported scores matter most when the stored history is short.
        numeric_features[f"{name}_news"] = numeric_features[
            f"{name}_excess"
        ] * F.coalesce("novelty", F.lit(1.0))
    joined_df = join_lookup(inputs_df, history_df, _VISIT_KEY, "left").withColumns(
        numeric_features
    )

    hasher = FeatureHasher(
        inputCols=_CATEGORICAL_COLUMNS,
        outputCol="kinds",
        numFeatures=_CATEGORY_HASH_BUCKETS,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "kinds"], outputCol="features"
    )
    assembled_df = assembler.transform(hasher.transform(joined_df))
    return assembled_df.select("inspection_id", "is_low", "is_past", "features")
