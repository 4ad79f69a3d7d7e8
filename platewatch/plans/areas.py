"""Inspection volume and scores by city."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewatch.schemas import DOUBLE

_CITY_KEY = ["state", "city"]
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def monthly_scores(inspections: DataFrame) -> DataFrame:
    """Compute counts, the mean score and the trailing three-month mean per city and month."""
    month = F.col("month_start")
    monthly_stats = (
        inspections.dropna(subset=["inspection_date"])
        .groupBy(*_CITY_KEY, F.trunc("inspection_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("inspection_count"),
            F.count_distinct("permit_number").alias("restaurant_count"),
            F.count_if("follow_up_needed").alias("follow_up_count"),
            F.sum("score").alias("points"),
            F.count("score").alias("scores"),
        )
    )
    city_window = Window.partitionBy(*_CITY_KEY).orderBy(
        F.year(month) * 12 + F.month(month)
    )
    trailing_window = city_window.rangeBetween(-2, 0)
    score_sum = F.sum("points").over(trailing_window)
    score_count = F.sum("scores").over(trailing_window)
    return monthly_stats.withColumns(
        {
            "mean_score": F.try_divide("points", "scores"),
            "trailing_mean_score": F.try_divide(score_sum, score_count),
        }
    ).drop("points", "scores")


def score_quantiles(inspections: DataFrame) -> DataFrame:
    """Compute approximate quantiles of score and inspection duration (in minutes) per city."""
    duration = F.col("inspector_date_time_out") - F.col("inspector_date_time_in")
    minutes = duration.cast("decimal(18,6)").cast(DOUBLE) / 60
    measures = inspections.select(
        *_CITY_KEY,
        F.col("score").cast(DOUBLE),
        F.when(minutes >= 0, minutes).alias("minutes"),
    )
    quantiles = F.percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        measures.unpivot(_CITY_KEY, ["score", "minutes"], "measure", "value")
        .dropna(subset=["value"])
        .groupBy(*_CITY_KEY, "measure")
        .agg(
            F.count("*").alias("value_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )
