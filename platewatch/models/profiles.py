"""K-means clustering of restaurants by violation profile."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.functions.text import trimmed_inspection_id
from platewatch.operators.execution import materialize, run_concurrently
from platewatch.operators.joins import join_lookup
from platewatch.operators.ordering import number_rows
from platewatch.schemas import columns

# k-means converges to a local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def cluster_profiles(
    inspections: DataFrame, violations: DataFrame, num_clusters: int
) -> DataFrame:
    """Return ``violation_rows`` and the k-means ``cluster`` for each permit with violations.

    A permit's profile is the relative frequency of each inspection item in its violation rows.
    """
    inspection_counts = violations.groupBy(
        trimmed_inspection_id().alias("_id"), "inspection_item"
    ).count()
    permit_counts = materialize(
        inspections.dropna(subset="permit_number")
        .join(inspection_counts, trimmed_inspection_id() == F.col("_id"))
        .groupBy("permit_number", "inspection_item")
        .agg(F.sum("count").alias("rows"))
    )
    items = number_rows(
        permit_counts.select("inspection_item").distinct(), ["inspection_item"], "slot"
    )
    # A permit has one entry per item, so the list size is bounded by the number of distinct items.
    entries = F.sort_array(F.collect_list(F.struct("slot", "rows")))
    profiles = materialize(
        join_lookup(permit_counts, items.rows, ["inspection_item"])
        .groupBy("permit_number")
        .agg(F.sum("rows").alias("violation_rows"), entries.alias("entries"))
        .withColumn(
            "features",
            _sparse_frequency_vector(
                F.col("entries"), F.col("violation_rows"), items.total
            ),
        )
        .drop("entries")
    )
    if items.total == 0:
        return profiles.drop("features").withColumn("cluster", F.lit(0))

    # Deduplicate profiles into weighted points so that the initial centroids are distinct.
    weighted_points = materialize(profiles.groupBy("features").count())
    kmeans = KMeans(
        k=num_clusters,
        initMode="random",
        tol=1e-3,
        weightCol="count",
        predictionCol="cluster",
    )
    fit_actions = (
        partial(kmeans.fit, weighted_points, {kmeans.seed: seed}) for seed in _SEEDS
    )
    best_model = min(
        run_concurrently(inspections.sparkSession, *fit_actions),
        key=_model_selection_key,
    )
    return best_model.transform(profiles).drop("features")


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    """Return a sort key: the number of empty clusters, then the sum of squared distances."""
    return model.summary.clusterSizes.count(0), model.summary.trainingCost


def _sparse_frequency_vector(entries: Column, total: Column, size: int) -> Column:
    """Build a sparse frequency vector via JSON, since Spark SQL has no vector constructor."""
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        entries["slot"].alias("indices"),
        F.transform(entries["rows"], lambda count: count / total).alias("values"),
    )
    vector_json = F.to_json(F.struct(vector_struct.alias("vector")))
    return F.from_json(vector_json, columns(vector=VectorUDT()))["vector"]
