"""Data quality reports and suggested fixes for missing or inconsistent coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.functions.geo import has_coordinates, miles_apart
from platewatch.functions.text import address_query, lower_trim
from platewatch.operators.best import max_row_per_key
from platewatch.operators.execution import materialize, repartition_if_small, union_all
from platewatch.operators.joins import join_lookup
from platewatch.operators.spelling import fuzzy_join
from platewatch.schemas import ADDRESS_COLUMNS, LOCATION_KEY, POSITION_COLUMNS

_AREA_KEY = ["state", "city", "zipcode"]


def impute_coordinates(inspections: DataFrame) -> DataFrame:
    """Impute missing coordinates from the latest geocoded inspection at the same address.

    Matching ignores case and surrounding whitespace. Reusing coordinates saves a geocoder call.
    """
    query = F.lower(address_query()).alias("query")
    geocoded = inspections.filter(has_coordinates()).select(
        query,
        "inspection_date",
        F.col("inspection_id").alias("donor_id"),
        *POSITION_COLUMNS,
    )
    donors = max_row_per_key(geocoded, ["query"], ["inspection_date", "donor_id"])
    missing_coords = inspections.filter(~has_coordinates()).select(
        "inspection_id", query
    )
    return join_lookup(
        missing_coords, donors.drop("inspection_date"), ["query"], "left"
    ).drop("query")


def suggest_spellings(inspections: DataFrame) -> DataFrame:
    """Fuzzy-match each address without coordinates to the most similar geocoded one in its area.

    Matching ignores case and surrounding spaces and allows an edit distance of at most two.
    Ties are broken by the highest ``inspection_id``.
    """
    with_address = inspections.dropna(subset=ADDRESS_COLUMNS)
    missing_coords = (
        with_address.filter(~has_coordinates()).select(*ADDRESS_COLUMNS).distinct()
    )
    missing_coords = materialize(
        missing_coords.withColumn("spelling", lower_trim("address"))
    )
    geocoded = with_address.filter(has_coordinates()).select(
        *_AREA_KEY,
        lower_trim("address").alias("known"),
        "inspection_id",
        F.col("address").alias("suggested_address"),
        *POSITION_COLUMNS,
    )
    reference = materialize(
        max_row_per_key(geocoded, [*_AREA_KEY, "known"], ["inspection_id"])
    )

    key = [*_AREA_KEY, "spelling"]
    reference_key = [*_AREA_KEY, "known"]
    unmatched = missing_coords.select(*key).distinct()
    exact_matches = reference.withColumnRenamed("known", "spelling").join(
        unmatched, key, "left_semi"
    )
    matches = materialize(exact_matches.withColumn("edits", F.lit(0)))
    # Try one edit first: it is much cheaper than two and resolves most addresses in dense areas.
    for max_edits in (1, 2):
        unmatched = materialize(unmatched.join(matches, key, "left_anti"))
        # Limit signature generation to the key columns of areas that still have unmatched addresses.
        areas = unmatched.select(*_AREA_KEY).distinct()
        candidates = materialize(
            join_lookup(reference.select(*reference_key), areas, _AREA_KEY, "left_semi")
        )
        sides = repartition_if_small(unmatched), repartition_if_small(candidates)
        fuzzy_matches = fuzzy_join(
            *sides, _AREA_KEY, "spelling", "known", most_edits=max_edits
        ).distinct()
        best_matches = max_row_per_key(
            fuzzy_matches.join(reference, reference_key), key, ["inspection_id"]
        )
        matches = matches.unionByName(materialize(best_matches.drop("known")))
    suggestions = join_lookup(missing_coords, matches, key, "left")
    return suggestions.select(
        *ADDRESS_COLUMNS, "suggested_address", "edits", *POSITION_COLUMNS
    )


def coordinate_conflicts(inspections: DataFrame) -> DataFrame:
    """Return the coordinates that differ from each location's most frequent coordinates."""
    counts = materialize(
        inspections.select(*LOCATION_KEY, *POSITION_COLUMNS)
        .dropna()
        .groupBy(*LOCATION_KEY, *POSITION_COLUMNS)
        .agg(F.count("*").alias("row_count"))
    )
    mode_expr = F.min(F.struct(-F.col("row_count"), *POSITION_COLUMNS))
    mode_cols = [f"usual_{name}" for name in POSITION_COLUMNS]
    modes = (
        counts.groupBy(*LOCATION_KEY)
        .agg(mode_expr.alias("usual"), F.count("*").alias("positions"))
        .filter(F.col("positions") > 1)
        .select(*LOCATION_KEY, "usual.latitude", "usual.longitude")
        .toDF(*LOCATION_KEY, *mode_cols)
    )
    is_mode = F.struct(*POSITION_COLUMNS) == F.struct(*mode_cols)
    conflicts = join_lookup(counts, modes, LOCATION_KEY).filter(~is_mode)
    return conflicts.withColumn(
        "miles_apart", miles_apart(*map(F.col, POSITION_COLUMNS + mode_cols))
    )


def compute_geocode_coverage(inspections: DataFrame) -> DataFrame:
    """Roll up geocoding coverage and pending locations by zip code, city, state and overall."""
    location_counts = inspections.groupBy(*LOCATION_KEY).agg(
        F.count("*").alias("rows"), F.count_if(has_coordinates()).alias("located")
    )
    # A zero-count placeholder ensures the grand total row is present even for empty input.
    placeholder = inspections.sparkSession.sql("SELECT 0L AS rows, 0L AS located")
    level = F.get(
        F.lit(["zipcode", "city", "state", "all"]), F.bit_count(F.grouping_id())
    )
    metrics = {
        "inspection_count": F.sum("rows"),
        "located_count": F.sum("located"),
        "located_share": F.try_divide(F.sum("located"), F.sum("rows")),
        "pending_places": F.count_if(F.col("located") < F.col("rows")),
    }
    return (
        union_all([location_counts, placeholder])
        .rollup(*_AREA_KEY)
        .agg(
            level.alias("level"),
            *(agg_expr.alias(name) for name, agg_expr in metrics.items()),
        )
        .filter((F.col("inspection_count") > 0) | (F.col("level") == "all"))
        .select("level", *_AREA_KEY, *metrics)
    )
