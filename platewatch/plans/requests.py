"""Validate, authorise and answer raw requests for nearby scores. Outputs never contain tokens."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.functions.geo import has_valid_coordinates
from platewatch.functions.json_text import (
    integer_in,
    json_string,
    number_in,
    parse_json_strict,
)
from platewatch.operators.execution import (
    materialize,
    repartition_if_small,
    with_column_once,
)
from platewatch.operators.joins import join_lookup
from platewatch.operators.nearest import find_nearest_sites
from platewatch.operators.site_index import SiteIndex, build_site_index
from platewatch.plans.search import format_scores, latest_per_permit
from platewatch.schemas import (
    API_TOKEN_SCHEMA,
    DATED_API_TOKEN_SCHEMA,
    POSITION_COLUMNS,
)

# The only supported request kind, and its payload keys other than the token fields.
SCORES_KIND = "get_scores"
SEARCH_KEYS = ["latitude", "longitude", "num_scores"]

ACCEPTED = "accepted"
UNKNOWN_TOKEN = "unknown_token"

_PAYLOAD_SCHEMA = "token variant, token_type variant, latitude string, longitude string, num_scores string"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each request into its search parameters, a ``usable`` flag and a ``flaw`` error code.

    ``flaw`` is null for well-formed requests. The token is replaced by its hash, ``credential``,
    so the result is safe to store. Parsing is stateless, so ``requests`` may be a stream.
    Duplicate requests and extra columns are preserved.
    """
    passthrough_columns = requests.drop("kind", "payload").columns
    payload = F.col("payload")
    content = F.struct(
        F.map_keys(parse_json_strict(payload, "map<string,string>")).alias("keys"),
        F.from_json(payload, _PAYLOAD_SCHEMA).alias("given"),
    )
    parsed = with_column_once(requests, "content", content).select(
        *passthrough_columns,
        "kind",
        "content.keys",
        *(
            json_string(F.col(f"content.given.{name}")).alias(name)
            for name in API_TOKEN_SCHEMA.names
        ),
        *(F.col(f"content.given.{name}").alias(f"{name}_text") for name in SEARCH_KEYS),
    )

    has_token = F.coalesce(
        (F.col("token") != "") & (F.col("token_type") != ""), F.lit(False)
    )
    expected_keys = F.lit(sorted([*API_TOKEN_SCHEMA.names, *SEARCH_KEYS]))
    error_code = (
        F.when(F.col("keys").isNull(), "not_object")
        .when(~has_token, "missing_token")
        .when(~F.col("kind").eqNullSafe(SCORES_KIND), "unknown_kind")
        .when(F.sort_array(F.array_distinct("keys")) != expected_keys, "wrong_keys")
    )
    search_params = {
        name: parse(F.col(f"{name}_text"))
        for name, parse in zip(SEARCH_KEYS, (number_in, number_in, integer_in))
    }
    has_valid_count = F.col("num_scores_text").isNull() | (F.col("num_scores") > 0)
    is_usable = F.coalesce(has_valid_coordinates() & has_valid_count, F.lit(False))
    return parsed.withColumns(search_params).select(
        *passthrough_columns,
        error_code.alias("flaw"),
        _hash_credential(),
        *SEARCH_KEYS,
        is_usable.alias("usable"),
    )


def authorise(parsed_requests: DataFrame, tokens: DataFrame) -> DataFrame:
    """Check the output of ``parse_requests`` against the known tokens.

    Returns each request's ``verdict``, its search parameters if accepted, and ``answerable``.
    If ``tokens`` has ``valid_from`` or ``valid_until``, a token must be valid at ``received_at``.
    """
    validity_periods = F.collect_set(F.struct("valid_from", "valid_until")).alias(
        "periods"
    )
    known_credentials = (
        tokens.to(DATED_API_TOKEN_SCHEMA)
        .groupBy(_hash_credential())
        .agg(validity_periods)
    )

    def is_received_within(period: Column) -> Column:
        received_at = F.col("received_at")
        is_outside_period = (received_at < period["valid_from"]) | (
            received_at >= period["valid_until"]
        )
        return ~is_outside_period.eqNullSafe(True)

    auth_status = F.when(F.exists("periods", is_received_within), ACCEPTED).otherwise(
        UNKNOWN_TOKEN
    )
    joined = join_lookup(parsed_requests, known_credentials, ["credential"], "left")
    is_accepted = F.col("verdict") == ACCEPTED
    return joined.withColumn("verdict", F.coalesce("flaw", auth_status)).select(
        "request_id",
        "received_at",
        "verdict",
        *(F.when(is_accepted, F.col(name)).alias(name) for name in SEARCH_KEYS),
        (is_accepted & F.col("usable")).alias("answerable"),
    )


def _hash_credential() -> Column:
    encoded_credential = F.concat(
        F.length("token").cast("string"), F.lit(":"), "token", "token_type"
    )
    return F.unhex(F.sha2(encoded_credential, 256)).alias("credential")


def parse_and_authorise(requests: DataFrame, tokens: DataFrame) -> DataFrame:
    """Parse raw requests and authorise them against ``tokens``."""
    return authorise(parse_requests(requests), tokens)


def validate(requests: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return one row per request with its ``verdict`` and, if accepted, its search parameters."""
    return (
        parse_and_authorise(repartition_if_small(requests), tokens)
        .select("request_id", "verdict", *SEARCH_KEYS)
        .distinct()
    )


def build_score_index(inspections: DataFrame) -> SiteIndex:
    """Build the spatial index that ``answer`` searches. It can be reused across requests."""
    output_columns = ["permit_number", "inspection_date", "score"]
    latest = latest_per_permit(
        inspections, *output_columns, "facility", *POSITION_COLUMNS
    )
    restaurants = latest.withColumnRenamed("facility", "restaurant")
    return build_site_index(
        restaurants, "permit_number", shown=[*output_columns, "restaurant"]
    )


def answerable(validated_requests: DataFrame) -> DataFrame:
    """Return accepted requests with valid coordinates and a positive or null ``num_scores``."""
    return validated_requests.filter("answerable").select("request_id", *SEARCH_KEYS)


def answer(searches: DataFrame, index: SiteIndex) -> DataFrame:
    """Return the nearest scores for ``answerable`` requests, which must already be deduplicated."""
    query_points = searches.withColumnRenamed("num_scores", "wanted")
    return format_scores(
        find_nearest_sites(index, query_points, "request_id"), "request_id"
    )


def validate_and_answer(
    requests: DataFrame, tokens: DataFrame, inspections: DataFrame
) -> DataFrame:
    """Validate and deduplicate raw requests, then answer the valid ones."""
    searches = materialize(
        answerable(
            parse_and_authorise(repartition_if_small(requests), tokens)
        ).distinct()
    )
    return answer(searches, build_score_index(inspections))
