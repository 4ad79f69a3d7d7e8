"""Detect license notices in documents using only native Spark expressions.

Texts are split into sliding windows with 50% overlap, with one window size per notice length
bucket. MinHash LSH retrieves candidate notices for each window. Candidates are then verified by
exact containment: the fraction of the notice's shingles present in the window.

Windows keep only shingles that occur in at least one notice. This preserves containment, increases
the Jaccard similarity between a window and the notice it contains, and eliminates most windows
before any shuffle. All broadcast data is derived from the notices, whose size is validated.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.llm.license_notices import NOTICES, TERMS, LicenseNotice
from platewatch.llm.texts import TEXT_KEY, select_keyed_texts
from platewatch.operators.execution import array_literal, with_column_once

SHINGLE_WORDS = 3
MAX_NOTICE_CHARACTERS = 5_000_000

_WORD_PATTERN = r"[\p{L}\p{N}]+"
# The window step is a notice's shingle count times this factor, rounded up to a power of two.
# Windows are two steps long, so any span of up to one step fits entirely within some window.
_MIN_STEP = 1.5
_NOTICES_SCHEMA = (
    "array<struct<notice: int, license: string, strictness: int, text: string>>"
)
_MATCHES_SCHEMA = (
    "array<struct<license: string, containment: double, start: int, end: int>>"
)


def required_band_count(
    min_containment: float, max_miss_rate: float, band_rows: int
) -> int:
    """Return the number of LSH bands needed to cap the false negative rate at ``max_miss_rate``.

    Assumes the worst case: the longest window for a notice, containing ``min_containment`` of it
    and otherwise filled with shingles from other notices.
    """
    max_window_ratio = 4 * _MIN_STEP
    min_jaccard = min_containment / (max_window_ratio + 1 - min_containment)
    return math.ceil(math.log(max_miss_rate) / math.log1p(-(min_jaccard**band_rows)))


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[LicenseNotice] = NOTICES,
    min_containment: float = 0.8,
    max_miss_rate: float = 1e-4,
    band_rows: int = 1,
) -> DataFrame:
    """Return ``doc_id``, sorted ``licenses``, their strictest ``terms`` and ``matches`` per row.

    Words are lowercased alphanumeric sequences, and a notice needs at least ``SHINGLE_WORDS`` of
    them. A notice matches when a single window contains at least ``min_containment`` of its
    shingles. ``matches`` holds the best match per license (the earliest on ties), with its
    ``containment`` and zero-based ``start`` and ``end`` word offsets. If nothing matches, the
    arrays are empty and ``terms`` is null.

    Null and empty texts have no matches, and long texts are not truncated. Each row is scanned
    independently, even if its id is null or duplicated. Other columns are not read, and empty
    input produces an empty result.
    """
    num_bands = required_band_count(min_containment, max_miss_rate, band_rows)
    band_keys = F.explode(
        _band_keys(F.col("step"), F.col("shingles"), num_bands, band_rows)
    )
    templates = _build_notice_templates(docs.sparkSession, notices)
    lsh_index = templates.select("notice", band_keys.alias("band"))
    notice_shingles = templates.select(
        "step", F.explode("shingles").alias("shingle")
    ).distinct()

    # Wrap the join key in a struct so that null ids compare equal.
    texts = select_keyed_texts(docs).select(F.struct(*TEXT_KEY).alias("key"), "text")
    windows = _find_candidate_windows(texts, notice_shingles)
    band_matches = windows.withColumn("band", band_keys).join(
        F.broadcast(lsh_index), "band"
    )
    candidates = band_matches.select("key", "notice", "found").distinct()

    overlap = F.filter(
        "found", lambda entry: F.array_contains("shingles", entry["shingle"])
    )
    with_overlap = candidates.join(F.broadcast(templates), "notice").withColumn(
        "found", overlap
    )
    verified_matches = with_overlap.select(
        "key",
        "license",
        "strictness",
        (F.size(F.array_distinct("found.shingle")) / F.size("shingles")).alias(
            "containment"
        ),
        F.array_min("found.position").alias("start"),
        (F.array_max("found.position") + SHINGLE_WORDS).alias("end"),
    ).filter(F.col("containment") >= min_containment)
    return _aggregate_matches_by_document(texts.select("key"), verified_matches)


def _explode_shingles(df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``shingle`` and ``position``, keeping other columns."""
    other_cols = df.drop("text").columns
    df = with_column_once(
        df, "words", F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    )
    num_shingles = F.greatest(F.size("words") - SHINGLE_WORDS + 1, F.lit(0))
    fields = [f"word_{i}" for i in range(SHINGLE_WORDS)]
    shifted = (
        F.slice("words", i + 1, num_shingles).alias(name)
        for i, name in enumerate(fields)
    )
    ngrams = df.select(
        *other_cols, F.posexplode(F.arrays_zip(*shifted)).alias("position", "run")
    )
    shingle_hash = F.xxhash64(*(F.col("run")[name] for name in fields))
    return ngrams.select(*other_cols, "position", shingle_hash.alias("shingle"))


def _build_notice_templates(
    spark: SparkSession, notices: Sequence[LicenseNotice]
) -> DataFrame:
    """Return ``license``, ``strictness``, ``shingles`` and window ``step`` for each ``notice``."""
    if sum(len(notice.text) for notice in notices) > MAX_NOTICE_CHARACTERS:
        raise ValueError(
            f"Notices of over {MAX_NOTICE_CHARACTERS} characters cannot be broadcast"
        )
    records = [
        {
            "notice": notice_id,
            "license": name,
            "strictness": TERMS.index(terms),
            "text": text,
        }
        for notice_id, (name, terms, text) in enumerate(notices)
    ]
    notice_array = array_literal(records, _NOTICES_SCHEMA)
    shingles = _explode_shingles(
        spark.range(0, 1, numPartitions=1).select(F.inline(notice_array))
    )
    step = F.pow(2, F.ceil(F.log2(_MIN_STEP * F.size("shingles")))).cast("int")
    by_notice = shingles.groupBy("notice", "license", "strictness")
    return by_notice.agg(F.collect_set("shingle").alias("shingles")).withColumn(
        "step", step
    )


def _find_candidate_windows(docs: DataFrame, notice_shingles: DataFrame) -> DataFrame:
    """Return the windows that contain any of ``notice_shingles``.

    ``shingles`` lists the matching shingles, and ``found`` pairs each with its first position.
    """
    hits = _explode_shingles(docs).join(F.broadcast(notice_shingles), "shingle")
    last_window = F.floor(F.col("position") / F.col("step"))
    windowed_hits = hits.withColumn(
        "window", F.explode(F.array(last_window - 1, last_window))
    )
    entries = F.sort_array(F.collect_set(F.struct("position", "shingle"))).alias(
        "entries"
    )

    def is_first_hit(entry: Column, index: Column) -> Column:
        return F.array_position("entries.shingle", entry["shingle"]) == index + 1

    windows = windowed_hits.groupBy("key", "step", "window").agg(entries)
    windows = windows.select(
        "key", "step", F.filter("entries", is_first_hit).alias("found")
    )
    return windows.withColumn("shingles", F.col("found.shingle"))


def _band_keys(
    step: Column, shingles: Column, num_bands: int, band_rows: int
) -> Column:
    def min_hash(seed: Column) -> Column:
        return F.array_min(
            F.transform(shingles, lambda shingle: F.xxhash64(seed, shingle))
        )

    def hash_band(band: Column) -> Column:
        return F.xxhash64(
            step, *(min_hash(band * band_rows + row) for row in range(band_rows))
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_bands - 1)), hash_band)


def _aggregate_matches_by_document(
    doc_keys: DataFrame, verified_matches: DataFrame
) -> DataFrame:
    ordering = F.struct("containment", -F.col("start"), "end")
    best_matches = verified_matches.groupBy("key", "license").agg(
        F.max("strictness").alias("strictness"),
        F.max_by(F.struct("license", "containment", "start", "end"), ordering).alias(
            "match"
        ),
    )
    doc_matches = best_matches.groupBy("key").agg(
        F.get(F.lit(list(TERMS)), F.max("strictness")).alias("terms"),
        F.sort_array(F.collect_list("match")).alias("matches"),
    )
    matches = F.coalesce("matches", F.array().cast(_MATCHES_SCHEMA))
    return doc_keys.join(doc_matches, "key", "left").select(
        "key.doc_id",
        matches["license"].alias("licenses"),
        "terms",
        matches.alias("matches"),
    )
