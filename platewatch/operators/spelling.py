"""An exact edit-distance join (up to two edits) that avoids all-pairs comparison within a group.

Each reference string is split into ``_NUM_SEGMENTS`` segments. Two edits affect at most two of
them, so a matching string has the other segments intact: before, between and after the edited
ones. Masking each pair of segments and hashing the rest gives a signature, which serves as a
blocking key: only strings that share one are compared. The number of signatures is independent
of string length.

Signatures can be skewed, as with addresses on a long street when the masked segments contain the
house number. For these hot keys, the masked segments are split recursively in the same way.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.operators.execution import array_literal, materialize, union_all
from platewatch.operators.joins import join_lookup

MAX_EDIT_DISTANCE = 2

_NUM_SEGMENTS = 6
_EDIT_PATTERNS_SCHEMA = (
    "array<struct<first:int,second:int,first_growth:int,second_growth:int>>"
)
_SIGNATURE_KEY = ["_signature"]
# Hot keys are detected by sampling; this is the expected sample count at the skew threshold.
_SAMPLES_PER_HOT_KEY = 16


def fuzzy_join(
    queries: DataFrame,
    reference: DataFrame,
    group_cols: list[str],
    query_col: str,
    reference_col: str,
    skew_threshold: int = 256,
    most_edits: int = MAX_EDIT_DISTANCE,
) -> DataFrame:
    """Join rows with equal ``group_cols`` whose strings are within ``most_edits`` (1 or 2) edits.

    The Levenshtein distance is returned in ``edits``. The output may contain duplicate pairs.
    Deduplicate the strings on both sides first. ``skew_threshold`` is roughly how many reference
    strings may share a signature; it affects performance but never which pairs are found.
    """
    if most_edits not in (1, MAX_EDIT_DISTANCE):
        raise ValueError(f"Only one or two edits can be searched for, not {most_edits}")
    group_hash = F.xxhash64(*group_cols)
    probes = queries.withColumns(
        {"_signature": group_hash, "_damaged": F.col(query_col)}
    )
    entries = reference.withColumns(
        {"_signature": group_hash, "_damaged": F.col(reference_col)}
    )
    return (
        _candidates(probes, entries, group_cols, skew_threshold, most_edits)
        .withColumn("edits", F.levenshtein(query_col, reference_col, most_edits))
        .filter(F.col("edits") >= 0)
    )


def _candidates(
    probes: DataFrame,
    entries: DataFrame,
    group_cols: list[str],
    skew_threshold: int,
    most_edits: int,
) -> DataFrame:
    """Return pairs that share a signature, recursively splitting ``_damaged`` for hot keys."""
    entry_patterns = _build_edit_patterns(most_edits, [0])
    probe_patterns = _build_edit_patterns(most_edits, [-1, 0, 1])
    hot_keys = materialize(
        _find_skewed_signatures(entries, entry_patterns, skew_threshold)
    )
    sides = _expand_signatures(probes, probe_patterns), _expand_signatures(
        entries, entry_patterns
    )
    if hot_keys.isEmpty():
        return _join_on_signature(*sides, group_cols)
    unskewed = (
        join_lookup(side, hot_keys, _SIGNATURE_KEY, "left_anti") for side in sides
    )
    skewed_probes = materialize(
        join_lookup(sides[0], hot_keys, _SIGNATURE_KEY, "left_semi")
    )
    # Hot keys with no matching probe need no further splitting.
    probed_keys = skewed_probes.select(*_SIGNATURE_KEY).distinct()
    skewed = skewed_probes, materialize(
        join_lookup(sides[1], probed_keys, _SIGNATURE_KEY, "left_semi")
    )
    return union_all(
        [
            _join_on_signature(*unskewed, group_cols),
            _candidates(*skewed, group_cols, skew_threshold, most_edits),
        ]
    )


def _join_on_signature(
    probes: DataFrame, entries: DataFrame, group_cols: list[str]
) -> DataFrame:
    probes = probes.drop("_damaged")
    entries = entries.drop("_damaged")
    return probes.join(entries.hint("merge"), [*_SIGNATURE_KEY, *group_cols]).drop(
        *_SIGNATURE_KEY
    )


def _find_skewed_signatures(
    entries: DataFrame, patterns: list[dict], skew_threshold: int
) -> DataFrame:
    """Estimate which signatures exceed ``skew_threshold``, ignoring strings too short to split."""
    fraction = min(_SAMPLES_PER_HOT_KEY / skew_threshold, 1.0)
    sample = _expand_signatures(entries.sample(fraction, seed=1), patterns)
    counts = (
        sample.filter(F.length("_damaged") > MAX_EDIT_DISTANCE)
        .groupBy(*_SIGNATURE_KEY)
        .count()
    )
    return counts.filter(F.col("count") > skew_threshold * fraction).select(
        *_SIGNATURE_KEY
    )


def _build_edit_patterns(num_edits: int, length_deltas: list[int]) -> list[dict]:
    """List the segment pairs that may contain the edits, with each possible change in length."""
    if num_edits == 1:
        segment_pairs = [(first, first + 1) for first in range(0, _NUM_SEGMENTS, 2)]
        delta_pairs = [(delta, 0) for delta in length_deltas]
    else:
        segment_pairs = combinations(range(_NUM_SEGMENTS), 2)
        delta_pairs = product(length_deltas, repeat=2)
    return [
        {
            "first": first,
            "second": second,
            "first_growth": first_delta,
            "second_growth": second_delta,
        }
        for (first, second), (first_delta, second_delta) in product(
            segment_pairs, delta_pairs
        )
        # For adjacent segments, only the combined change in length matters.
        if second > first + 1 or second_delta in (0, first_delta)
    ]


def _expand_signatures(df: DataFrame, patterns: list[dict]) -> DataFrame:
    """Explode each row into one row per edit pattern, applied to the string in ``_damaged``.

    Intact segments are hashed into ``_signature``; masked segments become the new ``_damaged``.
    """
    pattern = F.col("_damage")
    length = F.col("_length")
    first = pattern["first"]
    second = pattern["second"]
    length_delta = pattern["first_growth"] + pattern["second_growth"]
    reference_length = length - length_delta

    def get_offset(segment: Column) -> Column:
        """Return the 0-based start offset of a segment in the reference string."""
        return F.floor(reference_length * segment / _NUM_SEGMENTS).cast("int")

    def slice_text(start: Column, end: Column) -> Column:
        return F.substring("_damaged", start + 1, end - start)

    start = get_offset(first)
    end = get_offset(second + 1) + length_delta
    middle_start = get_offset(first + 1) + pattern["first_growth"]
    middle_end = get_offset(second) + pattern["first_growth"]
    intact = [
        slice_text(F.lit(0), start),
        slice_text(middle_start, middle_end),
        slice_text(end, length),
    ]
    masked_text = F.concat(slice_text(start, middle_start), slice_text(middle_end, end))
    updated_cols = {
        "_signature": F.xxhash64(
            "_signature", reference_length, first, second, *intact
        ),
        "_damaged": F.when(second == first + 1, slice_text(start, end)).otherwise(
            masked_text
        ),
    }
    return (
        df.withColumn("_length", F.length("_damaged"))
        .withColumn(
            "_damage", F.explode(array_literal(patterns, _EDIT_PATTERNS_SCHEMA))
        )
        .filter(reference_length >= 0)
        .withColumns(updated_cols)
        .select(*df.columns)
    )
