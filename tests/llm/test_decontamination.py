from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from platewatch.llm import ragged
from platewatch.llm.decontamination import (
    BENCHMARK_BYTES_CONF,
    find_benchmark_overlaps,
    drop_contaminated,
)
from platewatch.llm.wu_manber import WuManber
from tests.helpers import get_executed_plan, collect_rows, settings
from tests.llm.corpora import documents, generate_text


def build_matcher(patterns):
    lengths = np.array([len(pattern) for pattern in patterns])
    return WuManber(
        b"".join(patterns), ragged.lengths_to_offsets(lengths)[:-1], lengths
    )


def byte_strings(**size_limits):
    return st.text("ab\0", **size_limits).map(str.encode)


@given(
    st.lists(byte_strings(min_size=1, max_size=24), min_size=1, max_size=6),
    byte_strings(max_size=40),
)
def test_wu_manber_matches_brute_force_search(patterns, filler):
    text = filler.join(patterns) * 12 + filler
    expected = [
        (offset, pattern_index)
        for offset in range(len(text))
        for pattern_index, pattern in enumerate(patterns)
        if text.startswith(pattern, offset)
    ]
    assert sorted(zip(*build_matcher(patterns).find(text))) == expected
    assert not len(build_matcher(patterns).find(b"")[0])


def test_shift_table_skips_nearly_all_positions():
    text = generate_text("text", 20_000).encode()
    matcher = build_matcher([generate_text(seed, 13).encode() for seed in range(200)])
    assert len(matcher.stops(text)) < len(text) / 100


BENCHMARK_TEXT = " ".join(f"q{number}" for number in range(15))
BENCHMARK_WORDS = BENCHMARK_TEXT.split()
BENCHMARK_ITEMS = [
    (9, BENCHMARK_TEXT),
    (9, BENCHMARK_TEXT),
    (10, "Q13, q14 & ÉX"),
    (None, "no id"),
    (4, None),
    (5, " ?! "),
]

# Each case is (document ID, text, word count, matched word count, matched item IDs, contaminated).
CASES = [
    (1, f"so {BENCHMARK_TEXT.upper()}-Éx!", 17, 16, ("10", "9"), True),
    (2, "_".join(BENCHMARK_WORDS[1:14]), 13, 13, ("9",), True),
    (3, " ".join(BENCHMARK_WORDS[:12]), 12, 0, (), False),
    (4, "q12 q13 q14 éx, xq13 q14 Éx, q13 q14 Éxx", 10, 0, (), False),
    (5, "q13 q14 Éx " + generate_text(5, 57), 60, 3, ("10",), True),
    (6, "q13 q14 Éx " + generate_text(6, 58), 61, 3, ("10",), False),
    (7, f"{generate_text(7, 300_000)} {BENCHMARK_TEXT}", 300_015, 15, ("9",), False),
    (8, None, 0, 0, (), False),
    (8, "", 0, 0, (), False),
    *[(None, "No id. No id.", 4, 4, (), True)] * 2,
]


@pytest.mark.parametrize("limit", [10**6, 70], ids=["one broadcast", "in parts"])
def test_finds_overlaps_and_drops_contaminated_documents(spark, limit):
    docs_df = documents(spark, [case[:2] for case in CASES])
    benchmark_df = documents(spark, BENCHMARK_ITEMS, "item_id long, text string")
    with settings(spark, {BENCHMARK_BYTES_CONF: str(limit)}):
        overlaps_df = find_benchmark_overlaps(docs_df, benchmark_df)
        clean_df = drop_contaminated(docs_df, benchmark_df)
    assert ("Exchange" in get_executed_plan(overlaps_df)) == (limit == 70)
    rows = [
        (*row[:2], row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in overlaps_df.collect()
    ]
    assert Counter(rows) == Counter((case[0], *case[2:]) for case in CASES)
    assert clean_df.columns == docs_df.columns
    assert collect_rows(clean_df) == collect_rows(
        docs_df.filter("doc_id IN (3, 4, 6, 7, 8)")
    )


def test_empty_benchmark_produces_no_overlaps(spark):
    benchmark_df = documents(spark, [], "item_id long, text string")
    overlaps_df = find_benchmark_overlaps(
        documents(spark, [(1, BENCHMARK_TEXT)]), benchmark_df
    )
    assert overlaps_df.collect() == [(1, 15, [], [], 0, False)]
