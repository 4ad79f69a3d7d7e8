from collections import Counter

import numpy as np
import pytest

from platewatch.llm import verification
from platewatch.llm.minhash import MinHash, ShingleSets
from platewatch.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from platewatch.llm.words import Words
from tests.helpers import LARGE_DATA_CONF, collect_rows, settings
from tests.llm.corpora import (
    brute_force_duplicate_groups,
    documents,
    edited,
    generate_text,
    shingles,
)

STRICT_MINHASH = MinHash(threshold=0.85)


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def build_shingle_sets(*texts):
    words = Words([text.encode() for text in texts])
    return ShingleSets(STRICT_MINHASH, words, words.bounds[:-1], words.bounds[1:])


def test_selects_largest_band_size_within_false_negative_limit():
    assert (STRICT_MINHASH.band_rows, STRICT_MINHASH.bands) == (7, 36)
    assert (
        STRICT_MINHASH.miss_with(7) <= STRICT_MINHASH.miss < STRICT_MINHASH.miss_with(8)
    )
    with pytest.raises(ValueError, match="too few"):
        MinHash(threshold=0.5, hashes=4)


def test_pairs_at_threshold_share_a_band_and_pass_signature_check():
    shingle_sets = build_shingle_sets(
        *(
            make_numbered_words(f"p{n}w", 0, end)
            for n in range(500)
            for end in (89, 104)
        )
    )
    signatures = np.array(shingle_sets.signatures().to_pylist())
    band_keys = np.array(shingle_sets.band_keys().to_pylist())
    hash_matches = signatures[0::2] == signatures[1::2]
    assert shingle_sets.sizes[:2].tolist() == [
        85,
        100,
    ] and hash_matches.mean() == pytest.approx(0.85, abs=0.005)
    assert hash_matches.sum(axis=1).min() >= STRICT_MINHASH.least_agreement
    assert (band_keys[0::2] == band_keys[1::2]).any(axis=1).all()


def test_groups_match_brute_force_when_large_buckets_are_tiled(spark):
    base_text = generate_text("base", 150)
    long_text = generate_text("long", 200_000)
    texts = [
        *(edited(base_text, seed, 1 + seed % 4) for seed in range(60)),
        *(
            make_numbered_words("chain", 6 * step, 6 * step + 104)
            for step in (3, 0, 5, 1, 4, 2)
        ),
        *(
            make_numbered_words(prefix, 0, end)
            for prefix, end in [("at", 104), ("at", 89)]
        ),
        *(
            make_numbered_words(prefix, 0, end)
            for prefix, end in [("under", 104), ("under", 88)]
        ),
        *(generate_text(seed, 60) for seed in range(10)),
        *[None, None, "", " \n\t", "Two words", "two\nWORDS ", "words two", "É", "é"],
        *[
            "a a a a a",
            "a a a a a a a",
            "a a a a",
            long_text,
            edited(long_text, 1, 100),
        ],
    ]
    texts_by_id = {50 - 3 * index: text for index, text in enumerate(texts)}
    groups = brute_force_duplicate_groups(
        {key: text for key, text in list(texts_by_id.items())[:-2]}, 85
    )
    groups |= dict.fromkeys(list(texts_by_id)[-2:], min(texts_by_id))
    expected = [
        (key, len(shingles(texts_by_id[key])), groups[key], key == groups[key])
        for key in texts_by_id
    ]
    assert 5 < len({groups[key] for key in list(texts_by_id)[:60]}) < 55

    edge_case_rows = [
        (None, base_text),
        (900, "x y"),
        (900, "x y"),
        (900, "two words"),
        (901, "x y"),
    ]
    expected += [
        (None, 146, None, True),
        *[(900, 1, 900, True)] * 2,
        (901, 1, 900, False),
    ]
    expected += [(900, 1, 50 - 3 * texts.index("two\nWORDS "), False)]
    with settings(spark, LARGE_DATA_CONF | {verification.SLICE_SHINGLES: "12000"}):
        groups_df = find_near_duplicate_groups(
            documents(spark, [*texts_by_id.items(), *edge_case_rows]), STRICT_MINHASH
        )
        assert collect_rows(groups_df) == Counter(expected)


@pytest.fixture
def dealt(monkeypatch):
    """Record the number of rows assigned to tiles by each near-duplicate search."""
    row_counts = []
    assign_tiles = verification._deal_into_tiles

    def spy_assign_tiles(*args):
        tiled_df = assign_tiles(*args)
        row_counts.append(tiled_df.count())
        return tiled_df

    monkeypatch.setattr(verification, "_deal_into_tiles", spy_assign_tiles)
    return row_counts


def test_large_duplicate_group_does_not_require_tiling(spark, dealt):
    base_text = generate_text("base", 400)
    texts = [edited(base_text, seed, 1) for seed in range(1500)] + [base_text] * 1500
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), STRICT_MINHASH
    )
    assert collect_rows(groups_df, "component_id", "kept") == {
        (0, True): 1,
        (0, False): 2999,
    }
    assert dealt == [0]


def test_only_representatives_are_joined_to_candidates(spark, monkeypatch):
    representative_counts = []
    original_join = verification.join_salted

    def spy_join_salted(candidates_df, representatives_df, on):
        representative_counts.append(representatives_df.count())
        return original_join(candidates_df, representatives_df, on)

    monkeypatch.setattr(verification, "join_salted", spy_join_salted)
    base_text = generate_text("base", 400)
    texts = [base_text, *(edited(base_text, seed, 1) for seed in range(30))]
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), STRICT_MINHASH
    )
    assert collect_rows(groups_df, "component_id") == {(0,): 31}
    assert 0 < representative_counts[0] < 10


def test_duplicate_rows_are_compared_only_once(spark, dealt):
    base_text = generate_text("base", 150)
    texts = {seed: edited(base_text, seed, 2) for seed in range(8)}
    groups_df = find_near_duplicate_groups(
        documents(spark, [*texts.items()] * 12), STRICT_MINHASH
    )
    expected = dict.fromkeys(brute_force_duplicate_groups(texts, 85).items(), 12)
    assert collect_rows(groups_df, "doc_id", "component_id") == expected
    assert 0 < dealt[0] < len(texts) ** 2


def test_drop_near_duplicates_evaluates_each_text_per_id_and_removes_duplicate_rows(
    spark,
):
    first, second, third = sorted(generate_text(seed, 80) for seed in range(3))
    expected = [
        (1, third),
        (2, first),
        (2, second),
        (2, None),
        (None, third),
        (None, third),
    ]
    docs_df = documents(
        spark, [*expected, (2, third), (2, first), (2, None), (3, second)]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes and collect_rows(
        deduped_df
    ) == collect_rows(documents(spark, expected))
