import re
from collections import Counter

import pytest

from platewatch.llm.license_notices import NOTICES, LicenseNotice
from platewatch.llm.licenses import (
    MAX_NOTICE_CHARACTERS,
    required_band_count,
    scan_licenses,
)
from tests.helpers import get_executed_plan
from tests.llm.corpora import documents, generate_text, has_python_operator, shingles

LONGEST_NOTICE = max((notice.text for notice in NOTICES), key=len)


def normalize_text(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def test_scan_matches_brute_force_for_every_notice_and_offset(spark):
    texts = [
        f"{generate_text(offset, offset)} {notice.text.upper()}\n{generate_text(0, 9)}"
        for notice in NOTICES
        for offset in range(0, 70, 3)
    ]
    notice_shingles = [
        (notice.license, shingles(normalize_text(notice.text), 3)) for notice in NOTICES
    ]
    result_df = scan_licenses(documents(spark, enumerate(texts)))
    assert not has_python_operator(get_executed_plan(result_df))
    rows = result_df.collect()
    for row in rows:
        doc_shingles = shingles(normalize_text(texts[row.doc_id]), 3)
        expected = {
            name
            for name, ngrams in notice_shingles
            if len(ngrams & doc_shingles) >= 0.8 * len(ngrams)
        }
        assert row.licenses == sorted(expected) != []
    assert len(rows) == len(texts)


def test_scan_handles_edits_near_misses_multiple_notices_and_edge_cases(spark):
    fragmented_notice = f" {generate_text(1, 200)} ".join(LONGEST_NOTICE.split(", "))
    rows = [
        (1, "x " + LONGEST_NOTICE.replace("person", "human")),
        (2, fragmented_notice),
        (3, "Licensed under CC BY-NC 4.0. Released under the MIT License."),
        (4, " ".join(notice.text for notice in NOTICES)),
        (5, f"{generate_text(5, 100_000)} All rights reserved. All rights reserved."),
        (6, "Licensed under nothing; all rights are reserved"),
        *[(7, None), (7, ""), (None, "All rights reserved")],
        *[(8, "Released under the"), (8, "under the MIT License")],
        *[
            (9, "All rights reserved"),
            (9, "All rights reserved"),
            (9, "no notice at all"),
        ],
    ]
    results = scan_licenses(documents(spark, rows)).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        doc_id for doc_id, _ in rows
    )
    by_id = {row.doc_id: row for row in results}
    assert by_id[1].matches == [("MIT", 24 / 27, 1, 30)]
    assert by_id[3][1:3] == (["CC-BY-NC-4.0", "MIT"], "non-commercial")
    assert by_id[4].licenses == sorted({notice.license for notice in NOTICES})
    assert by_id[5].matches == [("All-Rights-Reserved", 1.0, 100_000, 100_003)]
    assert all(by_id[doc_id][1:] == ([], None, []) for doc_id in (2, 6, 7, 8))
    assert by_id[None].terms == "proprietary"
    assert Counter(row.terms for row in results if row.doc_id == 9) == {
        "proprietary": 2,
        None: 1,
    }


@pytest.mark.parametrize("band_rows", [1, 2])
def test_band_count_bounds_false_negative_rate_at_minimum_similarity(band_rows):
    min_jaccard = 0.8 / (6 + 0.2)
    assert (1 - min_jaccard**band_rows) ** required_band_count(
        0.8, 1e-4, band_rows
    ) <= 1e-4


def test_rejects_notices_too_large_to_broadcast(spark):
    notices = [LicenseNotice("huge", "permissive", "x" * (MAX_NOTICE_CHARACTERS + 1))]
    with pytest.raises(ValueError, match="broadcast"):
        scan_licenses(documents(spark, []), notices)
