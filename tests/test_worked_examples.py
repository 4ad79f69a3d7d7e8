"""Small synthetic inputs with expected results calculated by hand from the business rules."""

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from typing import NamedTuple

import pytest

from tests.helpers import QUERIES, collect_rows, write_inputs

T0, T1, T2, T3 = (datetime(2024, 1, day, 6) for day in (1, 10, 15, 20))
TOWN = {"city": "Elm", "state": "XQ", "zipcode": "01"}


class Example(NamedTuple):
    """A test case: input ``tables`` and the ``expected`` rows for selected output ``columns``."""

    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]
    where: str = "true"


def table(columns, *rows, **constants):
    return [constants | dict(zip(columns.split(), row, strict=True)) for row in rows]


def day(day_of_month, month=1, year=2023):
    return date(year, month, day_of_month)


def result(lat, lng, extra_fields=""):
    return (
        f'{{{extra_fields}"geometry": {{"location": {{"lat": {lat}, "lng": {lng}}}}}}}'
    )


def reply(address, *results, status="OK", http=200):
    body = f'{{"results": [{", ".join(results)}], "status": "{status}"}}'
    return {"address_query": f"{address}+Elm+XQ+01", "http_status": http, "body": body}


def pages(*rows):
    """Build feed pages from (feed name, extract time, body), JSON-encoding non-string bodies."""
    return [
        {
            "page_id": page_id,
            "feed_name": feed,
            "extracted_at": extracted_at,
            "http_status": 200,
        }
        | {"body": body if isinstance(body, str) else json.dumps(body)}
        for page_id, (feed, extracted_at, body) in enumerate(rows, 1)
    ]


def payload(**overrides):
    defaults = {
        "token": "t",
        "token_type": "app",
        "latitude": "1.5",
        "longitude": 2,
        "num_scores": 3,
    }
    return json.dumps(defaults | overrides)


# One degree of longitude is 69.17 miles at the equator.
RESTAURANTS = {
    "inspections": table(
        "inspection_id permit_number facility inspection_date longitude",
        ("10", "B", "same day, smaller id as text", day(5), 0),
        ("9", "B", "b", day(5), 1),
        ("1", "A", "dated", day(9), 0),
        ("2", "A", "a", None, -1),
        ("3", None, "no permit, older", day(1), 0),
        ("4", None, "no permit", day(2), Decimal("0.99999")),
        ("5", "0", "located earlier", day(1), 0),
        ("6", "0", "unlocated", day(2), None),
        ("7", "C", "c", day(1), 2),
        latitude=0,
    )
}

VIOLATION_COLUMNS = (
    "inspection_id inspection_item foodborne_illness_risk num_item_violations"
)
CITED_INSPECTIONS = {
    "inspections": table(
        "inspection_id permit_number inspection_date score",
        *[("1", "A", day(1), 80), ("2 ", "A", day(2), None), ("3", "A", day(3), 90)],
        *[("4", "A", day(1, 3), 70), ("5", "B", day(1, 4), 60)],
        **TOWN,
    ),
    "violations": table(
        VIOLATION_COLUMNS,
        *[
            ("1", "x", True, 2),
            ("1", "y", False, 1),
            (" 2", "x", False, 1),
            ("4", "x", True, None),
        ],
        *[("4", "y", True, 3), ("05", "z", False, 1), ("3\t", "z", False, 1)],
        inspection_type="-",
    ),
}

OCCURRENCES = {
    "violations": table(
        VIOLATION_COLUMNS,
        ("1", "x", True, 9),
        ("1", "gone", True, 4),
        inspection_type="-",
        created_ymd=T0,
    ),
    "violation_feed": table(
        "extracted_at item type foodborne_illness_risk",
        *[
            (T1, "x", None, "Yes"),
            (T1, "x", "-", "t"),
            (T1, "x", "", "1"),
            (T1, "y", "-", "no"),
        ],
        *[
            (T2, "x", None, "true"),
            (T2, "y", "-", "no"),
            (T2, "y", "-", "no"),
            (T3, "x", "-", "?"),
        ],
        inspection_id="1",
    ),
}

SCORES = "score last_inspection_score prior_inspection_score"
HISTORY = {
    "inspection_history": table(
        f"inspection_id {SCORES}",
        *[("1", "P", None, "P")] * 2,
        *[(None, "90", "p", " P"), ("2", "", "P", "")],
        source_file="a.csv",
    )
}

CORRECTIONS = {
    "inspections": table(
        "inspection_id score follow_up_needed created_ymd", ("1", 90, True, T0)
    ),
    "inspection_feed": table(
        "extracted_at inspection_id score follow_up_needed date",
        *[(T1, "1", " 090", "Yes", None), (T1, "2", "70", None, "12/19/2023")],
        *[(T2, "1", None, "1", None), (T2, "2", "70", None, "2023-12-19")],
        *[(T3, "1", "P", None, None), (T3, "3", "1", None, "1/21/2024")],
    ),
}

PLACES = {
    "inspections": table(
        "inspection_id permit_number address latitude longitude inspection_date",
        ("1", "A", "1 Oak", 0, 1, day(2)),
        ("2", "A", "1 Oak", 0, 2, day(1)),
        ("3", "A", "1 Oak", 0, 2, None),
        ("4", "B", " 1 OAK", None, 5, None),
        ("5", None, "1 Oka", None, None, None),
        ("6", "C", "2 Elm", None, None, None),
        **TOWN,
    ),
    "geocoder_replies": [reply("1+Oak", result(0, 3)), reply("1+Oka", result(0, 4))],
    "initial_geocodes": table(
        "permit_number address latitude longitude",
        *[("C", "2 Elm", None, 1), ("C", "2 Elm", 8, 1), ("C", "2 Elm", 7, 9)],
        (None, "1 Oka", 1, 1),
        **TOWN,
    ),
}

# Maps each address to (results, response overrides, expected outcome, expected latitude).
GEOCODER_RESPONSES = {
    "last counts": (
        [result(1, 1), result("2.00000005", 1)],
        {},
        "located",
        Decimal("2.0000001"),
    ),
    "long decimal": ([result("2.000000049999999999999", "1e1")], {}, "located", 2),
    "tiny": ([result("1e-999999999", "-0")], {}, "located", 0),
    "odd earlier results": (
        ['{"t":1,"t":2}', "7", "null", result(3, 1)],
        {},
        "located",
        3,
    ),
    "repeated extra field": ([result(4, 1, '"t": 1, "t": 2, ')], {}, "located", 4),
    "last is empty": ([result(1, 1), "{}"], {}, "no_result", None),
    "quoted number": ([result('"1"', 1)], {}, "no_result", None),
    "quoted result": ([json.dumps(result(1, 1))], {}, "no_result", None),
    "too large": ([result(100000, "1E400")], {}, "no_result", None),
    "invalid number": ([result("01.5", 1)], {}, "no_result", None),
    "denied": ([result(1, 1)], {"status": "DENIED"}, "no_result", None),
    "throttled": ([result(1, 1)], {"http": 429}, "http_error", None),
    "lost": ([result(1, 1)], {"http": None}, "no_reply", None),
}

INSPECTION_RECORD = {
    "inspection_id": "1",
    "date": "1/9/2024",
    "permit_number": "A",
    "address": "1 Oak",
    **TOWN,
}
VIOLATION_RECORD = INSPECTION_RECORD | {"item": "x", "foodborne_illness_risk": True}
FEED_RUNS = {
    "feed_pages": pages(
        (
            "inspections",
            T1,
            [
                INSPECTION_RECORD | {"score": 90},
                {"inspection_id": "old", "date": "1/1/2020"},
            ],
        ),
        ("violations", T1, [VIOLATION_RECORD, VIOLATION_RECORD]),
        (
            "inspections",
            T2,
            [
                INSPECTION_RECORD | {"address": "2 Elm"},
                INSPECTION_RECORD | {"inspection_id": "2"},
            ],
        ),
        ("violations", T2, '[{"cut off'),
        ("inspections", T3, [INSPECTION_RECORD | {"score": "P"}]),
        ("violations", T3, [VIOLATION_RECORD]),
    ),
    "geocoder_replies": [reply("1+Oak", result(5, 6))],
}

LITERALS = [
    "12345678.0",
    "0.0001",
    "95.50",
    "1e2",
    "1E400",
    "-0",
    "0.12345678901234567890",
    "true",
]

EXAMPLES = {
    "latest_per_permit": Example(
        RESTAURANTS,
        "permit_number inspection_id",
        [("B", "9"), ("A", "2"), (None, "4"), ("0", "6"), ("C", "7")],
    ),
    "nearest_restaurants": Example(
        RESTAURANTS,
        "rank restaurant",
        [(1, "a"), (2, "b"), (3, "no permit"), (4, "c"), (5, "unlocated")],
    ),
    "validate_requests": Example(
        {
            "api_tokens": table(
                "token token_type", ("t", "app"), ("ta", "pp"), ("u", "web")
            ),
            "score_requests": table(
                "request_id kind payload",
                *[(1, "get_scores", payload())] * 2,
                (2, "other", "[1]"),
                (3, "other", payload(token="")),
                (4, "other", payload(more=1)),
                (5, "get_scores", payload(more=1, token="u")),
                (6, "get_scores", payload(token="u")),
                (7, "get_scores", payload(token="tap", token_type="p")),
                (8, "get_scores", payload(latitude="north", num_scores=2.5)),
                received_at=T0,
            ),
        },
        "request_id verdict latitude num_scores",
        [
            (1, "accepted", 1.5, 3),
            (2, "not_object", None, None),
            (3, "missing_token", None, None),
            (4, "unknown_kind", None, None),
            (5, "wrong_keys", None, None),
            (6, "unknown_token", None, None),
            (7, "unknown_token", None, None),
            (8, "accepted", None, None),
        ],
    ),
    "inspections_without_violations": Example(
        CITED_INSPECTIONS, "inspection_id", [("3",), ("5",)]
    ),
    "orphan_violations": Example(
        CITED_INSPECTIONS, "inspection_id", [("05",), ("3\t",)]
    ),
    "restaurant_report_card": Example(
        CITED_INSPECTIONS,
        "permit_number latest_score latest_violations total_violations inspection_count mean_score",
        [("A", 70, 3, 7, 4, 80), ("B", 60, 0, 0, 1, 60)],
    ),
    "recurring_violation_streaks": Example(
        CITED_INSPECTIONS,
        "inspection_item first_id last_date streak_length",
        [("x", "1", day(2), 2)],
    ),
    "top_violation_items": Example(
        CITED_INSPECTIONS,
        "rank inspection_item occurrences risk_occurrences restaurant_count",
        [(1, "y", 4, 3, 1), (2, "x", 3, 2, 1)],
    ),
    "violation_item_pairs": Example(
        CITED_INSPECTIONS, "*", [("x", "y", 2, 3, 2, 2 * 5 / (3 * 2))]
    ),
    "monthly_area_scores": Example(
        CITED_INSPECTIONS,
        "month_start inspection_count mean_score trailing_mean_score",
        [(day(1), 3, 85, 85), (day(1, 3), 1, 70, 80), (day(1, 4), 1, 60, 65)],
    ),
    "violation_counts": Example(
        OCCURRENCES,
        "inspection_item inspection_type foodborne_illness_risk num_item_violations",
        [("x", "-", True, 2), ("x", "", True, 1), ("y", "-", False, 1)],
        where="day(extracted_at) = 10",
    ),
    "load_violations": Example(
        OCCURRENCES,
        "inspection_item inspection_type num_item_violations created_ymd updated_ymd",
        [
            ("x", "-", 1, T0, T2),
            ("x", "", 1, T1, T1),
            ("y", "-", 2, T1, T2),
            ("gone", "-", 4, T0, None),
        ],
    ),
    "withdrawn_violations": Example(
        OCCURRENCES,
        "inspection_item inspection_type num_item_violations checked_at",
        [("x", "", 1, T2), ("gone", "-", 4, T2)],
    ),
    "feed_page_scan": Example(
        {
            "feed_pages": pages(
                *(
                    ("inspections", T1, f'[{{"score": {literal}}}]')
                    for literal in LITERALS
                ),
                (
                    "violations",
                    T1,
                    r'[{"score": {"a 1.50": [1.50, "\"2.0,"]}}, {"Score": 1}]',
                ),
                ("violations", T1, r'[{"score": 1, "score": "\u00e9 1.0]"}]'),
                ("inspections", T1, '[{"score": 1, 1.5: 2}]'),
                ("inspections", T1, '[{"score": 1}, 2]'),
                ("permits", T1, '[{"score": 1}]'),
            )
        },
        "record_no score",
        [
            *((1, literal) for literal in LITERALS),
            *[(1, r'{"a 1.50":[1.50,"\"2.0,"]}'), (2, None), (1, "é 1.0]")],
        ],
    ),
    "feed_field_audit": Example(
        {
            "feed_pages": [
                pages(("inspections", T1, [{"a": None, "b": 1}, {}]))[0]
                | {"field_list": '["a", "b"]'}
            ]
        },
        "field_name declaring_pages present_records padded_records",
        [("a", 1, 1, 1), (" b", 1, 0, 2), ("b", 0, 1, 0)],
    ),
    "find_sentinel_scores": Example(HISTORY, "inspection_id", [("1",), ("1",), ("2",)]),
    "clear_sentinel_scores": Example(
        HISTORY,
        SCORES,
        [("P", None, None), ("P", None, None), ("90", "p", " P"), ("", None, "")],
    ),
    "unreadable_values": Example(
        HISTORY,
        "inspection_id raw_value row_count",
        [("1", "P", 2), (None, "p", 1), (None, " P", 1), ("2", "", 1)],
    ),
    "bad_keys": Example(
        HISTORY,
        "inspection_id problem row_count",
        [("1", "repeated_key", 2), (None, "null_key", 1)],
    ),
    "raw_column_profile": Example(
        HISTORY,
        "row_count null_count empty_count padded_count distinct_count max_length",
        [(4, 0, 1, 1, 3, 2), (4, 4, 0, 0, 0, None)],
        where="column_name IN ('prior_inspection_score', 'grade')",
    ),
    "feed_disagreements": Example(
        {
            "inspection_feed": table(
                "score", ("90",), ("80",), inspection_id="1", extracted_at=T1
            ),
            "violation_feed": table(
                "extracted_at score",
                *[(T1, "80"), (T1, " 90"), (T1, None), (T1, None), (T2, "1")],
                inspection_id="1",
            ),
        },
        "field_name violation_value row_count",
        [("score", " 90", 1), ("score", None, 2)],
    ),
    "merge_change_counts": Example(
        CORRECTIONS,
        "*",
        [
            (T1, "success", 2, 1, 0, 1),
            (T2, "success", 2, 0, 1, 1),
            (T3, "failure", 2, 0, 0, 0),
        ],
    ),
    "inspection_versions": Example(
        CORRECTIONS,
        "inspection_id version valid_from valid_to score",
        [("1", 1, T0, T2, 90), ("1", 2, T2, None, None), ("2", 1, T1, None, 70)],
    ),
    "feed_arrival_lag": Example(
        CORRECTIONS, "*", [(-1, 1, True, 0.5), (22, 1, False, 1)]
    ),
    "reconcile_with_feed": Example(
        CORRECTIONS,
        "inspection_id problem last_seen in_window differing_columns",
        # The unparseable row in the last extract has no date, so the windowed load ingested "3".
        [("1", "stale", T2, False, "score"), ("2", "missing", T2, False, None)],
    ),
    "geocode_enrich": Example(
        {
            "inspections": table(
                "address", *zip([*GEOCODER_RESPONSES, "unknown", None]), **TOWN
            ),
            "geocoder_replies": [
                reply(address.replace(" ", "+"), *results, **overrides)
                for address, (results, overrides, *_) in GEOCODER_RESPONSES.items()
            ],
        },
        "address outcome latitude",
        [
            *((address, *case[2:]) for address, case in GEOCODER_RESPONSES.items()),
            *[("unknown", "no_reply", None), (None, "incomplete_address", None)],
        ],
    ),
    "retag_coordinates": Example(
        PLACES,
        "inspection_id latitude longitude",
        [*((inspection_id, None, None) for inspection_id in "12345"), ("6", 7, 9)],
    ),
    "regeocode_all": Example(
        PLACES,
        "inspection_id longitude moved_miles",
        [
            *[
                ("1", 3, Decimal("138.34")),
                ("2", 3, Decimal("69.17")),
                ("3", 3, Decimal("69.17")),
            ],
            *((inspection_id, None, None) for inspection_id in "456"),
        ],
    ),
    "geocode_from_known_addresses": Example(
        PLACES, "inspection_id donor_id", [("4", "1"), ("5", None), ("6", None)]
    ),
    "match_misspelt_addresses": Example(
        PLACES,
        "address edits longitude",
        [(" 1 OAK", 0, 2), ("1 Oka", 2, 2), ("2 Elm", None, None)],
    ),
    "coordinate_conflicts": Example(
        PLACES,
        "longitude row_count usual_longitude miles_apart",
        [(1, 1, 2, Decimal("69.17"))],
    ),
    "geocode_coverage": Example(
        PLACES,
        "level city located_share pending_places",
        [
            *[("zipcode", "Elm", 0.5, 3), ("city", "Elm", 0.5, 3)],
            *[("state", None, 0.5, 3), ("all", None, 0.5, 3)],
        ],
    ),
    "refresh_inspections": Example(
        FEED_RUNS,
        "inspection_id address score latitude created_ymd updated_ymd",
        [("1", "2 Elm", None, 5, T1, T2), ("2", "1 Oak", None, None, T2, T2)],
    ),
    "refresh_violations": Example(FEED_RUNS, "*", [("1", "x", "-", True, 2, T1, T1)]),
    "refresh_run_summary": Example(
        FEED_RUNS,
        "*",
        [
            (T1, "inspections", "success", 1, None),
            (T1, "violations", "success", 2, None),
            (T1, "geocode", "success", 1, 1),
            (T2, "inspections", "success", 2, None),
            (T2, "violations", "failure", None, None),
            (T2, "geocode", "skipped", None, None),
            (T3, "inspections", "failure", 1, None),
            (T3, "violations", "skipped", None, None),
            (T3, "geocode", "skipped", None, None),
        ],
    ),
    "overdue_restaurants": Example(
        {
            "inspections": table(
                "inspection_id permit_number inspection_date",
                *[("1", "A", day(1)), ("2", "B", day(31, 12, 2022)), ("3", "B", None)],
                *[("4", "B", day(2, 1, 2024)), ("5", None, day(1, 1, 2020))],
            )
        },
        "permit_number days_since",
        [("B", 366)],
    ),
    "follow_up_compliance": Example(
        {
            "inspections": table(
                "inspection_id inspection_date follow_up_date score",
                *[
                    ("1", day(1), day(5), 70),
                    ("2", day(5), day(8), 75),
                    ("3", day(5), None, 60),
                ],
                *[("4", day(9), day(31, 12), None), ("5", day(9), day(1, 1, 2024), 90)],
                permit_number="A",
                follow_up_needed=True,
            )
        },
        "inspection_id next_id score_change status",
        [
            *[
                ("1", "2", 5, "on_time"),
                ("2", "4", None, "late"),
                ("3", "4", None, "no_due_date"),
            ],
            *[("4", None, None, "overdue"), ("5", None, None, "open")],
        ],
    ),
    "reported_history_audit": Example(
        {
            "inspections": table(
                "inspection_id inspection_date score last_inspection_date last_inspection_score",
                *[("1", day(1), None, day(9), 1), ("2", day(2), 80, day(1), None)],
                ("3", day(3), 70, day(2), 81),
                permit_number="A",
            )
        },
        "inspection_id slot earlier_id reported_score stored_score",
        [("3", "last", "2", 81, 80), ("3", "prior", "1", None, None)],
    ),
    "link_reissued_permits": Example(
        {
            "inspections": table(
                "inspection_id permit_number facility",
                *[
                    ("1", "C", "Inn"),
                    ("2", "B", " INN"),
                    ("3", "B", "Pub"),
                    ("4", "A", "pub"),
                ],
                *[("5", "D", ""), ("6", "E", ""), ("7", None, "Inn")],
                address="1 Oak",
                **TOWN,
            )
        },
        "*",
        [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1), ("E", "E", 1)],
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected examples concurrently and return completed futures keyed by query name."""

    def run_example(name, input_dir):
        tables, columns, _, predicate = EXAMPLES[name]
        result_df = QUERIES[name](spark.newSession(), write_inputs(input_dir, **tables))
        return collect_rows(result_df.filter(predicate), *columns.split())

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        names = (test.callspec.params["name"] for test in tests)
        return {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(outcomes, name):
    assert outcomes[name].result() == Counter(EXAMPLES[name].expected)
