from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from platewatch.functions import parsing
from platewatch.functions.geo import miles_apart
from platewatch.functions.json_text import parse_json_strict
from platewatch.functions.text import address_query, declared_fields
from platewatch.functions.times import (
    in_window,
    format_short_date,
    timestamp_ntz_literal,
    window_days,
)
from tests.helpers import frame

DAY = datetime(2024, 2, 3)
VALID_TIMESTAMPS = {
    "2024-02-03": DAY,
    "\t2/3/2024\n": DAY,
    "02/03/2024 7:05": DAY.replace(hour=7, minute=5),
    "2024-02-03T7:05": DAY.replace(hour=7, minute=5),
    "2024-02-03 23:59:58.123456": DAY.replace(
        hour=23, minute=59, second=58, microsecond=123456
    ),
    "2024-02-03T23:00:00-05:00": DAY.replace(hour=23),
    "2024-02-03T12:00+12:00": DAY.replace(hour=12),
    "2/3/2024T1:00Z": DAY.replace(hour=1),
    "2/3/2024 12:30 AM": DAY.replace(minute=30),
    "2/3/2024 12:30 PM": DAY.replace(hour=12, minute=30),
    " 12/3/2024 01:00:00.5 PM": datetime(2024, 12, 3, 13, 0, 0, 500000),
    "2024-02-29": datetime(2024, 2, 29),
}
INVALID_TIMESTAMPS = [
    *("", " ", "2021", "2024-2-3", "2/3/24", "2023-02-29", "13/1/2024", "0000-01-01"),
    *(
        "2024-02-03T",
        "2024-02-03 junk",
        "2024-02-03  1:00",
        "2024-02-03 24:00",
        "2024-02-03 1:60",
    ),
    *(
        "2024-02-03 0:30 AM",
        "2024-02-03 13:00 PM",
        "2024-02-03 1:00 pm",
        "2024-02-03 1:00 PMZ",
    ),
    *(
        "2024-02-03 1:00:00.1234567",
        "\xa02024-02-03",
        "٢٠٢٤-02-03",
        "x\n2024-02-03",
        None,
    ),
]


def assert_parses(spark, parser, expected):
    df = frame(spark, [(text,) for text in expected], "text string")
    assert dict(df.select("text", parser(F.col("text"))).collect()) == expected


def test_parse_timestamp(spark):
    assert_parses(
        spark,
        parsing.parse_timestamp,
        VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS),
    )


def test_parse_date_validates_and_drops_time_component(spark):
    dates = {text: timestamp.date() for text, timestamp in VALID_TIMESTAMPS.items()}
    assert_parses(spark, parsing.parse_date, dates | dict.fromkeys(INVALID_TIMESTAMPS))


def test_parse_int(spark):
    valid = {
        " 95 ": 95,
        "095": 95,
        "+7": 7,
        "\v-2147483648\f": -(2**31),
        "0" * 20 + "1": 1,
    }
    invalid = ["", "P", "95.0", "9 5", "2147483648", "1e2", "٩", "\xa095", "+", None]
    assert_parses(spark, parsing.parse_int, valid | dict.fromkeys(invalid))


def test_parse_boolean(spark):
    expected = dict.fromkeys(["1", "ON", "t", "Tru", " yES\t", "Y"], True)
    expected |= dict.fromkeys(["0", "of", "Off", "FA", "n", "no "], False)
    expected |= dict.fromkeys(["", "o", "maybe", "truest", "10", "yeſ", None])
    assert_parses(spark, parsing.parse_boolean, expected)


def test_only_strictly_valid_json_is_parsed(spark):
    # Synthetic, deliberately malformed JSON.
    invalid = [
        "",
        "{",
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": [tru]}',
        "[{}]",
    ]
    invalid += [
        "{} {}",
        "{},{}",
        "{}}",
        '{}],"x":[{}',
        '{}]},"body":{"x":[{}',
        '{"a": "\t"}',
        None,
    ]
    valid = {
        ' {"a": "\\u00e9"}\n': {"a": "é"},
        '{"a": {"b": [1, true]}}': {"a": '{"b":[1,true]}'},
    }
    expected = valid | dict.fromkeys(invalid)
    assert_parses(
        spark, lambda text: parse_json_strict(text, "map<string,string>"), expected
    )


@pytest.mark.parametrize(
    "positions, miles",
    [
        ((0, 0, 0, 1), Decimal("69.17")),
        ((0, 179.5, 0, -179.5), Decimal("69.17")),
        ((0, 0, 0, 180), Decimal("12450.79")),
        ((90, 10, 90, -100), Decimal("0.00")),
        ((0, 0, None, 1), None),
    ],
)
def test_distances(spark, positions, miles):
    assert (
        spark.range(1).select(miles_apart(*map(F.lit, positions))).first()[0] == miles
    )


def test_address_query(spark):
    addresses = [
        ("\xa0 12  Oak\tAve \u3000", "East Hill", "XQ", " 01 234\n"),
        ("1 A St", None, "", ""),
    ]
    df = frame(
        spark, addresses, "address string, city string, state string, zipcode string"
    )
    queries = [row[0] for row in df.select(address_query()).collect()]
    assert queries == ["12++Oak\tAve+East+Hill+XQ+01 234", None]


def test_header_names_are_not_trimmed(spark):
    assert_parses(spark, declared_fields, {'["a", "b"]': ["a", " b"], None: None})


def test_window_spans_21_days_before_to_one_day_after_run(spark):
    run_time = datetime(2021, 2, 14, 23, 59)
    boundaries = [
        date(2021, 1, 23),
        date(2021, 1, 24),
        date(2021, 2, 15),
        date(2021, 2, 16),
        None,
    ]
    df = frame(spark, [(day,) for day in boundaries], "day date")
    in_window_df = df.filter(
        in_window(F.col("day"), timestamp_ntz_literal(run_time))
    ).select(format_short_date(F.col("day")))
    assert [row[0] for row in in_window_df.collect()] == ["01/24/21", "02/15/21"]
    assert window_days(run_time.date())[::22] == boundaries[1:3]
