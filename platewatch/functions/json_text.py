"""Strict JSON parsing and type-checked extraction of scalar values."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewatch.schemas import DEGREES, DOUBLE, INT

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_OPENING, _CLOSING, _NUMBER_MARK = (uuid.uuid4().hex for _ in range(3))

_INTEGER_PATTERN = r"-?(?:0|[1-9]\d*)"
_NUMBER_PATTERN = rf"{_INTEGER_PATTERN}(?:\.\d+)?(?:[eE][+-]?\d+)?"
# Matches from the end of the previous match to the next numeric value, skipping string literals.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'
)


def parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse ``text`` as the given DDL type; null unless it is exactly one such JSON value.

    ``from_json`` alone ignores trailing content and returns partial results for malformed input.
    The text is therefore wrapped between two random sentinel keys, and is accepted only if both
    keys are parsed, with one value between them and no error.
    """
    wrapped = F.concat(
        F.lit(f'{{"body":{{"{_OPENING}":['), text, F.lit(f'],"{_CLOSING}":[]}}}}')
    )
    parsed = F.from_json(
        wrapped,
        f"body map<string,array<{data_type}>>, error string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(result: Column) -> Column:
        values = F.get(F.map_values(result["body"]), 0)
        has_sentinels = F.map_keys(result["body"]) == F.array(
            F.lit(_OPENING), F.lit(_CLOSING)
        )
        return F.when(
            result["error"].isNull() & has_sentinels & (F.size(values) == 1),
            F.get(values, 0),
        )

    # The single-element array lets unwrap reference the result several times without reparsing.
    return F.get(F.transform(F.array(parsed), unwrap), 0)


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(
        F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")
    )


def mark_numbers(text: Column) -> Column:
    """Replace each number in a JSON array or object with a marker-prefixed string.

    ``from_json`` would normalize ``95.50`` to ``95.5`` and ``1e2`` to ``100.0``, but leaves strings
    unchanged. Valid JSON stays valid, and invalid JSON stays invalid.
    """
    return F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARK}$2"')


def unmark_numbers(value: Column) -> Column:
    """Restore the original number literals in a value read as text after ``mark_numbers``."""
    restored = F.regexp_replace(value, f'"?{_NUMBER_MARK}([^"]*)"?', "$1")
    return F.when(value.contains(_NUMBER_MARK), restored).otherwise(value)


def parse_json_coordinate(value: Column) -> Column:
    """Parse a value marked by ``mark_numbers`` as a coordinate, rounded half up; otherwise null."""
    number = F.when(
        value.startswith(_NUMBER_MARK), F.substring_index(value, _NUMBER_MARK, -1)
    )
    # Rounding a decimal takes time proportional to its exponent, which can be huge in a response.
    is_near_zero = F.abs(number.try_cast(DOUBLE)) < 1e-9
    return F.when(is_near_zero, F.lit(0).cast(DEGREES)).otherwise(
        number.try_cast(DEGREES)
    )


def number_in(text: Column) -> Column:
    """Parse ``text`` as a double; null unless it is a valid JSON number."""
    return F.when(text.rlike(rf"\A{_NUMBER_PATTERN}\z"), text.try_cast(DOUBLE))


def integer_in(text: Column) -> Column:
    """Parse ``text`` as a 32-bit JSON integer with no fraction or exponent; otherwise null."""
    return F.when(text.rlike(rf"\A{_INTEGER_PATTERN}\z"), text.try_cast(INT))
