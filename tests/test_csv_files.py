import gzip
from itertools import product

import pytest

from platewatch.queries.coordinates import geocode_export
from platewatch.schemas import INSPECTIONS, VIOLATIONS
from platewatch.sources.csv_files import read_geocodes, read_history, write_history
from tests.helpers import frame, collect_rows, settings

HEADER = ",".join(INSPECTIONS.raw.names)
EMPTY_TRAILING_FIELDS = "," * 21


@pytest.mark.parametrize("kind", [INSPECTIONS, VIOLATIONS], ids=lambda kind: kind.name)
def test_special_characters_round_trip(spark, tmp_path, kind):
    chars = ["", '"', ",", "\\", "\n", "\r", " ", "\t", "#", "\0", "\ufeff", "a", "🍜"]
    values = [
        None,
        *sorted({"".join(combo) for combo in product(chars, repeat=3)}),
        "x" * 50_000,
    ]
    first_col, second_col, *_, last_col = kind.raw.names
    rows = [
        {first_col: value, second_col: value, last_col: value, "source_file": name}
        for value, name in zip(values, ["a b/c=%20*.csv", "007", ""] * len(values))
    ]
    history = frame(spark, rows, kind.history)
    write_history(history, kind, str(tmp_path / "exports"))
    assert collect_rows(
        read_history(spark, kind, str(tmp_path / "exports"))
    ) == collect_rows(history)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_reads_single_file_exports(spark, tmp_path, line_end):
    (tmp_path / "q1 +%.csv").write_bytes(
        line_end.join([HEADER, f'1,""{EMPTY_TRAILING_FIELDS}', ""]).encode()
    )
    history = read_history(spark, INSPECTIONS, str(tmp_path), line_end)
    columns = ["inspection_id", "facility", "lat_long", "source_file"]
    assert list(collect_rows(history, *columns)) == [("1", "", None, "q1 +%.csv")]


@pytest.mark.parametrize(
    "text",
    [
        f"{HEADER}\n1,too few\n",
        f"{HEADER}\n1,too many{EMPTY_TRAILING_FIELDS},\n",
        f'{HEADER}\n1,"never closed{EMPTY_TRAILING_FIELDS}\n',
        f'{HEADER}\n1,"stray " quote"{EMPTY_TRAILING_FIELDS}\n',
        f"{HEADER.replace('city', 'town')}\n1,x{EMPTY_TRAILING_FIELDS}\n",
    ],
    ids=["short", "long", "open quote", "stray quote", "wrong header"],
)
def test_malformed_export_raises(spark, tmp_path, text):
    (tmp_path / "export.csv").write_text(text)
    with pytest.raises(Exception, match="export.csv"):
        read_history(spark, INSPECTIONS, str(tmp_path)).collect()


def test_exports_are_written_as_gzipped_csv(spark, tmp_path):
    rows = [
        {"inspection_id": str(n), "facility": "Cafe", "source_file": "q1"}
        for n in range(5000)
    ]
    history = frame(spark, rows, INSPECTIONS.history).coalesce(1)
    write_history(history, INSPECTIONS, str(tmp_path / "exports"))
    (file,) = tmp_path.glob("exports/*/part-*")
    text = gzip.decompress(file.read_bytes()).decode()
    assert text.splitlines() == [
        HEADER,
        *(f"{n},Cafe{EMPTY_TRAILING_FIELDS}" for n in range(5000)),
    ]
    assert file.stat().st_size < len(text) / 4


def test_existing_directory_is_not_overwritten(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_history(frame(spark, [], INSPECTIONS.history), INSPECTIONS, str(tmp_path))


def test_geocode_export_is_globally_sorted_by_permit(spark, odd_dir):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        files = sorted(geocode_export(spark, odd_dir).inputFiles())
    permits = [
        row.permit_number
        for file in files
        for row in read_geocodes(spark, file).collect()
    ]
    assert len(files) > 1 and permits[-1] is None
    assert permits == sorted(permits, key=lambda permit: (permit is None, permit))
