"""Test CSV reading against Python's csv module. The malformed text is synthetic."""

import csv
import io
import random
from pathlib import Path

import pytest

from tendermill.errors import DataQualityError, MissingColumnsError
from tendermill.plans.queries import validate_file_headers
from tendermill.schema import CLEANED_HEADER
from tendermill.sources import csv_records
from tendermill.sources.archive import unpack_archive
from tendermill.sources.csv_files import read_csv, write_csv
from tendermill.sources.csv_records import read_records
from tendermill.sources.dataset import CLEANED_ARCHIVE, EXPORT_ARCHIVE
from tendermill.sources.delivery import Delivery
from tests.comparing import assert_same_rows
from tests.rows import collect_sorted_values, frame, write_dataset

HEADER = {"a": "A", "b": "B", "c": "C"}
FIELD_FRAGMENTS = [
    "x",
    "yz",
    "ñ",
    "😀",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\n\n",
    "\\",
    "#",
    "'",
    "\t",
    '",',
    ',"',
]


@pytest.fixture
def small_blocks(session_with):
    return session_with(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )


@pytest.fixture(params=["spark", "small_blocks"], ids=["whole", "split"])
def reader(request):
    return request.getfixturevalue(request.param)


def generate_random_records(
    seed: int, count: int, widths=(3,), pieces=FIELD_FRAGMENTS
) -> list[list[str]]:
    rng = random.Random(seed)
    return [
        [
            "".join(rng.choices(pieces, k=rng.randrange(6)))
            for _ in range(rng.choice(widths))
        ]
        for _ in range(count)
    ]


def to_csv(records: list[list[str]], line_terminator: str = "\n", **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, **dialect).writerows(records)
    return buffer.getvalue()


def delivered(spark, directory: Path, csv_texts: list[str]) -> Delivery:
    for index, text in enumerate(csv_texts):
        (directory / f"file [{index}].csv").write_bytes(text.encode())
    return Delivery.read(spark, [str(directory)], HEADER)


def test_records_with_varying_field_counts_round_trip(reader, tmp_path):
    records = generate_random_records(seed=1, count=600, widths=(3, 3, 3, 1, 2, 4))
    rows = [["A", "B", "C"], *records]
    csv_texts = [
        to_csv(rows),
        "\ufeff" + to_csv(rows, quoting=csv.QUOTE_ALL).removesuffix("\n"),
    ]
    actual_df = delivered(reader, tmp_path, csv_texts).records.select("fields")
    assert_same_rows(actual_df, [(record,) for record in records * 2])


def test_parses_ragged_records_across_buffer_boundaries(spark, tmp_path):
    records = [
        [field * 60 for field in record]
        for record in generate_random_records(2, 6000, (2, 4))
    ]
    text = to_csv([["A", "B", "C"], *records])
    assert len(text) > 3 * 2**20
    actual_df = delivered(spark, tmp_path, [text]).records.select("fields")
    assert_same_rows(actual_df, [(record,) for record in records])


@pytest.mark.parametrize("summary_bytes", [5, 5000])
def test_records_spanning_blocks_are_not_split(
    small_blocks, tmp_path, monkeypatch, summary_bytes
):
    monkeypatch.setattr(csv_records, "_SUMMARY_BYTES", summary_bytes)
    long_record = ["x", "line without quotes\n" * 150, "y"]
    records = [
        *generate_random_records(3, 100),
        long_record,
        *[["x", "y", "z"]] * 300,
        long_record,
    ]
    (tmp_path / "large.csv").write_bytes(to_csv([long_record, *records]).encode())
    result = read_records(small_blocks, [str(tmp_path)])
    assert collect_sorted_values(result.headers, "header") == [
        to_csv([long_record])[:-1]
    ]
    assert collect_sorted_values(result.records, "record_text") == sorted(
        to_csv([row])[:-1] for row in records
    )


def test_quote_state_resets_between_files_in_same_task(small_blocks, tmp_path):
    for name in "abc":
        (tmp_path / f"{name}.csv").write_text(f'{name}\n"open\n{name}\n')
    result = read_records(small_blocks, [str(tmp_path)])
    assert collect_sorted_values(result.headers, "header") == list("abc")
    assert collect_sorted_values(result.records, "record_text") == [
        f'"open\n{name}\n' for name in "abc"
    ]


def test_reads_large_and_small_files_once_when_block_size_changes(
    small_blocks, tmp_path
):
    csv_texts = ["A,B,C\n1,2,3\n", "C,B,A\n" + '6,"5\n5",4\n' * 500]
    delivery = delivered(small_blocks, tmp_path, csv_texts)
    small_blocks.conf.set("spark.sql.files.maxPartitionBytes", "333")
    assert collect_sorted_values(delivery.rows(), "a") == ["1"] + ["4"] * 500


def test_mixed_line_endings_match_python_csv_module(reader, tmp_path):
    rng = random.Random(5)
    records = generate_random_records(
        5, 400, pieces=[*FIELD_FRAGMENTS, "\r", "\r\n", "\0", "\uffff"]
    )
    line_endings = ["\n", "\r", "\r\n", "\n\r\n"]
    mixed_lines = [
        to_csv([row], rng.choice(line_endings), quoting=csv.QUOTE_ALL)
        for row in records
    ]
    csv_texts = [
        "A,B,C\r\n1,2,3\n4,5,6\n7,8,9\r\n",
        "A,B,C\r1,2,3\r4,5,6\r",
        'A,B,C\r\n1,"x\r\ny",3\r\n',
        "A,B,C\n1,2,3\r\n4,5,6\n",
        'A,B,C,"ODD\nHEADER"\n1,2,3',
        "A,B,C\n" + "".join(mixed_lines),
    ]
    parsed = (list(csv.reader(io.StringIO(text, newline="")))[1:] for text in csv_texts)
    expected = [(row,) for rows in parsed for row in rows if row]
    assert_same_rows(
        delivered(reader, tmp_path, csv_texts).records.select("fields"), expected
    )


def test_handles_crlf_blank_lines_and_unescaped_quotes(reader, tmp_path):
    text = 'A,B,C\r\n1,12" pipe,x\r\n\r\n2,"p,q","y"\r\n3,4\r\n'
    actual_df = delivered(reader, tmp_path, [text]).rows().select(*HEADER)
    assert_same_rows(
        actual_df, [("1", '12" pipe', "x"), ("2", "p,q", "y"), ("3", "4", None)]
    )


def test_parses_multiline_header(spark, tmp_path):
    delivery = delivered(spark, tmp_path, ['A,"LONG\nNAME",B,C\n1,2,3,4\n'])
    assert delivery.extra_names() == ["LONG\nNAME"]
    assert_same_rows(delivery.rows().select(*HEADER), [("1", "3", "4")])


def test_treats_empty_first_line_as_header(spark, tmp_path):
    delivery = delivered(spark, tmp_path, ["\nA,B,C\n1,2,3\n"])
    assert (
        collect_sorted_values(delivery.rows(), "refusal_reason")
        == ["Missing required columns"] * 2
    )


def test_reports_rejection_reasons(spark, tmp_path):
    csv_texts = ["A,B,C,A\n1,NA,3,9\n1,2,3,4,\n", "A,b\n7,8\n"]
    delivery = delivered(spark, tmp_path, csv_texts)
    assert collect_sorted_values(delivery.refused_files(), "missing_columns") == [
        "B, C"
    ]
    assert_same_rows(
        delivery.rows().select("a", "b", "refusal_reason"),
        [
            ("1", None, None),
            ("1", "2", "Surplus fields"),
            ("7", None, "Missing required columns"),
        ],
    )


def test_unclosed_quote_raises_when_record_exceeds_size_limit(
    reader, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 2000)
    (tmp_path / "broken.csv").write_text('A,B,C\n1,"oops,3\n' + "4,5,6\n" * 1000)
    with pytest.raises(DataQualityError, match="never closed in .*broken.csv"):
        read_records(reader, [str(tmp_path)])


def test_written_files_round_trip(spark, tmp_path):
    records = generate_random_records(
        seed=4, count=2000, pieces=[*FIELD_FRAGMENTS, "\r", "\r\n"]
    )
    rows = [tuple(field or None for field in record) for record in records]
    write_csv(
        spark.createDataFrame(rows, "a string, b string, c string"),
        str(tmp_path),
        HEADER,
    )
    assert_same_rows(read_csv(spark, str(tmp_path), HEADER), rows)
    assert_same_rows(
        Delivery.read(spark, [str(tmp_path)], HEADER).rows().select(*HEADER), rows
    )


def test_unpack_archive_restores_ordered_file_or_parts_with_headers(spark):
    lines = ["A,B,C", *(f"{index},x,y" for index in range(99))]
    records = [(5, 10 * index + 3, line) for index, line in enumerate(lines)]
    archive_df = frame(spark, EXPORT_ARCHIVE, records[::-1])

    (restored_file,) = Path(unpack_archive(archive_df).removeprefix("file:")).rglob(
        "*.txt"
    )
    assert restored_file.read_text().splitlines() == lines

    parts_dir = Path(
        unpack_archive(archive_df, records_per_part=25).removeprefix("file:")
    )
    parts = [part.read_text().splitlines() for part in parts_dir.rglob("*.txt")]
    assert [part[0] for part in parts] == lines[:1] * 4
    assert sorted(line for part in parts for line in part[1:]) == sorted(lines[1:])


def test_strict_header_validation_reports_missing_columns(spark, awkward_dir):
    error_pattern = "missing required columns: CODIGO_PROCESO, .*URL"
    with pytest.raises(MissingColumnsError, match=error_pattern):
        validate_file_headers(spark, awkward_dir, strict=True)


def test_strict_header_validation_covers_export_and_cleaned_layers(spark, tmp_path):
    def make_header_without(missing_column: str) -> list[tuple]:
        return [
            (
                1,
                0,
                ",".join(
                    name for name in CLEANED_HEADER.values() if name != missing_column
                ),
            )
        ]

    archives = {
        EXPORT_ARCHIVE: make_header_without("URL"),
        CLEANED_ARCHIVE: make_header_without("QUARTER"),
    }
    with pytest.raises(MissingColumnsError, match="columns: URL, QUARTER"):
        validate_file_headers(spark, write_dataset(tmp_path, archives), strict=True)
