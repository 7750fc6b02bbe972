"""Tests for reading bar CSV files, using synthetic valid and malformed input."""

from datetime import date

import pytest

from quotemill.functions.sql import create_small_dataframe
from quotemill.sources import bar_csv
from quotemill.sources.raw_files import fetch_files, read_raw_files


def parse_csv_lines(spark, header, lines):
    files = create_small_dataframe(
        spark,
        [("raw/a.csv", "\n".join([header, *lines]))],
        "file_name string, csv_text string",
    )
    return sorted(bar_csv.parse_lines(files).collect(), key=lambda row: row.line_no)


@pytest.mark.parametrize(
    ("header", "name", "cases"),
    [
        (
            "Close",
            "close_price",
            {" -1.5 ": -1.5, "+.5": 0.5, "2.": 2, "5E-05": 5e-05, '"7"': 7},
        ),
        (
            "Close",
            "close_price",
            dict.fromkeys(["", ".", "1e", "1d", "0x1p3", "1 2", "\t1", "٣"]),
        ),
        ("Close", "close_price", dict.fromkeys(["NaN", "-inf", "1e999"])),
        (
            "Volume",
            "volume",
            {
                "12.0": 12,
                " +1.2e3": 1200,
                "-1": -1,
                "0e999999999999": 0,
                "1200e-2": 12,
                "-0.": 0,
            },
        ),
        (
            "Volume",
            "volume",
            {
                "9223372036854775807.0": 2**63 - 1,
                "-9223372036854775808": -(2**63),
                "0" * 50 + "7": 7,
            },
        ),
        (
            "Volume",
            "volume",
            dict.fromkeys(
                ["1250.5", str(2**63), "1e-30", "1e400", "1." + "0" * 30 + "1", "x"]
            ),
        ),
        (
            "Ticker",
            "ticker",
            {
                "0700": "0700",
                "NA": "NA",
                " a ": " a ",
                '"a,""b"""': 'a,"b"',
                "": None,
                '""': None,
            },
        ),
    ],
)
def test_parses_field_values(spark, header, name, cases):
    rows = parse_csv_lines(
        spark, f"Date,{header}", [f"2024-01-02,{field}" for field in cases]
    )
    assert [(row.fault, row[name]) for row in rows] == [
        (None, value) for value in cases.values()
    ]


def test_reports_parse_errors_with_line_numbers(spark):
    lines = [
        "2024-01-02 00:00:00+09:00,1",
        "",
        '2024-01-03,"1',
        "2024-01-03",
        "2024-01-03,1,",
    ]
    rows = parse_csv_lines(
        spark, "Date,Close", [*lines, "2023-02-29,1", "0000-01-01,1"]
    )
    assert rows[0].bar_date == date(2024, 1, 2)
    expected_faults = {
        2: None,
        4: "bad_shape",
        5: "bad_shape",
        6: "bad_shape",
        7: "bad_date",
        8: "bad_date",
    }
    assert {row.line_no: row.fault for row in rows} == expected_faults


def test_columns_resolve_to_first_exact_header_match(spark):
    (row,) = parse_csv_lines(
        spark, '\N{BYTE ORDER MARK}close,"Close",Close,Date\r', ['1,2,"3",2024-01-02']
    )
    assert (row.close_price, row.open_price, row.other_names, row.other_fields) == (
        2,
        None,
        "close,Close",
        '1,"3"',
    )


def test_parses_very_long_quoted_field(spark):
    (row,) = parse_csv_lines(
        spark, "Date,Ticker", ['2024-01-02,"' + 'a,""' * 50_000 + '"']
    )
    assert row.ticker == 'a,"' * 50_000


def test_reads_folder_as_one_row_per_file(spark, tmp_path):
    lake = tmp_path / "my lake"
    texts = {
        "raw/^A=X (cópia) 5%.csv": "Date\n2024-01-02",
        "raw/old/k=v/b.csv": "b",
        "raw/empty.csv": "",
    }
    texts |= {
        "raw/NY:IB.csv": "colon",
        "raw/_B.csv": "underscore",
        "raw/.old/.INX.csv": "dot",
    }
    for name, text in (texts | {"raw/notes.txt": "n", "processed/c.csv": "c"}).items():
        (lake / name).parent.mkdir(parents=True, exist_ok=True)
        (lake / name).write_text(text, encoding="utf-8")
    (lake / "raw/latin.csv").write_bytes(b"caf\xe9")
    texts["raw/latin.csv"] = "caf\N{REPLACEMENT CHARACTER}"

    assert {
        row.file_name: row.csv_text
        for row in read_raw_files(spark, f"{lake}/raw/").collect()
    } == texts
    assert [
        row.csv_text for row in read_raw_files(spark, f"{lake}/raw/notes.txt").collect()
    ] == ["n"]
    invalid_paths = [
        "raw/absent.csv",
        "raw/old",
        "../my lake/raw/latin.csv",
        "x" * 3000,
    ]
    requested_df = create_small_dataframe(
        spark, zip([*texts, *invalid_paths]), "file_name string"
    )
    assert {
        row.file_name: row.csv_text
        for row in fetch_files(requested_df, str(lake)).collect()
    } == texts
