"""Tests for batch parsing of selected columns, using synthetic valid and malformed files."""

import pyarrow as pa
import pytest

from quotemill.functions.csv_batches import parse_doubles
from quotemill.functions.sql import create_small_dataframe
from quotemill.operators.examples import with_target
from quotemill.schema import FEATURES, INDICATORS
from quotemill.sources.bar_csv import BarFiles

VALID_NUMBERS = {
    " -1.5 ": -1.5,
    "+.5": 0.5,
    "2.": 2,
    "5E-05": 5e-05,
    "1e+3": 1000,
    "1e-999": 0,
    "0.1" + "0" * 40 + "1": 0.1,
}
INVALID_NUMBERS = [
    "",
    ".",
    "1e",
    "1d",
    "0x1p3",
    "1 2",
    "\t1",
    "٣",
    "NaN",
    "-inf",
    "Infinity",
    "1e999",
    "+-1",
    "++1",
    "1_0",
]


def test_parse_doubles_is_consistent_for_single_values_and_mixed_batches():
    cases = VALID_NUMBERS | dict.fromkeys(INVALID_NUMBERS)
    assert parse_doubles(pa.array(list(cases))).to_pylist() == list(cases.values())
    assert {text: parse_doubles(pa.array([text]))[0].as_py() for text in cases} == cases


@pytest.mark.parametrize("long_file_bytes", [BarFiles.long_file_bytes, 200])
def test_parsing_selected_columns_matches_full_parse(
    spark, monkeypatch, long_file_bytes
):
    monkeypatch.setattr(BarFiles, "long_file_bytes", long_file_bytes)
    lines = [
        f'{field},"x,y",2024-01-02,{field},{field},3'
        for field in (*VALID_NUMBERS, *INVALID_NUMBERS, '"7"', '""')
    ]
    malformed_lines = [
        "",
        '1,",2024-01-03,1,1,1',
        "1,,2024-01-03,1,1",
        "1,,2024-01-03,1,1,1,",
        "1,,2023-02-29,1,1,1",
    ]
    texts = {
        "odd": "\r\n".join(
            ['﻿RSI,Note,"Date",Close,Volume,Close', *malformed_lines, *lines]
        ),
        "plain": "Date,Close\n2024-01-03 00:00:00+09:00,2\n2024-01-02,1\n",
        "dateless": "Close\n1\n",
        "empty": "",
    }
    files = BarFiles(
        create_small_dataframe(
            spark, texts.items(), "file_name string, csv_text string"
        ),
        INDICATORS,
    )
    actual = files.apply(with_target, FEATURES)
    expected = files.apply(with_target).select(actual.columns).collect()
    assert len(expected) == len(lines) + 2
    assert sorted(map(repr, actual.collect())) == sorted(map(repr, expected))
