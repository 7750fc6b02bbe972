"""End-to-end tests that run the batch jobs through the CLI on files on disk, including reruns."""

import csv
import random
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

from quotemill.cli import main
from quotemill.forests.registry import ModelRegistry
from quotemill.plans.archive import FeatureTable, HistoryTable, PredictionArchive
from quotemill.schema import COLUMN_TYPES, CSV_HEADERS, FEATURES, INDICATORS, OHLCV
from quotemill.sources.bar_csv import BarFiles
from quotemill.sources.objects import sanitize_object_name
from quotemill.sources.series_folder import SeriesFolder
from tests import odd_lake
from tests.helpers import (
    SPECIAL_FILE_NAMES,
    assert_same_rows,
    day,
    write_edge_case_files,
    make_bars,
    read_file_texts,
)

RUN_TIME_ARG = "--run-time=2025-03-20T03:04:05"
TINY_FOREST_ARGS = ("--trees=2", "--max-depth=3")
INDICATOR_HEADERS = [CSV_HEADERS[name] for name in INDICATORS]


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_command(*args):
        report_path = tmp_path_factory.mktemp("report") / "rows"
        main([*map(str, args), f"--report={report_path}"])
        return spark.read.parquet(str(report_path)).collect()

    return run_command


@pytest.fixture
def lake(tmp_path):
    """Create a raw folder with three synthetic CSV files: standard, with extra columns, and without Volume."""
    base_csv = odd_lake.csv_text(
        odd_lake.generate_random_walk(random.Random(3), 80, dirt=0), "AAA"
    )
    header, *lines = base_csv.splitlines()
    csv_with_notes = "\n".join(
        [f"{header},Note,RSI", *(f'{line},"a, ""b""",-5' for line in reversed(lines))]
    )
    (tmp_path / "raw").mkdir()
    for name, text in {
        "plain": base_csv,
        "noted": csv_with_notes,
        "thin": base_csv.replace("Volume", "Trades"),
    }.items():
        (tmp_path / f"raw/{name}.csv").write_text(text)
    return tmp_path


def read_output_csv(root, stem):
    (text,) = read_file_texts(root / f"processed/{stem}_output", "*.csv").values()
    assert (root / f"processed/{stem}_output/_SUCCESS").exists()
    return list(csv.reader(text.splitlines()))


def write_file_list(folder, *names):
    pq.write_table(
        odd_lake.to_arrow_table("training_list", list(enumerate(names))),
        folder / "list.parquet",
    )
    return folder / "list.parquet"


def test_download_writes_files_with_exact_names(run, odd_dir, tmp_path):
    tickers = ("dirty", "FUND", "NOPE", "../UP")
    args = (
        "download",
        f"{odd_dir}/daily_bars.parquet",
        tmp_path / "lake",
        *tickers,
        RUN_TIME_ARG,
    )
    assert {row.ticker for row in run(*args) if row.status == "not_found"} == {"NOPE"}
    downloaded = read_file_texts(tmp_path)
    assert len(downloaded) == 3 and all(
        name.startswith("lake/raw/") for name in downloaded
    )

    header, *lines = downloaded["lake/raw/dirty_20250320-030405.csv"].splitlines()
    assert header == odd_lake.HEADER and len(lines) == 200 and lines == sorted(lines)
    assert all(line.count(",") == 8 and line.endswith(",dirty") for line in lines)
    assert not any("NaN" in line or "Inf" in line for line in lines)
    fund_lines = downloaded["lake/raw/FUND_20250320-030405.csv"].splitlines()
    assert fund_lines[0].endswith("Stock Splits,Capital Gains,Ticker") and {
        line.count(",") for line in fund_lines
    } == {9}

    run(*args)
    assert read_file_texts(tmp_path) == downloaded


def test_feature_files_are_sorted_and_keep_unknown_columns(run, lake):
    assert [row.rows for row in run("features", lake / "raw", lake, RUN_TIME_ARG)] == [
        80
    ] * 3
    header, *rows = read_output_csv(lake, "noted")
    lineage = ["DataTransformacao", "Fonte", "Source_Line"]
    assert header == [*odd_lake.HEADER.split(","), "Note", *INDICATOR_HEADERS, *lineage]
    assert rows == sorted(rows) and {row[9] for row in rows} == {'a, "b"'}
    assert rows[0][-3:] == ["2025-03-20 03:04:05", "TechnicalIndicators", "81"]
    assert [row[10:-1] for row in rows] == [
        row[9:-1] for row in read_output_csv(lake, "plain")[1:]
    ]


def test_predict_rerun_overwrites_only_output_of_given_file(run, odd_dir, lake):
    report = run("predict", lake / "raw", odd_dir, lake)
    expected = {
        "raw/plain.csv": (79, ""),
        "raw/noted.csv": (79, ""),
        "raw/thin.csv": (0, "Volume"),
    }
    assert {
        row.file_name: (row.rows, row.missing_features) for row in report
    } == expected
    other_output = read_output_csv(lake, "noted")
    assert other_output[0][-5:-1] == [
        "Predicted_Next_Day_Price",
        "Prediction_Date",
        "DataTransformacao",
        "Fonte",
    ]

    (lake / "raw/plain.csv").write_text("")
    run("predict", lake / "raw/plain.csv", odd_dir, lake)
    assert (
        len(read_output_csv(lake, "plain")) == 1
        and read_output_csv(lake, "noted") == other_output
    )


@pytest.mark.parametrize(
    ("command", "count", "rows"),
    [("audit", "accepted", 80), ("features", "rows", 80), ("predict", "rows", 79)],
)
def test_every_file_in_folder_is_processed_or_reported(
    run, odd_dir, lake, command, count, rows
):
    write_edge_case_files(lake / "raw", (lake / "raw/plain.csv").read_text())
    model_args = [odd_dir] if command == "predict" else []
    report = {
        row.file_name: row
        for row in run(command, lake / "raw", *model_args, lake / "out")
    }
    assert len(report) == 8 and [
        name for name, row in report.items() if row.read_error
    ] == ["raw/loop.csv"]
    assert [
        report[f"raw/{name}"][count]
        for name in (*SPECIAL_FILE_NAMES, "empty.csv", "loop.csv")
    ] == [rows] * 3 + [0, 0]


def test_job_passes_through_columns_it_does_not_compute(run, odd_dir, lake):
    run("predict", lake / "raw/noted.csv", odd_dir, lake, RUN_TIME_ARG)
    (scored_path,) = lake.glob("processed/noted_output/*.csv")
    (lake / "A.CSV").write_text(scored_path.read_text())
    run("features", lake / "A.CSV", lake / "again")
    outputs = (read_output_csv(lake, "noted"), read_output_csv(lake / "again", "A.CSV"))
    before, after = ({name: values for name, *values in zip(*rows)} for rows in outputs)
    assert after.keys() == before.keys() | {"Source_Line_2"} and set(
        after["Fonte"]
    ) == {"TechnicalIndicators"}
    for name in ("Note", "Predicted_Next_Day_Price", "Prediction_Date", "Source_Line"):
        assert after[name] == before[name]


def test_scores_given_files_with_pickled_model(run, lake):
    def predict(features):
        return (features["Close"] + 1).filter(features["Volume"] % 2 == 0)

    model = SimpleNamespace(
        predict=predict, feature_names_in_=[CSV_HEADERS[name] for name in FEATURES]
    )
    (lake / "model.pickle").write_bytes(cloudpickle.dumps(model))
    (lake / ".bars.TXT").write_text((lake / "raw/plain.csv").read_text())
    paths = [lake / name for name in (".bars.TXT", "absent.csv", "raw/thin.csv")]
    scored, missing, no_volume = sorted(
        run("predict-with", lake / "model.pickle", lake / "out", *paths)
    )
    assert (missing.read_error, no_volume.missing_features, scored.complete_rows) == (
        "not_found",
        "Volume",
        79,
    )
    _, *rows = read_output_csv(
        lake / "out",
        sanitize_object_name(f"{scored.file_name}_output").removesuffix("_output"),
    )
    assert 0 < len(rows) == scored.rows < 79 and all(
        float(row[-5]) == float(row[4]) + 1 for row in rows
    )


def test_rejects_invalid_arguments_before_writing(run, odd_dir, lake):
    before = read_file_texts(lake)
    for args in [
        ("features", lake / "raw"),
        ("features", lake / "absent", lake),
        ("features", lake / "raw", ""),
        ("features", lake / "raw", lake / "raw/out"),
        ("predict", lake / "raw", lake / "no-models", lake),
        ("query", "no_such_query", odd_dir),
    ]:
        with pytest.raises(SystemExit, match="2"):
            run(*args)
    assert read_file_texts(lake) == before


def test_forecast_pipeline_is_idempotent(run, odd_dir, tmp_path):
    inputs = (f"{odd_dir}/download_requests.parquet", f"{odd_dir}/daily_bars.parquet")
    args = ("forecast", *inputs, odd_dir, tmp_path, RUN_TIME_ARG)
    report = run(*args)
    files = read_file_texts(tmp_path, "*.csv")
    downloaded = {row.file_name for row in report if row.file_name}
    assert len(files) == len(downloaded) + sum(
        "temp" not in name for name in downloaded
    )
    run(*args)
    assert read_file_texts(tmp_path, "*.csv") == files


def test_training_uses_available_features_and_writes_reports(spark, run, lake):
    list_path = write_file_list(lake, "raw/thin.csv", "raw/absent.csv", "raw/thin.csv")
    metrics = run("train", list_path, lake, lake / "models", *TINY_FOREST_ARGS)
    assert {row.split: row.examples for row in metrics} == {"train": 124, "test": 32}
    (model,) = ModelRegistry(spark, f"{lake}/models").stored()
    assert len(model.features) == 22 and "volume" not in model.features

    def read_report(name):
        return pq.read_table(
            lake / f"models/reports/{model.model_id}/{name}"
        ).to_pylist()

    assert read_report("unread_entries") == [
        {"file_name": "raw/absent.csv", "entry_id": 1, "reason": "not_found"}
    ]
    assert len(read_report("importances")) == 10
    assert [
        row["actual"] - row["predicted"] - row["residual"]
        for row in read_report("residuals")
    ] == [0] * 32
    assert sorted(row["test_index"] for row in read_report("residuals")) == sorted(
        [*range(16)] * 2
    )
    expected = [
        row | {"last_error": abs(row["residual"])}
        for row in read_report("residuals")
        if row["test_index"] == 15
    ]
    assert sorted(read_report("last_errors"), key=str) == sorted(expected, key=str)


def test_training_reuses_feature_files_without_recomputing(spark, run, lake):
    run("features", lake / "raw", lake / "features")
    list_path = write_file_list(lake, "raw/plain.csv", "raw/noted.csv")
    rebuilt = run("train", list_path, lake, lake / "rebuilt", *TINY_FOREST_ARGS)
    before = read_file_texts(lake / "features", "*.csv")
    reused = run(
        "train-features",
        list_path,
        lake / "features",
        lake / "models",
        *TINY_FOREST_ARGS,
    )
    for name in ("examples", "mean_target", "naive_mae"):
        assert [row[name] for row in sorted(reused)] == pytest.approx(
            [row[name] for row in sorted(rebuilt)]
        )
    assert read_file_texts(
        lake / "features", "*.csv"
    ) == before and not read_file_texts(lake / "models", "*.csv")

    lines = [f"{day(index)},{1 + index % 2},{50 * (index % 2)}" for index in range(41)]
    (lake / "features/by hand.txt").write_text("\n".join(["Date,Close,RSI", *lines]))
    list_path = write_file_list(lake, "by hand.txt", "absent.csv")
    metrics = run(
        "train-features",
        list_path,
        lake / "features",
        lake / "models",
        "--pooled-split",
        *TINY_FOREST_ARGS,
    )
    assert {row.split: (row.examples, row.mae) for row in metrics} == {
        "train": (32, 0),
        "test": (8, 0),
    }
    assert ModelRegistry(spark, f"{lake}/models").newest().features == [
        "close_price",
        "rsi",
    ]
    assert pq.read_table(lake / "models/reports/2/unread_entries")[
        "file_name"
    ].to_pylist() == ["absent.csv"]


def test_bootstrap_trains_only_once(spark, run, lake):
    args = (
        "bootstrap",
        write_file_list(lake, "raw/plain.csv"),
        lake,
        lake / "models",
        lake,
        *TINY_FOREST_ARGS,
    )
    assert sorted(run(*args)) == sorted(run(*args))
    assert len(ModelRegistry(spark, f"{lake}/models").stored()) == 1
    assert (
        len(read_output_csv(lake / "features", "plain")) == 81
        and len(read_output_csv(lake, "noted")) == 80
    )


def test_audit_quarantines_rejected_lines_verbatim(run, tmp_path):
    (tmp_path / "a.csv").write_text("Date,Close\n2024-01-02,1\n\nsoon,2\n2024-01-03\n")
    run("audit", tmp_path / "a.csv", tmp_path / "quarantine")
    rejected = [
        tuple(row.values())
        for row in pq.read_table(tmp_path / "quarantine").to_pylist()
    ]
    assert rejected == [
        ("raw/a.csv", 4, "bad_date", "soon,2"),
        ("raw/a.csv", 5, "bad_shape", "2024-01-03"),
    ]


def test_history_upsert_is_idempotent(spark, run, odd_dir, tmp_path):
    assert [
        row.outcome
        for row in run("upsert-history", f"{odd_dir}/raw_files.parquet", tmp_path)
    ] == ["inserted"]
    before = HistoryTable(spark, str(tmp_path)).read()
    assert run("upsert-history", f"{odd_dir}/raw_files.parquet", tmp_path) == []
    assert_same_rows(HistoryTable(spark, str(tmp_path)).read(), before)


def test_corrected_bar_refreshes_only_affected_rows(spark, tmp_path):
    table = FeatureTable(spark, str(tmp_path))
    bars = [(n, n + 1, n - 1, n, 1) for n in range(200)]
    assert table.refresh(make_bars(spark, A=bars, B=bars)).count() == 400
    corrected = make_bars(spark, A=[*bars[:100], (0, 500, 1, 400, 1)])
    assert table.refresh(corrected).count() == 50
    assert table.refresh(corrected).count() == 0
    rebuilt = FeatureTable(spark, f"{tmp_path}/rebuilt").refresh(table.read())
    assert_same_rows(table.read(), rebuilt)


def test_series_folder_overwrites_only_incoming_tickers(spark, tmp_path):
    folder = SeriesFolder(
        spark,
        str(tmp_path),
        {name: COLUMN_TYPES[name] for name in ("ticker", "bar_date", *OHLCV)},
    )
    bar = (0.1 + 0.2, 1e-320, 1.7e308, None, 2**63 - 1)
    unchanged_bars = {
        ticker: [bar]
        for ticker in (
            "a",
            "#x",
            "two\nlines",
            "cr\r\nlf",
            "back\\slash",
            "*",
            " ",
            "null",
        )
    }
    folder.write(make_bars(spark, A=[bar] * 3, **unchanged_bars))
    folder.write(make_bars(spark, A=[(1, 2, 3, 4, 5)]))
    assert read_file_texts(tmp_path)["A.csv"].splitlines()[1:] == [
        "A,2024-01-01,1.0,2.0,3.0,4.0,5"
    ]
    assert_same_rows(
        folder.read(), make_bars(spark, A=[(1, 2, 3, 4, 5)], **unchanged_bars)
    )
