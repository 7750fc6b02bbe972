"""A small data lake of edge cases. All tickers, files and messages are synthetic test data."""

import base64
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quotemill.schema import BAR_VALUES, FEATURES, PRICES

NAN, INF = float("nan"), float("inf")
TIMESTAMP_TYPE = pa.timestamp("us")
# This time doesn't exist in the test session's time zone because it falls in the DST gap.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30, 5)
EDGE_CASE_TICKERS = [
    "aaa",
    "0700",
    "^AB",
    "AB=X",
    "A_B",
    "A/B",
    "../UP",
    "NY:IB",
    "",
    " PAD",
    'Q"X,Y',
    "ÇÃO",
    "_H",
]
LONG_TICKER = "L" * 3000
HEADER = "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits,Ticker"

_VALUE_FIELDS = [
    (name, pa.int64() if name == "volume" else pa.float64()) for name in BAR_VALUES
]
_MESSAGE_TYPE = pa.struct({"data": pa.string()})
_NODE_TYPE = pa.struct(
    {
        "feature": pa.string(),
        "threshold": pa.float64(),
        "left_node": pa.int32(),
        "right_node": pa.int32(),
        "node_value": pa.float64(),
        "sample_count": pa.int64(),
        "impurity": pa.float64(),
    }
)
SCHEMAS = {
    "daily_bars": [("ticker", pa.string()), ("bar_date", pa.date32()), *_VALUE_FIELDS],
    "snapshot_bars": [
        ("ticker", pa.string()),
        ("snapshot_at", TIMESTAMP_TYPE),
        ("bar_date", pa.date32()),
        *_VALUE_FIELDS,
    ],
    "raw_files": [
        ("file_name", pa.string()),
        ("created_at", TIMESTAMP_TYPE),
        ("csv_text", pa.string()),
    ],
    "training_list": [("entry_id", pa.int64()), ("file_name", pa.string())],
    "download_requests": [
        ("request_id", pa.int64()),
        ("ticker", pa.string()),
        ("requested_at", TIMESTAMP_TYPE),
    ],
    "notifications": [
        ("message_id", pa.int64()),
        ("publish_time", TIMESTAMP_TYPE),
        ("message", _MESSAGE_TYPE),
    ],
    "model_versions": [
        ("model_id", pa.int64()),
        ("uploaded_at", TIMESTAMP_TYPE),
        ("feature_names", pa.list_(pa.string())),
    ],
    "forest_trees": [
        ("tree_id", pa.int64()),
        ("model_id", pa.int64()),
        ("nodes", pa.list_(_NODE_TYPE)),
    ],
}


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    histories = _make_histories(rng)
    raw_files = _make_raw_files(rng, histories)
    training_files = (
        [name for name, _, _ in raw_files] + [raw_files[0][0]] * 5 + ["raw/absent.csv"]
    )
    return {
        "daily_bars": _duplicate_and_shuffle(
            rng, [(ticker, *bar) for ticker, bars in histories.items() for bar in bars]
        ),
        "snapshot_bars": _duplicate_and_shuffle(rng, _make_snapshots(rng, histories)),
        "raw_files": raw_files,
        "training_list": [
            (rng.randrange(-(2**62), 2**62), name) for name in training_files
        ],
        "download_requests": _duplicate_and_shuffle(rng, _requests(histories)),
        "notifications": _duplicate_and_shuffle(
            rng, _make_notifications(rng, raw_files)
        ),
        **_make_models(rng),
    }


def write(folder: Path, rows_by_table: dict[str, list[tuple]]) -> None:
    for table, rows in rows_by_table.items():
        pq.write_table(to_arrow_table(table, rows), folder / f"{table}.parquet")


def to_arrow_table(table: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(SCHEMAS[table])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def encoded(payload: bytes | str | dict) -> dict:
    """Return a notification message containing the base64-encoded payload."""
    payload = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "data": base64.encodebytes(
            payload.encode() if isinstance(payload, str) else payload
        ).decode()
    }


def generate_random_walk(
    rng: random.Random,
    count: int,
    last: date = date(2025, 3, 20),
    dirt: float = 0.02,
    fund: bool = False,
):
    """Generate random-walk bars ending on ``last``, with calendar gaps and values corrupted at rate ``dirt``."""
    bars = []
    close = rng.uniform(5, 200)
    bar_date = last
    for _ in range(count):
        open_price = close
        close = close * rng.uniform(0.96, 1.04)
        high = max(open_price, close) * rng.uniform(1, 1.03)
        low = min(open_price, close) * rng.uniform(0.97, 1)
        prices = [open_price, high, low, close]
        prices = [
            (
                rng.choice([None, NAN, INF, -INF, 0.0, -1.0])
                if rng.random() < dirt
                else round(p, 2)
            )
            for p in prices
        ]
        volume = (
            rng.choice([None, -1, 0]) if rng.random() < dirt else rng.randrange(2**33)
        )
        capital_gains = rng.choice([0.0] * 8 + [0.5, None]) if fund else None
        bars.append(
            (
                bar_date,
                *prices,
                volume,
                rng.choice([0.0] * 30 + [5e-05, NAN]),
                0.0,
                capital_gains,
            )
        )
        bar_date -= timedelta(days=rng.choice([1] * 12 + [3, 4, 6, 30]))
    return bars[::-1]


def csv_text(bars: list[tuple], ticker: str) -> str:
    quoted = '"' + ticker.replace('"', '""') + '"'
    lines = [
        ",".join(
            [
                f"{bar[0]} 00:00:00+09:00",
                *("" if value is None else str(value) for value in bar[1:8]),
                quoted,
            ]
        )
        for bar in bars
    ]
    return "\n".join([HEADER, *lines, ""])


def _make_histories(rng):
    def with_prices(bars, price_fn):
        return [
            (bar[0], *[price_fn(index, bar)] * len(PRICES), 100, 0.0, 0.0, None)
            for index, bar in enumerate(bars)
        ]

    return {
        "AAA": generate_random_walk(rng, 700),
        "FUND": generate_random_walk(rng, 120, fund=True),
        "TEMPO": generate_random_walk(rng, 30),
        "DIRTY": generate_random_walk(rng, 200, dirt=0.3),
        "GONE": generate_random_walk(rng, 60, last=date(2019, 12, 31)),
        "ONE": generate_random_walk(rng, 1, dirt=0),
        "THREE": generate_random_walk(rng, 3, dirt=0),
        "FLAT": with_prices(generate_random_walk(rng, 70), lambda index, bar: 50.02),
        "FLAT2": with_prices(generate_random_walk(rng, 20), lambda index, bar: 0.1),
        "RISING": with_prices(
            generate_random_walk(rng, 70), lambda index, bar: 10 + index * 0.37
        ),
        "BLANK": with_prices(generate_random_walk(rng, 10), lambda index, bar: None),
        "HOLED": with_prices(
            generate_random_walk(rng, 230, dirt=0),
            lambda index, bar: None if index % 120 > 50 else bar[4],
        ),
        **{
            ticker: generate_random_walk(rng, 12)
            for ticker in (*EDGE_CASE_TICKERS, LONG_TICKER)
        },
    }


def _make_snapshots(rng, histories):
    rows = []
    for ticker, bars in histories.items():
        snapshot_times = {DST_GAP_TIME, datetime(2025, 3, 5)}
        for _ in range(20 if ticker == "AAA" else 2):
            snapshot_times.add(
                datetime(2025, 3, rng.randrange(1, 25), 9, 0, rng.randrange(60))
            )
        for snapshot_at in sorted(snapshot_times):
            staleness = timedelta(days=rng.choice([0, 0, 0, 2, 20]))
            for bar in [
                bar for bar in bars if bar[0] <= snapshot_at.date() - staleness
            ][-130:]:
                if rng.random() < 0.03:
                    bar = (*bar[:4], rng.choice([None, NAN, 77.0]), *bar[5:])
                if rng.random() < 0.98:
                    rows.append((ticker, snapshot_at, *bar))
    return rows


def _make_raw_files(rng, histories):
    base_csv = csv_text(generate_random_walk(rng, 70), "AAA")
    lines = base_csv.splitlines()[1:]
    edge_case_lines = [
        "",
        HEADER,
        "2024-02-30,1,2,1,2,5,0,0,AAA",
        "2024-1-5,1,2,1,2,5,0,0,AAA",
        "2024-03-01,1,2",
        '2024-03-02,1,2,1,2,5,0,0,"AAA',
        "2024-03-03, 1.5 ,+2.,.5,2e0,1200.0,N/A,inf,",
        "2024-03-03,1d,0x1p3,1e999,nan,1250.5,5e-05,-0,NA",
        "2024-03-04,1,2,1,2,9007199254740993,0,0,0700",
        "2024-03-04,3,4,2,3,12e2,0,0,aaa",
    ]
    shuffled = rng.sample(
        lines + lines[:3] + edge_case_lines, len(lines) + 3 + len(edge_case_lines)
    )
    texts = {
        "raw/AAA_20250601-120000.csv": csv_text(histories["AAA"][-200:], "AAA"),
        "raw/AAA_20250309-023005.csv": base_csv,
        "raw/AAA_20250602-120000.csv": HEADER,
        "raw/A_B_20250601-120000.csv": "\N{BYTE ORDER MARK}"
        + base_csv.replace("\n", "\r\n"),
        "raw/FUND_20250230-120000.csv": "\n".join([HEADER, *shuffled]),
        "raw/mixed (cópia).csv": "\n".join([HEADER, *shuffled[::-1]]),
        "raw/old/DIRTY_20240101-000000.csv": csv_text(histories["DIRTY"], "DIRTY"),
        "raw/DIRTY_20240101-000000.csv": csv_text(histories["DIRTY"], "DIRTY"),
        "raw/_20250601-120000.csv": csv_text(histories["FLAT"], 'Q"X,Y'),
        "raw/../up_20250601-120000.csv": base_csv,
        "raw/noted.csv": "\n".join(
            [
                f'"No,te",{HEADER},Close,RSI',
                *(f'"a ""b"", c",{line},9,8' for line in lines),
            ]
        ),
        "raw/backwards.csv": "\n".join(
            ",".join(line.split(",")[::-1]) for line in base_csv.splitlines()
        ),
        "raw/no_volume.csv": base_csv.replace("Volume", "volume"),
        "raw/no_date.csv": base_csv.replace("Date", "Day"),
        "raw/semicolons.csv": base_csv.replace(",", ";"),
        "raw/empty.csv": "",
        "raw/attempt.csv": base_csv,
        "raw/a_output.csv": base_csv,
        "raw/twin.csv": base_csv,
        "twin": csv_text(histories["RISING"], "RISING"),
        "raw/upper.CSV": base_csv,
        "notes.txt": "Fetch it again, after the close.\nThanks, all.",
    }
    return [
        (name, datetime(2025, 6, 1 + index % 5, 8), text)
        for index, (name, text) in enumerate(texts.items())
    ]


def _requests(histories):
    tickers = [*histories, "Aaa", "tempo", "a/b", "ção", "AAA ", "UNKNOWN", None]
    request_times = [
        DST_GAP_TIME,
        DST_GAP_TIME + timedelta(microseconds=999_999),
        datetime(2024, 2, 29, 23, 59, 59),
    ]
    requests = [
        (ticker, requested_at)
        for ticker in tickers
        for requested_at in (*request_times, datetime(2025, 6, 28))
    ]
    requests += [("AAA", datetime(2025, 6, 28, 1, 0, second)) for second in range(12)]
    return [(request_id, *request) for request_id, request in enumerate(requests)]


def _make_notifications(rng, raw_files):
    messages = []
    for name in [*(name for name, _, _ in raw_files[:-1]), "raw/never-landed.csv"]:
        marker = f"processed/{name.removeprefix('raw/').removesuffix('.csv')}_output/_SUCCESS"
        for _ in range(rng.choice([0, 1, 1, 2, 6])):
            publish_time = DST_GAP_TIME + timedelta(seconds=rng.uniform(0, 9000))
            bucket = rng.choice(["lake"] * 5 + ["temp"])
            messages.append(
                (
                    publish_time,
                    encoded(
                        {"metadata": {"name": "temp"}, "bucket": bucket, "name": name}
                    ),
                )
            )
            delay = rng.choice([None, -5, 0, 0.25, 70.5, 3600, 3600.000001])
            if delay is not None:
                messages.append(
                    (
                        publish_time + timedelta(seconds=delay),
                        encoded({"bucket": bucket, "name": marker}),
                    )
                )
    payloads = [
        b"\xff\xfe",
        "",
        "[]",
        '{"bucket": "lake", "name": 17}',
        '{"bucket": "lake", "name": 1, "name": "x"}',
    ]
    messages += [
        (DST_GAP_TIME, message)
        for message in (None, {"data": None}, {"data": "%%"}, *map(encoded, payloads))
    ]
    return [(message_id, *message) for message_id, message in enumerate(messages)]


def _make_models(rng):
    def build_tree(features, depth):
        nodes = []

        def add_subtree(levels):
            node = {
                "node_value": rng.uniform(1, 200),
                "sample_count": 3**levels,
                "impurity": rng.uniform(4, 5),
            }
            node_index = len(nodes)
            nodes.append(node)
            if levels and rng.random() < 0.9:
                node |= {
                    "feature": rng.choice(features),
                    "threshold": rng.uniform(-1, 120),
                }
                node["right_node"], node["left_node"] = add_subtree(
                    levels - 1
                ), add_subtree(levels - 1)
            return node_index

        add_subtree(depth)
        return nodes

    versions = [
        (9, datetime(2025, 3, 5), ["rsi", "close_price"]),
        (2, datetime(2025, 3, 12), ["ma_7"]),
        (3, datetime(2025, 3, 12), list(reversed(FEATURES))),
        (4, datetime(2025, 3, 15), ["atr"]),
    ]
    trees = [(9, build_tree(versions[0][2], 3)), (2, build_tree([], 0))]
    trees += [(3, build_tree(FEATURES[1:], depth)) for depth in (0, 4, 6, 7)]
    return {
        "model_versions": versions,
        "forest_trees": [(-index, *row) for index, row in enumerate(trees)],
    }


def _duplicate_and_shuffle(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[-1]] * 100
    return rng.sample(rows, len(rows))
