"""Column names and table schemas shared by all jobs."""

from collections.abc import Iterable

PRICES = ("open_price", "high_price", "low_price", "close_price")
OHLCV = (*PRICES, "volume")
CORPORATE_ACTIONS = ("dividends", "stock_splits", "capital_gains")
BAR_VALUES = (*OHLCV, *CORPORATE_ACTIONS)

MOVING_AVERAGES = ("ma_7", "ma_14", "ma_20", "ma_50")
MACD = ("macd", "macd_signal", "macd_histogram")
BOLLINGER = ("bb_middle", "bb_upper", "bb_lower", "bb_width")
KELTNER = ("kc_middle", "kc_upper", "kc_lower")
STOCHASTIC = ("stoch_k", "stoch_d")
INDICATORS = (*MOVING_AVERAGES, "rsi", *MACD, *BOLLINGER, "atr", *KELTNER, *STOCHASTIC)

FEATURES = (*OHLCV, *INDICATORS)
PREDICTION = "predicted_next_day_price"

# Maps column names to their headers in raw CSV files, in write order.
RAW_HEADERS = {
    "bar_date": "Date",
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "volume": "Volume",
    "dividends": "Dividends",
    "stock_splits": "Stock Splits",
    "capital_gains": "Capital Gains",
    "ticker": "Ticker",
}

# Maps derived column names to their headers in feature and prediction files.
DERIVED_HEADERS = {
    "ma_7": "MA_7",
    "ma_14": "MA_14",
    "ma_20": "MA_20",
    "ma_50": "MA_50",
    "rsi": "RSI",
    "macd": "MACD",
    "macd_signal": "MACD_Signal",
    "macd_histogram": "MACD_Histogram",
    "bb_middle": "BB_Middle",
    "bb_upper": "BB_Upper",
    "bb_lower": "BB_Lower",
    "bb_width": "BB_Width",
    "atr": "ATR",
    "kc_middle": "KC_Middle",
    "kc_upper": "KC_Upper",
    "kc_lower": "KC_Lower",
    "stoch_k": "Stoch_K",
    "stoch_d": "Stoch_D",
    PREDICTION: "Predicted_Next_Day_Price",
    "prediction_date": "Prediction_Date",
    "datatransformacao": "DataTransformacao",
    "fonte": "Fonte",
    "source_line": "Source_Line",
}

CSV_HEADERS = RAW_HEADERS | DERIVED_HEADERS

COLUMN_TYPES = dict.fromkeys(CSV_HEADERS, "double") | {
    "bar_date": "date",
    "volume": "bigint",
    "ticker": "string",
    "snapshot_at": "timestamp_ntz",
    "prediction_date": "timestamp_ntz",
    "datatransformacao": "timestamp_ntz",
    "fonte": "string",
    "source_line": "bigint",
}


def build_ddl(columns: Iterable[str]) -> str:
    """Build a DDL schema string for the given columns, which must be in ``COLUMN_TYPES``."""
    return ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)


NODE_TYPE = (
    "struct<feature: string, threshold: double, left_node: int, right_node: int, "
    "node_value: double, sample_count: bigint, impurity: double>"
)

TABLE_SCHEMAS = {
    "daily_bars": build_ddl(("ticker", "bar_date", *BAR_VALUES)),
    "snapshot_bars": build_ddl(("ticker", "snapshot_at", "bar_date", *BAR_VALUES)),
    "raw_files": "file_name string, created_at timestamp_ntz, csv_text string",
    "training_list": "entry_id bigint, file_name string",
    "download_requests": "request_id bigint, ticker string, requested_at timestamp_ntz",
    "notifications": "message_id bigint, publish_time timestamp_ntz, message struct<data: string>",
    "model_versions": "model_id bigint, uploaded_at timestamp_ntz, feature_names array<string>",
    "forest_trees": f"tree_id bigint, model_id bigint, nodes array<{NODE_TYPE}>",
}
