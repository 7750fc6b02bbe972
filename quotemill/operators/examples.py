"""Build model input from bars: complete rows, labels, chronological splits and feature vectors."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from quotemill.functions.sql import all_not_null, with_sql_columns, quoted, aggregate_by
from quotemill.operators.cleaning import clean_bars
from quotemill.operators.indicators import (
    LOOKBACK,
    with_atr,
    with_indicators,
    with_indicators_where,
)
from quotemill.schema import FEATURES, OHLCV
from quotemill.series import BY_TICKER, SeriesSpec
from quotemill.sources.parquet import semi_join
from quotemill.workspace import materialize

TEST_FRACTION = 0.2

# A bar with non-null OHLCV values and ATR has all 23 features: the ATR implies a second close
# within the Bollinger window, and every other indicator needs only the bar itself. Checking just
# these six columns lets Catalyst prune the indicators that a job doesn't read.
IS_COMPLETE = all_not_null((*OHLCV, "atr"))
IS_EXAMPLE = f"({IS_COMPLETE} AND target IS NOT NULL)"

# Extra bars read from each series' tail to allow for a few duplicate or incomplete bars.
_EXTRA_TAIL_BARS = 10


def complete_rows(bars: DataFrame, series: SeriesSpec = BY_TICKER) -> DataFrame:
    """Add indicators and return the bars that have all 23 features and can be scored."""
    return with_indicators(bars, series).filter(IS_COMPLETE)


def latest_rows(
    bars: DataFrame,
    series: SeriesSpec = BY_TICKER,
    count: int = 1,
    where: str = IS_COMPLETE,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return each series' latest ``count`` bars matching ``where``, with indicators, label and ``recency``.

    ``where`` may reference the input columns, ``atr`` and ``target``. The other indicators are computed
    only over the lookback window of the selected bars. If ``per`` is given, bars are selected for each
    group of those columns within a series.
    """

    def get_group_spec(s: SeriesSpec) -> SeriesSpec:
        return SeriesSpec((*s.keys, *per), s.order)

    def compute_block(block: DataFrame, s: SeriesSpec) -> DataFrame:
        flagged = with_sql_columns(_with_atr_and_target(block, s), _meets=where)
        ranked = with_sql_columns(
            flagged, _later=f"count_if(_meets) {get_group_spec(s).so_far(reverse=True)}"
        )
        return with_indicators_where(ranked, f"_meets AND _later <= {count:d}", s).drop(
            "_meets", "_later"
        )

    return get_group_spec(series).latest(
        series.rolling(bars, compute_block, before=LOOKBACK, after=1), count
    )


def recent_bars(
    raw_bars: DataFrame,
    series: SeriesSpec = BY_TICKER,
    count: int = 1,
    where: str = IS_COMPLETE,
) -> DataFrame:
    """Return enough cleaned recent bars per series to run ``latest_rows`` with the same arguments.

    A short tail, selected before any shuffle, is enough for nearly every series. Only series whose tail
    is mostly duplicate or incomplete bars are re-read in full. Daily bars need no size check here,
    because a deduplicated series has at most one row per calendar day.
    """
    keys = list(series.keys)
    raw_bars = raw_bars.select(*series.identity, *OHLCV)
    tail_size = LOOKBACK + count + _EXTRA_TAIL_BARS
    tail_spec = SeriesSpec(series.keys, series.order)
    tails = materialize(series.latest(raw_bars, tail_size), "tails")
    labelled = _with_atr_and_target(
        clean_bars(tail_spec.distribute(tails), tail_spec), tail_spec
    )
    numbered = tail_spec.running_total(labelled, "_no", "_bars")
    match_counts = aggregate_by(
        numbered, keys, found=f"count_if(_no > {LOOKBACK} AND ({where}))"
    )
    truncated = tails.filter(f"recency = {tail_size}").select(*keys)
    rescan_keys = materialize(
        truncated.join(match_counts.filter(f"found < {count:d}"), keys, "left_semi"),
        "unsettled",
    )
    combined = tails.drop("recency").unionByName(semi_join(raw_bars, rescan_keys))
    return series.distribute(clean_bars(combined, series))


def latest_stored_rows(
    raw_bars: DataFrame,
    series: SeriesSpec = BY_TICKER,
    count: int = 1,
    where: str = IS_COMPLETE,
) -> DataFrame:
    """Return ``latest_rows`` for a table of uncleaned bars, without shuffling the full table."""
    return latest_rows(
        recent_bars(raw_bars, series, count, where), series, count, where
    )


def with_target(bars: DataFrame, series: SeriesSpec = BY_TICKER) -> DataFrame:
    """Label each bar with the date and close of the next bar in the same series."""
    return series.with_next(bars, target_date=series.order[0], target="close_price")


def held_out_count(count_expr: str, test_fraction: float = TEST_FRACTION) -> str:
    """Return SQL for the test set size: ``count_expr * test_fraction``, rounded up in exact decimal arithmetic."""
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"The test fraction must lie between 0 and 1, not {test_fraction}."
        )
    return f"bigint(ceil({count_expr} * {Decimal(str(test_fraction)):f}BD))"


def with_split(
    df: DataFrame,
    series: SeriesSpec = BY_TICKER,
    test_fraction: float = TEST_FRACTION,
    condition: str = "true",
) -> DataFrame:
    """Add a chronological ``split`` column: 'test' for the last part of each series and 'train' for the rest.

    ``test_index`` numbers a series' test rows from 0 and is negative on train rows. Rows that
    don't match ``condition`` aren't counted and get a null split.
    """
    numbered = series.running_total(
        df, "_example_no", "_examples", weight=f"int({condition})"
    )
    index_expr = (
        f"_example_no - 1 - _examples + {held_out_count('_examples', test_fraction)}"
    )
    split_expr = f"CASE WHEN NOT {condition} THEN NULL WHEN {index_expr} < 0 THEN 'train' ELSE 'test' END"
    return with_sql_columns(numbered, split=split_expr, test_index=index_expr).drop(
        "_example_no", "_examples"
    )


def labelled_rows(
    bars: DataFrame, series: SeriesSpec = BY_TICKER, batched: bool = False
) -> DataFrame:
    """Return the complete bars that have a target, with indicators. Labels are assigned before filtering.

    See ``with_indicators`` for ``batched``.
    """

    def build_examples(block: DataFrame, s: SeriesSpec) -> DataFrame:
        return with_indicators(with_target(block, s), s, batched).filter(IS_EXAMPLE)

    return series.rolling(bars, build_examples, before=LOOKBACK, after=1)


def training_set(
    bars: DataFrame,
    series: SeriesSpec = BY_TICKER,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Return ``labelled_rows`` with the last part of each series marked as the test split."""
    return training_set_with_unlabelled(bars, series, test_fraction).filter(
        "split IS NOT NULL"
    )


def training_set_with_unlabelled(
    bars: DataFrame,
    series: SeriesSpec = BY_TICKER,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Return ``training_set`` plus the complete bars without a target, whose ``split`` is null."""
    # Assign labels and splits first, while the rows are narrow, so that no window runs after the indicators.
    split_df = with_split(
        _with_atr_and_target(bars, series), series, test_fraction, IS_EXAMPLE
    ).drop("test_index")
    complete_df = with_indicators(split_df, series, batched=True).filter(IS_COMPLETE)
    return complete_df.selectExpr(
        *map(quoted, complete_df.drop("split").columns), "split"
    )


def held_out_set(
    bars: DataFrame,
    series: SeriesSpec = BY_TICKER,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Return the test rows of ``training_set`` with ``test_index``, at a fraction of the cost of the full set."""
    split_df = with_split(
        _with_atr_and_target(bars, series), series, test_fraction, IS_EXAMPLE
    )
    return with_indicators_where(split_df, "split = 'test'", series)


def assemble_features(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Assemble whichever of the 23 features are present in ``df`` into a ``features`` array, in fixed order.

    Returns the rows in which none of those features is null, and the names of the features used.
    """
    feature_cols = [name for name in FEATURES if name in df.columns]
    if not feature_cols:
        raise ValueError("The input has none of the model features.")
    elements_sql = ", ".join(f"double({name})" for name in feature_cols)
    return (
        with_sql_columns(
            df.filter(all_not_null(feature_cols)), features=f"array({elements_sql})"
        ),
        feature_cols,
    )


def _with_atr_and_target(bars: DataFrame, series: SeriesSpec) -> DataFrame:
    """Add ``atr`` and ``target``, the two inexpensive columns needed by ``IS_COMPLETE`` and ``IS_EXAMPLE``."""

    def compute_block(block: DataFrame, s: SeriesSpec) -> DataFrame:
        labelled = with_atr(with_target(block, s), s)
        return (
            labelled if "true_range" in block.columns else labelled.drop("true_range")
        )

    return series.rolling(bars, compute_block, before=LOOKBACK, after=1)
