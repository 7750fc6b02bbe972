"""Tests for skew-safe joins, offsets and ranks against naive quadratic reference implementations."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import product

import pytest

from quotemill.functions.sql import create_small_dataframe
from quotemill.operators import joins, ordering

START = datetime(2025, 3, 9, 1, 55)


def table(spark, rows):
    return create_small_dataframe(spark, rows, "key string, at timestamp_ntz, day date")


def make_timestamped_rows(seed, count):
    rng = random.Random(seed)
    days = [date(1, 1, 1), date(1969, 12, 31), date(1970, 1, 1), date(9999, 12, 31)]
    days += [date(2025, 1, n) for n in range(1, 20)]
    key_time_pairs = {
        (rng.choice("aaab"), START + timedelta(seconds=5 * rng.randrange(150)))
        for _ in range(count)
    }
    return [(*pair, rng.choice(days)) for pair in sorted(key_time_pairs)]


@pytest.mark.parametrize("inclusive", [True, False])
def test_find_next_event_times(spark, inclusive):
    probes = make_timestamped_rows(1, 200)
    events = make_timestamped_rows(2, 30)
    actual = joins.find_next_event_times(
        table(spark, probes), table(spark, events * 2), ["key"], "at", inclusive
    )
    assert sorted(map(tuple, actual.collect())) == [
        (
            key,
            at,
            min(
                (
                    t
                    for k, t, _ in events
                    if k == key and (t > at or inclusive and t == at)
                ),
                default=None,
            ),
        )
        for key, at, _ in probes
    ]


def test_find_next_event_times_after_day(spark):
    probes = make_timestamped_rows(3, 200)
    events = make_timestamped_rows(4, 100)
    actual = joins.find_next_event_times_after_day(
        table(spark, probes), table(spark, events), ["key"], "at", "day"
    )
    assert sorted(map(tuple, actual.collect())) == [
        (
            key,
            at,
            min(
                (t for k, t, d in events if k == key and t > at and d > day),
                default=None,
            ),
        )
        for key, at, day in probes
    ]


def test_fan_out_join_matches_inner_join_and_distributes_hot_key(spark):
    payload = create_small_dataframe(
        spark, product(["hot", "cold", "unwanted"], range(3)), "key string, value int"
    )
    recipients = create_small_dataframe(
        spark, enumerate(["hot"] * 900 + ["cold", "unknown"]), "id int, key string"
    )
    joined = joins.fan_out_join(payload, recipients, ["key"], "id")
    rows = joined.selectExpr("id", "value", "spark_partition_id() AS task").collect()
    assert sorted(row[:2] for row in rows) == [
        (recipient_id, value) for recipient_id in range(901) for value in range(3)
    ]
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 2


def test_cumulative_offsets_over_sparse_ids(spark):
    rng = random.Random(5)
    ids = sorted(
        {rng.randrange(-(2**63), 2**63) for _ in range(700)}
        | set(range(2**62, 2**62 + 50))
    )
    weights = [rng.randrange(5) for _ in ids]
    df = create_small_dataframe(spark, zip(ids, weights), "id bigint, weight int")
    offsets_df, total = ordering.with_cumulative_offset(
        df, ["id"], "start", "weight", ordering.quantile_bucket_expr(df, "id")
    )
    assert total == sum(weights)
    assert [row.start for row in sorted(offsets_df.collect())] == [
        sum(weights[:index]) for index in range(len(ids))
    ]


def test_bucket_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 10)
    df = spark.range(10_000)
    bucket_sizes = (
        df.selectExpr(f"{ordering.quantile_bucket_expr(df, 'id')} AS bucket")
        .groupBy("bucket")
        .count()
    )
    assert max(size for _, size in bucket_sizes.collect()) <= 20


def test_ties_share_a_rank(spark):
    values = [0.0] * 400 + [
        -0.0,
        float("inf"),
        3.5,
        3.5,
        *(n / 7 for n in range(-200, 200)),
    ]
    ranked = ordering.with_descending_rank(
        create_small_dataframe(spark, zip(values), "x double"), "rank", "x"
    ).collect()
    assert sorted(map(tuple, ranked)) == sorted(
        (x, 1 + sum(other > x for other in values)) for x in values
    )
