"""Tests that streaming results match batch results regardless of arrival order, restarts and replays."""

import random
import time
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from quotemill.functions.sql import create_small_dataframe
from quotemill.queries.tables import Tables
from quotemill.schema import TABLE_SCHEMAS
from quotemill.streaming import bars, messages
from tests import odd_lake


def fail_before_checkpoint(job):
    """Make the job fail after a batch is written but before it is checkpointed, forcing a replay."""
    original_process = job.process

    def process_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("stopped on purpose")

    job.process = process_then_fail
    return job


def land_raw_file(base_dir, file_name, seed, num_bars=60):
    (base_dir / "raw").mkdir(exist_ok=True)
    (base_dir / "draft").write_text(
        odd_lake.csv_text(
            odd_lake.generate_random_walk(random.Random(seed), num_bars, dirt=0), "AAA"
        )
    )
    (base_dir / "draft").rename(base_dir / "raw" / file_name)


@pytest.mark.parametrize(
    "job_class",
    [messages.ArrivalDispatch, messages.ArrivalCounts, messages.CompletionLatency],
)
def test_late_message_reads_only_affected_day_partitions(spark, tmp_path, job_class):
    payload = odd_lake.encoded({"bucket": "b", "name": "raw/a.csv"})
    start = datetime(2024, 1, 1, 12)
    notifications = [
        (days, start + timedelta(days=days), payload) for days in (0, 182, 366)
    ]
    job = job_class(spark, str(tmp_path))
    job.process(
        create_small_dataframe(
            spark, notifications[:2], TABLE_SCHEMAS["notifications"]
        ),
        0,
    )
    (unaffected_file,) = tmp_path.glob("**/day=2024-07-01/*.parquet")
    original_bytes = unaffected_file.read_bytes()
    unaffected_file.write_bytes(b"deliberately corrupted for the test")
    job.process(
        create_small_dataframe(
            spark, notifications[::2], TABLE_SCHEMAS["notifications"]
        ),
        1,
    )
    unaffected_file.write_bytes(original_bytes)
    assert job.result().count() == 3


def test_reupload_preserves_earlier_completion_latency(spark, tmp_path):
    job = messages.CompletionLatency(spark, str(tmp_path))
    events = [
        (0, "raw/a.csv"),
        (20, "processed/a_output/_SUCCESS"),
        (50, "raw/a.csv"),
        (500, "raw/a.csv"),
    ]
    for index, (minutes, name) in enumerate(events):
        event_time = odd_lake.DST_GAP_TIME + timedelta(minutes=minutes)
        row = (index, event_time, odd_lake.encoded({"bucket": "b", "name": name}))
        job.process(
            create_small_dataframe(spark, [row], TABLE_SCHEMAS["notifications"]), index
        )
    assert {row.message_id: row.latency_seconds for row in job.result().collect()} == {
        0: 1200,
        2: None,
        3: None,
    }


def test_duplicate_request_does_not_rewrite_raw_file(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    job = bars.RequestIngest(
        spark, f"{tmp_path}/state", tables.read("daily_bars"), f"{tmp_path}/lake"
    )
    requests_df = tables.read("download_requests").filter(
        "ticker IN ('FUND', 'UNKNOWN')"
    )
    mtimes_by_batch = []
    for batch_id in range(2):
        job.process(requests_df, batch_id)
        mtimes_by_batch.append(
            {
                path: path.stat().st_mtime_ns
                for path in (tmp_path / "lake/raw").iterdir()
            }
        )
    assert mtimes_by_batch[0] == mtimes_by_batch[1] != {}
    assert job.requests_without_data().filter("ticker = 'UNKNOWN'").count() == 4
