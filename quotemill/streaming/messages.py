"""Streaming jobs for storage notifications, which are delivered at least once and may arrive out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.clock import hour_start
from quotemill.functions.sql import with_sql_columns, aggregate_by
from quotemill.operators import notifications
from quotemill.streaming.job import StreamJob, days_touched


class ArrivalDispatch(StreamJob):
    """Stores each message exactly once, partitioned by outcome. Accepted messages form the work list."""

    def __init__(self, spark: SparkSession, folder: str, scheme: str = "gs"):
        super().__init__(spark, folder)
        self._scheme = scheme
        schema = """message_id bigint, outcome string, bucket string, object_name string, input_uri string,
            output_uri string, publish_time timestamp_ntz, payload string, day date"""
        self._messages = self.table(
            "messages", schema, ["message_id"], partition_by=["outcome", "day"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.dropDuplicates(["message_id"])
        if not self._messages.is_empty():
            # Redeliveries keep their original publish time, so only scan the day partitions in this batch.
            new_df = new_df.join(
                self._messages.read(days_touched(batch_df, "publish_time")),
                "message_id",
                "left_anti",
            )
        routed_df = notifications.route(new_df, self._scheme)
        self._messages.upsert(
            with_sql_columns(
                routed_df,
                payload="if(is_valid, NULL, message.data)",
                day="date(publish_time)",
            )
        )

    def result(self) -> DataFrame:
        return self._messages.read().drop("publish_time", "payload", "day")

    def work_list(self) -> DataFrame:
        """Return the scoring input and output URIs of the accepted messages."""
        return self._messages.read("outcome = 'accepted'").select(
            "message_id", "input_uri", "output_uri"
        )

    def invalid_messages(self) -> DataFrame:
        """Return the messages that couldn't be decoded, with their original payload."""
        return self._messages.read("outcome = 'invalid'").select(
            "message_id", "publish_time", "payload"
        )


class ArrivalCounts(StreamJob):
    """Counts deliveries, messages and objects per hour and outcome. Each batch recomputes only the affected hours."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        base_schema = "hour_start timestamp_ntz, outcome string, deliveries bigint"
        self._hours = self.table(
            "hours",
            f"{base_schema}, messages bigint, objects bigint",
            ["hour_start", "outcome"],
        )
        # The key includes batch_id so that a replayed batch overwrites its deliveries instead of double counting.
        self._deliveries = self.table(
            "deliveries",
            f"{base_schema}, batch_id bigint, message_id bigint, bucket string, object_name string, day date",
            ["batch_id", "message_id"],
            partition_by=["day"],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = aggregate_by(
            batch_df, ["message_id", "publish_time", "message"], deliveries="count(*)"
        )
        routed_df = with_sql_columns(
            notifications.route(counts_df),
            batch_id=f"{batch_id}L",
            hour_start=hour_start("publish_time"),
        )
        hours_df = self._deliveries.upsert(
            with_sql_columns(routed_df, day="date(publish_time)")
        ).select("hour_start")
        self._hours.upsert(
            notifications.hourly_counts(
                self._deliveries.read(days_touched(hours_df, "hour_start"), hours_df)
            )
        )

    def result(self) -> DataFrame:
        return self._hours.read()


class CompletionLatency(StreamJob):
    """Tracks scoring latency per upload. An upload is overdue until a completion that meets the deadline arrives."""

    def __init__(
        self, spark: SparkSession, folder: str, deadline: timedelta = timedelta(hours=1)
    ):
        super().__init__(spark, folder)
        self._deadline = deadline
        base_schema = (
            "message_id bigint, object_name string, publish_time timestamp_ntz"
        )
        event_schema = f"{base_schema}, is_upload boolean, marker string, day date"
        self._events = self.table(
            "events", event_schema, ["message_id", "is_upload"], partition_by=["day"]
        )
        self._uploads = self.table(
            "uploads",
            f"{base_schema}, completed_at timestamp_ntz, latency_seconds double, overdue boolean",
            ["message_id"],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df = notifications.run_events(
            notifications.route(batch_df.dropDuplicates(["message_id"]))
        )
        new_df = self._events.upsert(
            with_sql_columns(events_df, day="date(publish_time)")
        )
        # An event affects uploads up to one deadline away. Those are recomputed by whole day, which
        # requires events up to one more deadline away.
        time_margin = 2 * self._deadline + timedelta(days=1)
        related_df = self._events.read(
            days_touched(new_df, "publish_time", time_margin), new_df.select("marker")
        )
        latencies_df = with_sql_columns(
            notifications.completion_latencies(related_df, self._deadline),
            day="date(publish_time)",
        )
        self._uploads.upsert(
            latencies_df.filter(days_touched(new_df, "publish_time", self._deadline))
        )

    def result(self) -> DataFrame:
        return self._uploads.read()
