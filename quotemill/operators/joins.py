"""Skew-resistant joins that keep partitions balanced and avoid all-pairs comparisons on hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotemill.functions.clock import minute_start
from quotemill.functions.sql import with_sql_columns, aggregate_by
from quotemill.series import SeriesSpec
from quotemill.workspace import get_task_count


def fan_out_join(
    payload: DataFrame, recipients: DataFrame, keys: Sequence[str], recipient_id: str
) -> DataFrame:
    """Replicate payload rows to every recipient with the same key, using a salted inner join.

    The skew is in the join's output rather than its input, so adaptive query execution can't detect it.
    A key with n recipients is therefore salted into about sqrt(n) buckets, which balances
    payload replication before the shuffle against replication after it.
    """
    keys = list(keys)
    salted_keys = [*keys, "_salt"]
    num_partitions = get_task_count(payload.sparkSession)
    salt_counts = aggregate_by(recipients, keys, _parts="int(sqrt(count(*)))")
    salted_payload = with_sql_columns(
        payload.join(salt_counts, keys), _salt="explode(sequence(0, _parts - 1))"
    )
    salted_recipients = with_sql_columns(
        recipients.join(salt_counts, keys),
        _salt=f"int(pmod(xxhash64({recipient_id}), _parts))",
    )
    salted_payload, salted_recipients = (
        df.drop("_parts").repartition(num_partitions, *salted_keys)
        for df in (salted_payload, salted_recipients)
    )
    return salted_recipients.join(salted_payload, salted_keys).drop("_salt")


def find_next_event_times(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    inclusive: bool,
) -> DataFrame:
    """Find the time of the next matching event (``next_time``) for each distinct key and time in ``probes``.

    This is a forward as-of join; ``inclusive`` allows exact time matches. Each probe searches the
    rest of its own minute, then falls back to a summary with one row per key and later minute.
    """
    keys = list(keys)
    minute_keys = (*keys, "_minute")
    probe_times = probes.selectExpr(*keys, time_col, "true AS _asked", "NULL AS _event")
    event_times = events.selectExpr(
        *keys, time_col, "false AS _asked", f"{time_col} AS _event"
    )
    timeline = aggregate_by(
        probe_times.unionByName(event_times),
        (*keys, time_col),
        _asked="max(_asked)",
        _event="max(_event)",
    )
    timeline = with_sql_columns(timeline, _minute=minute_start(time_col))

    exclusive_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    later_minutes_window = SeriesSpec(tuple(keys), ("_minute",)).over(
        exclusive_frame, reverse=True
    )
    minute_summary = aggregate_by(timeline, minute_keys, _first="min(_event)")
    minute_summary = minute_summary.selectExpr(
        *minute_keys, f"min(_first) {later_minutes_window} AS _afterwards"
    )

    by_minute = SeriesSpec(minute_keys, (time_col,))
    same_minute_window = (
        by_minute.so_far(reverse=True)
        if inclusive
        else by_minute.over(exclusive_frame, reverse=True)
    )
    same_minute_matches = with_sql_columns(
        timeline, _nearby=f"min(_event) {same_minute_window}"
    ).filter("_asked")
    joined = same_minute_matches.join(minute_summary, list(minute_keys), "left")
    return joined.selectExpr(
        *keys, time_col, "coalesce(_nearby, _afterwards) AS next_time"
    )


def find_next_event_times_after_day(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    date_col: str,
) -> DataFrame:
    """For each probe, find the ``next_time`` of a later event with the same key and a later ``date_col``.

    Probes must be unique on their keys and time. One number exceeds another if and only if, after a
    shared binary prefix, it has a 1 where the other has a 0. Exploding both sides by those prefixes
    turns the inequality into at most 32 equi-join keys per row, each an ordinary as-of join.
    """

    def explode_prefixes(df: DataFrame, bit_value: int) -> DataFrame:
        # Offset the day number so that every date is positive and recent ones have few set bits.
        df = with_sql_columns(
            df,
            _number=f"unix_date({date_col}) + {2**31}L",
            _bit="explode(sequence(0, 31))",
        )
        return with_sql_columns(
            df.filter(f"getbit(_number, _bit) = {bit_value}"),
            _prefix="shiftright(_number, _bit + 1)",
        )

    join_keys = (*keys, "_bit", "_prefix")
    matches = find_next_event_times(
        explode_prefixes(probes, 0),
        explode_prefixes(events, 1),
        join_keys,
        time_col,
        inclusive=False,
    )
    return aggregate_by(matches, (*keys, time_col), next_time="min(next_time)")
