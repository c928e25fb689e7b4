"""Play sessions while the signals arrive.

Session windows of Spark close by the latest event time seen, and one device whose clock
runs ahead would close the sessions of all others.  Here the time of arrival tells when a
session is final: a signal may come a day late, and must follow within half an hour of
the session's end.  Until then its signals are passed on from batch to batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamefold.operators.sessions import KEYS, LATE_SECONDS, PAUSE_SECONDS, numbered_signals, play_signals, seconds_between, session_totals
from gamefold.streaming.ingest import table_stream
from gamefold.streaming.state import BatchLog, start_settling

SIGNALS_SCHEMA = "user_id bigint, game_name string, operation string, value double, event_time timestamp, received_at timestamp"
FOUND_SCHEMA = "user_id bigint, game_name string, start_micros bigint, end_micros bigint, play_hours double, signals bigint, final boolean"
WAIT = (PAUSE_SECONDS + LATE_SECONDS) * 1_000_000


def signal_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Client signals read as a stream from parquet files at ``path``."""
    return table_stream(spark, SIGNALS_SCHEMA, path, files_per_batch)


def _settle(events: DataFrame, arrived: int) -> DataFrame:
    """Signals with their session, and whether it is final."""
    end = F.max(F.unix_micros("event_time")).over(Window.partitionBy(*KEYS, "session"))
    return numbered_signals(events).withColumn("final", end + WAIT < arrived)


def _report(rows: DataFrame) -> DataFrame:
    found = session_totals(rows, "final")
    return found.withColumns({"start_micros": F.unix_micros("session_start"), "end_micros": F.unix_micros("session_end")})


def follow_sessions(stream: DataFrame, out: str, checkpoint: str, every: str | None = None):
    """Sessions per user and title, each written as final once it can no longer change.

    Returns all sessions, those still open included, or with ``every`` the running query.
    """
    log = BatchLog(stream.sparkSession, f"{out}/sessions", T.StructType.fromDDL(FOUND_SCHEMA))
    signals = play_signals(stream).select(*KEYS, "event_time", "value", "received_at")
    query = start_settling(signals, _settle, _report, log, out, checkpoint, every)
    if every:
        return query
    query.awaitTermination()
    timed = log.reported().select(*KEYS, F.timestamp_micros("start_micros").alias("session_start"), F.timestamp_micros("end_micros").alias("session_end"), "play_hours", "signals")
    return timed.select(*KEYS, "session_start", "session_end", seconds_between("session_start", "session_end"), "play_hours", "signals")
