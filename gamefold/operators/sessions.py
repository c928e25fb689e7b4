"""Play sessions from the signals that clients send while a title runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAUSE_SECONDS = 30 * 60  # longest pause within a session
LATE_SECONDS = 24 * 3600  # longest way of a signal that counts
KEYS = ["user_id", "game_name"]


def _micros(time: str) -> Column:
    return F.unix_micros(F.col(time))


def play_signals(signals: DataFrame) -> DataFrame:
    """Signals of play that count: complete, and received at most a day after they were made."""
    return signals.where(
        (F.col("operation") == "play") & F.col("user_id").isNotNull() & F.col("game_name").isNotNull() & F.col("event_time").isNotNull()
    ).where(_micros("received_at") <= _micros("event_time") + LATE_SECONDS * 1_000_000)


def numbered_signals(events: DataFrame) -> DataFrame:
    """Distinct signals with the number of their ``session`` of a user and title.

    A session ends where the next signal is more than ``PAUSE_SECONDS`` later.
    """
    order = Window.partitionBy(*KEYS).orderBy("event_time")
    pause = _micros("event_time") - F.lag(_micros("event_time")).over(order)
    begins = events.withColumn("begins", F.coalesce(pause > PAUSE_SECONDS * 1_000_000, F.lit(True)).cast("int"))
    return begins.withColumn("session", F.sum("begins").over(order)).drop("begins")


def session_totals(numbered: DataFrame, *also: str) -> DataFrame:
    """One row per session of numbered signals; columns of ``also`` have one value in a session."""
    return numbered.groupBy(*KEYS, "session", *also).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("play_hours"),
        F.count(F.lit(1)).alias("signals"),
    )


def title_sessions(signals: DataFrame) -> DataFrame:
    """One row per session of a user and title, copies of a signal counted once."""
    found = session_totals(numbered_signals(play_signals(signals).select(*KEYS, "event_time", "value").distinct()))
    return found.select(*KEYS, "session_start", "session_end", seconds_between("session_start", "session_end"), "play_hours", "signals")


def seconds_between(start: str, end: str) -> Column:
    return ((_micros(end) - _micros(start)) / 1_000_000).alias("length_seconds")


def peak_players(sessions: DataFrame) -> DataFrame:
    """Per title and UTC day, the most sessions that run at one instant, and the first such instant.

    Sessions run from their start to their end, both included, and count on each day they touch.
    """
    day_micros = 86_400_000_000
    first, last = (F.floor(_micros(c) / day_micros) for c in ("session_start", "session_end"))
    daily = sessions.select("game_name", _micros("session_start").alias("start"), _micros("session_end").alias("end"), F.explode(F.sequence(first, last)).alias("day"))
    begin = F.greatest("start", F.col("day") * day_micros)
    end = F.least("end", (F.col("day") + 1) * day_micros - 1)
    # Players who come and who have gone at each instant, summed before they are put in order.
    changes = daily.select("game_name", "day", F.explode(F.array(F.struct(begin.alias("at"), F.lit(1).alias("change")), F.struct((end + 1).alias("at"), F.lit(-1).alias("change")))).alias("c"))
    instants = changes.groupBy("game_name", "day", F.col("c.at").alias("at")).agg(F.sum("c.change").alias("change"))
    running = F.sum("change").over(Window.partitionBy("game_name", "day").orderBy("at"))
    best = instants.withColumn("players", running).groupBy("game_name", "day").agg(F.max(F.struct("players", (-F.col("at")).alias("early"))).alias("best"))
    return best.select(
        "game_name",
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).alias("day"),
        F.col("best.players").alias("peak_players"),
        F.timestamp_micros(-F.col("best.early")).alias("peak_at"),
    )
