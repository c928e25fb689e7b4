"""When buyers first play what they bought, while the activity log arrives.

An event may arrive a day late, so a purchase is final a day after its first play, or a
day after the time for one has run out.  Until then it is passed on from batch to
batch, and so are the plays before which a purchase may still arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamefold.operators.sessions import KEYS
from gamefold.streaming.activity import on_time
from gamefold.streaming.state import BatchLog, start_settling

FOUND_SCHEMA = "user_id int, game_name string, bought bigint, played bigint, final boolean"
DAY = 86_400_000_000
WITHIN = 14 * DAY  # of a purchase, in microseconds


def _settle(events: DataFrame, arrived: int) -> DataFrame:
    """Purchases and plays with the first play that answers each purchase, and whether they are done with."""
    later = Window.partitionBy(*KEYS).orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    following = F.min(F.when(~F.col("is_purchase"), F.col("at"))).over(later)
    played = F.when(F.col("is_purchase") & (following <= F.col("at") + WITHIN), following)
    last = F.when(F.col("is_purchase"), F.coalesce("played", F.col("at") + WITHIN)).otherwise(F.col("at"))
    return events.withColumn("played", played).withColumn("final", last + DAY < arrived)


def _report(rows: DataFrame) -> DataFrame:
    return rows.where("is_purchase").withColumnRenamed("at", "bought")


def follow_first_plays(stream: DataFrame, out: str, checkpoint: str, every: str | None = None):
    """Per user, title and time of purchase, the first play within 14 days; null if there is none.

    Events without a user, title or time, or received more than a day after it, don't
    count.  Returns all purchases, those that may still change included, or with
    ``every`` the running query.
    """
    log = BatchLog(stream.sparkSession, f"{out}/purchases", T.StructType.fromDDL(FOUND_SCHEMA))
    events = stream.where(on_time() & F.col("user_id").isNotNull() & F.col("operation").isin("purchase", "play"))
    events = events.select(*KEYS, F.unix_micros("event_time").alias("at"), (F.col("operation") == "purchase").alias("is_purchase"), "received_at")
    query = start_settling(events, _settle, _report, log, out, checkpoint, every)
    if every:
        return query
    query.awaitTermination()
    return log.reported().select(*KEYS, F.timestamp_micros("bought").alias("bought_at"), F.timestamp_micros("played").alias("first_played_at"))
