"""The risk that a player is gone for the next 30 days.

A player's habits up to a day (how long since they last played, on how many days lately,
how long their pauses are) are set against whether they came back in the 30 days
after it.  What is learned from the habits up to 30 days before a cut-off, whose outcome is
known by then, is applied to the habits up to the cut-off.  The log is reduced to one row per player
and day first; all further steps read only that.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamefold.sources.tables import read_table, stored_copy

CUT_OFFS = (date(2026, 6, 1), date(2026, 7, 1))  # both 00:00 UTC; what follows the last one isn't known
AHEAD = 30  # days without activity that make a player gone
RECENT = (7, 14, 30, 60)  # days before a cut-off in which active days are counted
DAY = 86_400_000_000  # microseconds


def _midnight(day: int) -> Column:
    return F.timestamp_micros(F.lit(day * DAY))


def active_days(log: DataFrame) -> DataFrame:
    """``user_id``, UTC ``day`` (since 1970) and the ``last`` time of activity in it; rows without a player or time don't count."""
    dated = log.where("user_id is not null and event_time is not null")
    return dated.groupBy("user_id", F.floor(F.unix_micros("event_time") / DAY).alias("day")).agg(F.max("event_time").alias("last"))


def habits(days: DataFrame, until: int) -> DataFrame:
    """Per player active before day ``until``: ``last_active``, the model's inputs, and ``gone``.

    ``gone`` is 1 for players without an active day in the ``AHEAD`` days from ``until``.
    """
    before, day = F.col("day") < until, F.col("day")
    players = days.where(day < until + AHEAD).groupBy("user_id").agg(
        F.max(F.when(before, F.col("last"))).alias("last_active"),
        F.min(F.when(before, day)).alias("first"),
        F.count_if(before).alias("active"),
        *[F.count_if(before & (day >= until - n)).alias(f"in_{n}") for n in RECENT],
        F.min(F.when(~before, F.lit(0.0)).otherwise(F.lit(1.0))).alias("gone"),
    )
    away = F.lit(until) - F.unix_micros("last_active") / DAY
    pause = (F.lit(until) - F.col("first")) / F.col("active")
    return players.where("active > 0").select(
        "user_id", "last_active", "gone",
        F.log1p(away).alias("away"), F.log(pause).alias("pause"), F.log1p(away / pause).alias("overdue"),
        F.log1p("active").alias("active"), *[F.log1p(f"in_{n}").alias(f"in_{n}") for n in RECENT],
    )


def churn_risk(days: DataFrame, until: int) -> DataFrame:
    """``habits`` up to day ``until`` with the ``risk`` of being gone, learned from earlier days alone.

    Where nobody was active early enough to learn from, the risk is one half.
    """
    seen = stored_copy(habits(days.where(F.col("day") < until), until - AHEAD), "habits")
    players = habits(days, until)
    if not seen.limit(1).count():
        return players.withColumn("risk", F.lit(0.5))
    inputs = [c for c in seen.columns if c not in ("user_id", "last_active", "gone")]
    steps = [
        VectorAssembler(inputCols=inputs, outputCol="inputs"),
        StandardScaler(inputCol="inputs", outputCol="scaled", withMean=True),
        LogisticRegression(featuresCol="scaled", labelCol="gone", regParam=0.001, probabilityCol="chances"),
    ]
    model = Pipeline(stages=steps).fit(seen)
    return model.transform(players).withColumn("risk", vector_to_array("chances")[1])


def player_churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    """For each cut-off and player active before it, the risk of being gone, and whether they were where that is known."""
    days = stored_copy(active_days(read_table(spark, folder, "play_log")), "active-days")
    found = []
    for cut_off in CUT_OFFS:
        until = (cut_off - date(1970, 1, 1)).days
        gone = F.col("gone") == 1 if cut_off != CUT_OFFS[-1] else F.lit(None).cast("boolean")
        found.append(
            churn_risk(days, until).select(
                _midnight(until).alias("cut_off"), "user_id", "last_active", gone.alias("churned"), F.col("risk").alias("churn_probability")
            )
        )
    return found[0].unionByName(found[1])
