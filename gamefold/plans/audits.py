"""Audits and engagement breakdowns of the activity log and the sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamefold.functions.titles import normal_title
from gamefold.operators.merge import distinct_attributes, tuple_counts
from gamefold.operators.rollup import conditional_sum, title_totals
from gamefold.operators.topn import ranked_top
from gamefold.plans.merge_jobs import cleaned_activity, cleaned_sales, merged, rolled_up_activity
from gamefold.sources.tables import read_table

RECOGNIZED_OPERATIONS = ("purchase", "play")


def utc_day(ts: F.Column) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, NaNs (doubles) and '' values (strings).

    All counts come from one aggregation pass; the one-row result is then
    turned into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    entries = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        nan = F.count_if(F.isnan(c)) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.lit(0).cast("bigint")
        empty = F.count_if(c == "") if isinstance(f.dataType, T.StringType) else F.lit(0).cast("bigint")
        aggs += [nan.alias(f"a{i}"), empty.alias(f"e{i}")]
        entries.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col("rows"),
                F.col(f"n{i}").alias("null_count"),
                F.col(f"a{i}").alias("nan_count"),
                F.col(f"e{i}").alias("empty_count"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def activity_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and blank values per column of the activity log."""
    return null_profile(read_table(spark, folder, "play_log"))


def operation_mix_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per operation spelling and whether the rollup recognizes it."""
    log = read_table(spark, folder, "play_log")
    return log.groupBy("operation").agg(F.count(F.lit(1)).alias("rows")).select(
        "operation",
        "rows",
        F.coalesce(F.col("operation").isin(*RECOGNIZED_OPERATIONS), F.lit(False)).alias("recognized"),
    )


def hours_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per user of the cleaned log: titles played, hours played, units bought."""
    activity = cleaned_activity(spark, folder)
    play = F.col("operation") == "play"
    return activity.groupBy("user_id").agg(
        F.count_distinct(F.when(play, F.col("game_name"))).alias("titles_played"),
        conditional_sum("operation", "play", "value").alias("play_hours"),
        conditional_sum("operation", "purchase", "value").alias("units"),
    )


def buyers_never_played(spark: SparkSession, folder: str) -> DataFrame:
    """Per title with buyers: distinct buyers and buyers who never played it.

    Flags are first reduced per (title, user), so a title holding many rows is
    spread over its users before the per-title step.
    """
    activity = cleaned_activity(spark, folder)
    per_user = activity.groupBy("game_name", "user_id").agg(
        F.max(F.col("operation") == "purchase").alias("bought"),
        F.max(F.col("operation") == "play").alias("played"),
    )
    return (
        per_user.groupBy(F.col("game_name").alias("name"))
        .agg(
            F.count_if(F.col("bought")).alias("buyers"),
            F.count_if(F.col("bought") & ~F.col("played")).alias("never_played"),
        )
        .where(F.col("buyers") > 0)
    )


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of event time: distinct active users and rows."""
    log = read_table(spark, folder, "play_log").where(F.col("event_time").isNotNull())
    return log.groupBy(utc_day(F.col("event_time")).alias("day")).agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("rows"),
    )


def unmatched_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles found in only one of the two sources, with their row counts there."""
    act = (
        read_table(spark, folder, "play_log")
        .where(F.col("game_name").isNotNull())
        .groupBy(F.col("game_name").alias("title"))
        .agg(F.count(F.lit(1)).alias("activity_rows"))
    )
    sales = (
        read_table(spark, folder, "release_sales")
        .where(F.col("name").isNotNull())
        .groupBy(F.col("name").alias("title"))
        .agg(F.count(F.lit(1)).alias("sales_rows"))
    )
    both = act.join(sales, "title", "full_outer")
    return both.where(F.col("activity_rows").isNull() | F.col("sales_rows").isNull()).select(
        "title",
        F.when(F.col("sales_rows").isNull(), "activity_only").otherwise("sales_only").alias("side"),
        F.coalesce("activity_rows", "sales_rows").alias("row_count"),
    )


def title_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Activity titles that miss the sales table only by case, outer spaces or
    Unicode form, with the sales name they would match.

    Titles are reduced to distinct values before the normal form is computed,
    so the Python step sees each title once, not each row.
    """
    act = (
        read_table(spark, folder, "play_log")
        .where(F.col("game_name").isNotNull())
        .groupBy("game_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    names = read_table(spark, folder, "release_sales").where(F.col("name").isNotNull()).select("name").distinct()
    missing = act.join(names, act["game_name"] == names["name"], "left_anti")
    keyed = missing.withColumn("norm", normal_title(F.col("game_name"))).where(F.col("norm") != "")
    sales_forms = names.withColumn("norm", normal_title(F.col("name"))).groupBy("norm").agg(
        F.min("name").alias("matched_name")
    )
    return keyed.join(sales_forms, "norm").select("game_name", "matched_name", "rows")


def title_release_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Per activity title with sales tuples: how much the merge multiplies its metrics."""
    totals = title_totals(cleaned_activity(spark, folder))
    copies = tuple_counts(distinct_attributes(cleaned_sales(spark, folder)))
    return totals.join(copies, "name").select(
        "name",
        F.col("m").alias("tuples"),
        F.col("hours").alias("play_hours"),
        F.col("users").alias("players"),
        (F.col("hours") * F.col("m")).alias("merged_play_hours"),
        (F.col("users") * F.col("m")).alias("merged_players"),
    )


def merge_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts and purchase units of the merged table against its inputs.

    Each input is read in one aggregation pass whose one-row result is a
    scalar subquery (a struct of its figures); the answer is their one row.
    """
    activity = cleaned_activity(spark, folder)
    sales = cleaned_sales(spark, folder)
    table = merged(spark, folder)
    steam = (F.col("platform") == "steam") & F.col("release_id").isNull()
    merged_stats = table.agg(
        F.struct(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(steam).alias("steam"),
            F.sum(F.when(steam, F.col("global_sales") * F.lit(1_000_000.0))).alias("units"),
        )
    ).scalar()
    titles = title_totals(activity)
    copies = tuple_counts(distinct_attributes(sales))
    activity_stats = titles.join(copies, "name", "left").agg(
        F.struct(
            F.sum(F.coalesce("m", F.lit(1))).alias("fanned"),
            F.sum("units").alias("units"),
        )
    ).scalar()
    sales_rows = sales.agg(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        sales_rows.alias("sales_rows"),
        merged_stats["steam"].alias("steam_rows"),
        merged_stats["rows"].alias("merged_rows"),
        (sales_rows + F.coalesce(activity_stats["fanned"], F.lit(0))).cast("bigint").alias("expected_rows"),
        F.coalesce(activity_stats["units"], F.lit(0.0)).alias("purchase_units"),
        F.coalesce(merged_stats["units"], F.lit(0.0)).alias("merged_units"),
    )


def regional_sales_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Regional and global sales totals per platform of the cleaned sales table."""
    measures = ["na_sales", "eu_sales", "jp_sales", "other_sales", "global_sales"]
    return cleaned_sales(spark, folder).groupBy("platform").agg(*[F.sum(c).alias(c) for c in measures])


def engagement_by_publisher(spark: SparkSession, folder: str) -> DataFrame:
    """Per publisher: activity titles, hours and players without the merge's
    multiplication (from the one-tuple-per-title merge)."""
    table = merged(spark, folder, attributes="one")
    steam = table.where((F.col("platform") == "steam") & F.col("release_id").isNull())
    return steam.groupBy("publisher").agg(
        F.count_distinct("name").alias("titles"),
        F.sum("total_play_hours").alias("play_hours"),
        F.sum("unique_player_on_steam").alias("players"),
        F.sum(F.col("global_sales") * F.lit(1_000_000.0)).alias("units"),
    )


def top_titles_by_play_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 titles with the most hours played (NaN above any number), ranked."""
    rollup = rolled_up_activity(spark, folder)
    order = [F.col("total_play_hours").desc(), F.col("name").asc()]
    return ranked_top(rollup, order, 20, ["name", "total_play_hours"])


def title_daily_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC event day and title: purchase events, hours played and players.

    Copies of one event (rows equal in every column but ``received_at``) count
    once; rows without an event time or a title are left out.  Play hours sum
    the non-null values of play events; players are distinct non-null users.
    The per-(day, title, user) step of the distinct count spreads a busy title
    over its users before the per-(day, title) step.
    """
    log = read_table(spark, folder, "play_log").where(
        F.col("event_time").isNotNull() & F.col("game_name").isNotNull()
    )
    events = log.select("user_id", "game_name", "operation", "value", "extra", "event_time").dropDuplicates()
    play = (F.col("operation") == "play") & F.col("value").isNotNull()
    return events.groupBy(utc_day(F.col("event_time")).alias("day"), "game_name").agg(
        F.count_if(F.col("operation") == "purchase").alias("purchases"),
        F.sum(F.when(play, F.col("value")).otherwise(F.lit(0.0))).alias("play_hours"),
        F.count_distinct("user_id").alias("players"),
    )


def player_retention_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month in which users were first active, how many are active again in each later one.

    Any activity row with a user and an event time counts, by UTC calendar month.
    """
    log = read_table(spark, folder, "play_log").where("user_id is not null and event_time is not null")
    month = F.trunc(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("event_time").cast("timestamp_ntz")), "month")
    active = log.select("user_id", month.alias("month")).distinct()
    first = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = active.join(first, "user_id").groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("active_users"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_users", (F.col("active_users") / F.col("cohort_size")).alias("retention")
    )


def titles_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of titles that at least one percent of all buyers bought both of.

    Both titles of such a pair have that many buyers themselves, so only those are
    paired: at most a hundred times as many titles as an average buyer has, however
    large the log.  That also bounds the pairs of an account that buys everything.
    """
    log = read_table(spark, folder, "play_log").where("operation = 'purchase' and user_id is not null and game_name <> ''")
    bought = log.select("user_id", F.col("game_name").alias("title")).distinct()
    everyone = bought.agg(F.count_distinct("user_id")).scalar()
    common = bought.groupBy("title").agg(F.count(F.lit(1)).alias("buyers")).where(100 * F.col("buyers") >= everyone)
    baskets = bought.join(common.select("title"), "title")
    pairs = baskets.join(baskets.withColumnRenamed("title", "other_title"), "user_id").where("title <> other_title")
    both = pairs.groupBy("title", "other_title").agg(F.count(F.lit(1)).alias("buyers_both")).where(100 * F.col("buyers_both") >= everyone)
    others = common.select(F.col("title").alias("other_title"), F.col("buyers").alias("other_buyers"))
    confidence = F.col("buyers_both") / F.col("buyers")
    return both.join(common, "title").join(others, "other_title").select(
        "title",
        "other_title",
        "buyers_both",
        (F.col("buyers_both") / everyone).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("other_buyers") / everyone)).alias("lift"),
    )
