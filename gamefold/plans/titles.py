"""One record per title across the sales table and the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamefold.functions.titles import bare_title
from gamefold.operators.rollup import conditional_sum
from gamefold.operators.spelling import nearest_forms
from gamefold.plans.merge_jobs import cleaned_activity, cleaned_sales
from gamefold.sources.tables import stored_copy


def master_titles(sales: DataFrame, activity: DataFrame) -> DataFrame:
    """Titles of both cleaned tables, however they are spelled.

    Names with the same bare form are one title.  A form that only the activity log has
    joins the nearest form of the sales table, if one is near enough to be what was meant.
    Names without letters or numerals are left out.  A title goes by its most frequent name
    in sales, or in activity where nothing was sold.
    """
    # By title and player the log is small enough to be read twice, and players can still be told apart.
    played = stored_copy(
        activity.groupBy(F.col("game_name").alias("name"), "user_id").agg(
            conditional_sum("operation", "purchase", "value").alias("units"),
            conditional_sum("operation", "play", "value").alias("hours"),
            F.count(F.lit(1)).alias("rows"),
        ),
        "played",
    )
    sold = sales.groupBy("name").agg(F.count(F.lit(1)).alias("releases"), F.sum("global_sales").alias("global_sales"))
    names = sold.join(played.groupBy("name").agg(F.sum("rows").alias("rows")), "name", "full_outer")
    names = stored_copy(names.select("*", bare_title(F.col("name")).alias("bare")).select("*", "bare.*").drop("bare").where("form <> ''"), "names")

    forms = names.groupBy("form", "numerals").agg(F.count("releases").alias("sold"))
    near = nearest_forms(forms.where("sold = 0"), forms.where("sold > 0")).select("form", "nearest")
    placed = stored_copy(names.join(near, "form", "left").withColumn("title_form", F.coalesce("nearest", "form")), "placed")

    records = placed.groupBy("title_form").agg(
        F.min(F.when(F.col("releases").isNotNull(), F.struct(-F.col("releases"), "name"))).alias("in_sales"),
        F.min(F.when(F.col("rows").isNotNull(), F.struct(-F.col("rows"), "name"))).alias("in_activity"),
        F.count(F.lit(1)).alias("spellings"),
        F.coalesce(F.sum("releases"), F.lit(0)).alias("releases"),
        F.coalesce(F.sum("global_sales"), F.lit(0.0)).alias("global_sales"),
    )
    engaged = played.join(placed.select("name", "title_form"), "name").groupBy("title_form").agg(
        F.sum("units").alias("units"), F.sum("hours").alias("play_hours"), F.count_distinct("user_id").alias("players")
    )
    return records.join(engaged, "title_form", "left").select(
        F.coalesce("in_sales.name", "in_activity.name").alias("title"),
        "spellings",
        "releases",
        "global_sales",
        F.coalesce("units", F.lit(0.0)).alias("units"),
        F.coalesce("play_hours", F.lit(0.0)).alias("play_hours"),
        F.coalesce("players", F.lit(0)).alias("players"),
    )


def title_master(spark: SparkSession, folder: str) -> DataFrame:
    """Each title once, with its releases, sales, units, hours and players."""
    return master_titles(cleaned_sales(spark, folder), cleaned_activity(spark, folder))
