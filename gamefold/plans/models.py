"""Models of sales against engagement, trained with Spark ML.

Training data are per-title rows derived from the whole tables by Spark jobs;
fitting runs in Spark ML's distributed solvers.  Only fitted parameters (a few
numbers) come back to the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamefold.operators.cleaning import dedup_rows
from gamefold.operators.rollup import title_totals
from gamefold.plans.merge_jobs import cleaned_activity, merged
from gamefold.sources.tables import read_sales, read_table


def engagement_points(table: DataFrame) -> DataFrame:
    """Per activity title of a merged table: total sales, hours and players."""
    return (
        table.where(F.col("total_play_hours").isNotNull() & F.col("global_sales").isNotNull())
        .groupBy("name")
        .agg(
            F.sum("global_sales").alias("total_sales"),
            F.max("total_play_hours").alias("total_play_hours"),
            F.max("unique_player_on_steam").alias("unique_player_on_steam"),
        )
    )


def fit_linear(df: DataFrame, label: str, features: list[str]):
    """Ordinary least squares (no regularization) with an intercept."""
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(df)
    lr = LinearRegression(featuresCol="features", labelCol=label, regParam=0.0, solver="normal",
                          standardization=False)
    return lr.fit(assembled)


def sales_engagement_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per active title as a linear function of hours and players."""
    points = engagement_points(merged(spark, folder))
    usable = points.where(
        ~F.isnan("total_sales") & ~F.isnan("total_play_hours")
    ).withColumn("unique_player_on_steam", F.col("unique_player_on_steam").cast("double")).checkpoint()
    model = fit_linear(usable, "total_sales", ["total_play_hours", "unique_player_on_steam"])
    coef = model.coefficients.toArray()
    return spark.createDataFrame(
        [(int(model.summary.numInstances), float(model.intercept), float(coef[0]), float(coef[1]),
          float(model.summary.r2))],
        "n bigint, intercept double, coef_hours double, coef_players double, r2 double",
    )


def title_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per activity title: units bought, hours played and distinct players.

    Rows without a title are left out.  The result is stored, so that fitting and
    scoring don't read the log again.
    """
    totals = title_totals(cleaned_activity(spark, folder)).where("name <> ''")
    return totals.where(~F.isnan("units") & ~F.isnan("hours")).select(
        "name", "units", "hours", F.col("users").cast("double").alias("players")
    ).checkpoint()


def predict_title_sales_from_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Fit global sales per title on its activity rollup and score titles whose
    sales aren't known.

    Titles with known sales train a least-squares model (label: the sum of
    their releases' global sales, unknown ones left out); the output lists every
    activity title with its features, its known sales (null when no release has
    any) and the model's prediction, flagged ``scored`` where sales aren't known.
    """
    features = title_features(spark, folder)
    sales = (
        dedup_rows(read_sales(spark, folder))
        .where(F.col("global_sales").isNotNull() & ~F.isnan("global_sales"))
        .groupBy("name")
        .agg(F.sum("global_sales").alias("known_sales"))
    )
    rows = features.join(sales, "name", "left").checkpoint()
    train = rows.where(F.col("known_sales").isNotNull())
    model = fit_linear(train, "known_sales", ["units", "hours", "players"])
    scored = model.transform(VectorAssembler(inputCols=["units", "hours", "players"], outputCol="features").transform(rows))
    return scored.select(
        "name", "units", "hours", "players", "known_sales",
        F.col("prediction").alias("predicted_sales"),
        F.col("known_sales").isNull().alias("scored"),
    )


def title_engagement_clusters(spark: SparkSession, folder: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster titles by hours per player, purchases per player and players.

    Features are standardized, then k-means (k-means|| initialization, Lloyd
    refinement until the centers settle) runs in Spark ML.  Output: each
    title's features and its cluster number.
    """
    base = title_features(spark, folder).where(F.col("players") > 0).select(
        "name",
        (F.col("hours") / F.col("players")).alias("hours_per_player"),
        (F.col("units") / F.col("players")).alias("purchases_per_player"),
        "players",
    )
    cols = ["hours_per_player", "purchases_per_player", "players"]
    vec = VectorAssembler(inputCols=cols, outputCol="raw").transform(base)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=1e-6, featuresCol="features").fit(scaled)
    return model.transform(scaled).select(
        "name", *cols, F.col("prediction").cast("int").alias("cluster"),
        vector_to_array("features").alias("scaled_features"),
    )


def sample_titles_for_review(spark: SparkSession, folder: str, per_title: int = 5, seed: int = 42) -> DataFrame:
    """A reproducible random sample: ``per_title`` activity rows of every title.

    Titles with fewer rows give all of theirs.  Rows are drawn by a hash of their own
    values and the seed, so the sample doesn't depend on partitioning or row order.
    Each task keeps its first ``per_title`` rows of a title before the shuffle, so a
    title's rows never meet in one task.
    """
    log = read_table(spark, folder, "play_log")
    draw = F.xxhash64(*log.columns, F.lit(seed))
    by_draw = Window.partitionBy("game_name").orderBy("draw")
    rows = log.withColumn("draw", draw).withColumn("place", F.row_number().over(by_draw))
    return rows.where(F.col("place") <= per_title).drop("place")
