"""Column names and schemas of the activity log and the release sales table."""

from pyspark.sql import types as T

# The five columns that make up the activity table, in file order.
ACTIVITY_COLUMNS = ["user_id", "game_name", "operation", "value", "extra"]

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("game_name", T.StringType()),
        T.StructField("operation", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("extra", T.IntegerType()),
    ]
)

# Columns of the release sales table, in file order.
SALES_SCHEMA = T.StructType(
    [
        T.StructField("release_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("na_sales", T.DoubleType()),
        T.StructField("eu_sales", T.DoubleType()),
        T.StructField("jp_sales", T.DoubleType()),
        T.StructField("other_sales", T.DoubleType()),
        T.StructField("global_sales", T.DoubleType()),
    ]
)
SALES_COLUMNS = SALES_SCHEMA.fieldNames()

# Metric columns the merge appends to the sales columns.
METRIC_COLUMNS = ["total_play_hours", "unique_player_on_steam"]

# Declared type names of a table spec and the Spark types they stand for.
DECLARED_TYPES = {"int": T.IntegerType(), "str": T.StringType(), "double": T.DoubleType()}

# Cleaning policies a table spec may name.
NULL_POLICIES = ("use_zero", "drop_row")
