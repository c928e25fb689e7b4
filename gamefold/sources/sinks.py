r"""CSV sinks and their readers.

Two sets of text rules:

* default: Spark's CSV defaults, as the merged export uses them; leading and
  trailing white space of text is removed on write and an empty text reads
  back as null.
* lossless: a header, every value quoted, doubled quotes inside, white space
  kept, null written as the marker ``\N`` and '' as ``""``; reading back
  with the same rules gives the same rows.  Text that begins with a backslash
  gets one more, so that no text is taken for the marker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOSSLESS_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
    "nullValue": "\\N",
    "emptyValue": "",
}


def sink_csv(df: DataFrame, path: str, single_file: bool = False, **options: str) -> None:
    """Write ``df`` as CSV with a header, replacing the folder's previous content.

    ``single_file`` gathers the rows into one task that writes one file; the
    upstream work keeps its parallelism because the rows are shuffled to that
    task rather than coalesced into it.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").options(header="true", **options).csv(path)


def read_csv_folder(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """Read a CSV folder with a header, binding columns to ``schema``."""
    return spark.read.options(header="true", multiLine="true", **options).schema(schema).csv(path)


def _texts(df: DataFrame, change) -> DataFrame:
    """``df`` with ``change`` applied to text that begins with a backslash."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({n: F.when(F.col(n).startswith("\\"), change(F.col(n))).otherwise(F.col(n)) for n in names})


def escaped(df: DataFrame) -> DataFrame:
    """Text as the lossless rules write it."""

    def longer(text: Column) -> Column:
        return F.concat(F.lit("\\"), text)

    return _texts(df, longer)


def land_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV text that reads back as exactly the same rows."""
    escaped(df).write.mode("overwrite").options(**LOSSLESS_OPTIONS).csv(path)


def read_landed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`land_csv`."""
    return _texts(spark.read.options(**LOSSLESS_OPTIONS).schema(schema).csv(path), lambda text: F.substr(text, F.lit(2)))
