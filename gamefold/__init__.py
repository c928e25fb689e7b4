"""gamefold: merge per-user game activity logs into release sales tables with Spark.

The library is a set of lazy ``DataFrame -> DataFrame`` functions plus a few
jobs that read landed files, write tables and run streams.  Everything is
expressed with the DataFrame API so that Catalyst can push filters and
projections into the scans and Spark can plan shuffles and joins.

Sub-packages
------------
functions   column expressions (null filling, CSV field parsing, title forms)
sources     readers and writers: parquet tables, landed CSV lines, zip archives,
            catalog registration, CSV sinks
operators   reusable transformations: cleaning, rollup, merge, top-n, points,
            upsert, approximate summaries
plans       complete jobs built from operators: reports, audits, the pipeline
streaming   Structured Streaming versions of the activity jobs
"""

from gamefold.schemas import ACTIVITY_COLUMNS, SALES_COLUMNS

__all__ = ["ACTIVITY_COLUMNS", "SALES_COLUMNS"]
