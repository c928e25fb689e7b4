"""Complete jobs over the project's tables.

Each job function takes ``(spark, folder)``, where ``folder`` holds the
project's parquet tables, and returns a lazy DataFrame.  Jobs that must write
something (tables, CSV folders, stream checkpoints) write under the shared
folder named by ``spark.checkpoint.dir`` (see :mod:`gamefold.session`).
"""
