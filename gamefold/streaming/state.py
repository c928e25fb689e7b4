"""Tables written once per micro-batch, and the runner for batch functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

BATCH = "batch_id"
DISORDER = 3_600_000_000  # microseconds that received_at may run backwards
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class BatchLog:
    """A table whose rows are written per micro-batch under ``<path>/batch_id=<n>``.

    Writing batch ``n`` replaces that batch's folder only, so replays are
    idempotent.  Readers choose the batches they see: ``before(n)`` gives the
    state a batch builds on, ``all()`` and ``latest()`` what the stream has
    produced.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")

    def _read(self) -> DataFrame:
        full = T.StructType(self.schema.fields + [T.StructField(BATCH, T.LongType())])
        try:
            return self.spark.read.schema(full).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], full)

    def before(self, batch_id: int) -> DataFrame:
        return self._read().where(F.col(BATCH) < batch_id).drop(BATCH)

    def reported(self) -> DataFrame:
        """Rows written as ``final``, and the others as the last batch reported them."""
        rows = self._read()
        last = rows.agg(F.max(BATCH)).scalar()
        return rows.where(F.col("final") | (F.col(BATCH) == last)).drop(BATCH)

    def all(self) -> DataFrame:
        return self._read().drop(BATCH)

    def of(self, batch_id: int) -> DataFrame:
        return self._read().where(F.col(BATCH) == batch_id).drop(BATCH)

    def newest(self, part: str, batch_id: int | None = None) -> DataFrame:
        """For each value of ``part``, never null, the rows of the last batch (up to ``batch_id``) that wrote any."""
        rows = self._read() if batch_id is None else self._read().where(F.col(BATCH) <= batch_id)
        last = rows.groupBy(part).agg(F.max(BATCH).alias(BATCH))
        return rows.join(F.broadcast(last), [part, BATCH]).select(*self.schema.fieldNames())

    def latest(self) -> DataFrame:
        rows = self._read()
        last = rows.agg(F.max(BATCH)).scalar()
        return rows.where(F.col(BATCH) == last).drop(BATCH)


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query that keeps its state on disk, as the state of a growing log outgrows memory.

    A store that the session names stands, and so does the one that a checkpoint began with.
    """
    if spark.conf.get(STATE_STORE, None):
        return writer.start()
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        return writer.start()  # the query takes its settings along
    finally:
        spark.conf.unset(STATE_STORE)


def start_batches(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start ``process`` on the stream's micro-batches.

    With ``every`` (for example ``"1 minute"``) the query keeps running and
    triggers on that interval; without it, it processes what is available now
    and stops.  Progress is kept in ``checkpoint``; a later start continues
    after the last committed batch and a batch interrupted mid-way is replayed.
    """
    writer = stream.writeStream.outputMode(mode).foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return _start(stream.sparkSession, writer)


def run_batches(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "append",
) -> None:
    """Run ``process`` on every micro-batch available now, then stop."""
    start_batches(stream, process, checkpoint, mode=mode).awaitTermination()


def start_settling(
    stream: DataFrame,
    settle: Callable[[DataFrame, int], DataFrame],
    report: Callable[[DataFrame], DataFrame],
    log: BatchLog,
    out: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Follow events as long as later ones can change what they are part of.

    ``settle`` gets the distinct events that are open, without ``received_at``, and up to
    which microsecond all have arrived; it adds whether each is ``final``.  ``log`` stores
    what ``report`` makes of them.  Each batch passes the events still open on to
    the next, so it costs what its own rows and the open ones cost.
    """
    spark = stream.sparkSession
    schema = T.StructType([f for f in stream.schema.fields if f.name != "received_at"])
    still_open = BatchLog(spark, f"{out}/open", schema)
    marks = BatchLog(spark, f"{out}/arrived", T.StructType.fromDDL("micros bigint"))

    def process(new: DataFrame, batch_id: int) -> None:
        newest = new.agg(F.max(F.unix_micros("received_at")).alias("micros")).union(marks.of(batch_id - 1))
        marks.write(newest.agg(F.max("micros").alias("micros")), batch_id)
        arrived = (marks.of(batch_id).first()[0] or 0) - DISORDER
        events = new.select(*schema.fieldNames()).union(still_open.of(batch_id - 1)).distinct()
        rows = settle(events, arrived).persist()
        try:
            log.write(report(rows), batch_id)
            still_open.write(rows.where("not final"), batch_id)
        finally:
            rows.unpersist()

    return start_batches(stream, process, checkpoint, every)


def start_to_files(stream: DataFrame, path: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Append a stateless stream to a parquet folder with exactly-once commits."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return _start(stream.sparkSession, writer)


def run_to_files(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Append what the stream has now to a parquet folder, then stop."""
    start_to_files(stream, path, checkpoint).awaitTermination()
