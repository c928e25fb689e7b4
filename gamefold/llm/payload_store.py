"""A content-addressed WARC archive.

Payload bytes are stored once each under their SHA-256, in a table bucketed by that
digest.  The exact header of every record is a row of a second table.  Joining
the two gives back the original records, byte for byte.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamefold.llm.scratch import Scratch
from gamefold.session import shared_dir
from gamefold.sources.tables import read_table

REVISIT_BYTES = 1000
NEWLINE = "\r\n"
SEEN_AT = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(">"))


def _field(header: Column, name: str) -> Column:
    """The value of a header line, null where the header has no such line."""
    return F.nullif(F.regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r]*)\r\n", 1), F.lit(""))


class WarcStore:
    """The archive under a new folder of its own in the cluster's shared folder.

    Payloads lie in as many buckets as the session shuffles into, unless ``buckets`` says otherwise.
    """

    def __init__(self, spark: SparkSession, buckets: int | None = None) -> None:
        self.spark, self.scratch = spark, Scratch(spark, "warc-headers")
        self.headers: list[DataFrame] = []
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.payloads = f"warc_payloads_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.payloads} (digest BINARY, payload BINARY) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
            f"LOCATION '{shared_dir(spark)}/gamefold/warc/{self.payloads}'"
        )

    def _store(self, payloads: DataFrame) -> None:
        """Store each ``payload`` that the archive doesn't have yet, once."""
        hashed = payloads.withColumn("digest", F.unhex(F.sha2("payload", 256)))
        # Each task keeps one copy of a payload before anything is shuffled.
        distinct = hashed.groupBy("digest").agg(F.any_value("payload").alias("payload"))
        if self.headers:
            distinct = distinct.join(self.spark.table(self.payloads).select("digest"), "digest", "left_anti")
        distinct.select("digest", "payload").write.insertInto(self.payloads)
        self.spark.catalog.refreshTable(self.payloads)

    def take_in(self, records: DataFrame) -> None:
        """Archive records that exist already: ``page_id``, ``header`` and ``payload``.

        The header is kept as it is, up to its closing empty line; the payload is the
        record's whole block (null: empty), as long as the header's Content-Length says.
        """
        rows = records.select("page_id", "header", F.coalesce("payload", F.lit(b"")).alias("payload"))
        self._store(rows.select("payload"))
        self.headers.append(self.scratch.keep(rows.select("page_id", "header", F.unhex(F.sha2("payload", 256)).alias("digest"))))

    def close(self) -> None:
        """Take the payload table out of the session's catalog; its files stay."""
        self.spark.sql(f"DROP TABLE {self.payloads}")

    def write(self, pages: DataFrame, seen_at: str = SEEN_AT) -> None:
        """Archive ``page_id``, ``url`` and ``html``; a null html is an empty payload.

        Of records with equal payloads of ``REVISIT_BYTES`` or more, the one with the
        largest id is the response and the others revisit it.  Smaller payloads are
        stored once too, but all their records are responses.  Records archived by
        earlier calls are not revisited.
        """
        payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
        self._store(pages.select(payload.alias("payload")))
        records = self.scratch.keep(
            pages.select("page_id", "url", payload.alias("payload")).select(
                "page_id", "url", F.octet_length("payload").alias("n"), F.unhex(F.sha2("payload", 256)).alias("digest"), F.sha1("payload").alias("sha1")
            )
        )
        first = records.where(F.col("n") >= REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("response"))
        placed = records.join(first.withColumnRenamed("digest", "of"), F.col("digest") == F.col("of"), "left")
        revisit = F.col("response").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response"))
        lines = [
            F.lit("WARC/1.1"),
            F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
            F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
            F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
            F.lit(f"WARC-Date: {seen_at}"),
            F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
            F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("response")))),
            F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
            F.concat(F.lit("Content-Length: "), F.col("n").cast("string")),
        ]
        header = F.concat(F.concat_ws(NEWLINE, *lines), F.lit(NEWLINE * 2))
        self.headers.append(self.scratch.keep(placed.select("page_id", header.alias("header"), "digest")))

    def records(self) -> DataFrame:
        """The records as written: ``page_id``, ``header``, ``payload``, its length and SHA-1.

        Length and SHA-1 are taken from the stored bytes, once per payload.  A record whose
        payload has another digest or length than when it was archived stops the job.
        """
        stored = self.spark.table(self.payloads).select(
            F.col("digest").alias("stored"), "payload", F.octet_length("payload").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"), F.unhex(F.sha2("payload", 256)).alias("actual")
        )
        joined = reduce(DataFrame.unionByName, self.headers).join(stored, F.col("digest") == F.col("stored"), "left")
        right = F.col("digest").eqNullSafe(F.col("actual")) & (_field(F.col("header"), "Content-Length") == F.col("payload_bytes").cast("string"))
        checked = F.when(F.coalesce(right, F.lit(False)), F.col("header")).otherwise(F.raise_error(F.lit("a stored payload doesn't match its record")).cast("string"))
        return joined.select("page_id", checked.alias("header"), "payload", "payload_bytes", "payload_digest")


def record_bytes() -> Column:
    """A whole WARC record, for the rows of ``WarcStore.records``."""
    return F.concat(F.encode("header", "UTF-8"), F.col("payload"), F.lit((NEWLINE * 2).encode()))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and read the archive back, one row per record."""
    store = WarcStore(spark)
    pages = read_table(spark, folder, "pages")
    store.write(pages)
    header = F.col("header")
    refers = F.regexp_extract(F.coalesce(_field(header, "WARC-Refers-To"), F.lit("")), "<urn:page:(.*)>", 1)
    found = store.records().select(
        "page_id",
        F.col("payload_bytes").cast("bigint").alias("payload_bytes"),
        "payload_digest",
        _field(header, "WARC-Type").alias("record_type"),
        F.nullif(refers, F.lit("")).cast(pages.schema["page_id"].dataType).alias("refers_to"),
    )
    kept = store.scratch.keep(found)
    store.close()
    return kept
