"""Exact deduplication against a persistent index of text digests.

The index is a parquet table bucketed and sorted by digest: one row per distinct
text with the document that stands for it.  New documents are compared with it by
a sort-merge anti-join that leaves the index's side where it lies, and the texts
not seen before are appended.  Texts are equal when they are identical after
lower-casing A-Z; a null text counts as empty.
"""

from __future__ import annotations

import hashlib
import sys
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from gamefold.llm.scratch import Scratch
from gamefold.llm.words import text_bytes
from gamefold.session import shared_dir
from gamefold.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_digests(docs: DataFrame, name: str = "digest") -> DataFrame:
    """The documents with the SHA-256 of their lower-cased text as a last column."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lower = np.arange(256, dtype=np.uint8)
        lower[65:91] += 32
        for batch in batches:
            data, ends = text_bytes(batch.column("text"))
            found = [hashlib.sha256(lower[data[a:b]]).digest() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], names=[*batch.schema.names, name])

    return docs.mapInArrow(digests, StructType([*docs.schema.fields, StructField(name, BinaryType())]))


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 ``digest`` of each document's lower-cased text."""
    return with_digests(docs.select("doc_id", "text")).select("doc_id", "digest")


class DigestIndex:
    """Digests of all texts taken in so far, kept in the folder ``path``.

    Opening the same folder again, in this session or a later one, goes on with
    what it holds.  The number of buckets is fixed when the index is made: choose it for
    the size that the index will grow to.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int) -> None:
        self.spark = spark
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def rows(self) -> DataFrame:
        """One row per distinct text: ``digest`` and ``keep_id``."""
        return self.spark.table(self.table)

    def add(self, digests: DataFrame) -> None:
        """Take in new documents; of equal new texts the largest ``doc_id`` is entered.

        A text that the index already has keeps its entry.
        """
        new = digests.groupBy("digest").agg(F.max("doc_id").cast("bigint").alias("keep_id"))
        unseen = new.join(self.rows().hint("merge"), "digest", "left_anti")
        unseen.select("digest", "keep_id").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)

    def close(self) -> None:
        """Take the index out of the session's catalog; its folder stays."""
        self.spark.sql(f"DROP TABLE {self.table}")


def exact_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Group documents by equal text, using a digest index made for this run.

    Returns one row per input row: ``doc_id``, ``keep_id`` (largest id with that
    text), ``group_size``, ``kept`` and ``text_sha256``.  The documents are taken in
    as two deliveries, the half with the larger ids first, so that the text already
    in the index is the one that stays.  Null ids never stay while another row has
    the text; repeated rows are counted each, and share their ``kept``.
    """
    scratch = Scratch(spark, "exact-groups")
    digests = scratch.keep(text_digests(docs))
    index = DigestIndex(spark, f"{shared_dir(spark)}/gamefold/digest-index/{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions")))
    middle = digests.agg(F.min("doc_id") / 2 + F.max("doc_id") / 2).first()[0] or 0
    newer = F.coalesce(F.col("doc_id") >= F.lit(middle), F.lit(False))
    index.add(digests.where(newer))
    index.add(digests.where(~newer))
    sizes = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    groups = scratch.keep(sizes.join(index.rows(), "digest"))
    index.close()
    return digests.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents without copies: of equal texts the largest ``doc_id`` stays, once.

    Every text stays on one row, also one without an id or with an id that other texts have.
    """
    longest = max(docs.columns, key=len)
    own, kept_copy = f"{longest}_digest", f"{longest}_kept"  # names that no column has
    row = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    kept = exact_groups(spark, docs).where("kept").select(F.concat("text_sha256", row).alias(kept_copy)).distinct()
    copies = with_digests(docs, own).withColumn(own, F.concat(F.lower(F.hex(own)), row))
    return copies.join(kept, F.col(own) == F.col(kept_copy), "left_semi").dropDuplicates([own]).drop(own)


def document_exact_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_groups(spark, read_table(spark, folder, "documents"))
