"""Read downloaded zip archives held as binary rows.

Spark's readers do not open zip files, so archives are unpacked by an
Arrow-batched ``mapInPandas`` step on the executors.  Archives are spread over
tasks by a hash of their name first (a shuffle of the compressed bytes, far
smaller than what they unpack to).  A task reads its members piece by piece and
emits their lines in bounded batches, so its memory doesn't grow with the size of
a member, and nothing passes through the driver.
"""

from __future__ import annotations

import sys

import io
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module run on executors; ship them by value so executors
# need not have the package on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


INVENTORY_SCHEMA = "archive_name string, readable boolean, members int, csv_members int, uncompressed_bytes bigint"
LINES_SCHEMA = "archive_name string, member_name string, line_no bigint, line string"
LINES_STRUCT = T.StructType(
    [
        T.StructField("archive_name", T.StringType()),
        T.StructField("member_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# What reading a member raises: bad data or checksum, an unknown method, a password.
DAMAGED = (zipfile.BadZipFile, zlib.error, OSError, ValueError, EOFError, NotImplementedError, RuntimeError)

# Lines, and characters, emitted per Arrow batch.
BATCH_LINES = 50_000
BATCH_TEXT = 1 << 24
PIECE = 1 << 20  # bytes of a member read at once


def _open(content: bytes) -> zipfile.ZipFile | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        archive.infolist()
        return archive
    except (zipfile.BadZipFile, zipfile.LargeZipFile, OSError, ValueError, EOFError):
        return None


def _inventory(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for name, content in zip(batch["archive_name"], batch["content"]):
            archive = _open(content)
            if archive is None:
                rows.append((name, False, None, None, None))
                continue
            files = [i for i in archive.infolist() if not i.filename.endswith("/")]
            csvs = [i for i in files if i.filename.lower().endswith(".csv")]
            rows.append((name, True, len(files), len(csvs), sum(i.file_size for i in csvs)))
        yield pd.DataFrame(rows, columns=["archive_name", "readable", "members", "csv_members", "uncompressed_bytes"]).astype(
            {"members": "Int32", "csv_members": "Int32", "uncompressed_bytes": "Int64"}
        )


def member_lines(member: BinaryIO) -> Iterator[str]:
    """Lines of a member: its bytes split at '\\n', no piece after a final newline,
    decoded as UTF-8, one trailing '\\r' removed from each line."""
    for line in io.BufferedReader(member, PIECE):
        text = line.removesuffix(b"\n").decode("utf-8", errors="replace")
        yield text.removesuffix("\r")


def is_whole(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> bool:
    """Whether a member can be read to its end, where its checksum is compared."""
    try:
        with archive.open(info) as member:
            while member.read(PIECE):
                pass
        return True
    except DAMAGED:
        return False


def _wanted(member: str, basename_prefix: str) -> bool:
    lower = member.lower()
    base = lower.rsplit("/", 1)[-1]
    return lower.endswith(".csv") and base.startswith(basename_prefix)


def _lines(basename_prefix: str, with_unreadable: bool = False):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: dict[str, list] = {"archive_name": [], "member_name": [], "line_no": [], "line": []}

        size = 0

        def flush() -> pd.DataFrame:
            frame = pd.DataFrame(out).astype({"line_no": "Int64"})
            for v in out.values():
                v.clear()
            return frame

        for batch in batches:
            for name, content in zip(batch["archive_name"], batch["content"]):
                archive = _open(content)
                if archive is None:
                    if with_unreadable:
                        out["archive_name"].append(name)
                        out["member_name"].append(None)
                        out["line_no"].append(None)
                        out["line"].append(None)
                    continue
                for info in archive.infolist():
                    if info.filename.endswith("/") or not _wanted(info.filename, basename_prefix):
                        continue
                    if not is_whole(archive, info):
                        if with_unreadable:
                            out["archive_name"].append(name)
                            out["member_name"].append(info.filename)
                            out["line_no"].append(None)
                            out["line"].append(None)
                        continue
                    with archive.open(info) as member:
                        for i, line in enumerate(member_lines(member), start=1):
                            out["archive_name"].append(name)
                            out["member_name"].append(info.filename)
                            out["line_no"].append(i)
                            out["line"].append(line)
                            size += len(line)
                            if len(out["line"]) >= BATCH_LINES or size >= BATCH_TEXT:
                                yield flush()
                                size = 0
        if out["line"]:
            yield flush()

    return run


def spread(archives: DataFrame, partitions: int | None = None) -> DataFrame:
    """Archives hash-partitioned by name so that unpacking runs on many tasks."""
    n = partitions or int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("archive_name", "content").repartition(n, "archive_name")


def archive_inventory(archives: DataFrame) -> DataFrame:
    """Per archive: whether it opens, file members, CSV members, their uncompressed size."""
    return spread(archives).mapInPandas(_inventory, INVENTORY_SCHEMA)


def csv_member_lines(archives: DataFrame, basename_prefix: str = "") -> DataFrame:
    """One row per line of every CSV member (whose file name starts with
    ``basename_prefix``, any case) of every archive that opens."""
    return spread(archives).mapInPandas(_lines(basename_prefix.lower()), LINES_SCHEMA)


def unpack(archives: DataFrame, basename_prefix: str = "") -> DataFrame:
    """Lines of CSV members as in :func:`csv_member_lines`, plus one row per
    archive that does not open, with null ``member_name``, ``line_no`` and
    ``line``, and one per member that can't be read, with null ``line_no`` and
    ``line``; one pass over the archives gives all of them."""
    return spread(archives).mapInPandas(_lines(basename_prefix.lower(), with_unreadable=True), LINES_SCHEMA)


def unreadable_archives(archives: DataFrame) -> DataFrame:
    """Names of archives that do not open as zip files."""
    return archive_inventory(archives).where(~F.col("readable")).select("archive_name")
