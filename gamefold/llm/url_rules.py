"""Allow and block URLs by host and path rules held in a sorted digest array.

A rule list is stored as four flat files: the sorted 64-bit xxHash keys of the
rules' ``host/path`` strings, the offsets of those strings, the strings
themselves, and the lengths that rule paths have.  Executors memory-map the files, so a list of many millions of rules
costs no heap and is shared by all workers of a machine.  Every URL probes the
keys of its host's suffixes and path's prefixes with one vectorised binary search
per Arrow batch; a hit counts only if the stored string is equal too.
"""

from __future__ import annotations

import os
import sys
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from gamefold.llm.scratch import Scratch
from gamefold.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (verdict, host, path prefix) of the crawl's rules.
CRAWL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
MAX_LIST_BYTES = 2 << 30
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    ends = [i for i in (rest.find(c) for c in "?#") if i >= 0]
    rest = rest[: min(ends)] if ends else rest
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


class RuleArray:
    """The sorted digest array, written once and memory-mapped by its readers."""

    @staticmethod
    def files(rules: list[tuple[str, str, str]]) -> dict[str, np.ndarray]:
        """What each file holds.  ``rules``: (verdict, host, path prefix); of equal host and path the last counts."""
        texts = {host + path: (verdict, len(host)) for verdict, host, path in rules}
        entries = sorted((xxhash.xxh64_intdigest(t), f"{verdict[0]}{size}|{t}".encode()) for t, (verdict, size) in texts.items())
        return {
            "keys": np.array([k for k, _ in entries], np.uint64),
            "offsets": np.cumsum([0, *(len(s) for _, s in entries)], dtype=np.int64),
            "strings": np.frombuffer(b"".join(s for _, s in entries), np.uint8),
            "lengths": np.array(sorted({len(path) for _, _, path in rules}), np.int64),
        }

    def __init__(self, prefix: str) -> None:
        read = lambda name, kind: np.memmap(prefix + name, kind, "r") if os.path.getsize(prefix + name) else np.empty(0, kind)
        self.keys, self.offsets = read("keys", np.uint64), read("offsets", np.int64)
        self.strings, self.lengths = read("strings", np.uint8), read("lengths", np.int64).tolist()

    def entry(self, at: int) -> tuple[str, int, str]:
        """Verdict, host length and full string of one stored rule."""
        head, _, text = bytes(self.strings[self.offsets[at] : self.offsets[at + 1]]).decode().partition("|")
        return {"a": "allow", "b": "block"}[head[0]], int(head[1:]), text

    def match(self, parts: list[tuple[str, str]]) -> list[tuple[str, str] | None]:
        """The longest fitting rule of each (host, path): its string and verdict."""
        probes, owners, hosts = [], [], []
        for row, (host, path) in enumerate(parts):
            labels = host.split(".") if host else []
            for k in range(len(labels)):
                suffix = ".".join(labels[k:])
                for n in self.lengths:
                    if n > len(path):
                        break
                    probes.append(suffix + path[:n])
                    owners.append(row)
                    hosts.append(len(suffix))
        best: list[tuple[str, str] | None] = [None] * len(parts)
        if not probes or not len(self.keys):
            return best
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, probes), np.uint64, len(probes))
        first = np.searchsorted(self.keys, wanted)
        for i in np.flatnonzero(self.keys[np.minimum(first, len(self.keys) - 1)] == wanted):
            at = int(first[i])
            while at < len(self.keys) and self.keys[at] == wanted[i]:  # equal keys of different strings
                verdict, size, text = self.entry(at)
                if text == probes[i] and size == hosts[i] and (best[owners[i]] is None or len(text) > len(best[owners[i]][0])):
                    best[owners[i]] = (text, verdict)
                at += 1
        return best


def judge_urls(spark: SparkSession, urls: DataFrame, rules: list[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` for each ``page_id`` and ``url``.

    A rule fits its host and the host's subdomains where the path starts with the
    rule's path; the longest ``host/path`` wins.  A URL that no rule fits, null ones
    included, gets ``default`` and a null rule.  Lists over 2 GB are refused: every
    executor keeps a copy on disk.
    """
    files = RuleArray.files(rules)
    if sum(data.nbytes for data in files.values()) > MAX_LIST_BYTES:
        raise ValueError("the rule list is too long to copy to every executor; judge with parts of it")
    scratch, prefix = Scratch(spark, "url-rules"), f"{uuid.uuid4().hex}-"
    for name, data in files.items():
        spark.sparkContext.addFile(scratch.keep_file(prefix + name, data.tobytes()))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        array = RuleArray(SparkFiles.get(prefix))
        for batch in batches:
            parts = [split_url(url) for url in batch.column("url").to_pylist()]
            found = array.match(parts)
            columns = [
                batch.column("page_id"),
                pa.array([host for host, _ in parts], pa.string()),
                pa.array([path for _, path in parts], pa.string()),
                pa.array([rule and rule[0] for rule in found], pa.string()),
                pa.array([rule[1] if rule else default for rule in found], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "host", "path", "rule", "verdict"])

    kind = urls.schema["page_id"].dataType.simpleString()
    return urls.select("page_id", "url").mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by the crawl's rules."""
    return judge_urls(spark, read_table(spark, folder, "pages"), CRAWL_RULES)
