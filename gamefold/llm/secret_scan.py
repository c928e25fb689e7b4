"""Find secrets in texts: known patterns, and strings that don't compress.

Three patterns find assigned passwords and keys, cloud access keys, and long hex
strings.  Beyond them, a long string on either side of a sensitive word is a candidate,
and so are the long strings next to it, up to the neighbouring lines.  Each is
compressed with zstandard whose dictionary holds common identifiers and the text
around the candidate: a name or a phrase costs few further bytes there, a random
key about as many as any random string of its length and alphabet, and is reported.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from gamefold.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = ("assign", "access", "hex", "novel")
# Shortest match of each pattern; for assign, of the assigned value.
SHORTEST = {"assign": 12, "access": 18, "hex": 16, "novel": 20}
AROUND = 400  # characters on either side that prime the dictionary
NEAR = 48  # most characters between a sensitive word and a candidate, or between two candidates
NOVELTY = 0.8  # share of a random string's compressed bytes, from which a string is novel
LONGEST = 4096  # characters of the random strings; the cost of longer ones is in proportion
# What random keys are written in, the smallest first.
ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    string.hexdigits,
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
)
KNOWN: dict[tuple[str, int], int] = {}  # what random strings cost; at most LONGEST for each alphabet
TURNS = 0.3  # share of neighbours of different case from which letters alone look random

# Names that code uses often; strings made of them are not secrets.
IDENTIFIERS = (
    "public private protected static final const return import export default function class interface "
    "username password secret token api_key access_key client_id client_secret authorization bearer "
    "credentials configuration environment variable localhost database connection host port user "
    "request response header content-type application/json text/html utf-8 http:// https:// www. .com .org "
    "document.getElementById addEventListener System.out.println self.assertEqual __init__ __name__ "
    "getAttribute setAttribute toString parseInt undefined null true false None True False "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789"
)


def patterns() -> dict[str, re.Pattern]:
    """The scan's patterns; only ASCII letters match in either case."""
    return {
        "assign": re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
        ),
        "access": re.compile(r"AKIA[A-Z0-9]+"),
        "hex": re.compile(r"[0-9a-f]{16,}"),
        "sensitive": re.compile(r"key|auth|credential|private|secret|token|passw|signature|bearer", re.IGNORECASE | re.ASCII),
        "string": re.compile(r"[A-Za-z0-9+/_-]{20,}=*"),
    }


def further_bytes(value: str, around: str) -> int:
    """Compressed bytes that ``value`` costs, given identifiers and the text around it."""
    primed = zstandard.ZstdCompressionDict(f"{IDENTIFIERS} {around}".encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=6, dict_data=primed, write_content_size=False, write_checksum=False, write_dict_id=False)
    return len(compressor.compress(value.encode())) - len(compressor.compress(b""))


def random_bytes(alphabet: str, length: int) -> int:
    """Compressed bytes that a random string costs."""
    if (alphabet, length) not in KNOWN:
        KNOWN[alphabet, length] = further_bytes("".join(random.Random(length).choices(alphabet, k=length)), "")
    return KNOWN[alphabet, length]


def novelty(text: str, start: int, end: int) -> float:
    """Compressed bytes of ``text[start:end]``, given what surrounds it, as a share of a random string's.

    Other copies of the string don't count as surroundings: a key that is named twice is no less random.
    """
    value, length = text[start:end], min(end - start, LONGEST)
    size, blank = end - start, " " * (end - start)
    # A copy may begin or end up to its size beyond the surroundings.
    before = text[max(0, start - AROUND - size) : start].replace(value, blank)[-AROUND:]
    after = text[end : end + AROUND + size].replace(value, blank)[:AROUND]
    alphabet = next((a for a in ALPHABETS if set(value) <= set(a)), ALPHABETS[-1])
    return further_bytes(value, f"{before} {after}") / size / (random_bytes(alphabet, length) / length)


def candidates(text: str, scans: dict[str, re.Pattern]) -> Iterator[list[tuple[int, int]]]:
    """Long strings near sensitive words, each as the spans to try: the whole, then what sensitive words in it leave."""
    words = [word.span() for word in scans["sensitive"].finditer(text)]
    if not words:
        return
    ends, group, sensitive = [end for _, end in words], [], False
    for start, end in [*(m.span() for m in scans["string"].finditer(text)), (len(text) + NEAR + 1,) * 2]:
        if group and (start - group[-1][-1] > NEAR or text.count("\n", group[-1][-1], start) > 1):
            if sensitive:
                yield from (_pieces(span, words, ends) for span in group)
            group, sensitive = [], False
        group.append((start, end))
        word = bisect_left(ends, start - NEAR)
        sensitive = sensitive or word < len(words) and words[word][0] <= end + NEAR


def _pieces(span: tuple[int, int], words: list[tuple[int, int]], ends: list[int]) -> list[tuple[int, int]]:
    """A span, and its long parts between the sensitive words inside."""
    (at, end), parts, word = span, [], bisect_right(ends, span[0])
    while word < len(words) and words[word][0] < end:
        parts.append((at, words[word][0]))
        at, word = words[word][1], word + 1
    if parts:
        parts.append((at, end))
    return [span, *((a, b) for a, b in parts if b - a >= SHORTEST["novel"])]


def find_spans(text: str, scans: dict[str, re.Pattern]) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all secrets, in order; positions are code points."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in scans["assign"].finditer(text) if len(m[2]) >= SHORTEST["assign"]]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in scans["access"].finditer(text) if m.end() - m.start() >= SHORTEST["access"]]
    found += [(m.start(), 2, m.end()) for m in scans["hex"].finditer(text)]
    found.sort()
    starts, reached = [start for start, _, _ in found], [0, *accumulate((end for _, _, end in found), max)]
    for spans in candidates(text, scans):
        for start, end in spans:
            value = text[start:end]
            letters = any(map(str.isalpha, value))
            mixed = letters and (any(map(str.isdigit, value)) or sum(a.isupper() != b.isupper() for a, b in zip(value, value[1:])) >= TURNS * len(value))
            known = reached[bisect_left(starts, end)] > start
            if mixed and not known and novelty(text, start, end) >= NOVELTY:
                found.append((start, 3, end))
                if (start, end) == spans[0]:
                    break  # the whole string, so its parts need no look
    return sorted(found)


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scans = patterns()
    for batch in batches:
        rows = [find_spans(text.as_py() or "", scans) for text in batch.column("text")]
        counts = [pa.array([sum(kind == k for _, kind, _ in spans) for spans in rows], pa.int64()) for k in range(len(KINDS))]
        base = [hashlib.sha256(_joined([s for s in spans if s[1] < 3]).encode()).hexdigest() for spans in rows]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *counts[:3], pa.array(base, pa.string()), pa.array(map(_joined, rows), pa.string()), counts[3]],
            names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_novel"],
        )


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of each row's whole text; a null text has none.

    ``spans`` lists ``kind:start:end`` by start and kind, in code points, ends exclusive.
    ``base_sha256`` is the SHA-256 of the same list without the novel strings, so
    that two scans can be compared without their findings.  Repeated rows are
    scanned each.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _scan, f"doc_id {kind}, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, n_novel bigint"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document."""
    return scan_secrets(read_table(spark, folder, "documents"))
