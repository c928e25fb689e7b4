"""Label the languages of texts, span by span.

Each word gets a score per language from letter trigrams (naive Bayes over hashed
byte trigrams).  The script ranges of its letters first narrow the candidates to
the languages written in that script.  A Viterbi pass over the words, with a
penalty for each change of language, then finds the most likely run of labels, so
a text in several languages comes out as spans and one odd word doesn't break one.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamefold.llm.words import BLOCK, text_bytes
from gamefold.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRAMS = 1 << 16
SMOOTHING = 0.5
SWITCH_PENALTY = 12.0
SCRIPT_SHARE = 0.01
MAX_LANGUAGES = 200
AT_ONCE = 6_000_000  # bytes of text whose words are labelled side by side
UNKNOWN = "und"

# First bytes of UTF-8 letters and the scripts that they stand for.
SCRIPT_RANGES = [
    (0x41, 0x5A, 0),  # Latin, basic capitals
    (0x61, 0x7A, 0),  # Latin, basic small letters
    (0xC3, 0xCA, 0),  # Latin with marks
    (0xCD, 0xCF, 1),  # Greek
    (0xD0, 0xD4, 2),  # Cyrillic
    (0xD5, 0xD5, 3),  # Armenian
    (0xD6, 0xD7, 4),  # Hebrew
    (0xD8, 0xDD, 5),  # Arabic and Syriac
    (0xE0, 0xE0, 6),  # Indic scripts and Thai
    (0xE1, 0xE1, 7),  # Georgian, Ethiopic, Khmer and others
    (0xE3, 0xE3, 8),  # Kana
    (0xE4, 0xE9, 9),  # Han
    (0xEA, 0xED, 10),  # Hangul
]
SCRIPTS = 11


@dataclass
class LanguageModel:
    """Learned languages, their trigram log probabilities, and the scripts they use."""

    names: list[str]
    grams: np.ndarray  # GRAMS x languages
    scripts: np.ndarray  # SCRIPTS x languages


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """For each byte: its script (-1: none) and its form in trigrams (0: no letter)."""
    scripts = np.full(256, -1, np.int8)
    for first, last, script in SCRIPT_RANGES:
        scripts[first : last + 1] = script
    forms = np.zeros(256, np.uint32)
    forms[97:123] = forms[65:91] = np.arange(97, 123)
    forms[128:] = np.arange(128, 256)
    return scripts, forms


def _trigrams(data: np.ndarray, forms: np.ndarray) -> np.ndarray:
    """The hashed trigram around each byte."""
    around = np.zeros(len(data) + 2, np.uint32)
    around[1:-1] = forms[data]
    code = (around[:-2] << np.uint32(16)) | (around[1:-1] << np.uint32(8)) | around[2:]
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(16)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scripts, forms = _tables()
    found: dict[str, np.ndarray] = {}
    for batch in batches:
        data, ends = text_bytes(batch.column("text"))
        langs = batch.column("lang").to_pylist()
        for row, lang in enumerate(langs):
            total = found.setdefault(lang, np.zeros(GRAMS + SCRIPTS, np.int64))
            for at in range(ends[row], ends[row + 1], BLOCK):
                part = data[at : min(at + BLOCK, ends[row + 1])]
                grams = _trigrams(part, forms)[forms[part] > 0]
                if len(grams) < 4096:
                    np.add.at(total, grams, 1)
                else:
                    total[:GRAMS] += np.bincount(grams, minlength=GRAMS)
                total[GRAMS:] += np.bincount(scripts[part] + 1, minlength=SCRIPTS + 1)[1:]
    for lang, total in found.items():
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(slots), pa.string()), pa.array(slots.astype(np.int32)), pa.array(total[slots])],
            names=["lang", "slot", "n"],
        )


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows with a null in either are left out.

    Counts cover every labelled row.  What comes back to the driver has at most
    ``GRAMS`` rows a language, and more than ``MAX_LANGUAGES`` are refused.
    """
    rows = labelled.select("text", F.col("lang").cast("string").alias("lang")).dropna()
    counts = rows.mapInArrow(_counts, "lang string, slot int, n bigint").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    learned = counts.limit((GRAMS + SCRIPTS) * MAX_LANGUAGES + 1).toPandas()
    names = sorted(learned["lang"].unique())
    if len(names) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages are labelled")
    table = np.zeros((GRAMS + SCRIPTS, len(names)))
    table[learned["slot"], learned["lang"].map({name: i for i, name in enumerate(names)})] = learned["n"]
    grams, scripts = table[:GRAMS], table[GRAMS:]
    share = scripts / np.maximum(scripts.sum(axis=0), 1)
    scored = np.log((grams + SMOOTHING) / (grams.sum(axis=0) + SMOOTHING * GRAMS))
    return LanguageModel(names, scored.astype(np.float32), share >= SCRIPT_SHARE)


def _word_scores(data: np.ndarray, ends: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, ...]:
    """Scores, letters and byte ranges of all words, and where each row's begin."""
    scripts, forms = _tables()
    letter, candidates = forms > 0, np.vstack([model.scripts, np.ones((1, len(model.names)), bool)])
    parts, firsts, words, at, row = [], np.zeros(len(ends), np.int64), 0, ends[0], 0
    while at < ends[-1]:
        stop = min(at + BLOCK, ends[-1])
        block = data[at:stop]
        word = block > 32
        edge = np.ones(len(block), bool)
        edge[1:] = ~word[:-1]
        cuts = ends[np.searchsorted(ends, at) : np.searchsorted(ends, stop)] - at
        edge[cuts] = True
        begins = np.flatnonzero(edge & word)
        last = int(np.searchsorted(ends, stop))
        firsts[row:last] = words + np.searchsorted(begins, ends[row:last] - at)
        row = last
        if len(begins):
            is_letter = letter[block]
            scores = np.take(model.grams, _trigrams(block, forms), axis=0, mode="clip")
            scores[~is_letter] = 0
            scores = np.add.reduceat(scores, begins, axis=0)
            scripts_seen = np.maximum.reduceat(scripts[block], begins)
            allowed = candidates[scripts_seen]
            allowed[~allowed.any(axis=1)] = True
            scores = np.where(allowed, scores, scores - 1000)
            inside = np.add.reduceat(word.astype(np.int32), begins)
            parts.append((scores, np.add.reduceat(is_letter.astype(np.int32), begins), begins + at, begins + at + inside))
            words += len(begins)
        at = stop
    firsts[row:] = words
    if not parts:
        none = np.empty(0, np.int64)
        return np.empty((0, len(model.names)), np.float32), none, none, none, firsts
    return *(np.concatenate(x) for x in zip(*parts)), firsts


def best_labels(scores: np.ndarray, firsts: np.ndarray, penalty: float) -> np.ndarray:
    """The likeliest label of every word, for all texts of a batch side by side.

    ``firsts`` has where each text's words begin, and the end.  Step ``t`` extends
    the best paths of all texts that have a word ``t``.
    """
    sizes = np.diff(firsts)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = firsts[:-1][order], sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    alive = np.searchsorted(-sizes, -np.arange(1, longest + 1), side="right")  # texts with more than t words
    came = np.empty(scores.shape, np.uint8)
    ends = np.zeros(len(sizes), np.uint8)
    own = np.arange(scores.shape[1], dtype=np.uint8)
    paths = None
    for t in range(longest):
        n = alive[t]
        here = starts[:n] + t
        if paths is None:
            paths = scores[here]
            continue
        if n < len(paths):
            ends[n : len(paths)] = paths[n:].argmax(axis=1)
            paths = paths[:n]
        top = paths.argmax(axis=1)
        switched = paths[np.arange(n), top][:, None] - np.float32(penalty)
        came[here] = np.where(paths >= switched, own, top[:, None])
        paths = np.maximum(paths, switched) + scores[here]
    if paths is not None:
        ends[: len(paths)] = paths.argmax(axis=1)
    labels = np.empty(len(scores), np.uint8)
    state = ends.copy()
    for t in range(longest - 1, -1, -1):
        n = alive[t]
        here = starts[:n] + t
        labels[here] = state[:n]
        if t:
            state[:n] = came[here, state[:n]]
    return labels


def _labelled(column: pa.Array, model: LanguageModel, penalty: float) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Language, score and spans of each text.

    Texts of similar length are labelled together, a few megabytes at a time.
    """
    sizes = np.diff(text_bytes(column)[1])
    order = np.argsort(-sizes, kind="stable")
    group = np.cumsum(sizes[order]) // AT_ONCE
    parts = [_label_group(column.take(pa.array(rows)), model, penalty) for rows in np.split(order, np.flatnonzero(np.diff(group)) + 1)]
    back = pa.array(np.argsort(order))
    return tuple(pa.concat_arrays(part).take(back) for part in zip(*parts))


def _label_group(column: pa.Array, model: LanguageModel, penalty: float) -> tuple[pa.Array, pa.Array, pa.Array]:
    data, ends = text_bytes(column)
    scores, letters, begins, stops, firsts = _word_scores(data, ends, model)
    labels = best_labels(scores, firsts, penalty)
    rows = np.repeat(np.arange(len(column)), np.diff(firsts))
    covered = np.bincount(rows * len(model.names) + labels, letters, len(column) * len(model.names)).reshape(len(column), -1)
    main, total = covered.argmax(axis=1), covered.sum(axis=1)
    plain = (data >= 65) & (data <= 122) & _tables()[1].astype(bool)[data] if len(data) else np.empty(0, bool)
    known = np.add.reduceat(np.append(plain, False), ends[:-1]) * (np.diff(ends) > 0) if len(column) else total
    names = [model.names[i] for i in main]
    for row in np.flatnonzero(known == 0):  # no plain letter: see whether it has another
        text = column[int(row)].as_py() or ""
        if not any(map(str.isalpha, text)):
            names[row], total[row] = UNKNOWN, 0
    share = covered.max(axis=1, initial=0) / np.maximum(total, 1) * (total > 0)
    new = np.ones(len(labels), bool)
    new[1:] = labels[1:] != labels[:-1]
    new[firsts[:-1][np.diff(firsts) > 0]] = True
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(labels)) - 1 if len(first) else first
    row_of = rows[first]
    unknown = np.array([name == UNKNOWN for name in names], bool)
    keep = ~unknown[row_of] if len(first) else np.empty(0, bool)
    first, last, row_of = first[keep], last[keep], row_of[keep]
    # Positions count code points: bytes that begin one, up to there.
    points = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    spans = pa.StructArray.from_arrays(
        [
            pa.array((points[begins[first]] - points[ends[row_of]]).astype(np.int32)),
            pa.array((points[stops[last]] - points[ends[row_of]]).astype(np.int32)),
            pa.array([model.names[i] for i in labels[first]], pa.string()),
        ],
        names=["start", "end", "lang"],
    )
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row_of, np.arange(len(column) + 1)).astype(np.int32)), spans)
    return pa.array(names, pa.string()), pa.array(share.astype(np.float64)), lists


def labeller(model: LanguageModel, penalty: float, columns: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _labelled(batch.column("text"), model, penalty)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *found], names=[*columns, "lang_pred", "score", "spans"])

    return run


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``doc_id``, main language, its share of the letters, and the spans of each language.

    Spans are ``(start, end, lang)`` in code points.  A text that is null or has no
    letter is ``und`` with score 0 and no spans.  Repeated rows each get their labels.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"
    if not model.names:
        return docs.selectExpr("doc_id", f"'{UNKNOWN}' lang_pred", "0D score", "cast(array() as array<struct<start:int,end:int,lang:string>>) spans")
    return docs.select("doc_id", "text").mapInArrow(labeller(model, penalty, ["doc_id"]), schema)


def held_out(docs: DataFrame):
    """A quarter of all ids, by checksum, that no model learns from."""
    return F.coalesce(F.crc32(docs["doc_id"].cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, by a model that hasn't seen the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.where(~held_out(docs)))
    labels = label_languages(docs, model)
    return labels.select("doc_id", held_out(labels).alias("held_out"), "lang_pred", "score", "spans")


def drop_unlabelled(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that have a language, or several.

    The model learns from the rows that have a ``lang``; without any, all rows stay.
    """
    model = train(docs.where(~held_out(docs)))
    if not model.names:
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, _, _ = _labelled(batch.column("text"), model, SWITCH_PENALTY)
            yield batch.filter(pa.array([name != UNKNOWN for name in names.to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
