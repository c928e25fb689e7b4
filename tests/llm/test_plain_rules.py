"""Corpus operators against plain-Python restatements of their rules, over whole test tables.

Conversations, word lists and the long texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamefold.llm import (
    benchmark_leaks,
    digest_index,
    importance,
    languages,
    mixing,
    payload_store,
    preferences,
    secret_scan,
    url_rules,
)
from gamefold.llm.scratch import Scratch

UPPER = {c: c + 32 for c in range(65, 91)}
DOCS = "doc_id bigint, text string, lang string, source string"


def table(spark, folder, name, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(*columns).collect()]


def words_of(text):
    return [w for w in re.split("[\x20\x09-\x0d]+", (text or "").translate(UPPER)) if w]


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_exact_groups(spark, folder):
    docs = [(i, (text or "").translate(UPPER)) for i, text in table(spark, folder, "documents", "doc_id", "text")]
    groups = defaultdict(list)
    for i, text in docs:
        groups[text].append(i)
    want = [(i, max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in docs]
    got = digest_index.document_exact_groups(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_url_verdicts(spark, folder):
    want = []
    for page, url in table(spark, folder, "pages", "page_id", "url"):
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (found[1].translate(UPPER), found[2]) if found else ("", "")
        fits = [(h + p, verdict) for verdict, h, p in url_rules.CRAWL_RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        rule, verdict = max(fits, key=lambda fit: len(fit[0]), default=(None, "allow"))
        want.append((page, host, path, rule, verdict))
    got = url_rules.page_url_verdicts(spark, folder).select("page_id", "host", "path", "rule", "verdict")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def plain_secrets(text):
    """The pattern findings of one text, read off character by character."""
    found, at = [], 0
    label = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?[ ]*[:=][ ]*[\"']?", re.I | re.A)
    while match := label.search(text, at):
        value = "".join(itertools.takewhile(lambda c: c.isascii() and (c.isalnum() or c in "+/_.=-"), text[match.end() :]))
        at = match.end() + len(value) if value else match.start() + 1
        if len(value) >= 12:
            found.append((match.start(), 0, at))
    for kind, letters, least in ((1, "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 18), (2, "0123456789abcdef", 16)):
        at = 0
        while at < len(text):
            if kind == 1 and not text.startswith("AKIA", at) or text[at] not in letters:
                at += 1
                continue
            end = at
            while end < len(text) and text[end] in letters:
                end += 1
            if end - at >= least and (kind == 2 or end - at > 4):
                found.append((at, kind, end))
            at = end if kind == 2 or end - at > 4 else at + 1
    return sorted(found)


def test_secrets_by_pattern(spark, folder):
    want = {}
    for i, text in table(spark, folder, "documents", "doc_id", "text"):
        found = plain_secrets(text or "")
        joined = ",".join(f"{('assign', 'access', 'hex')[kind]}:{a}:{b}" for a, kind, b in found)
        counts = Counter(kind for _, kind, _ in found)
        want[i] = (counts[0], counts[1], counts[2], hashlib.sha256(joined.encode()).hexdigest(), joined)
    for r in secret_scan.document_secrets(spark, folder).collect():
        assert (r.n_assign, r.n_access, r.n_hex, r.base_sha256) == want[r.doc_id][:4]
        assert set(filter(None, want[r.doc_id][4].split(","))) <= set(r.spans.split(","))
    assert any(counts[:3] != (0, 0, 0) for counts in want.values())


def plain_targets(sizes):
    """Fill sources by weight; those that reach three times their size stop, and the rest share on."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {source: (5, 2, 1)[k % 3] for k, source in enumerate(order)}
    targets, left, open_ = {}, sum(sizes.values()), set(order)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > 3 * sizes[s]}
        if not full:
            return targets | {s: weight[s] * level for s in open_}
        targets |= {s: 3.0 * sizes[s] for s in full}
        left, open_ = left - sum(3 * sizes[s] for s in full), open_ - full
    return targets


def test_mix(spark, folder):
    docs = {i: (len(words_of(text)), source) for i, text, source in table(spark, folder, "documents", "doc_id", "text", "source")}
    sizes = Counter()
    for size, source in docs.values():
        sizes[source] += size
    targets, taken = plain_targets(sizes), Counter()
    for r in mixing.document_mix(spark, folder).collect():
        size, source = docs.pop(r.doc_id)
        assert (r.size, r.source_size) == (size, sizes[source]) and r.target == pytest.approx(targets[source])
        assert 0 <= r.taken <= 3 * size and (not size or r.taken % size == 0)
        taken[source] += r.taken
    assert not docs
    assert all(taken[s] == pytest.approx(target, rel=0.02) for s, target in targets.items())


def test_tilts_equal_bisection(spark):
    sizes = {"a": [1, 5, 9, 40], "b": [3, 3, 200], None: [7]}
    targets = {"a": 80.0, "b": 30.0, None: 14.0}
    scratch = Scratch(spark, "tilts")
    rows = spark.createDataFrame([(s, n) for s, all_ in sizes.items() for n in all_], "source string, size bigint")
    goals = spark.createDataFrame([(s, sum(sizes[s]), t) for s, t in targets.items()], "source string, source_size bigint, target double")
    for r in mixing.solve_tilts(scratch, rows, goals).collect():
        given = lambda tilt: sum(n * 3 / (1 + 2 * math.exp(-max(-500.0, min(500.0, tilt * n)))) for n in sizes[r.source])
        low, high = -100.0, 100.0
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if given(middle) < targets[r.source] else (low, middle)
        assert r.tilt == pytest.approx(low, rel=1e-4, abs=1e-6)


def test_preferences(spark):
    draw = random.Random(6)
    turns = lambda: [(k, draw.choice(["user", "assistant", "system"]), draw.choice(["Hi", "é", "", "a b"])) for k in range(draw.randrange(5))]
    pairs = []
    for i in range(80):
        start = turns()
        pairs.append((i, start + turns(), start + turns()))
    kind = "array<struct<turn:int,role:string,text:string>>"
    got = preferences.format_preferences(spark.createDataFrame(pairs, f"conv_id bigint, chosen {kind}, rejected {kind}"))
    shown = lambda turn: f"<|{turn[1]}|>\n{turn[2]}<|end|>\n"
    for r in got.collect():
        _, chosen, rejected = pairs[r.conv_id]
        same = len(list(itertools.takewhile(lambda both: both[0][1:] == both[1][1:], zip(chosen, rejected))))
        assert (r.prompt_turns, r.prompt) == (same, "".join(map(shown, chosen[:same])))
        for side, text, mask in ((chosen, r.chosen, r.chosen_mask), (rejected, r.rejected, r.rejected_mask)):
            assert text == "".join(map(shown, side[same:]))
            assert [text[s.start : s.end] for s in mask] == [f"{t[2]}<|end|>\n" for t in side[same:] if t[1] == "assistant"]


def test_labels_are_the_best_of_all():
    draw = np.random.default_rng(2)
    sizes = [5, 0, 1, 4, 6]
    firsts, scores = np.cumsum([0, *sizes]), draw.normal(0, 3, (sum(sizes), 3)).astype(np.float32)
    got = languages.best_labels(scores, firsts, 2.5)
    for first, size in zip(firsts, sizes):
        value = lambda path: sum(scores[first + k, label] for k, label in enumerate(path)) - 2.5 * sum(a != b for a, b in zip(path, path[1:]))
        assert value(got[first : first + size]) == pytest.approx(max(map(value, itertools.product(range(3), repeat=size))), abs=1e-4)


def test_importance_weights(spark):
    draw = random.Random(1)
    texts = [" ".join(draw.choices(["sun", "moon", "star", "rock"], k=draw.randrange(9))) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, i % 3 == 0) for i, t in enumerate(texts)], "doc_id bigint, text string, wanted boolean")
    grams = [words_of(t) + list(zip(words_of(t), words_of(t)[1:])) for t in texts]
    raw, target = Counter(g for all_ in grams for g in all_), Counter(g for all_ in grams[::3] for g in all_)
    share = lambda counts, gram: (counts[gram] + 1) / (counts.total() + importance.SLOTS)
    for r in importance.importance_weights(docs, importance.fit_ratio(docs)).collect():
        assert r.n_grams == len(grams[r.doc_id])
        assert r.log_weight == pytest.approx(sum(math.log(share(target, g) / share(raw, g)) for g in grams[r.doc_id]))


def test_whole_items_are_leaks(spark, sf01):
    items = {i: " ".join(words_of(text)) for i, text in table(spark, sf01, "benchmark", "item_id", "text")}
    docs = {i: f" {' '.join(words_of(text))} " for i, text in table(spark, sf01, "documents", "doc_id", "text")}
    want = {(i, item) for i, text in docs.items() for item, words in items.items() if words and f" {words} " in text}
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks.document_leaks(spark, sf01).collect()}
    assert want and want <= got


def test_empty_tables(spark):
    urls = spark.createDataFrame([], "page_id bigint, url string")
    assert url_rules.judge_urls(spark, urls, url_rules.CRAWL_RULES).count() == 0
    some = spark.createDataFrame([(1, "http://a.net/"), (None, None)], urls.schema)
    assert [r.verdict for r in url_rules.judge_urls(spark, some, []).collect()] == ["allow"] * 2
    turns = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    both = preferences.conversations(turns).select("conv_id", F.col("turns").alias("chosen"), F.col("turns").alias("rejected"))
    assert preferences.format_preferences(both).count() == 0
    store = payload_store.WarcStore(spark, buckets=2)
    store.write(spark.createDataFrame([], "page_id bigint, url string, html string"))
    assert store.records().count() == 0
    store.close()
