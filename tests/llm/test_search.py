"""Lexical ranking against a plain restatement of its score.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re

from gamefold.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(docs, items, k):
    texts = [(i, terms_of(t)) for i, t in docs]
    filled, length = sum(bool(t) for _, t in texts), sum(len(t) for _, t in texts)
    out = []
    for item, text in items:
        found = []
        for doc, terms in texts:
            score = 0
            for term in terms_of(text):
                df, tf = sum(term in t for _, t in texts), terms.count(term)
                if tf:
                    weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * df + 1)))
                    score += weight * ((1_000_000_000 * tf) // (1000 * tf + 8 * (25 + (75 * len(terms) * filled) // length)))
            if score:
                found.append((-score, math.inf if doc is None else doc, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


def table(spark, rows, name):
    return spark.createDataFrame([(*row, "x", 1.5) for row in rows], f"{name} bigint, text string, score string, `rank` double")


def test_ranking_equals_plain_scores(spark):
    draw = random.Random(3)
    words = [*"abcdefghij", "É", "é", "7up", "Über", "ABC", "abc"]
    text = lambda n: draw.choice([" ", "-", "\n", "_"]).join(draw.choices(words, k=n))
    docs = [(i, text(draw.randrange(1, 40))) for i in range(150)]
    docs += [(200 + i, "abc É 7up") for i in range(15)] + [(300, None), (301, ""), (302, "... !"), (303, text(3000))]
    items = [(i, text(6)) for i in range(8)] + [(20, "abc ABC é"), (21, "7UP"), (22, "nowhere"), (23, None), (24, "")]
    found = lexical_search.rank_documents(table(spark, docs, "doc_id").repartition(7), table(spark, items, "item_id"), 10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranked(docs, items, 10)


def test_long_texts_are_split_between_terms(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK", 7)
    text = "one two-three fourteen-letters " * 40
    assert [t.decode() for terms in lexical_search.terms_of(text) for t in terms] == terms_of(text)


def test_empty_tables_and_missing_ids(spark):
    docs, items = table(spark, [(None, "a b"), (5, "a b"), (5, "a b")], "doc_id"), table(spark, [(1, "a"), (1, "a"), (None, "b c")], "item_id")
    found = lexical_search.rank_documents(docs, items).select("item_id", "rank", "doc_id").collect()
    assert {tuple(row) for row in found} == {(item, rank, doc) for item in (1, None) for rank, doc in ((1, 5), (2, 5), (3, None))}
    assert not lexical_search.rank_documents(docs.limit(0), items).collect()
    assert not lexical_search.rank_documents(docs, items.limit(0)).collect()


def test_searches_in_several_rounds_give_the_same(spark, monkeypatch):
    docs = table(spark, [(i, f"w{i % 7} w{i % 5} common") for i in range(60)], "doc_id")
    items = table(spark, [(i, f"w{i} common") for i in range(9)], "item_id")
    once = sorted(map(tuple, lexical_search.rank_documents(docs, items, 3).collect()))
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 2)
    assert sorted(map(tuple, lexical_search.rank_documents(docs, items, 3).collect())) == once
