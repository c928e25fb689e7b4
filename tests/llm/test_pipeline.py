"""The corpus pipeline over odd and empty tables.  All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, digest string"


def stored(spark, folder, rows, items):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect(spark, scratch):
    draw = random.Random(6)
    words = {lang: ["".join(draw.choices(letters, k=6)) for _ in range(300)] for lang, letters in (("en", "abcdefgh"), ("de", "stuvwäöü"))}
    text = lambda lang, n=150: " ".join(draw.choices(words[lang], k=n))
    texts = [(text(lang), lang) for lang in ("en", "de") * 40]
    base, item = texts[0][0], text("en", 30)
    more = [(base.upper(), "en"), (f"{base} once more", "en"), (f"{text('en')} {item} {text('en')}", "en"), ("123 ... !", None), (None, None), ("", "en")]
    rows = [(i, t, lang, "web" if i % 3 else None, 1, "d") for i, (t, lang) in enumerate(texts + more)]
    mix = corpus_pipeline.run(spark, stored(spark, scratch, rows, [(1, item), (2, None)])).collect()
    ids = {row["doc_id"] for row in mix}
    assert len(ids & {0, 80, 81}) == 1 and not ids & {82, 83, 84, 85}
    assert set(range(1, 80)) <= ids


def test_empty_tables(spark, scratch):
    assert not corpus_pipeline.run(spark, stored(spark, scratch, [], [])).collect()
