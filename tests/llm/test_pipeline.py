"""The corpus pipeline from documents to token ids."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from sensorflow.session import read_table


def test_stages_keep_the_columns_and_clean_documents(spark, tables):
    docs = before = read_table(spark, tables, "documents")
    sizes, texts = [], {}
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables).persist()
        sizes.append(docs.count())
        texts[stage] = [r.text or "" for r in docs.select("text").collect()] if "text" in docs.columns else []
        if stage is not corpus_pipeline.STAGES[-1][1]:
            assert docs.columns == before.columns
    assert before.count() > sizes[0] > sizes[1] >= sizes[2] > sizes[3] == sizes[4] > before.count() / 2
    assert docs.columns == ["doc_id", "ids", "decoded"]
    before, after = repeated_words(texts[corpus_pipeline.one_of_each_group]), repeated_words(texts[corpus_pipeline.without_repeats])
    assert before > 100 and after < before / 50


def repeated_words(texts: list[str]) -> int:
    """Places where 52 words in a row have stood before, in any text."""
    seen, again = set(), 0
    for text in texts:
        words = text.split()
        for i in range(len(words) - 51):
            run = hash(" ".join(words[i:i + 52]))
            again += run in seen
            seen.add(run)
    return again


def test_other_columns_may_have_any_name(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    names = ["one", "two", "spans", "kept", "n_bytes", "n_removed", "n_spans", "first", "end", "fingerprint", "component_id",
             "quality", "probability", "anchor", "item_id", "a b", "ids"]
    docs = read_table(spark, folder, "documents").limit(60)
    docs = docs.select("*", *[F.lit(i).alias(n) for i, n in enumerate(names)])
    for _, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stage(spark, docs, folder).persist()
        if stage is not corpus_pipeline.STAGES[-1][1]:
            assert docs.columns == columns
            assert {tuple(r) for r in docs.select([f"`{n}`" for n in names]).collect()} == {tuple(range(len(names)))}


def test_no_documents_and_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    schema = read_table(spark, folder, "documents").schema
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(None, text, None, None, None), (None, None, None, None, None), (1, text, "en", "s", 3), (1, text, "en", "s", 3)]
    for given, left in (([], 0), (rows, 2)):
        docs = spark.createDataFrame(given, schema)
        docs = corpus_pipeline.one_of_each_group(spark, docs.where("text is not null"), folder)
        assert docs.count() == left
        for stage in (corpus_pipeline.without_repeats, corpus_pipeline.without_benchmarks, corpus_pipeline.token_ids):
            docs = stage(spark, docs, folder)
        assert docs.count() == left
