"""What the stages of the corpus pipeline hand on: columns, order and tokens; all texts are made up."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F
from rosterflow.llm import decontaminate, mixing


def test_copies_lie_apart_and_every_block_holds_the_mixture(spark, tmp_path, monkeypatch):
    mix = mixing.mix
    monkeypatch.setattr(mixing, "mix", lambda d, w: mix(d, w, block_tokens=600))
    rows = [(i, f"word {i % 9} here", "big" if i < 900 else "small") for i in range(1100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    corpus_pipeline.mix_sources(spark, docs, "").write.parquet(str(tmp_path / "mixed"))
    tokens = corpus_pipeline.write_tokens(spark, spark.read.parquet(str(tmp_path / "mixed")), "").orderBy("start").collect()
    order = [r.doc_id for r in tokens]
    assert Counter(order) == {i: 1 if i < 900 else 2 for i in range(1100)}
    ends = [r.start + r.n_tokens for r in tokens]
    assert [r.start for r in tokens] == [0, *ends[:-1]]
    last = {}
    gaps = [k - last.get(i, -1) for k, i in enumerate(order) if last.setdefault(i, k) != k]
    assert min(gaps) > 1 and len(gaps) == 200
    for first in range(0, 1200, 300):
        assert 60 < sum(i >= 900 for i in order[first : first + 300]) < 130


def test_stages_keep_columns_named_like_their_own(spark):
    kinds = "doc_id long, text string, source string, n_words string, toxicity string, number string, doc string, hit_spans int"
    docs = spark.createDataFrame([(1, "some words", "a", "x", "y", "z", "d", 5), (2, None, None, None, None, None, None, None)], kinds)
    benchmark = spark.createDataFrame([(1, "other words")], "item_id long, text string")
    want = sorted(map(tuple, docs.collect()))
    for found in (
        decontaminate.without_contaminated(docs, benchmark),
        corpus_pipeline.remove_near_duplicates(spark, docs, ""),
        corpus_pipeline.mix_sources(spark, docs, ""),
    ):
        assert found.schema == docs.schema and sorted(map(tuple, found.collect())) == want


def test_only_toxic_documents_are_removed(spark, tmp_path):
    # The "insult" is a nonsense word.
    rows = [(i, f"quiet words number {i} " + ("zorgblat" if i % 5 == 0 else "here"), "mine") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity string")
    docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic")).write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.remove_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in range(400) if i % 5}
