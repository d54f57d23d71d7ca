"""The stages of the corpus pipeline on rows whose ids repeat or are missing; all texts are made up."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string"


def test_mixing_keeps_each_row_and_repeats_it_by_its_own_passes(spark):
    rows = [(i, f"big {i}", "big") for i in range(200)]
    rows += [(7, f"same id {i}", "big") for i in range(20)] + [(None, f"no id {i}", "big") for i in range(20)]
    rows += [(8, f"small {i}", "small") for i in range(10)] + [(None, None, None)]
    docs = spark.createDataFrame(rows, COLUMNS)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    found = Counter(map(tuple, mixed.collect()))
    assert set(found) == set(rows)
    assert {n for row, n in found.items() if row[2] != "small"} == {1}
    assert {n for row, n in found.items() if row[2] == "small"} == {2}


def test_one_row_of_each_near_duplicate_class_stays(spark):
    text = " ".join(f"word{i}" for i in range(60))
    other, third = text.replace("word", "term"), text.replace("word", "name")
    rows = [(5, text, "a"), (5, text, "a"), (None, text, "b"), (3, text + " more", "b"), (9, text.upper(), "a")]
    rows += [(None, other, "a"), (None, other, "a"), (4, third, "a"), (4, third, "a"), (4, "something else", "a"), (None, None, "a")]
    docs = spark.createDataFrame(rows, COLUMNS)
    found = corpus_pipeline.remove_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    assert Counter(map(tuple, found.collect())) == Counter([rows[3], rows[5], rows[7], rows[9], rows[10]])
