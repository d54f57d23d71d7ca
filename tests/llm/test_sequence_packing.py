"""Sequence packing against the tokenizer's own ids and the fewest sequences possible; all texts are made up."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterflow.llm import sequence_packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def used_by(patterns, capacity):
    used = np.zeros(capacity + 1, np.int64)
    for p in patterns:
        assert sum(length * times for length, times in p.pieces.items()) <= capacity
        for length, times in p.pieces.items():
            used[length] += times * p.repeats
    return used


@pytest.mark.parametrize("seed", range(6))
def test_a_plan_uses_every_piece_once_and_hardly_more_sequences_than_needed(seed):
    pick = np.random.default_rng(seed)
    lengths = pick.integers(1, [65, 20, 65, 40, 65, 3][seed], [5000, 3000, 40, 2000, 1, 900][seed])
    counts = np.bincount(lengths, minlength=65)
    patterns = sequence_packing.plan(counts, 64)
    assert (used_by(patterns, 64) == counts).all()
    # Two pieces of more than half a sequence never share one.
    least = max(-(-lengths.sum() // 64), (lengths > 32).sum())
    assert sum(p.repeats for p in patterns) <= least * 1.01 + 1


def test_no_pieces_need_no_sequences():
    assert sequence_packing.plan(np.zeros(65, np.int64), 64) == []


def test_sequences_hold_the_tokenizers_ids_of_all_documents(spark):
    from tokenizers import Tokenizer

    texts = ["one two three", None, "", "long words " * 40, "天地玄黄 " * 9, "one two three", "a\n\n  b\t c  "]
    rows = [(i if i != 4 else None, text, 0) for i, text in enumerate(texts)]
    rows += [(7, "same id", 0), (7, "same id", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, offset int").repartition(3)
    packed = sequence_packing.pack(sequence_packing.token_pieces(documents, TOKENIZER, end_id=2, capacity=32), 32).cache()
    plain = Tokenizer.from_file(TOKENIZER)
    whole, sequences = {}, {}
    for r in packed.collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and (r.piece == 0 or r.length == 32)
        whole.setdefault(r.doc_id, []).append((r.start, ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, ids))
    for doc, text, _ in rows:
        want = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        found = [x for _, ids in sorted(whole[doc]) for x in ids]
        assert found == want * (2 if doc == 7 else 1)
    for parts in sequences.values():
        at = 0
        for offset, ids in sorted(parts):
            assert offset == at
            at += len(ids)
        assert at <= 32
    joined = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in sequence_packing.joined_sequences(packed).collect()}
    assert joined == {k: [x for _, ids in sorted(parts) for x in ids] for k, parts in sequences.items()}


def test_an_empty_table_gives_no_sequences(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    pieces = sequence_packing.token_pieces(documents, TOKENIZER, end_id=2, capacity=32)
    assert sequence_packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")), 32).collect() == []
