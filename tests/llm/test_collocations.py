"""Collocations against a plain count of all phrases; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rosterflow.llm import collocations

COLUMNS = "doc_id long, text string, lang string, size string, phrase int"


def plain(rows, least, most, longest=5):
    """Counts, scores and ranks by looping over every phrase."""
    found, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                found[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        rows = []
        for phrase, a in frequent.items():
            inside = lambda q: any(q[i : i + len(phrase)] == phrase for i in range(len(q) - len(phrase) + 1))
            if any(len(q) > len(phrase) and b >= a and inside(q) for q, b in frequent.items()):
                continue
            cuts = []
            for k in range(1, len(phrase)):
                l, r = counts[phrase[:k]], counts[phrase[k:]]
                cuts.append((1000 * a * n[lang] // (l * r), k, l, r))
            score, _, l, r = min(cuts)
            rows.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(out)


def made_up_rows():
    pick = random.Random(5)
    words = ["red", "Red", "blue", "é", "天地", "x", "of", "the", "new", "york", "times", " ", "it's"]
    rows = []
    for i in range(600):
        text = "".join(pick.choice(words) + pick.choice([" ", " ", "  ", "\t", ", ", ".", "\n", " "]) for _ in range(pick.randint(0, 40)))
        rows.append((i, text + pick.choice(["", "of the New York Times", " a a a a a a a"]), pick.choice(["en", "en", "fr", None, "und"]), "s", 1))
    return [*rows, (7, None, "en", None, None), (7, "", None, None, None), (None, "the " * 3000, "en", None, None), (None, "word", "xx", "", 0)]


@pytest.mark.parametrize("least, most", [(100, 2000), (7, 5), (2, 50)])
def test_collocations_match_a_plain_count(spark, least, most):
    rows = made_up_rows()
    documents = spark.createDataFrame(rows, COLUMNS).repartition(3)
    found = sorted(map(tuple, collocations.collocations(documents, least, most).collect()))
    assert found == plain(rows, least, most) and found


def test_no_texts_have_no_collocations(spark):
    assert collocations.collocations(spark.createDataFrame([], COLUMNS)).collect() == []


def test_merged_summaries_keep_every_frequent_key():
    pick = np.random.default_rng(1)
    keys = np.concatenate([np.repeat(np.arange(40), 60), pick.integers(100, 10**6, 30_000)]).astype(np.uint32)
    pick.shuffle(keys)
    summary = collocations.Summary(len(keys) // 60 + 1)
    for part in np.array_split(keys, 37):
        summary.add(*np.unique(part, return_counts=True))
    kept = summary.reaching(60)
    assert set(range(40)) <= set(kept.tolist()) and len(kept) <= summary.room
