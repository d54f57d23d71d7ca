"""Corpus operators against plain Python versions, on many small random inputs made up here."""

from __future__ import annotations

import math
import random
import re
import struct
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rosterflow.llm import decontaminate, host_reputation, mixing, queries, secret_scan, sharding, toxicity

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_hits_equal_a_search_for_every_window(spark):
    pick = random.Random(1)
    # Few words, so that windows meet by chance and overlap.
    text = lambda n: "".join(pick.choice(["a", "B", "é", "b"]) + pick.choice([" ", ", ", "\n"]) for _ in range(n))
    texts = [text(pick.randint(0, 60)) for _ in range(60)] + [None, ""]
    items = [text(pick.choice([1, 4, 9, 10, 11, 14])) for _ in range(40)] + [None, "?!", texts[0]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.find_passages(rows, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    results = {r.doc_id: r for r in found.collect()}
    for i, own in enumerate(map(plain_words, texts)):
        hit, names = set(), set()
        for name, item in enumerate(map(plain_words, items)):
            size = min(10, len(item))
            for k in range(len(item) - size + 1 if item else 0):
                for at in range(len(own) - size + 1):
                    if own[at : at + size] == item[k : k + size]:
                        hit |= set(range(at, at + size))
                        names.add(str(name))
        assert results[i].n_words == len(own)
        assert results[i].hit_items == sorted(names)
        assert {k for first, end in results[i].hit_spans for k in range(first, end)} == hit


def test_credential_shapes_equal_the_plain_patterns():
    # Made-up strings of the characters that the patterns tell apart.
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    pieces = ["passWord", "token", "API_key", "apikey", "AKIA", "=", ": ", '"', "ab12", "0f" * 6, "ABCDEFGH", "é", "\u017f", "\u212a", "x", " "]
    pick = random.Random(2)
    for _ in range(3000):
        text = "".join(pick.choices(pieces, k=12))
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert secret_scan.known_shapes(text) == sorted(want), text


def test_url_parts_and_rules_equal_plain_string_steps(spark):
    pick = random.Random(3)
    hosts = ["example.org", "A.Example.ORG", "badexample.org", "org", "x.com", "com", "é.net", ""]
    urls = ["".join([pick.choice(["http://", "://", "x:/", "a://b://"]), pick.choice(hosts), pick.choice(["", "/es/", "/en/1", "/fr/", "/de/x", "?/es/", "#a"]), pick.choice(["", "?q=/", "#f", "/y"])]) for _ in range(400)]
    urls.append(None)
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in host_reputation.judge_urls(pages, queries.URL_RULES).collect():
        host = path = ""
        if urls[r.page_id] and "://" in urls[r.page_id]:
            rest = urls[r.page_id].split("://", 1)[1]
            host = re.split("[/?#]", rest, maxsplit=1)[0]
            path = re.split("[?#]", rest[len(host) :], maxsplit=1)[0]
            host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [u for u in queries.URL_RULES if f".{host}".endswith(f".{u.host}") and path.startswith(u.path)]
        best = max(fits, key=lambda u: len(u.host + u.path), default=None)
        assert (r.host, r.path) == (host, path), urls[r.page_id]
        assert r.rule == (best and best.host + best.path)
        assert best is None or r.verdict == best.verdict


def test_the_string_kernel_sums_all_shared_subsequences():
    letters = np.random.default_rng(4).integers(0, 3, (2, 40, 7)).astype(np.int32)
    places = list(combinations(range(7), toxicity.SUBSEQUENCE))
    for a, b, got in zip(*letters, toxicity._kernel(*letters)):
        spans = [(i[-1] - i[0] + 1) + (j[-1] - j[0] + 1) for i in places for j in places if (a[list(i)] == b[list(j)]).all()]
        assert got == pytest.approx(sum(toxicity.DECAY**n for n in spans), rel=1e-4)


def test_every_key_goes_to_the_shard_with_the_best_draw(spark):
    weights = [1.0, 0.5, 3.0, 0.0, 1.0]

    def draw(key, shard):
        # Spark hashes one value after the other, each with the hash before it as seed.
        seed = xxhash.xxh64_intdigest(struct.pack("<q", key), 42)
        bits = xxhash.xxh64_intdigest(struct.pack("<i", shard), seed) >> 11
        return math.log((bits + 0.5) / 2**53) / weights[shard], shard

    rows = spark.range(-500, 1500).select("id", sharding.rendezvous_shard(F.col("id"), weights).alias("shard")).collect()
    for r in rows:
        assert r.shard == max(draw(r.id, s) for s in range(5) if weights[s])[1]


def test_a_mixture_takes_as_many_passes_as_its_exponent_says(spark):
    pick = random.Random(8)
    # Sources of very different sizes, one of them without a name and one without tokens.
    sizes = {"web": 900, "books": 150, None: 40, "code": 12, "blank": 5}
    rows = [(source, 0 if source == "blank" else pick.randint(1, 30)) for source, n in sizes.items() for _ in range(n)]
    documents = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, source string, tokens long")
    found = mixing.mix_by_repetition(documents, 3.0).collect()

    total = defaultdict(int)
    for source, tokens in rows:
        total[source] += tokens
    largest, smallest = max(total.values()), min(t for t in total.values() if t)
    exponent = 1 - math.log(3.0) / math.log(largest / smallest)
    taken = defaultdict(list)
    for r in found:
        assert (r.source, r.tokens) == rows[r.doc_id]
        taken[r.source, r["pass"]].append(r.doc_id)
    for source, tokens in total.items():
        passes = (largest / tokens) ** (1 - exponent) if tokens else 1.0
        whole = math.floor(passes + 1e-6)
        for k in range(whole):
            assert sorted(taken.pop((source, k))) == [i for i, row in enumerate(rows) if row[0] == source]
        rest = (passes - whole) * tokens
        if rest > 1e-3:
            # The partial pass stops with the document that fills it.
            part = taken.pop((source, whole))
            used = [rows[i][1] for i in part]
            assert len(set(part)) == len(part) and sum(used) >= rest - 1e-3 > sum(used) - max(used) - 1e-2
    assert not taken
