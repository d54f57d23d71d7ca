"""Frequent phrases whose words occur together far more often than apart, per language.

Phrases are counted in two steps. First, summaries find which ones may be frequent: phrases are
dealt to partitions by their hash, and each partition keeps a Misra-Gries summary with room for
more entries than its occurrences divided by the threshold, so no frequent phrase can fall out.
Summaries of parts of the texts merge into one of the whole. Words come first, then pairs of
surviving words, then longer phrases of surviving pairs. The survivors are kept as one bit per
hash in a table of fixed size. The second step reads the texts again and counts exactly the
phrases whose bits are set; the few that only look frequent drop out there.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm import words as W
from rosterflow.session import stored

LONGEST = 5
# Bits of the table of surviving phrases. Phrases beyond its reach only cost time in the second step.
FILTER_BITS = 27
# Text bytes for each hash partition.
PARTITION_BYTES = 1 << 30
LEAST_PARTITIONS = 64
# Text bytes that are summarised at a time.
_BLOCK = 8 << 20

_SPACE = np.isin(np.arange(256), [9, 32])
_BREAK = np.isin(np.arange(256), [10, 11, 12, 13, *b".,;:!?"])


class Phrases:
    """The words of a block of texts, numbered by their bytes, and which of them follow each other."""

    def __init__(self, texts: pa.Array, langs: pa.Array) -> None:
        raw, bounds = W.text_bytes(texts)
        raw = W.LOWER[raw]
        breaks = _BREAK[raw]
        inside = ~(breaks | _SPACE[raw])
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        cut = bounds[:-1][np.diff(bounds) > 0]
        begins[cut] = inside[cut]
        start = np.flatnonzero(begins)
        # Words side by side in a buffer of their own.
        offsets = np.append(np.cumsum(inside, dtype=np.int32)[start] - 1, inside.sum()).astype(np.int32)
        held = pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(raw[inside]))
        coded = held.dictionary_encode()
        self.words, self.word = coded.dictionary, coded.indices.to_numpy()
        text = np.searchsorted(bounds, start, "right") - 1
        names = langs.dictionary_encode()
        self.langs, self.lang = names.dictionary, names.indices.to_numpy()[text]
        # Breaks before each word; texts count as broken apart too.
        self.piece = np.cumsum(breaks, dtype=np.int32)[start] + text
        as_objects = lambda column: column.to_numpy(zero_copy_only=False).astype(object)
        self.word_hash = pd.util.hash_array(as_objects(self.words), categorize=False)
        self.lang_hash = pd.util.hash_array(as_objects(self.langs), categorize=False)[self.lang]

    def runs(self, longest: int, filters: dict[int, np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Size, first words and hashes of all phrases of up to ``longest`` words that pass the ``filters``.

        A phrase also needs both phrases of one word less within it to pass.
        """
        one = self.word_hash[self.word]
        # Hashes of the phrases at each word, a word longer in each round.
        rolled, passed, at = one.copy(), np.ones(len(one), bool), np.arange(len(one))
        for size in range(1, longest + 1):
            if size > 1:
                at = at[at + size - 1 < len(one)]
                at = at[passed[at + 1] & (self.piece[at] == self.piece[at + size - 1])]
                rolled[at] = W.mix(rolled[at] * np.uint64(W.BASE) + one[at + size - 1])
            hashed = W.mix(rolled[at] ^ self.lang_hash[at] ^ np.uint64(size))
            if size in filters:
                kept = _has(filters[size], hashed)
                at, hashed = at[kept], hashed[kept]
            passed = np.zeros(len(one), bool)
            passed[at] = True
            yield size, at, hashed

    def counts(self, at: np.ndarray, size: int) -> pa.Table:
        """How often each phrase of ``size`` words that starts ``at`` one of these words occurs, per language."""
        columns = {"lang": self.lang[at], **{f"w{k}": self.word[at + k] for k in range(size)}}
        found = pa.table(columns).group_by(list(columns), use_threads=False).aggregate([([], "count_all")]).combine_chunks()
        phrase = pc.binary_join_element_wise(*[self.words.take(found[f"w{k}"].combine_chunks()) for k in range(size)], " ")
        return _counted(self.langs.take(found["lang"].combine_chunks()), phrase, size, found["count_all"])

    def totals(self) -> pa.Table:
        """The number of words per language, as the count of a phrase without words."""
        words = np.bincount(self.lang, minlength=len(self.langs))
        return _counted(self.langs, pa.array([""] * len(words), pa.string()), 0, pa.array(words))


def _counted(langs: pa.Array, phrase: pa.Array, size: int, count: pa.Array) -> pa.Table:
    return pa.table([langs, phrase, pa.array(np.full(len(langs), size, np.int32)), count.cast(pa.int64())], names=["lang", "phrase", "size", "count"])


class Counts:
    """Counts of phrases from several tables, added up whenever their rows have doubled."""

    def __init__(self) -> None:
        self.tables: list[pa.Table] = []
        self.rows, self.most = 0, 1 << 17

    def add(self, table: pa.Table) -> None:
        self.tables.append(table)
        self.rows += len(table)
        if self.rows > self.most:
            self.most = max(self.most, 2 * len(self.merged()))

    def merged(self) -> pa.Table:
        keys = ["lang", "phrase", "size"]
        table = pa.concat_tables(self.tables).group_by(keys, use_threads=False).aggregate([("count", "sum")])
        self.tables = [table.rename_columns([*keys, "count"])]
        self.rows = len(table)
        return self.tables[0]


def _has(bits: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    place = hashed >> np.uint64(64 - FILTER_BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


class Summary:
    """A Misra-Gries summary with at most ``room`` entries, to which others' entries can be added.

    When there are too many keys, all lose the count of the first one that has no room. All such
    losses together stay below the mass divided by ``room``.
    """

    def __init__(self, room: int) -> None:
        self.room, self.lost = room, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size > self.room:
            self._merge()

    def _merge(self) -> None:
        keys = np.concatenate([self.keys, *[k for k, _ in self.waiting]])
        counts = np.concatenate([self.counts, *[c for _, c in self.waiting]])
        self.waiting, self.size = [], 0
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        keys, counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        if len(keys) > self.room:
            least = int(np.partition(counts, len(counts) - self.room - 1)[len(counts) - self.room - 1])
            keys, counts = keys[counts > least], counts[counts > least] - least
            self.lost += least
        self.keys, self.counts = keys, counts

    def reaching(self, least: int) -> np.ndarray:
        """All keys that may occur ``least`` times."""
        self._merge()
        return self.keys[self.counts + self.lost >= least]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Phrases]:
    """The words of (text, lang) batches, joined into blocks of about ``_BLOCK`` bytes."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= _BLOCK:
            yield from _cut(held)
            held, size = [], 0
    if held:
        yield from _cut(held)


def _cut(held: list[pa.RecordBatch]) -> Iterator[Phrases]:
    table = pa.Table.from_batches(held)
    texts, langs = (pa.concat_arrays(c.chunks) for c in table.columns)
    for first, last in W.blocks(W.text_bytes(texts)[1], _BLOCK):
        yield Phrases(texts.slice(first, last - first), langs.slice(first, last - first))


def surviving(texts: DataFrame, sizes: Sequence[int], filters: dict[int, np.ndarray], least: int, partitions: int) -> np.ndarray:
    """The bits of all phrases with ``sizes`` words in ``texts`` (text, lang) that may occur ``least`` times.

    A phrase that reaches the threshold within one block is sure to survive. It is reported at
    once and adds nothing to the mass, so one very common phrase doesn't inflate its partition.
    """
    part_bits = partitions.bit_length() - 1
    slice_bits = (1 << FILTER_BITS) // partitions

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            found = [hashed for size, _, hashed in block.runs(max(sizes), filters) if size in sizes]
            # The partition and 32 further bits: phrases that agree in them are counted together.
            keys, counts = np.unique(np.concatenate(found) >> np.uint64(32 - part_bits), return_counts=True)
            sure, keys, counts = keys[counts >= least], keys[counts < least], counts[counts < least]
            every = np.arange(partitions + 1).astype(np.uint64) << np.uint64(32)
            ends, sure_ends = np.searchsorted(keys, every), np.searchsorted(sure, every)
            mass = np.concatenate([[0], np.cumsum(counts)])[ends]
            parts = np.flatnonzero(np.diff(ends) + np.diff(sure_ends)).astype(np.int32)
            cut = lambda values, at: pa.array([values[at[p] : at[p + 1]].astype("<u4").tobytes() for p in parts], pa.binary())
            none = pa.array([b""] * len(parts), pa.binary())
            names = ["part", "mass", "sure", "keys", "counts"]
            yield pa.RecordBatch.from_arrays([pa.array(parts), pa.array(np.diff(mass)[parts]), cut(sure, sure_ends), none, none], names=names)
            yield pa.RecordBatch.from_arrays([pa.array(parts), pa.nulls(len(parts), pa.int64()), none, cut(keys, ends), cut(counts, ends)], names=names)

    def survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, mass, summary, places = None, 0, None, np.zeros(slice_bits, bool)

        def mark(keys: np.ndarray) -> None:
            places[keys >> np.uint32(32 - FILTER_BITS + part_bits)] = True

        def bits() -> pa.RecordBatch:
            if summary is not None:
                mark(summary.reaching(least))
            packed = np.packbits(places, bitorder="little").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([packed], pa.binary())], names=["part", "bits"])

        for batch in batches:
            for p, more, sure, keys, counts in zip(*(column.to_pylist() for column in batch.columns)):
                if p != part:
                    if part is not None:
                        yield bits()
                    part, mass, summary, places = p, 0, None, np.zeros(slice_bits, bool)
                if more is not None:
                    mass += more
                    mark(np.frombuffer(sure, "<u4"))
                else:
                    summary = summary or Summary(mass // least + 1)
                    summary.add(np.frombuffer(keys, "<u4"), np.frombuffer(counts, "<u4").astype(np.int64))
        if part is not None:
            yield bits()

    summaries = texts.mapInArrow(summarise, "part int, mass long, sure binary, keys binary, counts binary")
    # The masses of a partition come before its entries, since they decide how many entries it keeps.
    dealt = summaries.repartition(partitions, "part").sortWithinPartitions("part", F.col("mass").isNull())
    out = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for part, packed in dealt.mapInArrow(survivors, "part int, bits binary").collect():
        out[part * slice_bits // 8 : (part + 1) * slice_bits // 8] = np.frombuffer(packed, np.uint8)
    return out


def frequent_phrases(documents: DataFrame, least: int, longest: int = LONGEST) -> DataFrame:
    """Every phrase of ``documents`` (text, lang) that occurs ``least`` times in a language: lang, phrase, size, count.

    Words lie between spaces and tabs, phrases within the pieces between ``.,;:!?`` and line
    ends; A to Z count as lower case, null texts as empty, and a null language is ``und``. A row
    of size 0 per language counts all its words, frequent or not.
    """
    texts = documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(LEAST_PARTITIONS, 1 << (size // PARTITION_BYTES).bit_length())
    filters: dict[int, np.ndarray] = {}
    for sizes in ([1], [2], list(range(3, longest + 1))):
        sizes = [n for n in sizes if n <= longest]
        if sizes:
            filters |= dict.fromkeys(sizes, surviving(texts, sizes, filters, least, partitions))

    columns = ["lang", "phrase", "size", "count"]
    kinds = "lang array<string>, phrase array<string>, size array<int>, count array<long>"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counts()
        for block in _blocks(batches):
            counts.add(block.totals())
            for n, at, _ in block.runs(longest, filters):
                counts.add(block.counts(at, n))
        if counts.rows:
            table = counts.merged().combine_chunks()
            part = pd.util.hash_array(table["phrase"].to_numpy().astype(object), categorize=False) % np.uint64(partitions)
            order = np.argsort(part, kind="stable")
            parts, starts = np.unique(part[order], return_index=True)
            ends = pa.array(np.append(starts, len(order)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, column.combine_chunks()) for column in table.take(order).columns]
            yield pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), *lists], names=["part", *columns])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counts()
        for batch in batches:
            counts.add(pa.table([column.flatten() for column in batch.columns], names=columns))
        if counts.rows:
            table = counts.merged()
            yield from table.filter(pc.or_(pc.equal(table["size"], 0), pc.greater_equal(table["count"], least))).to_batches()

    # Every task adds up its own counts first and sends those of a partition as one row.
    dealt = texts.mapInArrow(count, f"part int, {kinds}").repartition(partitions, "part").select(columns)
    return stored(dealt.mapInArrow(add_up, "lang string, phrase string, size int, count long"), "phrases")


def collocations(documents: DataFrame, least: int = 100, most: int = 2000, longest: int = LONGEST) -> DataFrame:
    """The ``most`` strongest phrases of 2 to ``longest`` words per language of ``documents`` (text, lang).

    Returns lang, rank, phrase, a (its occurrences), l and r (those of its two parts), n (all
    words of the language) and score, floor(1000 * a * n / (l * r)), all exact. Of the ways to
    cut a phrase in two the lowest score counts, then the shortest first part. A phrase that
    occurs inside a longer one at least as often as anywhere is left to the longer one. Equal
    scores go to the more frequent phrase, then to the smaller one by its bytes.
    """
    found = frequent_phrases(documents, least, longest)
    words = F.split("phrase", " ")
    single = found.where("size > 0").select("lang", "phrase", "count")
    phrases = found.where("size > 1").select("lang", "phrase", "size", words.alias("words"), F.col("count").alias("a"))
    part = lambda first, size: F.array_join(F.slice("words", first, size), " ")

    cuts = phrases.select("lang", "phrase", "a", "size", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    for name, side in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(single.select("lang", F.col("phrase").alias(name), F.col("count").alias(side)), ["lang", name])
    exact = lambda column: F.col(column).cast("decimal(19,0)")
    totals = found.where("size = 0").select("lang", F.col("count").alias("n"))
    scored = cuts.join(totals, "lang").withColumn("above", exact("a") * exact("n") * 1000).withColumn("below", exact("l") * exact("r"))
    best = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r", "n"))
    scored = scored.groupBy("lang", "phrase", "a").agg(best.alias("best")).select("lang", "phrase", "a", "best.*")

    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: part(i, n))
        )
    )
    within = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("around"))
    within = within.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    kept = scored.join(within, ["lang", "phrase"], "left").where("around is null or around < a")

    # A language may hold most phrases: the best of each part are found first.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    few = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    few = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= most)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
