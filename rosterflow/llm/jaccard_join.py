"""Near-duplicate texts by the Jaccard similarity of their word shingles, with a chosen-path join.

Texts with equal shingle sets are one text from the start. Of every other set a signature of
minimum hashes is kept, and sets that agree in one of its places can meet in a branch. Similar sets
agree in many places, so each set only visits the branches of its rarest values: enough of them that
no similar pair fits into the places left out. What many texts share, like a common passage,
then brings nobody together. Small branches are compared by brute force. A larger one is mostly a group
of near copies; it becomes one group of candidates as a whole. If few of its sets are similar,
they are split recursively: each node of a random tree samples a few places, and sets that agree
in a place go down the same branch. A similar pair survives a tree only with some
probability, so several trees grow at once, as many as the target recall needs. Sets that end up
connected are finally compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm import words as W
from rosterflow.llm.batches import whole_groups
from rosterflow.operators.components import connected_components
from rosterflow.session import stored

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999
PLACES = 64
# Sets that a branch may hold to be compared by brute force.
SMALL = 64
# Places of a signature that the search for rare values looks at.
SEARCHED = 32
# Share of similar pairs from which a large branch is one group of candidates. To compare all of
# its pairs exactly is then at most four times the work of comparing the similar ones.
DENSE = 0.25
# Splits after which a branch counts as one group of candidates: its sets agree almost everywhere.
DEPTH = 6
# Sets compared with each other at a time in the exact comparison.
BLOCK = 512

_PLACE_FACTORS = np.random.default_rng(7).integers(1, 2**63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, concatenated, and their n + 1 bounds.

    A text with fewer words than a shingle has one shingle of all its words; one without words
    has none.
    """
    found = W.hash_words(raw, bounds)
    counts = np.diff(found.first)
    hashes, owners = [], []
    for size in range(1, SHINGLE + 1):
        chosen = counts >= size if size == SHINGLE else counts == size
        if chosen.any():
            values, whole = W.windows(found, size)
            at = np.flatnonzero(whole)
            owner = np.searchsorted(found.first, at, "right") - 1
            keep = chosen[owner]
            hashes.append(values[at[keep]])
            owners.append(owner[keep])
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    value, owner = np.concatenate(hashes), np.concatenate(owners)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.searchsorted(owner[new], np.arange(len(bounds)))


def signatures(documents: DataFrame) -> DataFrame:
    """(doc_id, set_a, set_b, places) per row: a 128-bit name of its shingle set, and the set's minimum hashes.

    All but the id are null for texts without words.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, bounds = W.text_bytes(batch.column(1))
            for first, last in W.blocks(bounds):
                values, ends = shingle_sets(raw[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
                filled = np.flatnonzero(np.diff(ends))
                n, starts = last - first, ends[:-1][filled]
                names = np.zeros((2, n), np.int64)
                places = np.zeros((n, PLACES), np.int32)
                if len(filled):
                    for k, salt in enumerate((0x1234567, 0x89ABCDEF01)):
                        names[k, filled] = np.add.reduceat(W.mix(values ^ np.uint64(salt)), starts).view(np.int64)
                    for k, factor in enumerate(_PLACE_FACTORS):
                        hashed = ((values * factor) >> np.uint64(32)).astype(np.uint32)
                        places[filled, k] = np.minimum.reduceat(hashed, starts).view(np.int32)
                empty = np.diff(ends) == 0
                grid = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * PLACES, places.reshape(-1), mask=pa.array(empty))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), pa.array(names[0], mask=empty), pa.array(names[1], mask=empty), grid],
                    names=["doc_id", "set_a", "set_b", "places"],
                )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(sign, "doc_id long, set_a long, set_b long, places array<int>")


def places_in_common(recall: float, similarity: float, places: int) -> int:
    """Equal places, out of ``places``, that a pair of the given similarity has at least, with probability ``recall``."""
    missed = 0.0
    for equal in range(places):
        missed += math.comb(places, equal) * similarity**equal * (1 - similarity) ** (places - equal)
        if missed > 1 - recall:
            return equal
    return places


def trees_for(recall: float, similarity: float, depth: int) -> int:
    """Trees that together keep a pair of the given similarity with probability ``recall``.

    Each node sends such a pair down one branch on average, so its survival to a depth is that
    of a branching process with Poisson offspring.
    """
    survival = 1.0
    for _ in range(depth):
        survival = 1 - math.exp(-survival)
    return math.ceil(math.log(1 - recall) / math.log(1 - survival))


def _branches(node: Column, places: Column, similarity: float) -> Column:
    """The branches that a set takes from a node: one for each place that the node samples."""
    sampled = F.filter(
        F.sequence(F.lit(0), F.lit(PLACES - 1)),
        lambda i: F.pmod(F.xxhash64(node, i), F.lit(1 << 20)) < int((1 << 20) / (similarity * PLACES)),
    )
    return F.transform(sampled, lambda i: F.xxhash64(node, i, F.get(places, i)))


def _sized(nodes: DataFrame) -> DataFrame:
    """``nodes`` (id, branch) with the size and the smallest id of their branch; sets alone in one are left out."""
    nodes = stored(nodes.select("id", "branch"), "branches")
    sizes = nodes.groupBy("branch").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("least")).where("size > 1")
    return stored(nodes.join(sizes, "branch"), "branches")


def _rarest(nodes: DataFrame, common: int) -> DataFrame:
    """Of each set's sized ``nodes`` the rarest, so many that sets with ``common`` branches in common still share one."""
    own = Window.partitionBy("id")
    ranked = nodes.select(
        "id",
        "branch",
        F.row_number().over(own.orderBy("size", "branch")).alias("rank"),
        F.count(F.lit(1)).over(own).alias("held"),
    )
    return ranked.where(F.col("rank") <= F.col("held") - common + 1)


def _equal_pairs(table: pa.Table, bounds: np.ndarray, least_equal: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows (left, right) of the same group, between ``bounds``, whose signatures have ``least_equal`` equal places."""
    places = table["places"].chunk(0).flatten().to_numpy().reshape(-1, PLACES)
    group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in range(1, int(np.diff(bounds).max())):
        at = np.flatnonzero(group[step:] == group[:-step])
        at = at[(places[at] == places[at + step]).sum(axis=1) >= least_equal]
        left.append(at)
        right.append(at + step)
    return np.concatenate(left), np.concatenate(right)


def _compare_branches(branches: DataFrame, least_equal: int) -> DataFrame:
    """Links (a, b) that connect the sets of each branch with at least ``least_equal`` equal places."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "branch"):
            ids = table["id"].to_numpy()
            root = smallest_linked(ids, *_equal_pairs(table, bounds, least_equal))
            moved = np.flatnonzero(root != ids)
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(root[moved])], names=["a", "b"])

    dealt = branches.repartition("branch").sortWithinPartitions("branch")
    return dealt.mapInArrow(compare, "a long, b long")


def _dense_branches(large: DataFrame, sets: DataFrame, least_equal: int) -> DataFrame:
    """The branches in which enough pairs have ``least_equal`` equal places, judged by some ``SMALL`` sets of each."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "branch"):
            sizes = np.diff(bounds)
            left, _ = _equal_pairs(table, bounds, least_equal)
            similar = np.bincount(np.searchsorted(bounds, left, "right") - 1, minlength=len(sizes))
            dense = (sizes > 1) & (similar >= DENSE * sizes * (sizes - 1) / 2)
            yield pa.RecordBatch.from_arrays([pa.array(table["branch"].to_numpy()[bounds[:-1][dense]])], names=["branch"])

    some = large.where(F.pmod(F.xxhash64("branch", "id"), F.ceil(F.col("size") / SMALL)) == 0)
    dealt = some.select("branch", "id").join(sets, "id").repartition("branch").sortWithinPartitions("branch")
    return dealt.mapInArrow(judge, "branch long")


def _settle(nodes: DataFrame, sets: DataFrame, least_equal: int) -> tuple[list[DataFrame], DataFrame | None]:
    """Links within the branches of sized ``nodes``, and the nodes of large branches with few similar sets, if any."""
    small = nodes.where(F.col("size") <= SMALL).select("branch", "id").join(sets, "id")
    links = [_compare_branches(small, least_equal)]
    large = nodes.where(F.col("size") > SMALL)
    if large.isEmpty():
        return links, None
    dense = stored(_dense_branches(large, sets, least_equal), "dense-branches")
    links.append(large.join(dense, "branch", "left_semi").select(F.col("id").alias("a"), F.col("least").alias("b")))
    loose = large.join(dense, "branch", "left_anti")
    return links, None if loose.isEmpty() else loose


def smallest_linked(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each place in ``ids``, the smallest id that links between places lead to."""
    root = ids.copy()
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        if (new == root).all():
            return root
        root = new


def candidate_links(sets: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Links (a, b) between ``sets`` (id, places) that connect all similar pairs, and few others."""
    # The search for rare values and the trees may each miss half of what the recall allows.
    recall = (1 + recall) / 2
    trees = trees_for(recall, similarity, DEPTH)
    # Four deviations of the share of equal places below the wanted similarity.
    least_equal = math.floor(PLACES * (similarity - 4 * math.sqrt(similarity * (1 - similarity) / PLACES)))
    values = F.transform(F.slice("places", 1, SEARCHED), lambda value, i: F.xxhash64(i, value))
    nodes = _sized(sets.select("id", F.explode(values).alias("branch")))
    nodes = _sized(_rarest(nodes, places_in_common(recall, similarity, SEARCHED)))
    links, loose = _settle(nodes, sets, least_equal)
    if loose is not None:
        sets = stored(sets.join(loose.select("id"), "id", "left_semi"), "loose-sets")
        roots = F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: _branches(t.cast("long"), F.col("places"), similarity))
        nodes = sets.select("id", F.explode(F.flatten(roots)).alias("branch"))
        for _ in range(DEPTH):
            more, loose = _settle(_sized(nodes), sets, least_equal)
            links += more
            if loose is None:
                break
            nodes = loose.join(sets, "id").select("id", F.explode(_branches(F.col("branch"), F.col("places"), similarity)).alias("branch"))
        else:
            links.append(loose.select(F.col("id").alias("a"), F.col("least").alias("b")))
    out = links[0]
    for more in links[1:]:
        out = out.union(more)
    return out


def _overlaps(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of common values for every two of the sets that lie between ``ends``."""
    n = len(ends) - 1
    owner = np.repeat(np.arange(n), np.diff(ends))
    _, column, held = np.unique(values, return_inverse=True, return_counts=True)
    shared = held[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((n, n), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = int(column[-1]) + 1 if len(column) else 0
    for first in range(0, width, 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        grid = np.zeros((n, min(4096, width - first)), np.float32)
        grid[owner[a:b], column[a:b] - first] = 1
        common += grid @ grid.T
    return common


def exact_links(documents: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """Exact comparison of the sets of each candidate group in ``members`` (id, root, copies).

    Returns rows (id, links, near): how many documents are similar to the text of ``id``, and
    an id that it is linked with, directly or not. Large groups are compared in pairs of
    blocks, so an id can have several rows.
    """
    sizes = members.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = (
        members.join(sizes, "root")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("task", F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")))
        .select("id", "copies", "task", (F.col("own") > F.col("other")).alias("second"), (F.col("own") == F.col("other")).alias("alone"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in whole_groups(batches, "task"):
            raw, bounds = W.text_bytes(table["text"])
            ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
            second, alone = table["second"].to_numpy(), table["alone"].to_numpy()
            for a, b in zip(groups[:-1], groups[1:]):
                values, ends = shingle_sets(raw[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
                common, size = _overlaps(values, ends), np.diff(ends)
                linked = common >= similarity * (size[:, None] + size - common) - 1e-6
                np.fill_diagonal(linked, False)
                if not alone[a]:
                    linked &= second[a:b, None] != second[a:b]
                near = smallest_linked(ids[a:b], *np.nonzero(linked))
                columns = [ids[a:b], (linked * copies[a:b]).sum(axis=1), near]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["id", "links", "near"])

    # First only the texts of candidates, by a table of bare ids that stays small for longer.
    wanted = stored(members.select("id"), "candidate-ids")
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text").join(wanted, "id", "left_semi")
    dealt = texts.join(pairs, "id").repartition("task").sortWithinPartitions("task")
    return dealt.mapInArrow(compare, "id long, links long, near long")


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """The near-duplicate class of every row of ``documents`` (doc_id, text); doc_ids must be unique.

    Returns doc_id, ``class_id`` (smallest doc_id among all texts that links connect),
    ``n_links`` (other documents whose shingle sets have at least the given Jaccard similarity)
    and ``copy_of`` (smallest doc_id with the very same shingles). Words are compared without
    case and punctuation. A text without words is alone in its class.
    """
    signed = stored(signatures(documents), "signatures")
    sets = stored(
        signed.where("set_a is not null and doc_id is not null")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("places").alias("places")),
        "sets",
    )
    candidates = connected_components(candidate_links(sets.select("id", "places"), similarity, recall))
    members = stored(candidates.withColumnRenamed("node", "id").join(sets.select("id", "copies"), "id"), "candidates")
    found = stored(exact_links(documents, members, similarity), "exact-links")
    classes = connected_components(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    judged = stored(
        sets.select("set_a", "set_b", "id", "copies")
        .join(links, "id", "left")
        .join(classes.withColumnRenamed("node", "id"), "id", "left"),
        "classes",
    )
    return signed.select("doc_id", "set_a", "set_b").join(judged, ["set_a", "set_b"], "left").select(
        "doc_id",
        F.coalesce("root", "id", "doc_id").alias("class_id"),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("id", "doc_id").alias("copy_of"),
    )
