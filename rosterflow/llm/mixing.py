"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent and normalised: 1 keeps
the natural mix, 0 makes all sources equal. The exponent is narrowed down until the weights
have a wanted entropy, or until the smallest source is repeated as often as allowed. The
weights become whole passes over each source plus one partial pass, every pass in an order of
its own, laid out in blocks that each hold the target mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.session import stored

# Exponents tried at once; each round narrows the range to one step between two of them.
_TRIES = 32
_ROUNDS = 6
# Steps that a pass over a source is cut into for its running token sums.
_CELLS = 1024


def source_tokens(documents: DataFrame) -> DataFrame:
    """Documents and tokens per ``source`` of ``documents`` (source, tokens); null is a source of its own."""
    return documents.groupBy("source").agg(F.count(F.lit(1)).alias("documents"), F.sum("tokens").alias("tokens"))


def _narrowed(sources: DataFrame, measure, low: float, high: float) -> float:
    """The exponent in [low, high] where ``measure`` changes from true to false as it grows."""
    for _ in range(_ROUNDS):
        step = (high - low) / _TRIES
        tries = [low + step * k for k in range(1, _TRIES)]
        row = sources.agg(*[measure(a).alias(f"t{k}") for k, a in enumerate(tries)]).first()
        below = sum(bool(x) for x in row)
        low, high = low + step * below, low + step * (below + 1)
    return high


def exponent_for_repetition(sources: DataFrame, most_passes: float) -> float:
    """The smallest exponent in [0, 1] at which no source is repeated more than ``most_passes`` times.

    Passes are counted with the largest source used exactly once.
    """
    if most_passes < 1:
        raise ValueError("a source can't be limited to less than one pass")
    sources = sources.where("tokens > 0")
    ratio = sources.agg((F.max("tokens") / F.min("tokens")).alias("ratio")).first()["ratio"]
    if ratio is None or ratio <= most_passes:
        return 0.0
    return _narrowed(sources, lambda a: F.pow(F.max("tokens") / F.min("tokens"), F.lit(1 - a)) > most_passes, 0.0, 1.0)


def exponent_for_entropy(sources: DataFrame, bits: float, most: float = 16.0) -> float:
    """The exponent in [0, ``most``] at which the weights have an entropy of ``bits``.

    Entropy falls as the exponent grows; a target beyond what the sources allow gives the end
    of the range that comes nearest.
    """
    top = sources.agg(F.max("tokens")).first()[0]
    if not top:
        return 0.0

    def above(a: float) -> Column:
        x = F.log(F.col("tokens") / F.lit(float(top)))
        e = F.exp(x * a)
        return F.log(F.sum(e)) - a * F.sum(e * x) / F.sum(e) > bits * 0.6931471805599453

    return _narrowed(sources.where("tokens > 0"), above, 0.0, most)


def source_weights(sources: DataFrame, exponent: float) -> DataFrame:
    """``sources`` with their normalised ``weight`` and the ``passes`` that realise it.

    The budget is the smallest that uses every source in full at least once. Sources without
    tokens weigh nothing and get one pass, so their documents stay.
    """
    total = sources.where("tokens > 0").agg(
        F.sum(F.pow("tokens", F.lit(exponent))).alias("weights"),
        F.max(F.pow("tokens", F.lit(1 - exponent))).alias("budget"),
    ).first()
    raised = F.when(F.col("tokens") > 0, F.pow("tokens", F.lit(exponent))).otherwise(0.0)
    passes = F.when(F.col("tokens") > 0, F.lit(total["budget"] or 1.0) * raised / F.col("tokens")).otherwise(1.0)
    # Rounded, so that the largest source is not cut short by the last bit of a power.
    return sources.select("*", (raised / F.lit(total["weights"] or 1.0)).alias("weight"), F.round(passes, 9).alias("passes"))


def mix(documents: DataFrame, weights: DataFrame, block_tokens: int = 1 << 24, seed: int = 0) -> DataFrame:
    """The mixture as rows (doc_id, source, tokens, pass, block, place) of ``documents`` (doc_id, source, tokens).

    A document appears once in each full pass over its source, and in the last, partial pass
    if the tokens before it fit the source's budget. ``block`` counts blocks of about
    ``block_tokens`` tokens that each hold the sources in their target weights; ``place`` in
    [0, 1) orders the documents of a block at random. Null doc_ids and repeated rows take part
    like any others.
    """
    per_source = weights.select(F.col("source").alias("of"), "passes", F.col("tokens").alias("source_tokens"))
    total = weights.agg(F.sum(F.col("passes") * F.col("tokens"))).first()[0] or 0
    blocks = int(total // block_tokens) + 1
    copies = (
        documents.select("doc_id", "source", "tokens")
        .join(per_source, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.ceil("passes").cast("int") - 1)))
        .withColumn("draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "pass"), 11) / float(1 << 53))
        .withColumn("cell", (F.col("draw") * _CELLS).cast("int"))
    )
    keys = ["source", "pass", "cell"]
    before = Window.partitionBy("source", "pass").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = copies.groupBy(*keys).agg(F.sum("tokens").alias("sum"))
    cells = cells.select(*[F.col(k).alias(f"c_{k}") for k in keys], F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy(*keys).orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("pass") + (F.col("before") + F.col("earlier")) / F.greatest("source_tokens", F.lit(1))
    return (
        copies.withColumn("earlier", F.coalesce(F.sum("tokens").over(within), F.lit(0)))
        .join(cells, [F.col(k).eqNullSafe(F.col(f"c_{k}")) for k in keys])
        .withColumn("at", at)
        .where("at < passes or pass = 0")
        .select(
            "doc_id",
            "source",
            "tokens",
            "pass",
            F.least(F.floor(F.col("at") / F.col("passes") * blocks), F.lit(blocks - 1)).alias("block"),
            (F.shiftrightunsigned(F.xxhash64(F.lit(seed + 1), "doc_id", "pass"), 11) / float(1 << 53)).alias("place"),
        )
    )


def mix_by_repetition(documents: DataFrame, most_passes: float) -> DataFrame:
    """The mixture of ``documents`` (doc_id, source, tokens) at the exponent nearest to equal weights
    that repeats no source more than ``most_passes`` times."""
    sources = stored(source_tokens(documents), "sources")
    weights = source_weights(sources, exponent_for_repetition(sources, most_passes))
    return mix(documents, stored(weights, "weights"))
