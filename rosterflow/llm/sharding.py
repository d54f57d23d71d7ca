"""Rendezvous hashing of record keys over weighted shards.

Every (key, shard) pair gets a pseudo-random draw; a record goes to the shard with the best
weighted draw. The choice looks at no other record, so adding a shard moves only the records
that the new shard wins, and removing one moves only its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.session import stored

# Hash bits that a double holds exactly.
_DRAW_BITS = 53


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Index of the shard that wins ``key`` (an int).

    ``weights`` holds one non-negative weight per shard; a shard gets records in proportion
    to its weight, and none for weight 0. Null keys all go to one shard. Equal draws go to
    the higher shard number.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative, and one of them positive")
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 64 - _DRAW_BITS)
            uniform = (bits.cast("double") + 0.5) / float(2**_DRAW_BITS)
            draws.append(F.struct((F.log(uniform) / float(weight)).alias("draw"), F.lit(shard).alias("shard")))
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(
    rows: DataFrame, key: str, weights: Sequence[float], *, shard: str = "shard", slot: str = "slot"
) -> DataFrame:
    """``rows`` with the shard of each row and its gapless position within that shard.

    The rows are written to the shared scratch folder once, so pass only the columns to keep.
    Positions follow the written rows: each (shard, written part) is numbered on its own and
    moved up by the rows of earlier parts, so no task ever holds a whole shard. Repeated keys
    share a shard and get separate positions; an empty table gives an empty result. Columns of
    ``rows`` named like the two new ones are replaced.
    """
    kept = [c for c in rows.columns if c not in (shard, slot)]
    placed = rows.select(
        F.struct(*kept).alias("row"),
        rendezvous_shard(F.col(key), weights).alias("shard"),
        F.monotonically_increasing_id().alias("at"),
    )
    placed = stored(placed, "shards")
    placed = placed.withColumn("part", F.shiftright("at", 33))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "part")
        .count()
        .select("shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("shard", "part").orderBy("at")
    return (
        placed.withColumn("nth", F.row_number().over(within))
        .join(offsets, ["shard", "part"])
        .select("row.*", F.col("shard").alias(shard), (F.col("before") + F.col("nth") - 1).alias(slot))
    )
