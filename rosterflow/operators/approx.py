"""Approximate aggregates for dashboards at scale, and per-reason review samples.

Distinct counts use mergeable HLL sketches (``hll_sketch_agg``), which stay exact for
small cardinalities and have about 0.8% relative error at ``lg_config_k = 14``.
Quantiles use ``percentile_approx``. All aggregate partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def _hll_estimate(col: str, lg_k: int = HLL_LG_K):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def approx_members_per_client(valid: DataFrame) -> DataFrame:
    """Estimated distinct member ids per client."""
    return valid.groupBy("client_id").agg(_hll_estimate("member_id").alias("members_estimate"))


def approx_top_zips(valid: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` ZIP codes with the highest estimated distinct members."""
    per_zip = (
        valid.where(F.col("zip5").isNotNull())
        .groupBy("zip5")
        .agg(_hll_estimate("member_id").alias("members_estimate"))
    )
    return per_zip.orderBy(F.desc("members_estimate"), F.asc("zip5")).limit(k)


def approx_dob_quantiles(members: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate birth-date quartiles per client (rows with a birth date, repeats counted)."""
    q = F.percentile_approx(F.col("dob"), [0.25, 0.5, 0.75], accuracy)
    return (
        members.where(F.col("dob").isNotNull())
        .groupBy("client_id")
        .agg(q.alias("q"))
        .select(
            "client_id",
            F.col("q")[0].alias("q1"),
            F.col("q")[1].alias("median"),
            F.col("q")[2].alias("q3"),
        )
    )


def sample_per_reason(quarantine: DataFrame, k: int = 100, seed: int = 17, buckets: int = 64) -> DataFrame:
    """Up to ``k`` rows per quarantine reason, drawn uniformly without replacement.

    Each (row, reason) gets a random key; the sample is the ``k`` smallest keys of the reason.
    A reason can hold most of the rows, so the top-k runs in two steps: first within
    ``buckets`` random slices of each reason (bounded sorts, in parallel), then over the at
    most ``k * buckets`` survivors. Repeated input rows are separate candidates.
    """
    cols = quarantine.columns
    exploded = quarantine.select(F.explode("quarantine_reason").alias("reason"), *cols).withColumn(
        "_u", F.rand(seed)
    )
    exploded = exploded.withColumn("_b", F.floor(F.col("_u") * buckets * 1_000_003) % buckets)
    w1 = Window.partitionBy("reason", "_b").orderBy("_u")
    survivors = exploded.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy("reason").orderBy("_u")
    chosen = survivors.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= k)
    return chosen.select("reason", *cols)
