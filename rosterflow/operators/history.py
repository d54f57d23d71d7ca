"""Type-2 history of members' contact and plan values, and plan transitions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.schemas import MEMBER_KEY

TRACKED = ["phone", "email", "zip5", "plan_id"]


def member_scd2_history(valid: DataFrame) -> DataFrame:
    """One row per version of a key's (phone, email, zip5, plan_id).

    Per key and business date one row is chosen (earliest file name, then the smallest
    tracked values, NULL first). A new version starts at the first date and whenever the
    tracked values differ from the previous date's (NULLs equal). ``valid_to`` is the next
    version's ``valid_from``. The window runs per key over its distinct dates only.
    """
    per_date = valid.groupBy(*MEMBER_KEY, "creation_date").agg(
        F.min(F.struct("file_name", *TRACKED)).alias("pick")
    ).select(*MEMBER_KEY, "creation_date", *[F.col(f"pick.{c}").alias(c) for c in TRACKED])
    w = Window.partitionBy(*MEMBER_KEY).orderBy("creation_date")
    same_as_prev = reduce(
        lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(w)) for c in TRACKED]
    )
    starts = per_date.withColumn("_first", F.row_number().over(w) == 1).withColumn("_same", same_as_prev)
    versions = starts.where(F.col("_first") | ~F.col("_same"))
    return versions.select(
        *MEMBER_KEY,
        *TRACKED,
        F.col("creation_date").alias("valid_from"),
        F.lead("creation_date").over(w).alias("valid_to"),
    )


def plan_transitions(history: DataFrame) -> DataFrame:
    """Counts of plan changes between consecutive versions of each key (NULL is a plan value)."""
    w = Window.partitionBy(*MEMBER_KEY).orderBy("valid_from")
    steps = history.select(
        F.lag("plan_id").over(w).alias("from_plan"),
        F.col("plan_id").alias("to_plan"),
        F.row_number().over(w).alias("_n"),
    ).where((F.col("_n") > 1) & ~F.col("from_plan").eqNullSafe(F.col("to_plan")))
    return steps.groupBy("from_plan", "to_plan").agg(F.count(F.lit(1)).alias("transitions"))
