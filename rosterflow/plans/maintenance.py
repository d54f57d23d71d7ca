"""Member-table maintenance: partitioned layout, client purge, member erasure, and a gold
aggregate kept current from the change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.changelog import COPIES, bucket_count, replay_touched
from rosterflow.schemas import CHANGE_TYPE, COMMIT_VERSION, MEMBER_COLUMNS, MEMBER_KEY, MEMBER_SCHEMA_DDL
from rosterflow.plans import versioned

PARTITION_COLUMNS = ["creation_date", "client_id"]


def write_partitioned(members: DataFrame, path: str, columns: list[str] = PARTITION_COLUMNS) -> None:
    """Write the member table as ``creation_date=<d>/client_id=<c>/`` folders.

    The rebalance hint lets adaptive execution split a heavy (date, client) partition over
    several tasks and merge tiny ones, so a dominant client does not become one huge task.
    """
    members.select(*MEMBER_COLUMNS).hint("rebalance", *columns).write.mode("errorifexists").partitionBy(*columns).parquet(path)


def read_partitioned(spark: SparkSession, path: str, client_id: str | None = None) -> DataFrame:
    """Read a partitioned member table; with ``client_id`` only that client's folders are
    scanned (partition pruning). Partition values keep their declared types."""
    df = spark.read.schema(MEMBER_SCHEMA_DDL).parquet(path)
    if client_id is not None:
        df = df.where(F.col("client_id") == client_id)
    return df.select(*MEMBER_COLUMNS)


def largest_client(members: DataFrame) -> str | None:
    """The client with the most member rows (ties to the smaller id)."""
    row = (
        members.groupBy("client_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("client_id"))
        .limit(1)
        .collect()
    )
    return row[0]["client_id"] if row else None


def purge_client(members: DataFrame, client_id: str) -> DataFrame:
    """The member table without the rows of ``client_id`` (exact match); the same member
    under another client stays."""
    return members.where(~F.col("client_id").eqNullSafe(F.lit(client_id)))


def smallest_shared_member(members: DataFrame, changes: DataFrame):
    """The smallest member id present in both the member table and its change log."""
    ids = members.select("member_id").distinct().join(changes.select("member_id").distinct(), ["member_id"])
    return ids.agg(F.min("member_id")).collect()[0][0]


def erase_member(df: DataFrame, member_id) -> DataFrame:
    """Rows of ``df`` not about ``member_id``, whatever the names."""
    return df.where(~F.col("member_id").eqNullSafe(F.lit(member_id)))


def zip_as_text(table: DataFrame) -> DataFrame:
    """A member table or its change log with ``zip5`` as text of at least five digits.

    The number lost leading zeros, which come back. Numbers that are no ZIP code keep their
    plain text, so different numbers stay different. A table converted before is unchanged.
    """
    if dict(table.dtypes)["zip5"] == "string":
        return table
    plain = F.col("zip5").cast("string")
    return table.withColumn("zip5", F.when(F.col("zip5").between(0, 99999), F.lpad(plain, 5, "0")).otherwise(plain))


# --- incremental gold ------------------------------------------------------------------

_IMAGE = ["image_a", "image_b"]
GOLD_DDL = "client_id string, member_id int, image_a bigint, image_b bigint, rows bigint"


def _with_image(rows: DataFrame) -> DataFrame:
    """``rows`` with a 128-bit digest of their member columns, by which equal rows are found."""
    values = [part for c in MEMBER_COLUMNS for part in (F.isnull(c), F.col(c))]
    return rows.withColumns({name: F.xxhash64(F.lit(name), *values) for name in _IMAGE})


def gold_state(members: DataFrame, copies: Column | None = None) -> DataFrame:
    """Gold state: how often each member row is there, known by its digest alone.

    ``copies`` is how often a row of ``members`` counts, by default once.
    """
    counted = F.sum(F.lit(1) if copies is None else copies).cast("bigint")
    return _with_image(members).groupBy("client_id", "member_id", *_IMAGE).agg(counted.alias("rows"))


def apply_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """The gold state after ``changes``, from the state and the change log alone.

    A change can only concern member rows that the log holds as images, so their values come
    from there and the state tells how many of each exist. All other rows stay as they are.
    """
    log = changes.select(*MEMBER_COLUMNS, CHANGE_TYPE, COMMIT_VERSION).distinct()
    images = _with_image(log.select(*MEMBER_COLUMNS).distinct())
    held = images.join(state.select(*_IMAGE, F.col("rows").alias(COPIES)), _IMAGE)
    n_keys = log.select(*MEMBER_KEY).distinct().count()
    after = replay_touched(held, log, bucket_count(n_keys))
    others = state.join(images.select(*_IMAGE), _IMAGE, "left_anti")
    return others.unionByName(gold_state(after, F.col(COPIES)))


def gold_members(state: DataFrame) -> DataFrame:
    """Per client with rows, the number of distinct member ids."""
    return state.groupBy("client_id").agg(F.count_distinct("member_id").alias("members"))


def start_gold(members: DataFrame, gold_dir: str) -> None:
    """Store the gold state of a member table to which no commit of the log was applied yet."""
    versioned.write_version(gold_state(members), gold_dir, 0)


def update_gold(spark: SparkSession, gold_dir: str, changes: DataFrame) -> DataFrame:
    """Bring the stored gold state up to date with the change log; returns the new state.

    Version ``n`` of the state holds all commits below ``n``. Only later commits are applied,
    so running the update again changes nothing.
    """
    versions = versioned.complete_versions(spark, gold_dir)
    if not versions:
        raise ValueError(f"no gold state under {gold_dir}; store one with start_gold first")
    state = versioned.read_version(spark, gold_dir, versions[-1], GOLD_DDL)
    fresh = changes.where(F.col(COMMIT_VERSION) >= versions[-1])
    last = fresh.agg(F.max(COMMIT_VERSION)).first()[0]
    if last is None:
        return state
    path = versioned.write_version(apply_changes(state, fresh), gold_dir, last + 1)
    return spark.read.schema(GOLD_DDL).parquet(path)
