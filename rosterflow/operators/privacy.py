"""Personal-data protection: surrogate tokens and role-restricted projections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType

# Actions an access policy may give a column, least to most restrictive.
ACTIONS = ["keep", "zip3", "year", "mask", "hash", "drop"]


def salted_sha256(value: Column, salt: str, sep: str = "") -> Column:
    """Lower-case hex SHA-256 of ``salt + sep + text(value)``; NULL stays NULL."""
    return F.when(value.isNotNull(), F.sha2(F.concat(F.lit(salt + sep), value.cast("string")), 256))


def member_tokens(members: DataFrame, salt: str) -> DataFrame:
    """One stable token per distinct member id: SHA-256 of ``salt:member_id``."""
    ids = members.select("member_id").where(F.col("member_id").isNotNull()).distinct()
    return ids.select("member_id", salted_sha256(F.col("member_id"), salt, ":").alias("token"))


def mask_all_but_last4(value: Column) -> Column:
    text = value.cast("string")
    return F.when(
        text.isNotNull(),
        F.concat(F.repeat(F.lit("*"), F.greatest(F.length(text) - 4, F.lit(0))), F.right(text, F.lit(4))),
    )


def _apply(action: str, name: str, dtype, salt: str) -> Column | None:
    c = F.col(name)
    if action == "keep":
        return c
    if action == "hash":
        return salted_sha256(c, salt)
    if action == "mask":
        return mask_all_but_last4(c)
    if action == "year":
        return F.year(c) if isinstance(dtype, DateType) else F.year(c.cast("date"))
    if action == "zip3":
        if isinstance(dtype, (IntegerType, LongType)):
            return F.substring(F.lpad(c.cast("string"), 5, "0"), 1, 3)
        if isinstance(dtype, StringType):
            return F.substring(c, 1, 3)
        return F.substring(F.lpad(c.cast("string"), 5, "0"), 1, 3)
    return None


def policy_for_role(policy: DataFrame, role: str) -> dict[str, str]:
    """The role's column actions. The policy is a small configuration table (one row per
    role and column), so it is read to the driver to build the projection. When a column
    is listed with several actions the most restrictive wins."""
    rows = policy.where(F.col("role") == role).select("column_name", "action").collect()
    out: dict[str, str] = {}
    for r in rows:
        if r["action"] not in ACTIONS:
            continue
        prev = out.get(r["column_name"])
        if prev is None or ACTIONS.index(r["action"]) > ACTIONS.index(prev):
            out[r["column_name"]] = r["action"]
    return out


def protect_pii(members: DataFrame, policy: DataFrame, role: str, salt: str) -> DataFrame:
    """Role-restricted view: each column kept, hashed, masked, generalized or withheld as the
    role's policy says; columns the role does not list are withheld."""
    actions = policy_for_role(policy, role)
    cols = []
    for field in members.schema.fields:
        action = actions.get(field.name)
        if action is None:
            continue
        expr = _apply(action, field.name, field.dataType, salt)
        if expr is not None:
            cols.append(expr.alias(field.name))
    return members.select(*cols)


def deidentified_extract(members: DataFrame, k: int = 5) -> DataFrame:
    """Generalized member rows whose birth decade, gender and region at least ``k`` member ids share."""
    zip5 = F.when(F.col("zip5").between(0, 99999), F.lpad(F.col("zip5").cast("string"), 5, "0"))
    rows = members.select(
        (F.floor(F.year("dob") / 10) * 10).cast("int").alias("birth_decade"),
        "gender",
        F.substring(zip5, 1, 1).alias("region"),
        "plan_id",
        "member_id",
    )
    traits = ["birth_decade", "gender", "region"]
    large = rows.groupBy(*traits).agg(F.count_distinct("member_id").alias("ids")).where(F.col("ids") >= k)
    large = large.select(*[F.col(c).alias(f"_{c}") for c in traits])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in traits]
    return rows.join(large, same, "left_semi").select(*traits, "plan_id")
