"""URL filters: explicit host and path rules first, then a learned reputation of the host.

The reputation is an empirical-Bayes estimate of how often pages of a host turn out bad.
Labelled outcomes are counted per host, registered domain and suffix. Each level's
beta-binomial prior is centred on the posterior mean of the level above, so a host with few
labelled pages borrows from its domain, and an unseen host is judged by its domain or suffix
alone. A host is blocked when even the lower posterior bound of its bad share is too high.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.session import stored

# Second-level labels under which country domains register names (as in "site.co.uk").
SHARED_SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")


class Rule(NamedTuple):
    """``verdict`` for a host and all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (size, rule, verdict) of the longest fitting rule, or null. Equal lengths: block wins."""
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(
                F.lit(len(r.host + r.path)).alias("size"),
                F.lit(r.verdict).alias("verdict"),
                F.lit(r.host + r.path).alias("rule"),
            ),
        )
        for r in rules
    ]
    none = F.lit(None).cast("struct<size:int,verdict:string,rule:string>")
    return F.greatest(none, none, *fits)


def registered_domain(host: Column) -> Column:
    """The name someone registered: two labels, or three under a shared second level such as ``co.uk``.

    Ports and user names are dropped; a bare name or an IPv4 address is its own domain.
    """
    name = F.regexp_replace(host, r"^.*@|:\d*$|\.$", "")
    labels = F.split(name, r"\.")
    n = F.size(labels)
    second = F.try_element_at(labels, F.lit(-2))
    shared = (n >= 3) & second.isin(*SHARED_SECOND_LEVEL) & (F.length(F.try_element_at(labels, F.lit(-1))) == 2)
    return (
        F.when(name.rlike(r"^[\d.]+$"), name)
        .when(shared, F.substring_index(name, ".", -3))
        .otherwise(F.substring_index(name, ".", -2))
    )


def _level(counts: DataFrame) -> DataFrame:
    """Posterior of the bad share per row; ``counts`` has ``n``, ``bad`` and the prior mean ``prior``.

    The prior's weight in pages comes from the method of moments: what the shares of this
    level vary beyond binomial noise. No excess variation means the prior decides alone.
    """
    share = F.col("bad") / F.col("n")
    noise = F.col("prior") * (1 - F.col("prior"))
    seen = counts.where("n > 0")
    fit = seen.agg(
        F.sum(F.col("n") * (share - F.col("prior")) ** 2).alias("spread"),
        F.sum(noise).alias("expected"),
        F.sum((F.col("n") - 1) * noise).alias("room"),
    ).first()
    excess = (fit["spread"] or 0.0) - (fit["expected"] or 0.0)
    room = fit["room"] or 0.0
    # Share of the variance between keys, within [1e-4, 0.5]: a prior worth 1 to 9,999 pages.
    between = min(max(excess / room if room > 0 else 0.0, 1e-4), 0.5)
    weight = 1 / between - 1
    a = F.col("prior") * weight + F.col("bad")
    b = (1 - F.col("prior")) * weight + F.col("n") - F.col("bad")
    return counts.withColumn("alpha", a).withColumn("beta", b).withColumn("mean", a / (a + b))


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """One row per host of ``outcomes`` (host, bad): labelled pages, posterior mean and lower bound.

    ``bad`` is 0 or 1, or null for a page without a label; each host with a page gets a row,
    labelled or not. ``z`` sets how many posterior standard deviations the bound lies below
    the mean. Without any label every host has the mean 0.5 of a flat prior.
    """
    hosts = stored(
        outcomes.groupBy("host")
        .agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .withColumn("domain", registered_domain(F.col("host")))
        .withColumn("suffix", F.regexp_replace("domain", r"^[^.]*\.?", "")),
        "hosts",
    )
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = ((total["bad"] or 0) + 1) / ((total["n"] or 0) + 2)
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    suffixes = _level(hosts.groupBy("suffix").agg(*sums).withColumn("prior", F.lit(overall)))
    domains = hosts.groupBy("suffix", "domain").agg(*sums)
    domains = domains.join(suffixes.select("suffix", F.col("mean").alias("prior")), "suffix")
    domains = _level(domains)
    judged = hosts.join(domains.select("suffix", "domain", F.col("mean").alias("prior")), ["suffix", "domain"])
    judged = _level(judged)
    a, b = F.col("alpha"), F.col("beta")
    deviation = F.sqrt(a * b / ((a + b) ** 2 * (a + b + 1)))
    return judged.select("host", F.col("n").alias("labelled"), "mean", (F.col("mean") - z * deviation).alias("bound"))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    outcomes: DataFrame | None = None,
    most_bad: float = 0.5,
    z: float = 1.645,
) -> DataFrame:
    """Host, path, rule and verdict of every page (page_id, url).

    A fitting rule decides. Else the verdict is ``block`` where the lower posterior bound of
    the host's bad share exceeds ``most_bad``, and ``allow`` otherwise. The labelled outcomes
    behind that share are ``outcomes`` (page_id, bad as 0 or 1, each page at most once), or,
    without them, the pages that the rules judge. Pages with a null url have an empty host,
    which is judged like any other; repeated pages count and are returned as often as given.
    """
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    parsed = parsed.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    if outcomes is None:
        labelled = parsed.select("host", (F.col("fit.verdict") == "block").cast("int").alias("bad"))
    else:
        labelled = parsed.join(outcomes.select("page_id", "bad"), "page_id", "left").select("host", "bad")
    reputation = stored(host_reputation(labelled, z), "reputation")
    return parsed.join(reputation, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("bound") > most_bad, "block").otherwise("allow")).alias("verdict"),
        "labelled",
        F.col("mean").alias("bad_share"),
        F.col("bound").alias("bad_share_bound"),
    )
