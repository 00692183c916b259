"""URL filters: listed rules first, then an empirical-Bayes reputation of the host.

Labelled page outcomes are shrunk through beta-binomial priors: a suffix towards all pages, a
registered domain towards its suffix, a host towards its domain. A host with few pages is judged
mostly by its neighbourhood; one with many, by its own record. It is blocked only if even the lower
posterior bound of its share of bad pages is too high.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """What stands after the first `://` up to `/`, `?`, `#` or the end, in small letters; else empty."""
    found = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, CAPITALS, SMALL), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null.

    The rules of one host are found by a map lookup for each of the url's parent domains, so a long
    list costs no more per url than a short one.
    """
    by_host: dict[str, list[Rule]] = {}
    for r in rules:
        by_host.setdefault(r.host, []).append(r)
    if not by_host:
        return F.lit(None).cast("struct<rule:string,verdict:string>")
    entries = [
        F.struct(
            F.lit(h).alias("key"),
            F.array(
                *[
                    F.struct(
                        F.lit(len(r.host + r.path)).alias("size"),
                        F.lit(len(r.host)).alias("host_size"),
                        F.lit(r.path).alias("path"),
                        F.lit(r.host + r.path).alias("rule"),
                        F.lit(r.verdict).alias("verdict"),
                    )
                    for r in own
                ]
            ).alias("value"),
        )
        for h, own in by_host.items()
    ]
    listed = F.map_from_entries(F.array(*entries))
    labels = F.split(host, "\\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    known = F.flatten(F.filter(F.transform(parents, lambda h: F.try_element_at(listed, h)), lambda x: x.isNotNull()))
    best = F.array_max(F.filter(known, lambda r: F.startswith(path, r["path"])))
    return F.when(best.isNotNull(), F.struct(best["rule"].alias("rule"), best["verdict"].alias("verdict")))


def _rates(stats: DataFrame, group: list[str], parent: DataFrame | float, above: list[str], name: str) -> DataFrame:
    """Posterior mean `name` per group, shrunk towards the mean of the group above it.

    The prior's weight in pages comes from the data, by the method of moments: the less the groups
    differ beyond what their sizes explain, the more a group is judged by the one above it.
    """
    sums = stats.groupBy(*group).agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    sums = sums.join(parent, above) if above else sums.withColumn("_mean", F.lit(parent))
    m, seen = F.col("_mean"), F.col("n") > 0
    binomial = F.sum(F.when(seen, m * (1 - m)))
    spread = F.sum(F.when(seen, F.pow(F.col("bad") - F.col("n") * m, 2) / F.col("n"))) - binomial
    room = F.sum(F.when(seen, F.col("n") * m * (1 - m))) - binomial
    found = sums.agg(spread.alias("spread"), room.alias("room")).first()
    alike = found.spread / found.room if found.room and found.room > 1e-9 else 0.1
    weight = 1 / min(0.99, max(0.001, alike)) - 1
    return sums.select(
        *group,
        ((F.col("bad") + weight * m) / (F.col("n") + weight)).alias(name),
        (F.col("n") + weight).alias("_size"),
    )


def host_reputation(pages: DataFrame, z: float = 1.645, long_suffixes: tuple[str, ...] = ("co.uk", "com.au")) -> DataFrame:
    """(host, bad_rate, lower, upper) from `host` and `bad` (1, 0 or null for an unlabelled page).

    The bounds are z posterior standard deviations from the mean. Pages are summed by host first, so
    a host with a third of all pages is one row from then on. Suffixes are a host's last label, or
    the listed longer ones; the registered domain has one label more. Without labelled pages every
    rate is one half.
    """
    hosts = pages.groupBy("host").agg(
        F.coalesce(F.sum("bad"), F.lit(0)).cast("double").alias("bad"), F.count("bad").cast("double").alias("n")
    )
    two = F.substring_index("host", ".", -2)
    suffix = F.when(two.isin(*long_suffixes), two).otherwise(F.substring_index("host", ".", -1))
    domain = F.when(two.isin(*long_suffixes), F.substring_index("host", ".", -3)).otherwise(two)
    stats = hosts.select("host", domain.alias("domain"), suffix.alias("suffix"), "bad", "n").checkpoint()
    total = stats.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).first()
    every = ((total.bad or 0) + 1) / ((total.n or 0) + 2)
    suffixes = _rates(stats, ["suffix"], every, [], "_mean").drop("_size")
    domains = _rates(stats, ["suffix", "domain"], suffixes, ["suffix"], "_mean").drop("_size")
    rated = _rates(stats, ["suffix", "domain", "host"], domains, ["suffix", "domain"], "bad_rate")
    deviation = F.sqrt(F.col("bad_rate") * (1 - F.col("bad_rate")) / (F.col("_size") + 1))
    return rated.select(
        "host",
        "bad_rate",
        F.greatest(F.lit(0.0), F.col("bad_rate") - z * deviation).alias("lower"),
        F.least(F.lit(1.0), F.col("bad_rate") + z * deviation).alias("upper"),
    )


def filter_urls(
    pages: DataFrame, rules: list[Rule], key: str = "page_id", max_bad: float = 0.5, outcome: str | None = None
) -> DataFrame:
    """One row per page: key, host, path, rule, verdict and bad_rate.

    The longest rule that fits decides. The other pages take the verdict on their host: blocked if
    the lower bound of its share of bad pages is above max_bad. `outcome` names a column of pages with
    1 for a bad page, 0 for a good one and null for an unknown one; only the known ones count. Without
    such a column the rules stand in for it: a page counts as bad if a rule blocks it and as good
    otherwise, so a host falls when most of what it serves is on the list.
    Null urls and those without `://` have an empty host and path, and are judged together. Repeated
    rows count and are returned as often as they stand there.
    """
    known = F.col(outcome) if outcome else F.lit(None)
    parts = pages.select(
        F.col(key).alias("_key"),
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        known.cast("int").alias("_outcome"),
    )
    ruled = parts.withColumn("_r", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = F.coalesce(F.col("_r.verdict") == BLOCK, F.lit(False)).cast("int")
    reputation = host_reputation(ruled.select("host", (F.col("_outcome") if outcome else blocked).alias("bad")))
    own = F.when(F.col("lower") > max_bad, BLOCK).otherwise(ALLOW)
    return ruled.join(reputation, "host", "left").select(
        F.col("_key").alias(key),
        "host",
        "path",
        F.col("_r.rule").alias("rule"),
        F.coalesce("_r.verdict", own).alias("verdict"),
        "bad_rate",
    )
