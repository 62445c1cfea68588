"""Page filtering by URL rules and, where no rule fits, by the reputation of the host.

Pages with a known outcome (good or bad) are counted per host.  A host with few such
pages says little by itself, so its rate of bad pages is shrunk towards that of its
registered domain, the domain's towards that of its suffix, and the suffix's towards the
overall rate, through beta-binomial priors whose strength is estimated from the spread of
the groups.  A host is blocked when even the lower bound of its rate is high.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.tables import read_table
from barcast.runtime import cut_lineage, join_small

ALLOW, BLOCK = "allow", "block"

# Suffixes of two labels under which names are registered; all others have one label.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "com.au", "com.br", "com.cn", "org.uk")

MAX_BAD_RATE = 0.5
DEVIATIONS = 1.645  # a one-sided 95 % bound
# Limits of the prior's strength, in pages.
STRENGTH = (2.0, 1000.0)


class Rule(NamedTuple):
    """Fits the pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the path, A-Z in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits; null if none does.  Of
    equally long ones the first given wins."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules[::-1], key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        own = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, own).otherwise(found)
    return found


def _last_labels(host: Column, count: int | Column) -> Column:
    labels = F.split(host, r"\.")
    count = F.least(F.size(labels), F.lit(count) if isinstance(count, int) else count)
    return F.array_join(F.slice(labels, F.size(labels) - count + 1, count), ".")


def _with_rate(groups: DataFrame, rate: str) -> DataFrame:
    """Add ``strength`` to groups of ``bad`` among ``n`` pages whose prior mean is
    ``rate``: by moments, from how far the groups spread beyond chance."""
    m, n = F.col(rate), F.col("n")
    spread = groups.where(n > 0).agg(
        F.sum(n * (F.col("bad") / n - m) ** 2).alias("seen"), F.sum(m * (1 - m)).alias("chance"),
        F.sum(n * m * (1 - m)).alias("most"),
    ).first()
    seen, chance, most = (spread[c] or 0.0 for c in ("seen", "chance", "most"))
    overlap = (seen - chance) / (most - chance) if most > chance else 0.0
    strength = min(max(1 / overlap - 1 if overlap > 0 else STRENGTH[1], STRENGTH[0]), STRENGTH[1])
    return groups.withColumn("strength", F.lit(strength))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Per host of ``outcomes`` (host, bad: true, false, or null if unknown): the
    posterior ``bad_rate`` and its ``lower_bound``.

    Only sums per host leave the first aggregation, so a host with a large share of all
    pages is no burden.  Hosts without known outcomes get their domain's rate.
    """
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.count_if("bad").alias("bad"))
    two = _last_labels(F.col("host"), 2)
    width = F.when(two.isin(*TWO_LABEL_SUFFIXES), 2).otherwise(1)
    hosts = cut_lineage(hosts.select(
        "*", _last_labels(F.col("host"), width).alias("suffix"), _last_labels(F.col("host"), width + 1).alias("domain")
    ))
    total = hosts.agg(F.sum("n"), F.sum("bad")).first()
    overall = ((total[1] or 0) + 0.5) / ((total[0] or 0) + 1)
    parents, on = None, None
    for level in ("suffix", "domain", "host"):
        keys = ["suffix", "domain", "host"][: ["suffix", "domain", "host"].index(level) + 1]
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        if parents is None:
            groups = groups.withColumn("prior", F.lit(overall))
        else:
            groups = join_small(groups, parents.select(*on, F.col("rate").alias("prior")), on)
        groups = _with_rate(cut_lineage(groups), "prior")
        a = F.col("strength") * F.col("prior") + F.col("bad")
        all_ = F.col("strength") + F.col("n")
        parents, on = groups.select(*keys, (a / all_).alias("rate"), all_.alias("weight")), keys
    rate = F.col("rate")
    deviation = F.sqrt(rate * (1 - rate) / (F.col("weight") + 1))
    return parents.select("host", rate.alias("bad_rate"), (rate - DEVIATIONS * deviation).alias("lower_bound"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, outcomes: DataFrame | None = None) -> DataFrame:
    """page_id, host, path, rule and verdict of each page of ``pages`` (page_id, url).

    The longest fitting rule decides.  Other pages are blocked if the lower bound of
    their host's bad rate is at least ``MAX_BAD_RATE``.  ``outcomes`` (host, bad) are the
    known pages; by default those that a rule judges.  A url that is null or has no
    ``://`` has an empty host and path.  Every row gives one row; other columns are
    ignored.
    """
    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rows = rows.select("*", fitting_rule(F.col("host"), F.col("path"), rules).alias("found"))
    known = rows.select("host", (F.col("found")["verdict"] == BLOCK).alias("bad"))
    if outcomes is not None:
        known = known.select("host", F.lit(None).cast("boolean").alias("bad")).unionByName(outcomes.select("host", "bad"))
    reputation = host_reputation(known)
    blocked = F.coalesce(F.col("lower_bound") >= MAX_BAD_RATE, F.lit(False))
    verdict = F.coalesce(F.col("found")["verdict"], F.when(blocked, BLOCK).otherwise(ALLOW))
    return join_small(rows, reputation, "host", "left").select(
        "page_id", "host", "path", F.col("found")["rule"].alias("rule"), verdict.alias("verdict"), "bad_rate"
    )


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts over the whole ``pages`` table."""
    return judge_urls(read_table(spark, root, "pages"))
