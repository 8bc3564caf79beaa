"""Allows or blocks page addresses by rules, else by their host's reputation.

The reputation is an empirical-Bayes estimate of the share of good pages.
Labelled outcomes are summed by host, registered domain and suffix; each level
is a beta-binomial posterior whose prior is the level above, with a strength
fitted to how much the groups of that level really differ.  A host with few
labelled pages thus leans on its domain, and one with none takes it over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.config import work_root

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Suffixes of two labels under which names are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br", "co.nz", "com.cn")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in small letters and path; both empty without a ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), CAPITALS, SMALL)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_of(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule (``host/path``) that fits, else null."""
    case = None
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(f"/{start}"))
        case = F.when(fits, F.lit(rule)) if case is None else case.when(fits, F.lit(rule))
    return F.lit(None).cast("string") if case is None else case


def with_levels(pages: DataFrame) -> DataFrame:
    """Adds the registered domain and the suffix of ``host``."""
    labels = F.split("host", r"\.")
    two = F.concat_ws(".", F.slice(labels, -2, 2))
    long = (F.size(labels) > 2) & two.isin(*LONG_SUFFIXES)
    tail = lambda n: F.when(F.size(labels) > n, F.concat_ws(".", F.slice(labels, -n, n))).otherwise(F.col("host"))
    return pages.withColumns({"domain": F.when(long, tail(3)).otherwise(tail(2)),
                              "suffix": F.when(long, two).otherwise(F.element_at(labels, -1))})


def _posterior(groups: DataFrame, key: str) -> DataFrame:
    """Adds to ``groups (key, good, n, prior)`` the posterior's two counts."""
    # Moment estimate: the squared differences from the prior beyond what
    # drawing n pages alone explains show how far groups really differ.
    spread = F.col("prior") * (1 - F.col("prior"))
    off = F.pow(F.col("good") - F.col("n") * F.col("prior"), 2) - F.col("n") * spread
    fit = groups.agg((F.sum(F.col("n") * (F.col("n") - 1) * spread) / F.sum(off)).alias("ratio")).first()
    ratio = fit.ratio
    strength = 1000.0 if ratio is None or ratio <= 0 else min(1000.0, max(1.0, ratio - 1))
    return groups.select(key, (F.col("good") + strength * F.col("prior")).alias("a"),
                         (F.col("n") - F.col("good") + strength * (1 - F.col("prior"))).alias("b"))


def reputations(outcomes: DataFrame) -> tuple[dict[str, DataFrame], float]:
    """The posteriors of every suffix, domain and host in ``outcomes (host,
    domain, suffix, good)``, and the share of good pages over all."""
    hosts = outcomes.groupBy("host", "domain", "suffix").agg(
        F.sum(F.col("good").cast("double")).alias("good"), F.count("good").alias("n"))
    # One row per host is kept, as outcomes may be costly and are read per level.
    work_root(hosts.sparkSession)
    hosts = hosts.checkpoint()
    total = hosts.agg(((F.sum("good") + 1) / (F.sum("n") + 2)).alias("share")).first().share
    total = 0.5 if total is None else total
    levels, above = {}, None
    for key, parent in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        sums = hosts.groupBy(key, *[parent] * bool(parent)).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
        if parent is None:
            groups = sums.withColumn("prior", F.lit(total))
        else:
            groups = sums.join(above.withColumn("prior", F.col("a") / (F.col("a") + F.col("b"))).drop("a", "b"), parent)
        above = levels[key] = _posterior(groups, key)
    return levels, total


def judge_urls(pages: DataFrame, outcomes: DataFrame, allow: Sequence[str] = (), block: Sequence[str] = (),
               least_good: float = 0.6, deviations: float = 1.64) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row.

    ``pages`` needs ``page_id`` and ``url``; ``outcomes`` has ``url`` and
    ``good`` (boolean) of labelled pages.  The longest fitting rule decides.
    Without one, a page is blocked if even the upper bound of its host's share
    of good pages, ``deviations`` standard deviations above the mean, is under
    ``least_good``.  A null address or one without ``://`` has empty host and
    path and is judged by the share over all pages.  Outcomes with a null
    ``good`` don't count; without outcomes nothing is blocked but by rules.
    """
    host, path = host_and_path(F.col("url"))
    levels, total = reputations(with_levels(
        outcomes.where("good is not null").select(host.alias("host"), "good").where("host != ''")))
    judged = with_levels(pages.select("page_id", host.alias("host"), path.alias("path")))
    for key, groups in levels.items():
        mean = F.col("a") / (F.col("a") + F.col("b"))
        upper = mean + deviations * F.sqrt(mean * (1 - mean) / (F.col("a") + F.col("b") + 1))
        judged = judged.join(groups.select(key, upper.alias(f"{key}_bound")), key, "left")
    bound = F.coalesce("host_bound", "domain_bound", "suffix_bound", F.lit(max(total, least_good)))
    rule = rule_of(F.col("host"), F.col("path"), [*allow, *block])
    verdict = (F.when(F.col("rule").isin(*allow), "allow").when(F.col("rule").isNotNull(), "block")
               .when(F.col("bound") < least_good, "block").otherwise("allow"))
    return (judged.select("page_id", "host", "path", rule.alias("rule"), bound.alias("bound"))
            .select("page_id", "host", "path", "rule", verdict.alias("verdict"), "bound"))
