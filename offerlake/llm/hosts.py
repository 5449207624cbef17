"""URL verdicts by rules, and by trust and distrust spread over the links between hosts.

Pages that no rule fits take their host's verdict.  Hosts with allowed pages are trusted
seeds and hosts with blocked pages distrusted ones.  Personalised PageRank carries trust
along the links (what a trusted host links to is likely good) and distrust against them
(who links to a blocked host is likely bad).  A subdomain and its parent domain count as
linked both ways.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.columns import ascii_lower
from offerlake.llm.graph import joined_by_count, settled

# (verdict, host, path): a rule fits its host and all subdomains, where the path starts alike.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
DAMPING = 0.85
# Each round moves DAMPING of the mass that the last one moved, whatever the links; rounds go on until under 1 % still moves.
ROUNDS = math.ceil(math.log(0.01) / math.log(DAMPING))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A URL's lower-cased host and its path; both empty without ``://``."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), 1), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return ascii_lower(host), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def best_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``; null when none fits."""
    longest_first = sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))
    return F.coalesce(
        *[
            F.when(((host == on) | host.endswith("." + on)) & path.startswith(under), F.struct(F.lit(on + under).alias("rule"), F.lit(verdict).alias("verdict")))
            for verdict, on, under in longest_first
        ]
    )


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct (source, target) hosts: absolute links in the pages, and parent domains both ways.

    ``pages`` has ``host`` and ``html``.
    """
    linked = (
        pages.filter(F.col("html").contains("://"))
        .select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(https?://[^/?#"'\s>]+)"""), F.lit(1)))).alias("url"))
        .select(F.col("host").alias("source"), host_and_path(F.col("url"))[0].alias("target"))
        .distinct()
    )
    hosts = pages.select("host").union(linked.select("target")).distinct()
    labels = F.split("host", r"\.")
    # Every domain of two labels or more above the host, each under the next.
    domains = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    parents = (
        hosts.filter(F.size(labels) > 2)
        .select(F.explode(F.arrays_zip(F.slice(domains, 1, F.size(domains) - 1).alias("low"), F.slice(domains, 2, F.size(domains)).alias("high"))).alias("step"))
        .select(F.col("step.low").alias("source"), F.col("step.high").alias("target"))
    )
    return linked.union(parents).union(parents.select("target", "source")).filter("source <> target and source <> '' and target <> ''").distinct()


def spread_trust(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank of trust along the links and of distrust against them.

    ``links`` has ``source`` and ``target``, ``seeds`` has ``host``, ``trust`` and
    ``distrust``.  Returns ``host``, ``trust`` and ``distrust`` for every host reached.
    """
    kinds = [("trust", "source", "target"), ("distrust", "target", "source")]
    ways = reduce(
        DataFrame.union,
        [
            links.withColumnsRenamed({start: "from", end: "to"})
            .join(links.groupBy(F.col(start).alias("from")).agg((DAMPING / F.count("*")).alias("share")), "from")
            .select(F.lit(kind).alias("kind"), "from", "to", "share")
            for kind, start, end in kinds
        ],
    )
    ways = settled(ways)
    start = settled(
        seeds.select("host", F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("mass")) for kind, *_ in kinds])).alias("seed"))
        .select("host", "seed.*")
        .filter("mass > 0")
    )
    base = start.withColumn("mass", F.col("mass") * (1 - DAMPING))
    rank = start
    for turn in range(1, ROUNDS + 1):
        moved = rank.withColumnRenamed("host", "from").join(ways, ["kind", "from"]).select(F.col("to").alias("host"), "kind", (F.col("mass") * F.col("share")).alias("mass"))
        rank = base.unionByName(moved).groupBy("host", "kind").agg(F.sum("mass").alias("mass"))
        if turn % 5 == 0:
            rank = settled(rank)
    of_kind = [F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("mass"))), F.lit(0.0)).alias(kind) for kind, *_ in kinds]
    return rank.groupBy("host").agg(*of_kind)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Allow or block every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.  ``rules``
    is a short list of (verdict, host, path).  Returns ``page_id``, ``host``, ``path``,
    ``rule`` (host and path of the longest fitting rule, or null), ``verdict`` (``allow`` or
    ``block``: the rule's, else the host's) and the host's ``trust`` and ``distrust``.  A host
    is blocked when more distrust than trust reaches it; one that neither reaches is
    allowed, and so is a page without a host (a null url, or one without ``://``).
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    judged = parsed.withColumn("best", best_rule(F.col("host"), F.col("path"), rules))
    allowed, blocked = (F.count(F.when(F.col("best.verdict") == v, 1)) for v in ("allow", "block"))
    # A host's seeds are the shares of its pages that rules allow and block, whatever its size.
    hosts = settled(judged.groupBy("host").agg(F.count("*").alias("times"), (allowed / F.count("*")).alias("trust"), (blocked / F.count("*")).alias("distrust")))
    ranks = hosts.select("host", "times").join(spread_trust(settled(host_links(parsed)), hosts.filter("host <> ''")), "host", "left")
    trust, distrust = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust"))
    return joined_by_count(judged.drop("html"), ranks, ["host"]).select(
        "page_id", "host", "path", "best.rule",
        F.coalesce("best.verdict", F.when(distrust > trust, "block").otherwise("allow")).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"),
    )
