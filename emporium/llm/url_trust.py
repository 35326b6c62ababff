"""Which web addresses to crawl or keep: list rules first, trust spread over links for the rest.

Hosts form a graph: a page links to other hosts, and a host stands by its
parent domains. Trust starts at hosts of allowed addresses and follows the
links (personalised PageRank). Distrust starts at hosts of blocked addresses
and follows the links backwards, because who links to a bad host is suspect. A
host is blocked where distrust outweighs trust.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.session import stored

Rule = tuple[str, str]  # "allow" or "block", and host/path such as "example.net/en/"

# Up to this many links, a few MB, one task takes all steps at once; larger graphs are spread over the cluster.
FEW_LINKS = 100_000

LINK = r"""(?i)<a\s[^<>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def host_of(url: Column) -> Column:
    """After the first `://` up to `/`, `?` or `#`, A-Z in lower case; empty without `://` or for null."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """After the host up to `?` or `#`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits a host or its parent domain and the start of the path, and that rule's verdict."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, below = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + below)
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, kind).otherwise(verdict)
    return name, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct directed links between different hosts, the tie of each host to the domains above it included."""
    hosts = pages.select("host").where("host != ''").distinct()
    written = pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK)))).alias("to"))
    written = written.select(F.col("host").alias("src"), F.translate("to", ascii_uppercase, ascii_lowercase).alias("dst"))
    labels = F.split("host", "[.]")
    # Every domain above the host that has two labels or more.
    above = F.transform(F.sequence(F.lit(2), F.size(labels) - 1), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    up = hosts.where(F.size(labels) > 2).select(F.col("host").alias("src"), F.explode(above).alias("dst"))
    down = up.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return written.unionByName(up).unionByName(down).where("src != dst AND src != '' AND dst != ''").distinct()


def spread(links: DataFrame, seeds: DataFrame, tolerance: float = 0.02, damping: float = 0.85) -> DataFrame:
    """Trust and distrust of each host once they have settled: columns `host`, `trust`, `distrust`.

    `seeds` has `host`, `trust` and `distrust`, each column summing to one (or
    to zero where there are no seeds). The steps end when five more of them
    reach no new host and change no score by more than `tolerance` of itself,
    however far a host is from the seeds.
    """
    both = links.select("src", "dst", F.lit("trust").alias("kind")).unionByName(
        links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit("distrust").alias("kind"))
    )
    degrees = both.groupBy("src", "kind").agg(F.count("*").alias("degree"))
    edges = stored(both.join(degrees, ["src", "kind"]).select("src", "dst", "kind", (damping / F.col("degree")).alias("share")), "host-links")
    few = edges.count() <= FEW_LINKS

    def together(rows: DataFrame) -> DataFrame:
        return rows.coalesce(1) if few else rows

    edges = together(edges)
    start = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "score"))
    start = stored(start.where("score > 0"), "host-seeds")
    restart = start.select("host", "kind", (F.col("score") * (1 - damping)).alias("score"))
    state = before = together(start)
    settled = False
    for step in count(1):
        moved = edges.join(state.withColumnRenamed("host", "src"), ["src", "kind"]).select(F.col("dst").alias("host"), "kind", (F.col("share") * F.col("score")).alias("score"))
        state = together(moved.unionByName(restart)).groupBy("host", "kind").agg(F.sum("score").alias("score"))
        if step % 5 == 0:
            state = together(stored(state, "host-scores"))
            old = before.withColumnRenamed("score", "old")
            settled = state.join(old, ["host", "kind"], "left").where(F.abs(F.col("score") - F.coalesce("old", F.lit(0.0))) > tolerance * F.col("score")).isEmpty()
            before = state
        if settled:
            break
    return state.groupBy("host").agg(*(F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind) for kind in ("trust", "distrust")))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], threshold: float = 0.5) -> DataFrame:
    """`page_id`, `host`, `path`, `rule`, `verdict` and the host's `distrust_share` for every row.

    An address that no rule fits is blocked where distrust makes up more than
    `threshold` of its host's trust and distrust together. Hosts that neither
    reaches, and addresses without a host, are allowed.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    known = pages.select("page_id", "html", host.alias("host"), path.alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    judged = known.withColumns({"rule": rule, "verdict": verdict})
    by_host = judged.where("host != ''").groupBy("host").agg(
        F.count_if(F.col("verdict") == "allow").alias("allowed"), F.count_if(F.col("verdict") == "block").alias("blocked")
    )
    by_host = stored(by_host, "judged-hosts")
    allowed, blocked = by_host.agg(F.sum("allowed"), F.sum("blocked")).first()
    seeds = by_host.select("host", (F.col("allowed") / F.lit(float(allowed or 1))).alias("trust"), (F.col("blocked") / F.lit(float(blocked or 1))).alias("distrust"))
    scores = spread(host_links(known), seeds)
    share = scores.select("host", F.try_divide("distrust", F.col("trust") + F.col("distrust")).alias("distrust_share"))
    by_trust = F.when(F.col("distrust_share") > threshold, "block").otherwise("allow")
    return judged.drop("html").join(share, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", by_trust).alias("verdict"), "distrust_share"
    )
