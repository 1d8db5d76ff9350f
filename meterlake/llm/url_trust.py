"""URL verdicts from rules and from trust that flows along links between hosts.

Rules decide the pages they fit.  The other pages get the verdict of their host:
hosts whose pages the rules mostly allow are trusted seeds, hosts whose pages they
mostly block are blocked seeds.  Trust flows from the trusted seeds along links
(personalised PageRank), distrust flows from the blocked seeds against the links,
so that a host answers for what it links to.  A host with more than
``block_share`` distrust in its total is blocked.

Both flows are the sum of a seed vector pushed step by step over the host edges,
damped at each step.  The steps end once no host's verdict can still change and
each host's trust and distrust are known within a tolerance of their own, however
little of all mass they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.store import stored

DAMPING = 0.85
#: Share of a host's own trust, and of its distrust, that may still be missing when the flow stops.
TOLERANCE = 0.01
#: Trust and distrust that agree up to this share are in balance.
ROUNDING = 1e-12
SEED_SHARE = 0.5
BLOCK_SHARE = 0.5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Links of a page to another host: the part after // up to the path.
OUTLINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^\s"'<>/?#]+)"""


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """From the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of length, rule and verdict; null if none does.

    A rule ``(verdict, "host/path")`` fits its host and all subdomains if the
    path starts with the rule's path.
    """
    found = [F.lit(None).cast("struct<length:int,rule:string,verdict:string>")] * 2
    for verdict, rule in rules:
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        hit = F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        found.append(F.when(fits, hit))
    return F.greatest(*found)


def host_edges(pages: DataFrame) -> DataFrame:
    """Links between different hosts, one row per pair: source, target, n_pages."""
    links = F.array_distinct(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(OUTLINK), 1))
    return (
        pages.select(url_host(F.col("url")).alias("source"), F.explode(links).alias("target"))
        .withColumn("target", F.translate(F.regexp_replace("target", r"^.*@", ""), UPPER, LOWER))
        .filter("source != '' AND target != '' AND source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("n_pages"))
    )


def _blocked(trust: Column, distrust: Column, block_share: float) -> Column:
    return distrust > block_share * (trust + distrust)


def _settled(sums: DataFrame, tolerance: float, block_share: float) -> bool:
    """Whether the flow can stop: ``sums`` has the mass of the first steps (before) and of as many more (added).

    If the second half adds at most a share r < 1 to every host, each further
    stretch of that length adds at most r times what the one before it added.
    """
    share = F.when(F.col("added") == 0, 0.0).when(F.col("before") == 0, float("inf")).otherwise(F.col("added") / F.col("before"))
    shares = {r["kind"]: r["share"] for r in sums.groupBy("kind").agg(F.max(share).alias("share")).collect()}
    if any(r >= 1 for r in shares.values()):
        return False
    side = lambda kind, mass: F.sum(F.when(F.col("kind") == kind, mass).otherwise(0.0))
    known = F.col("before") + F.col("added")
    rest = lambda kind: side(kind, F.col("added")) * (shares.get(kind, 0.0) / (1 - shares.get(kind, 0.0)))
    hosts = sums.groupBy("host").agg(
        side("trust", known).alias("trust"), rest("trust").alias("more_trust"), side("distrust", known).alias("distrust"), rest("distrust").alias("more_distrust")
    )
    off = lambda by: (F.col("more_trust") > by * F.col("trust")) | (F.col("more_distrust") > by * F.col("distrust"))
    least = _blocked(F.col("trust") + F.col("more_trust"), F.col("distrust"), block_share)
    most = _blocked(F.col("trust"), F.col("distrust") + F.col("more_distrust"), block_share)
    return hosts.filter(off(tolerance) | ((least != most) & off(ROUNDING))).isEmpty()


def propagate(
    edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE, block_share: float = BLOCK_SHARE
) -> DataFrame:
    """Trust and distrust of every reached host: host, trust, distrust.

    ``edges`` has source, target and n_pages; ``seeds`` has host, trust and distrust.
    Trust is split over a host's links by pages, distrust over the links that
    lead to it.
    """
    out = edges.groupBy("source").agg(F.sum("n_pages").alias("total"))
    into = edges.groupBy("target").agg(F.sum("n_pages").alias("total"))
    steps = stored(
        edges.join(out, "source")
        .select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), (F.col("n_pages") / F.col("total")).alias("part"))
        .unionByName(
            edges.join(into, "target").select(
                F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), (F.col("n_pages") / F.col("total")).alias("part")
            )
        ),
        "host-steps",
    )
    moving = stored(
        seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "mass")).filter("mass > 0"),
        "seed-mass",
    )
    known, steps_known, layers = moving, 1, []
    while True:
        moving = stored(
            moving.join(steps, ["kind", "host"])
            .groupBy("kind", F.col("to").alias("host"))
            .agg((F.sum(F.col("mass") * F.col("part")) * damping).alias("mass"))
            .filter("mass > 0"),
            "moving-mass",
        )
        layers.append(moving)
        over = moving.isEmpty()
        if not over and len(layers) < steps_known:
            continue
        sums = known.select("kind", "host", F.col("mass").alias("before"), F.lit(0.0).alias("added"))
        for layer in layers:
            sums = sums.unionByName(layer.select("kind", "host", F.lit(0.0).alias("before"), F.col("mass").alias("added")))
        sums = stored(sums.groupBy("kind", "host").agg(F.sum("before").alias("before"), F.sum("added").alias("added")), "flow-sums")
        known = sums.select("kind", "host", (F.col("before") + F.col("added")).alias("mass"))
        if over or _settled(sums, tolerance, block_share):
            break
        steps_known, layers = steps_known + len(layers), []
    side = lambda kind: ((1 - damping) * F.sum(F.when(F.col("kind") == kind, F.col("mass")).otherwise(0.0))).alias(kind)
    return known.groupBy("host").agg(side("trust"), side("distrust"))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    seed_share: float = SEED_SHARE,
    block_share: float = BLOCK_SHARE,
) -> DataFrame:
    """A verdict for every row: page_id, host, path, rule, verdict, trust, distrust.

    Reads ``page_id``, ``url`` and ``html``; other columns are ignored.  A null url
    or one without ``://`` has an empty host and path.  Hosts that neither flow
    reaches, and pages without a host, are allowed.  Repeated rows are judged alike.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.avg(F.when(F.col("fit.verdict") == verdict, 1.0).otherwise(0.0))
    seeds = (
        judged.filter("host != ''")
        .groupBy("host")
        .agg(share("allow").alias("allowed"), share("block").alias("blocked"))
        .select(
            "host",
            F.when(F.col("allowed") > seed_share, F.col("allowed")).otherwise(0.0).alias("trust"),
            F.when(F.col("blocked") > seed_share, F.col("blocked")).otherwise(0.0).alias("distrust"),
        )
    )
    hosts = stored(propagate(stored(host_edges(pages), "host-edges"), seeds, block_share=block_share), "host-trust")
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    return judged.join(hosts, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce(
            F.col("fit.verdict"),
            F.when(_blocked(trust, distrust, block_share), F.lit("block")).otherwise(F.lit("allow")),
        ).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )
