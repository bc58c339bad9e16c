"""URL filtering: listed rules first, then trust and distrust that flow along links.

Trust starts at hosts with pages under an ``allow`` rule and follows links, as in
personalised PageRank. Distrust starts at hosts with pages under a ``block`` rule and flows
against the links, to hosts that link to them. A host is blocked if it has more distrust
than trust; a host that neither reaches is allowed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.batches import stored
from quotelake.sources.folder import read_table


@dataclass(frozen=True)
class Rule:
    """Fits urls of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

DAMPING = 0.85
#: Spreading ends when four more steps move less than this share of all trust and distrust.
TOLERANCE = 1e-6
#: Links that name a host, with or without a scheme.
_HOST_LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty
    for null and for urls without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """(name, verdict) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, n): links between different hosts, counted in every task first."""
    targets = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(_HOST_LINK), F.lit(1))
    link = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    return (pages.select(host_of(F.col("url")).alias("source"), F.explode(targets).alias("link"))
            .select("source", host_of(link).alias("target"))
            .where((F.col("source") != F.col("target")) & (F.col("source") != "") & (F.col("target") != ""))
            .groupBy("source", "target").agg(F.count("*").alias("n")))


def propagate(seeds: DataFrame, links: DataFrame, damping: float = DAMPING,
              tolerance: float = TOLERANCE) -> DataFrame:
    """(host, trust, distrust) that reach each host over links, however many, until further
    steps change less than ``tolerance`` in all. Each step shrinks the change by ``damping``,
    so the number of steps doesn't depend on the number of hosts.

    What a host has from its own listed pages isn't counted: those follow their rules, and
    say little about the host's other pages. ``seeds`` has host, trusted and blocked page
    counts. Both walks share one table of masses by (kind, host), so a step is one join
    and one sum."""
    flows = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "n").union(
        links.select(F.lit("distrust"), "target", "source", "n"))
    leaving = flows.groupBy("kind", "host").agg(F.sum("n").alias("all"))
    flows = stored(flows.join(leaving, ["kind", "host"]).select(
        "kind", "host", "to", (F.col("n") / F.col("all")).alias("share")), "host-flows")
    total = seeds.agg(F.sum("trusted").alias("trust"), F.sum("blocked").alias("distrust")).first()
    start = seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), F.col("trusted") / float(total["trust"] or 1),
        F.lit("distrust"), F.col("blocked") / float(total["distrust"] or 1))).alias("kind", "mass")).where("mass > 0")
    start = stored(start.select("kind", "host", "mass"), "host-seeds")
    moved = lambda mass: mass.join(flows, ["kind", "host"]).select(
        "kind", F.col("to").alias("host"), (damping * F.col("mass") * F.col("share")).alias("mass"))
    mass, change = start, 0.0 if flows.isEmpty() else 1.0
    while change > tolerance:
        before = mass
        for _ in range(4):
            mass = (moved(mass).union(start.select("kind", "host", (1 - damping) * F.col("mass")))
                    .groupBy("kind", "host").agg(F.sum("mass").alias("mass")))
        mass = stored(mass, "host-masses")
        moves = mass.union(before.select("kind", "host", -F.col("mass"))).groupBy("kind", "host").agg(F.sum("mass").alias("by"))
        change = moves.agg(F.sum(F.abs("by"))).first()[0] or 0.0
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("mass"))), F.lit(0.0)).alias(kind)
    return moved(mass).groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url, html).

    Repeated rows are judged alike. Pages whose url has no host are allowed."""
    judged = (pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
              .withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules)))
    listed = F.col("_rule.verdict")
    seeds = judged.where(listed.isNotNull()).groupBy("host").agg(
        F.count_if(listed == "allow").alias("trusted"), F.count_if(listed == "block").alias("blocked"))
    hosts = propagate(seeds, host_links(pages))
    blocked = stored(hosts.where("distrust > trust").select(F.col("host").alias("_host"), F.lit("block").alias("_host_verdict")),
                     "blocked-hosts")
    return (judged.join(blocked, F.col("host") == F.col("_host"), "left")
            .select("page_id", "host", "path", F.col("_rule.name").alias("rule"),
                    F.coalesce(listed, "_host_verdict", F.lit("allow")).alias("verdict")))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return judge_urls(read_table(spark, folder, "pages"))
