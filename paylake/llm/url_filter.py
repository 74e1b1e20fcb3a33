"""Page URLs judged by rules and by the reputation of their host.

A host's reputation is its share of bad pages, estimated from labelled pages by empirical Bayes.
Few hosts have many labels, so each level borrows from the one above: a public suffix shrinks
towards all pages, a registered domain towards its suffix, and a host towards its domain. Each level
has a beta-binomial prior whose strength is estimated from how much groups differ beyond chance. A
host is blocked only if the lower bound of its posterior lies above the accepted share. A host without
labelled pages is judged by its domain, and failing that by its suffix; without any evidence it passes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.sources.storage import materialize

#: Second-level names under which countries register domains, as in ``co.uk``.
REGISTRIES = r"^(ac|co|com|edu|gob|gov|go|gouv|govt|mil|ne|net|or|org)$"


@dataclass(frozen=True)
class Rule:
    """Verdict for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    found = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(found(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), found(2)


def _strength(groups: DataFrame) -> float:
    """Prior strength, in pages, from ``n``, ``bad`` and the parent's share ``p``, by the method of moments."""
    variance = F.greatest(F.col("p") * (1 - F.col("p")), F.lit(1e-9))
    spread, pages, pairs = groups.agg(
        F.sum((F.col("bad") - F.col("n") * F.col("p")) ** 2 / variance), F.sum("n"), F.sum(F.col("n") * (F.col("n") - 1))
    ).first()
    likeness = min(0.99, max(0.001, (spread - pages) / pairs)) if pairs else 0.001
    return 1 / likeness - 1


def suffix_and_domain(host: Column) -> tuple[Column, Column]:
    """Public suffix and registered domain: ``co.uk`` and ``a.co.uk`` for ``www.a.co.uk``, ``net`` and ``a.net`` for ``b.a.net``."""
    labels = F.split(host, r"\.")
    below = F.coalesce(F.try_element_at(labels, F.lit(-2)), F.lit(""))
    long = (F.length(F.element_at(labels, -1)) == 2) & below.rlike(REGISTRIES) & (F.size(labels) > 2)
    last = lambda n: F.substring_index(host, ".", -n)
    return F.when(long, last(2)).otherwise(last(1)), F.when(long, last(3)).otherwise(last(2))


def reputations(outcomes: DataFrame, bound: float = 1.645) -> dict[str, DataFrame]:
    """For suffixes, domains and hosts: the name, ``pages``, ``bad_share`` and ``bad_at_least`` from labelled pages (``host``, ``bad``).

    ``bad_at_least`` lies ``bound`` standard deviations below the posterior mean. Rows with a null in
    either column don't count; no rows give empty results. The counts per host are stored once, and all levels add them up.
    """
    suffix, domain = suffix_and_domain(F.col("host"))
    known = outcomes.where("host is not null and bad is not null").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("bad").cast("int")).alias("bad")
    )
    hosts = materialize(known.select("host", "n", "bad", domain.alias("domain"), suffix.alias("suffix")))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    n, bad = suffixes.agg(F.sum("n"), F.sum("bad")).first()
    parents, above, found = None, F.lit((bad or 0) / n if n else 0.0), {}
    for level, groups in (("suffix", suffixes), ("domain", domains), ("host", hosts)):
        groups = groups.withColumn("p", above) if parents is None else groups.join(found[parents].select(parents, F.col("bad_share").alias("p")), parents)
        strength = _strength(groups)
        total = F.col("n") + strength
        share = (F.col("bad") + F.col("p") * strength) / total
        least = F.greatest(share - bound * F.sqrt(share * (1 - share) / (total + 1)), F.lit(0.0))
        found[level], parents = groups.select(level, F.col("n").alias("pages"), share.alias("bad_share"), least.alias("bad_at_least")), level
    return found


def host_reputation(outcomes: DataFrame, bound: float = 1.645) -> DataFrame:
    """``host, pages, bad_share, bad_at_least`` of the hosts with labelled pages; see :func:`reputations`."""
    return reputations(outcomes, bound)["host"]


def locate(pages: DataFrame, rules: tuple[Rule, ...], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id, host, path`` of each page, and as ``by`` the longest rule that fits with its verdict, or null."""
    host, path = host_and_path(F.col(url_col))
    fits = [
        F.when(F.concat(F.lit("."), "host").endswith("." + r.host) & F.col("path").startswith(r.path), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r.host))
    ]
    decided = F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))
    return pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")).withColumn("by", decided)


def judge_urls(
    pages: DataFrame, outcomes: DataFrame | None = None, rules: tuple[Rule, ...] = (), accepted: float = 0.5,
    id_col: str = "page_id", url_col: str = "url",
) -> DataFrame:
    """One row per page: its id, ``host``, ``path``, the ``rule`` that decides (else null), and ``verdict``.

    The longest fitting rule wins; ``rules`` is meant for tens of entries. Pages that no rule fits are
    blocked if the bad share of their host is at least ``accepted``, and allowed otherwise. ``outcomes``
    holds ``id`` and ``bad`` of labelled pages; without it, the pages that a rule decides are the evidence, bad
    where blocked. A null or malformed URL has an empty host, which collects a reputation like any other. An
    empty table gives an empty result. Other columns of ``pages`` are ignored.
    """
    located = locate(pages, rules, id_col, url_col)
    if outcomes is None:
        evidence = located.where("by is not null").select("host", (F.col("by.verdict") == "block").alias("bad"))
    else:
        evidence = located.join(outcomes.select(F.col("id").alias("labelled"), "bad"), F.col("id") == F.col("labelled")).select("host", "bad")
    known = reputations(evidence)
    suffix, domain = suffix_and_domain(F.col("host"))
    hosts = located.select("host").distinct().select("host", domain.alias("domain"), suffix.alias("suffix"))
    for level in ("host", "domain", "suffix"):
        hosts = hosts.join(known[level].select(level, F.col("bad_at_least").alias(f"{level}_least")), level, "left")
    blocked = hosts.where(F.coalesce("host_least", "domain_least", "suffix_least") >= accepted).select("host", F.lit("block").alias("reputation"))
    return located.join(blocked, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("by.rule").alias("rule"),
        F.coalesce("by.verdict", "reputation", F.lit("allow")).alias("verdict"),
    )
