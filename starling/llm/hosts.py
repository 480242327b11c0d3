"""Judge web addresses by rules, and where none applies by their host's reputation.

The pages that rules decide are the labelled outcomes. Few of a host's pages may be labelled, so
its share of blocked ones is shrunk: the share of its registered domain serves as the mean of a
beta prior, which in turn is shrunk towards its suffix, and that towards all pages. How strong
each prior is follows from how much shares differ between siblings (the moments of the
beta-binomial distribution). A host is blocked if even a lower bound of its share is high.

Only DataFrame functions are used. Pages are reduced to one row for each host before anything is
compared, and hosts with a large share of all pages are looked up without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.session import ensure_checkpoint_dir

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Names under which a country's registry sells domains, as in example.co.uk.
SUFFIX = r"(?<![^.])(?:(?:ac|co|com|edu|gov|net|org)\.[^.]{2}|[^.]+)$"
DOMAIN = r"(?<![^.])(?:[^.]+\.)?" + SUFFIX.removeprefix("(?<![^.])")
#: A host with at least this share of all pages is frequent; there can be no more than its inverse.
FREQUENT = 0.001


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of an address; both empty without ``://`` or for NULL."""
    part = lambda number: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", number), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``length``, ``rule`` and ``verdict`` of the longest rule that fits, or NULL.

    A rule is a verdict and a host with a path, like ``("block", "example.org/ads/")``. It fits
    its host and all subdomains where the path starts with the rule's."""
    options = []
    for verdict, rule in rules:
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        options.append(F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"),
                                             F.lit(verdict).alias("verdict"))))
    none = F.lit(None).cast("struct<length: int, rule: string, verdict: string>")
    return F.array_max(F.array(none, *options))


def prior_strength(children: DataFrame, parent: str) -> float:
    """How many labelled pages a parent's share counts for, from how much its children differ.

    ``children`` has the labelled pages ``n``, the blocked ones ``bad`` and the name of the parent."""
    share = F.sum("bad") / F.sum("n")
    sums = children.where("n > 0").groupBy(parent).agg(
        F.sum("n").alias("all"), F.count("*").alias("count"), share.alias("share"),
        F.sum(F.col("n") * F.col("n")).alias("squares"), F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("spread"))
    noise = F.col("share") * (1 - F.col("share"))
    between = F.col("spread") - F.col("all") * F.col("share") * F.col("share") - noise * (F.col("count") - 1)
    room = noise * (F.col("all") - F.col("squares") / F.col("all") - F.col("count") + 1)
    between, room = sums.agg(F.sum(between), F.sum(room)).first()
    likeness = min(max(between / room, 0.001), 0.5) if room and room > 0 else 0.1
    return 1 / likeness - 1


def host_reputation(hosts: DataFrame, certainty: float = 1.645) -> DataFrame:
    """``host``, ``risk`` and ``pages`` for hosts with ``pages``, labelled pages ``n`` and blocked ones ``bad``.

    ``risk`` is the lower bound of a host's share of pages to block: the mean of its posterior less
    ``certainty`` standard deviations."""
    ensure_checkpoint_dir(hosts.sparkSession)
    bare = F.regexp_replace("host", ":[0-9]*$", "")
    hosts = hosts.select("host", "pages", "n", "bad", F.regexp_extract(bare, DOMAIN, 0).alias("domain"),
                         F.regexp_extract(bare, SUFFIX, 0).alias("suffix")).checkpoint()
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("domain", "suffix").agg(*sums).checkpoint()
    suffixes = domains.groupBy("suffix").agg(*sums)
    n, bad = suffixes.agg(F.sum("n"), F.sum("bad")).first()
    overall = (bad + 1) / (n + 2) if n is not None else 0.5
    shrunk = lambda mean, strength: (strength * mean + F.col("bad")) / (strength + F.col("n"))
    of_suffix = suffixes.select("suffix", shrunk(F.lit(overall), prior_strength(suffixes.withColumn("all_pages", F.lit(0)), "all_pages")).alias("mean"))
    of_domain = domains.join(of_suffix, "suffix").select("domain", shrunk(F.col("mean"), prior_strength(domains, "suffix")).alias("mean"))
    strength = prior_strength(hosts, "domain")
    share, weight = F.col("share"), strength + F.col("n")
    return (hosts.join(of_domain, "domain").withColumn("share", shrunk(F.col("mean"), strength))
            .select("host", "pages", (share - certainty * F.sqrt(share * (1 - share) / (weight + 1))).alias("risk")))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]], limit: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``pages`` has page_id and url; other columns are left out. The longest rule that fits decides.
    Without one the verdict is ``block`` if the host's ``risk`` exceeds ``limit``, else ``allow``.
    Pages with a NULL or unreadable url share the empty host. Rows are judged one by one, so NULL
    and repeated ids do no harm; an empty table gives an empty one."""
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    pages = pages.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    labelled = F.col("found").isNotNull()
    hosts = pages.groupBy("host").agg(F.count("*").alias("pages"), F.count_if(labelled).alias("n"),
                                      F.count_if(F.col("found.verdict") == BLOCK).alias("bad"))
    judged = host_reputation(hosts).select("host", "pages", (F.col("risk") > limit).alias("blocked")).checkpoint()
    least = FREQUENT * (judged.agg(F.sum("pages")).first()[0] or 0)
    frequent = judged.where(F.col("pages") >= least).select("host", F.col("blocked").alias("often_blocked"))
    pages = pages.join(F.broadcast(frequent), "host", "left")  # at most 1 / FREQUENT rows
    # settled pages get keys that no host has, so that they spread evenly over the tasks
    settled = labelled | F.col("often_blocked").isNotNull()
    key = F.when(settled, F.concat(F.lit("/"), F.xxhash64("page_id", "path"))).otherwise(F.col("host"))
    rare = judged.where((F.col("pages") < least) & F.col("blocked")).select(F.col("host").alias("key"), F.lit(True).alias("blocked"))
    blocked = F.coalesce("often_blocked", "blocked", F.lit(False))
    return pages.withColumn("key", key).join(rare, "key", "left").select(
        "page_id", "host", "path", "found.rule",
        F.coalesce("found.verdict", F.when(blocked, BLOCK).otherwise(ALLOW)).alias("verdict"))
