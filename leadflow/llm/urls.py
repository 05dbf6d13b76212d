"""URL filter: listed rules first, then the reputation of the page's host.

Labelled outcomes of pages are counted per host.  A host's share of bad pages is
a beta-binomial posterior whose prior comes from its registered domain, whose
own prior comes from the suffix, and the suffix's from all pages; the strength of
each prior is estimated from how much groups of that level differ from their
parents.  A page is blocked when even the lower bound of its host's bad share is
too high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.storage import cut

# Rules as (verdict, host and path prefix); a rule covers its host and all subdomains.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
# Public suffixes of two labels under which anyone can register a domain.
SUFFIXES = (
    "ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.nz", "org.nz", "co.za", "co.in", "net.in",
    "org.in", "ac.jp", "co.jp", "ne.jp", "or.jp", "co.kr", "or.kr", "com.cn", "net.cn", "org.cn", "com.tw", "com.hk",
    "com.sg", "com.my", "co.id", "co.th", "com.ph", "com.vn", "com.tr", "co.il", "com.br", "net.br", "org.br", "com.ar",
    "com.mx", "com.co", "com.pe", "com.ua", "com.pl", "co.at", "github.io", "blogspot.com",
)
MAX_BAD_SHARE = 0.4
BOUND_DEVIATIONS = 1.645
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def address(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple = RULES) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; null where none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, _, prefix = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + prefix)
        rule = F.when(fits, text).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def site_levels(host: Column, suffixes: tuple = SUFFIXES) -> tuple[Column, Column, Column]:
    """Site name, registered domain and public suffix of a URL's host.

    The name leaves out user names, ports and a final dot.  Numeric addresses are
    their own domain and suffix, as is a name without a dot.
    """
    site = F.regexp_replace(F.regexp_replace(host, "^.*@", ""), r"\.?(:[0-9]*)?$", "")
    labels = F.split(site, r"\.")

    def last(n: int) -> Column:
        return F.substring_index(site, ".", -n)

    numeric = site.rlike(r"^([0-9.]+|\[.*\])$")
    double = last(2).isin(*suffixes)
    domain = F.when(numeric, site).when(double, last(3)).otherwise(last(2))
    suffix = F.when(numeric, site).when(double, last(2)).otherwise(F.element_at(labels, -1))
    return site, domain, suffix


def prior_strength(groups: DataFrame) -> float:
    """Pseudo-observations of the beta prior of groups (n, bad, prior).

    Bad shares that stray from their prior no more than chance explains give a
    strong prior, widely spread ones a weak one.
    """
    noise = F.col("prior") * (1 - F.col("prior"))
    sums = groups.where("n > 0").agg(
        F.sum("n").alias("n"), F.sum(noise).alias("chance"), F.sum(F.col("n") * noise).alias("noise"),
        F.sum(F.col("n") * (F.col("bad") / F.col("n") - F.col("prior")) ** 2).alias("squares")).first()
    if not sums["n"]:
        return 1.0
    between = (sums["squares"] - sums["chance"]) / sums["n"]
    return round(min(1000.0, max(1.0, sums["noise"] / sums["n"] / max(between, 1e-6) - 1)), 6)


def site_reputation(outcomes: DataFrame) -> DataFrame:
    """site, n, bad_share and bad_share_low from rows (site, domain, suffix, bad).

    ``bad`` is true, false, or null for pages without a label.  ``n`` counts the
    labelled pages; sites without any take their estimate from the levels above.
    """
    counts = F.count("bad").alias("n"), F.count_if("bad").alias("bad")
    sums = F.sum("n").alias("n"), F.sum("bad").alias("bad")
    sites = cut(outcomes.groupBy("site", "domain", "suffix").agg(*counts))
    domains = sites.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    total = suffixes.agg(*sums).first()
    mean = ((total["bad"] or 0) + 0.5) / ((total["n"] or 0) + 1)

    def shrunk(groups: DataFrame) -> DataFrame:
        strength = prior_strength(groups)
        weight = F.col("n") + strength
        return groups.withColumns({"share": (F.col("bad") + strength * F.col("prior")) / weight, "weight": weight})

    suffixes = shrunk(suffixes.withColumn("prior", F.lit(mean))).select("suffix", F.col("share").alias("prior"))
    domains = cut(shrunk(domains.join(suffixes, "suffix"))).select("domain", F.col("share").alias("prior"))
    share = F.col("share")
    low = share - BOUND_DEVIATIONS * F.sqrt(share * (1 - share) / (F.col("weight") + 1))
    return (shrunk(sites.join(domains, "domain"))
            .select("site", "n", share.alias("bad_share"), F.greatest(F.lit(0.0), low).alias("bad_share_low")))


def judge_pages(pages: DataFrame) -> DataFrame:
    """page_id, host, path, rule, verdict, bad_share and bad_share_low of every page.

    ``pages`` has page_id, url and bad: whether the page turned out bad, null where
    nobody has judged it.  Null URLs have an empty host, which is judged like any
    other host.  Repeated rows count as often as they occur.
    """
    host, path = address(F.col("url"))
    site, domain, suffix = site_levels(F.col("host"))
    parsed = (pages.select("page_id", F.coalesce(host, F.lit("")).alias("host"),
                           F.coalesce(path, F.lit("")).alias("path"), "bad")
              .withColumns({"site": site, "domain": domain, "suffix": suffix}))
    reputation = site_reputation(parsed.select("site", "domain", "suffix", "bad"))
    rule, listed = matching_rule(F.col("host"), F.col("path"))
    verdict = F.coalesce(listed, F.when(F.col("bad_share_low") > MAX_BAD_SHARE, "block").otherwise("allow"))
    return (parsed.select("page_id", "host", "path", "site").join(reputation, "site")
            .select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), "bad_share", "bad_share_low"))
