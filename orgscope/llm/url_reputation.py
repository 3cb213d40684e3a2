"""URL filtering by explicit rules and, where none fits, by the reputation of the host.

A host's share of bad pages is estimated by empirical Bayes. The pages of a public suffix
shrink towards the share over all pages, a registered domain towards its suffix, and a host
towards its domain, each through a beta prior whose weight follows from how much the groups
of that level really differ. A host is blocked only if even the lower bound of its posterior
share is too high, so that few or mixed outcomes never block it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgscope.session import scratch_path

#: Two-label public suffixes; a registered domain below them has three labels.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "or.jp", "ne.jp",
                      "co.in", "com.br", "com.cn", "com.mx", "com.tr", "co.za", "co.kr")


def url_host(url: Column) -> Column:
    """What lies between the first :// and the next /, ? or #, with A-Z lower-cased; else empty."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, its verdict) of the longest rule ``host/path`` that fits, null without one.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def junk_page(html: Column) -> Column:
    """Whether over a tenth of the words that a page shows end in a run of symbols; null without words."""
    shown = F.regexp_replace(html, r"(?s)<script.*?</script>|<style.*?</style>|<[^>]*>", " ")
    return F.regexp_count(shown, F.lit(r"[%*#$&!|]{2,}(?!\S)")) * 10 > F.nullif(F.regexp_count(shown, F.lit(r"\S+")), F.lit(0))


def _prior(groups: DataFrame, parent: str) -> float:
    """Weight, in pages, of the prior of groups (bad, n) whose expected share is ``parent``.

    Method of moments: the variance of the shares beyond that of chance alone.
    """
    m, share = F.col(parent), F.col("bad") / F.col("n")
    row = groups.where("n > 0").agg(F.sum(F.col("n") * (share - m) ** 2), F.sum(m * (1 - m)), F.sum("n"),
                                    F.sum(F.col("n") * m * (1 - m))).first()
    spread, chance, n, within = (float(x or 0) for x in row)
    between = (spread - chance) / n if n else 0.0
    return min(max(within / n / between - 1, 1.0), 1000.0) if between > 0 else 1000.0


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """(host, bad_share, at_least, at_most) from rows (host, bad); a null ``bad`` is no outcome.

    Every host in ``outcomes`` is returned. One without outcomes has its domain's share, or
    its suffix's, with the uncertainty of that prior. ``z`` sets the width of the bounds.
    """
    labels = F.split("host", r"\.")
    tail = lambda k: F.array_join(F.slice(labels, F.greatest(F.size(labels) - k + 1, F.lit(1)), k), ".")
    two = tail(2).isin(*TWO_LABEL_SUFFIXES)
    hosts = (outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("double")), F.lit(0.0)).alias("bad"))
             .withColumn("domain", F.when(two, tail(3)).otherwise(tail(2)))
             .withColumn("suffix", F.when(two, tail(2)).otherwise(tail(1))))
    n, bad = hosts.agg(F.sum("n"), F.sum("bad")).first()
    overall = ((bad or 0.0) + 0.5) / ((n or 0) + 1)

    # What a group shrinks towards leaves out the group itself, so that no page counts twice.
    def others(total: str, n: str, share: str, weight: float):
        return (F.col(f"bad_{total}") - F.col("bad") + weight * F.col(share)) / (F.col(n) - F.col("n") + weight)

    summed = lambda *by: hosts.groupBy(*by).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = summed("suffix").withColumn("overall", F.lit(overall))
    of_suffix = others("suffix", "n_suffix", "overall", _prior(suffixes, "overall"))
    domains = (summed("domain", "suffix").join(suffixes.withColumnsRenamed({"n": "n_suffix", "bad": "bad_suffix"}), "suffix")
               .withColumn("of_suffix", of_suffix))
    of_domain = others("domain", "n_domain", "of_suffix", _prior(domains, "of_suffix"))
    rated = (hosts.join(domains.select("domain", "suffix", "of_suffix", F.col("n").alias("n_domain"), F.col("bad").alias("bad_domain")), ["domain", "suffix"])
             .withColumn("of_domain", of_domain))
    weight = _prior(rated, "of_domain")
    rated = (rated.withColumn("bad_share", (F.col("bad") + weight * F.col("of_domain")) / (F.col("n") + weight)).withColumn("weight", F.lit(weight)))
    reach = z * F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("n") + F.col("weight") + 1))
    return rated.select("host", "bad_share", F.greatest(F.col("bad_share") - reach, F.lit(0.0)).alias("at_least"),
                        F.least(F.col("bad_share") + reach, F.lit(1.0)).alias("at_most"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], bad: Column, id_col: str = "page_id", url_col: str = "url",
               max_bad: float = 0.5) -> DataFrame:
    """One verdict per row of ``pages``: page_id, host, path, rule, verdict, bad_share, at_least.

    The longest fitting rule decides; without one a page is blocked if its host's share of
    bad pages is above ``max_bad`` even at the lower posterior bound. ``bad`` marks the known
    outcome of a page, null where there is none. A null url, or one without ://, has an empty
    host, whose pages share one reputation. Repeated rows are judged each.
    """
    # Outcomes may follow from the page itself, so they are worked out once and written.
    judged = scratch_path(pages.sparkSession, "urls")
    (pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"), bad.alias("bad"))
     .write.parquet(judged))
    judged = pages.sparkSession.read.parquet(judged)
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    reputation = host_reputation(judged.select("host", "bad"))
    return (judged.drop("bad").withColumn("rule", rule).withColumn("by_rule", verdict)
            .join(reputation, "host", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("by_rule", F.when(F.col("at_least") > max_bad, "block").otherwise("allow")).alias("verdict"),
                    "bad_share", "at_least"))
