"""URL filter: address rules first, then two character language models.

A rule names a host and the start of a path; the longest one that fits decides.
For the rest, character models of accepted and of rejected addresses compare how
likely the address is under each.  The models back off from four characters of
context to fewer where the longer context is rare.  Rejected examples are
addresses whose host has a known term; the limit is set so that few accepted
examples are blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .texts import stored

#: Parts of host names that mark unwanted sites.
REJECTED_TERMS = ("ads", "bets", "casino", "gambling", "lottery", "pills", "porn", "spam", "track", "viagra", "xxx")
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
ORDER = 5
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for NULL and for addresses without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, _UPPER, _UPPER.lower()), path


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """Struct of the longest fitting rule and its verdict, or NULL."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits)


def _grams(urls: DataFrame) -> DataFrame:
    """Each character of an address with the four before it; digits count as one."""
    text = F.concat(F.lit("^" * (ORDER - 1)), F.regexp_replace(F.lower("address"), "[0-9]+", "0"), F.lit("$"))
    return urls.withColumn("t", text).select("address", "rejected", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("t") - (ORDER - 1)), lambda i: F.substring(F.col("t"), i, F.lit(ORDER)))).alias("gram"))


def log_ratios(counts: DataFrame, strength: float = 5.0, alphabet: int = 64) -> DataFrame:
    """(gram, ratio): log of a character's probability under the rejected model over
    that under the accepted one.  Each order leans on the next lower one with the
    weight of ``strength`` observations.  ``counts`` has (gram, accepted, rejected)."""
    p = {"accepted": F.lit(1.0 / alphabet), "rejected": F.lit(1.0 / alphabet)}
    for n in range(2, ORDER + 1):
        same = Window.partitionBy(F.right("gram", F.lit(n)))
        context = Window.partitionBy(F.substring("gram", ORDER - n + 1, n - 1))
        for side in p:
            counts = counts.withColumn(f"{side}_{n}", (F.sum(side).over(same) + strength * p[side]) / (F.sum(side).over(context) + strength))
            p[side] = F.col(f"{side}_{n}")
    return counts.select("gram", F.log(p["rejected"] / p["accepted"]).alias("ratio"))


def judged_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, rejected_terms: tuple[str, ...] = REJECTED_TERMS,
                wrongly_blocked: float = 0.005, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for each row.

    verdict is allow or block: the rule's, or else the models'.  score is the mean
    log-likelihood ratio per character (higher: more like rejected addresses).  An
    address without host and path is allowed, as are all where no example of either
    kind exists to learn from.  Each row gets its own result, repeated ones too."""
    host, path = host_and_path(F.col("url"))
    rows = pages.select(pages[id_col].alias("page_id"), pages[url_col].alias("url")).select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("address", F.concat("host", "path"))
    rejected = F.col("host").rlike(rf"(^|[.-])({'|'.join(rejected_terms)})([.-]|$)")
    addresses = rows.where("address <> ''").select("address", rejected.alias("rejected")).distinct()
    grams = _grams(addresses)
    counts = grams.groupBy("gram").agg(F.count_if(~F.col("rejected")).alias("accepted"), F.count_if("rejected").alias("rejected"))
    scores = stored(grams.join(stored(log_ratios(counts), "ratios"), "gram").groupBy("address", "rejected").agg(F.avg("ratio").alias("score")), "scores")
    limit, examples = scores.agg(F.percentile_approx(F.when(~F.col("rejected"), F.col("score")), 1 - wrongly_blocked, 10_000),
                                 F.count_if("rejected")).first()
    blocked = F.col("score") > F.lit(limit) if examples and limit is not None else F.lit(False)
    out = rows.join(scores.groupBy("address").agg(F.max("score").alias("score")), "address", "left")
    verdict = F.coalesce("fit.verdict", F.when(blocked, "block").otherwise("allow"))
    return out.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"), "score")
