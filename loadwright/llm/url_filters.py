"""URL filters: fixed host and path rules first, mined token rules for the rest.

FP-growth finds combinations of URL tokens whose pages are mostly labelled
blocked. Rules that keep enough support, confidence and lift are filed
under their rarest token, so a URL is only held against rules filed under one
of its own tokens.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCKED = "=blocked"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fixed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits the host or a parent domain and begins the path, else NULL."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: domain labels, and words of two letters or more in the path."""
    labels = F.transform(F.filter(F.split(host, r"\."), lambda t: t != ""), lambda t: F.concat(F.lit("host:"), t))
    words = F.transform(F.regexp_extract_all(F.lower(path), F.lit(r"(\p{L}{2,})")), lambda t: F.concat(F.lit("path:"), t))
    return F.array_sort(F.array_distinct(F.concat(labels, words)))


def mine_rules(labelled: DataFrame, min_support: float = 0.001, min_pages: int = 10, min_confidence: float = 0.8, min_lift: float = 2.0) -> DataFrame:
    """``(key, tokens, confidence, lift, support)`` from ``(tokens, blocked)``: token sets that foretell a block.

    A set must hold for ``min_support`` of all rows and for ``min_pages`` rows
    at least. ``key`` is its rarest token. A NULL label counts as not blocked.
    """
    min_support = min(1.0, max(min_support, min_pages / max(1, labelled.count())))
    baskets = labelled.select(F.when(F.col("blocked"), F.array_append("tokens", F.lit(BLOCKED))).otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    frequent = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("key"), "freq")
    rules = model.associationRules.where((F.col("consequent")[0] == BLOCKED) & (F.col("lift") >= min_lift))
    filed = rules.select("antecedent", "confidence", "lift", "support", F.explode("antecedent").alias("key")).join(frequent, "key")
    rarest = filed.groupBy("antecedent", "confidence", "lift", "support").agg(F.min(F.struct("freq", "key")).alias("rare"))
    return rarest.select(F.col("rare.key").alias("key"), F.col("antecedent").alias("tokens"), "confidence", "lift", "support")


def judge_urls(
    pages: DataFrame, labels: DataFrame | None, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url",
    min_support: float = 0.001, min_pages: int = 10, min_confidence: float = 0.8, min_lift: float = 2.0,
) -> DataFrame:
    """``(id, host, path, rule, verdict, confidence)`` for every row of ``pages``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest that
    fits decides. Other URLs are blocked if a mined rule's tokens are all
    there (``confidence`` is the best such rule's), else allowed. ``labels``
    holds ``(id, blocked)`` for some pages; without it, the fixed rules' own
    verdicts on all pages teach which other tokens mostly lead to blocked
    pages. NULL and malformed URLs have no
    tokens and are allowed; repeated rows are judged alike.
    """
    host, path = split_url(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    parts = parts.withColumn("tokens", url_tokens(F.col("host"), F.col("path"))).withColumn("rule", fixed_rule(F.col("host"), F.col("path"), rules))
    if labels is None:
        labelled = parts.withColumn("blocked", F.col("rule").isin([rule for rule, verdict in rules.items() if verdict == "block"]))
    else:
        labelled = parts.join(labels.select(F.col(id_col).alias("id"), F.col("blocked").cast("boolean").alias("blocked")), "id")
    mined = mine_rules(labelled.select("tokens", "blocked"), min_support, min_pages, min_confidence, min_lift)
    sets = parts.where(F.col("rule").isNull()).select("tokens").distinct()
    met = sets.select(F.col("tokens").alias("own"), F.explode("tokens").alias("key")).join(mined, "key")
    hits = met.where(F.size(F.array_except("tokens", "own")) == 0).groupBy("own").agg(F.max("confidence").alias("confidence"))
    judged = parts.join(hits, parts["tokens"] == hits["own"], "left")
    fixed = F.coalesce(*[F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()], F.lit(None).cast("string"))
    verdict = F.coalesce(fixed, F.when(F.col("confidence").isNotNull(), "block").otherwise("allow"))
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"), F.when(F.col("rule").isNull(), F.col("confidence")).alias("confidence"))
