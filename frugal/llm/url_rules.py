"""Allow and block lists for URLs, as host suffixes with path prefixes.

Each URL is expanded into the expressions a rule could have for it.  They are joined with the rules on a
short prefix of their SHA-256, the whole digests are compared, and the longest rule decides.  URLs are judged once
however often they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8  # hexadecimal digits of a digest that are joined on


def host_of(url: str) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), upper, lower)


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host's ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def deciding_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, path, rule, verdict)`` for the distinct ``(host, path)`` of ``urls`` that a rule fits.

    ``rules`` has host, path and verdict (``allow`` or ``block``).  A rule fits its host and its subdomains if
    the path starts with the rule's.  The longest rule wins; of equally long ones that with the longer host,
    then the blocking one.  Hosts are cut to as many labels, and paths to as many characters, as some rule has, so
that a host of very many labels costs no more than another.
    """
    expression = F.concat("host", "path")
    known = rules.dropna(subset=["host", "path", "verdict"])
    labels = lambda host: F.size(F.split(host, r"\."))
    cuts = lambda size: F.array(*[F.lit(r[0]) for r in known.select(size).distinct().collect()]).cast("array<int>")
    rules_by_prefix = (
        known.select(F.sha2(expression, 256).alias("digest"), expression.alias("rule"), F.length("host").alias("host_length"), "verdict")
        .groupBy(F.substring("digest", 1, PREFIX_DIGITS).alias("short")).agg(F.collect_set(F.struct("*")).alias("rules")))
    expanded = (
        urls.select("host", "path").distinct()
        .withColumn("labels", F.explode(F.filter(cuts(labels("host")), lambda n: n <= labels("host"))))
        .withColumn("cut", F.explode(F.filter(cuts(F.length("path")), lambda n: n <= F.length("path"))))
        .withColumn("suffix", F.expr("substring_index(host, '.', -labels)"))
        .select("host", "path", F.sha2(F.concat("suffix", F.expr("left(path, cut)")), 256).alias("digest"),
                F.length("suffix").alias("host_length"))
    )
    near = expanded.withColumn("short", F.substring("digest", 1, PREFIX_DIGITS)).join(rules_by_prefix, "short")
    fits = near.select("host", "path", F.explode(F.filter("rules", lambda r: (r["digest"] == F.col("digest")) & (
        r["host_length"] == F.col("host_length")))).alias("r")).select("host", "path", "r.*")
    best = F.struct(F.length("rule"), "host_length", F.col("verdict") == "block", "rule", "verdict")
    return (fits.groupBy("host", "path").agg(F.max(best).alias("best"))
            .select("host", "path", "best.rule", "best.verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` of every page."""
    urls = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    return urls.join(deciding_rules(urls, rules), ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
