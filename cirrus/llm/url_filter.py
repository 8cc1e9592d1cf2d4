"""Allow and block rules for URLs.

A rule names a host and the beginning of a path; it covers the host's subdomains too.  Every URL
is expanded into the few host and path beginnings that a rule could name, these meet the rules in
a join on a short hash, and full digests and paths confirm each meeting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Hex digits of the digest that URLs and rules are joined on.
JOIN_DIGITS = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DEFAULT_VERDICT = "allow"


def url_host(url: Column) -> Column:
    """Lower-case host of ``url``, empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of ``url`` without query and fragment, empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _folder(path: Column) -> Column:
    """``path`` up to its last slash."""
    return F.regexp_extract(path, r"(?s)^.*/", 0)


def _host_suffixes(host: Column, most: int) -> Column:
    labels = F.split(host, r"\.", -1)
    n = F.size(labels)
    return F.transform(
        F.sequence(F.lit(1), F.least(n, F.lit(most))),
        lambda k: F.array_join(F.slice(labels, -k, k), "."),
    )


def _path_prefixes(path: Column, most: int) -> Column:
    """The empty path, and ``path`` up to each of its first ``most`` slashes."""
    parts = F.split(path, "/", most + 1)
    return F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda k: F.when(k == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, F.lit(1), k), "/"), F.lit("/"))),
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``host, path, rule, verdict`` for each distinct value of ``url``, with the url itself.

    ``rules`` has ``host``, ``path`` and ``verdict``.  The longest fitting rule wins, then the
    one with the longer host, then the one that blocks.  URLs no rule fits have a null rule and
    are allowed.  A null URL, or one without ``://``, has an empty host and path.
    """
    keyed = rules.select(
        F.concat("host", "path").alias("rule"), F.col("host").alias("rule_host"),
        F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"),
        F.sha2(F.concat("host", _folder(F.col("path"))), 256).alias("rule_digest"),
    ).withColumn("short", F.substring("rule_digest", 1, JOIN_DIGITS))
    # Longer expansions than any rule has can't meet one.
    deepest = rules.agg(
        F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")) - 1)
    ).first()
    labels, slashes = (deepest[0] or 1), (deepest[1] or 0)

    urls = pages.select(F.col(url).alias("url")).distinct().select(
        "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    expanded = (
        urls.withColumn("suffix", F.explode(_host_suffixes(F.col("host"), labels)))
        .withColumn("prefix", F.explode(_path_prefixes(F.col("path"), slashes)))
        .withColumn("digest", F.sha2(F.concat("suffix", "prefix"), 256))
        .withColumn("short", F.substring("digest", 1, JOIN_DIGITS))
    )
    rank = F.struct(F.length("rule"), F.length("rule_host"), F.col("rule_verdict") == "block")
    best = (
        expanded.join(keyed, "short")
        .where((F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path")))
        .groupBy("url").agg(F.max_by(F.struct("rule", "rule_verdict"), rank).alias("best"))
    )
    return urls.join(best, "url", "left").select(
        "url", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))
