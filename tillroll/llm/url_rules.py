"""Allow and block rules for URLs, by host suffix and path prefix.

Every URL is expanded into the expressions a rule could have been written as: each suffix of
its host joined with each prefix of its path that ends in a slash. Expressions meet rules in
an equi-join on the first four bytes of their SHA-256, as URL block lists are distributed;
the full digest and the rest of the path then confirm the match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES_SCHEMA = "host string, path string, verdict string"

_AFTER_SCHEME = "(?s)^.*?://"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    rest = F.regexp_replace(url, _AFTER_SCHEME, "")
    host = _lower_ascii(F.regexp_extract(rest, "^[^/?#]*", 0))
    return F.when(F.contains(url, F.lit("://")), host).otherwise(F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, to ``?``, ``#`` or the end."""
    rest = F.regexp_replace(url, _AFTER_SCHEME, "")
    return F.when(F.contains(url, F.lit("://")), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)).otherwise(F.lit(""))


def _cut(text: Column, mark: str, count: Column) -> Column:
    return F.call_function("substring_index", text, F.lit(mark), count)


def _folder(path: Column) -> Column:
    """The path to its last slash."""
    return F.regexp_extract(path, "(?s)^.*/", 0)


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), folder), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """One row per row of ``pages``: its key, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains
    when the URL's path starts with the rule's. Of several, the one with the longest text
    wins, then the longest host; of equal rules with different verdicts, ``block``. ``rule`` is
    the winner's host and path, NULL where none fits; ``verdict`` is then ``default``. A URL
    that is NULL or has no ``://`` has an empty host and path and fits no rule. Other columns
    of ``pages`` are left out, repeated rows stay, an empty table gives an empty result.

    A URL is expanded no deeper than the deepest rule, so a path of thousands of folders
    stays cheap. Equal rows are judged once.
    """
    known = rules.select(
        _lower_ascii(F.col("host")).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), F.col("verdict").alias("rule_verdict")
    ).where(F.col("rule_host").isNotNull() & (F.col("rule_host") != ""))
    known = known.withColumn("rule_digest", _digest(F.col("rule_host"), _folder(F.col("rule_path"))))
    known = known.withColumn("short", F.substring("rule_digest", 1, 8))
    deepest = F.broadcast(
        known.agg(
            F.coalesce(F.max(F.size(F.split("rule_host", "\\."))), F.lit(0)).alias("labels"),
            F.coalesce(F.max(F.size(F.split("rule_path", "/")) - 1), F.lit(0)).alias("folders"),
        )
    )
    urls = (
        pages.select(F.col(key).alias("id"), F.col(url).alias("url"))
        .groupBy("id", "url")
        .agg(F.count(F.lit(1)).alias("copies"))
        .select("id", "url", "copies", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
        .crossJoin(deepest)
    )
    labels, folders = F.split("host", "\\."), F.split("path", "/")
    n_labels = F.least(F.size(labels), F.col("labels"))
    n_folders = F.least(F.size(folders) - 1, F.col("folders"))
    suffixes = F.transform(F.sequence(F.lit(0), n_labels), lambda n: _cut(F.col("host"), ".", -n))
    prefixes = F.transform(
        F.sequence(F.lit(0), n_folders), lambda n: F.when(n == 0, "").otherwise(F.concat(_cut(F.col("path"), "/", n), F.lit("/")))
    )
    expressions = F.flatten(
        F.transform(F.filter(suffixes, lambda h: h != ""), lambda h: F.transform(prefixes, lambda p: _digest(h, p)))
    )
    expanded = urls.select("id", "url", "copies", "host", "path", F.explode_outer(expressions).alias("digest"))
    fits = (F.col("digest") == F.col("rule_digest")) & F.startswith(F.col("path"), F.col("rule_path"))
    rule = F.concat("rule_host", "rule_path")
    best = F.when(
        fits,
        F.struct(
            F.length(rule).alias("length"),
            F.length("rule_host").alias("host_length"),
            (F.col("rule_verdict") == "block").alias("blocks"),
            rule.alias("rule"),
            F.col("rule_verdict").alias("verdict"),
        ),
    )
    judged = (
        expanded.join(known, F.substring("digest", 1, 8) == F.col("short"), "left")
        .groupBy("id", "url", "copies", "host", "path")
        .agg(F.max(best).alias("best"))
    )
    return judged.select(
        F.col("id").alias(key),
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"),
    ).drop("copy")
