"""Judge URLs by block and allow rules on hosts and path prefixes.

Each URL is expanded into expressions of a host suffix and a path prefix that
ends at a slash.  Expressions meet the rules on a short hash prefix, which keeps
the join key small; full digests and the rest of a rule's path confirm a match,
and the longest fitting rule decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def _digests(host, folder):
    """A 32-bit hash prefix to join on and the full digest to confirm with."""
    expression = F.concat(host, F.lit("\n"), folder)
    return F.crc32(expression.cast("binary")).alias("short"), F.sha2(expression, 256).alias("digest")


def judge_urls(pages: DataFrame, rules: DataFrame | Sequence[tuple[str, str, str]] = RULES, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: page_id, url, host, path, rule, verdict.

    A rule (host, path, verdict) fits its host and all subdomains when the URL's
    path starts with the rule's path.  The longest fitting rule wins, of equally
    long ones the first by name.  URLs that are null or lack ``://`` have an
    empty host and path; pages without a fitting rule get ``default`` and no
    rule.  Repeated URLs are judged once.
    """
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(list(rules), "host string, path string, verdict string")
    named = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, lower)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    named = named.withColumn("host", F.coalesce(host, F.lit(""))).withColumn("path", F.coalesce(path, F.lit("")))

    folder = F.regexp_extract("path", r"^(?s:.*)/", 0)
    table = rules.select("host", "path", "verdict", *_digests(F.col("host"), folder))
    labels, parts = F.split("host", r"\."), F.split("path", "/")
    # No expression needs more labels or folders than the longest rule has; this bounds the work on very long URLs.
    most_labels, most_parts = (n or 1 for n in rules.agg(F.max(F.size(labels)), F.max(F.size(parts))).first())
    expressions = (
        named.where("host != ''").select("host", "path").distinct()
        .select("host", "path", F.explode(F.transform(F.sequence(F.greatest(F.size(labels) - most_labels + 1, F.lit(1)), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("suffix"))
        .select("host", "path", "suffix", F.explode(F.transform(F.sequence(F.lit(0), F.least(F.size(parts), F.lit(most_parts)) - 1), lambda i: F.when(i == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))))).alias("folder"))
        .select("host", "path", *_digests(F.col("suffix"), F.col("folder")))
    )
    fits = (F.col("e.short") == F.col("r.short")) & (F.col("e.digest") == F.col("r.digest")) & F.col("e.path").startswith(F.col("r.path"))
    rule = F.concat("r.host", "r.path")
    best = expressions.alias("e").join(table.alias("r"), fits).groupBy("e.host", "e.path").agg(
        F.min(F.struct((-F.length(rule)).alias("shortness"), rule.alias("rule"), F.col("r.verdict").alias("verdict"))).alias("best")
    )
    return named.join(best, ["host", "path"], "left").select("page_id", "url", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
