"""URL filters: host and path rules found by hash prefix.

Each URL is expanded into all expressions a rule could have: every suffix of the
host at a dot, with every start of the path as long as some rule's path. The
expressions meet the rules in an equi-join on the first four bytes of their
digests; the full digests then confirm a match, and the longest rule wins. The
rules stay a table, so a list of millions of them works the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Starter rules: verdict, host (with all its subdomains) and start of the path.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def url_host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without a ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    return F.translate(rest, UPPER, LOWER), path


def _expression(host: Column, path: Column) -> Column:
    # A length in front keeps host and path apart.
    return F.sha2(F.concat(F.length(host).cast("string"), F.lit(":"), host, path), 256)


def rule_table(spark, rules=RULES) -> DataFrame:
    return spark.createDataFrame([tuple(r) for r in rules], "verdict string, host string, path string")


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has ``verdict``, ``host`` and ``path``. A rule fits a URL whose host is
    the rule's or a subdomain of it and whose path starts with the rule's. Of the
    rules that fit, the one with the most characters wins; of equally long ones the
    longer host, then ``block``. Without one, ``rule`` is null and the verdict is
    ``otherwise``. Rules with a null are left out. Each different URL is judged once,
    however many rows have it; null URLs have an empty host and path.
    """
    rules = rules.select(
        "verdict", F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path")) \
        .dropna().withColumn("digest", _expression(F.col("rule_host"), F.col("rule_path")))
    rules = rules.groupBy("digest").agg(
        F.max("verdict").alias("rule_verdict"),  # of a rule given both ways, block holds
        F.first("rule_host").alias("rule_host"), F.first("rule_path").alias("rule_path"))
    lengths = rules.agg(F.collect_set(F.length("rule_path")).alias("lengths"))
    host, path = url_host_and_path(F.col("link"))
    links = urls.select(F.col(url_col).alias("link")).distinct() \
        .select("link", host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    # One row holds the lengths that rule paths have; they are no longer than a URL.
    asked = links.crossJoin(F.broadcast(lengths)) \
        .withColumn("ask_host", F.explode(hosts)) \
        .withColumn("n", F.explode(F.filter("lengths", lambda n: n <= F.length("path")))) \
        .select("link", _expression(F.col("ask_host"), F.expr("substring(path, 1, n)")).alias("asked"))

    hits = asked.withColumn("short", F.substring("asked", 1, 8)) \
        .join(rules.withColumn("short", F.substring("digest", 1, 8)), "short") \
        .filter(F.col("asked") == F.col("digest"))
    best = hits.groupBy("link").agg(F.max_by(
        F.struct("rule_verdict", F.concat("rule_host", "rule_path").alias("rule")),
        F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"), "rule_verdict"))
        .alias("best"))
    judged = links.join(best, "link", "left") \
        .select("link", "host", "path", F.col("best.rule").alias("rule"),
                F.coalesce("best.rule_verdict", F.lit(otherwise)).alias("verdict"))
    taken = {"host", "path", "rule", "verdict", "link"}
    rows = urls.select(*[F.col(f"`{c}`") for c in urls.columns if c.lower() not in taken or c == url_col])
    own = judged.withColumnRenamed("link", "__link")
    return rows.join(own, rows[url_col].eqNullSafe(own["__link"]), "left").drop("__link")
