"""Allow and block rules for URLs.

Each URL is expanded into expressions: every suffix of its host that has as
many labels as some rule's host, joined with every prefix of its path that has
the length of some rule's path. Very long hosts and paths give no more of them.
Expressions meet the rules in an equality join on the first four bytes of
their SHA-256; the full digests are compared afterwards, and of the rules that
fit a URL the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.common import lower_ascii, table

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def url_host(url: Column) -> Column:
    """Host of a URL, A-Z in lower case; empty for null and for text without ``://``."""
    rest = F.split(url, "://", 2)
    return F.coalesce(lower_ascii(F.regexp_extract(F.try_element_at(rest, F.lit(2)), r"^[^/?#]*", 0)), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL up to its query or fragment; empty where there is none."""
    rest = F.split(url, "://", 2)
    return F.coalesce(
        F.regexp_extract(F.try_element_at(rest, F.lit(2)), r"^[^/?#]*(/[^?#]*)", 1), F.lit("")
    )


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules given as (verdict, ``host/path``) as a table for ``apply_rules``."""
    return spark.createDataFrame(rules, "verdict string, rule string")


def apply_rules(pages: DataFrame, url: Column, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """The rule that decides each row's URL, and its verdict.

    ``rules`` has ``verdict`` (allow or block) and ``rule`` (a host, then a
    path from its ``/`` on). A rule fits its host and all subdomains where the
    URL's path starts with the rule's path. The longest rule wins; of equally
    long ones that with the longer host, then block. Rules without a ``/`` fit
    every path; null rules are ignored.

    Returns one row per input row: ``row`` (the input row as a struct),
    ``host``, ``path``, ``rule`` (null where none fits) and ``verdict``
    (``otherwise`` where none fits). A null URL has an empty host and path.
    """
    split = rules.where("rule is not null").select(
        "rule",
        F.col("verdict").alias("ruled"),
        lower_ascii(F.substring_index("rule", "/", 1)).alias("rule_host"),
        F.regexp_extract("rule", r"^[^/]*(/.*)?$", 1).alias("rule_path"),
    )
    digests = split.select(
        "rule",
        "ruled",
        F.length("rule_host").alias("host_length"),
        F.sha2(F.concat("rule_host", "rule_path"), 256).alias("rule_digest"),
    ).withColumn("short", F.substring("rule_digest", 1, 8))
    # As many numbers as rule paths have lengths, and rule hosts have label counts, however many rules there are.
    lengths = sorted(r[0] for r in split.select(F.length("rule_path")).distinct().collect())
    depths = sorted(r[0] for r in split.select(F.size(F.split("rule_host", r"\."))).distinct().collect())

    # Equal URLs are judged once; only those that some rule fits come back to the rows.
    urls = pages.select(url.alias("url")).where("url is not null").distinct()
    parts = urls.select("url", F.split(url_host(F.col("url")), r"\.").alias("labels"), url_path(F.col("url")).alias("path"))
    hosts = F.transform(
        F.filter(F.array(*[F.lit(n) for n in depths]).cast("array<int>"), lambda n: n <= F.size("labels")),
        lambda n: F.array_join(F.slice("labels", F.size("labels") - n + 1, n), "."),
    )
    paths = F.transform(
        F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n),
    )
    expressions = F.flatten(F.transform(hosts, lambda host: F.transform(paths, lambda path: F.concat(host, path))))
    digested = (
        parts.select("url", F.explode(expressions).alias("expression"))
        .select("url", F.sha2("expression", 256).alias("digest"))
        .withColumn("short", F.substring("digest", 1, 8))
    )
    precedence = F.struct(F.length("rule"), "host_length", F.col("ruled") == "block", "rule")
    decided = (
        digested.join(digests, "short")
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy("url")
        .agg(F.max_by(F.struct("rule", "ruled"), precedence).alias("best"))
        .select(F.col("url").alias("judged"), "best")
    )
    return (
        pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"), url.alias("url"))
        .join(decided, F.col("url") == F.col("judged"), "left")
        .select(
            "row",
            url_host(F.col("url")).alias("host"),
            url_path(F.col("url")).alias("path"),
            F.col("best.rule").alias("rule"),
            F.coalesce("best.ruled", F.lit(otherwise)).alias("verdict"),
        )
    )


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    judged = apply_rules(pages, F.col("url"), rule_table(spark, RULES))
    return judged.select(F.col("row.page_id").alias("page_id"), "host", "path", "rule", "verdict")
