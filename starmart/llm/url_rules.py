"""Allow and block rules for web addresses, looked up by hash prefix.

Every address is expanded into expressions, one per pair of a host suffix and a path prefix that
some rule could have.  Expressions meet the rules on the first bytes of their SHA-256 digest; the
full digests then confirm the match, and the most specific rule decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import SMALL_TABLE_ROWS, read_table

# (host and path prefix, verdict)
RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)
# Verdict of addresses that no rule fits.
DEFAULT_VERDICT = "allow"
# Hexadecimal digits of the digest that the join compares.
PREFIX_DIGITS = 8

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of an address; both empty without ``://`` or for NULL."""
    found = F.locate("://", url)
    rest = F.when(found > 0, F.substring(url, found + 3, F.length(url))).otherwise(F.lit(""))
    address = F.coalesce(F.regexp_extract(rest, r"^[^?#]*", 0), F.lit(""))
    host = F.translate(F.regexp_extract(address, r"^[^/]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(address, r"^[^/]*((?s:.*))$", 1)


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``rule, verdict`` from pairs as in ``RULES``."""
    return spark.createDataFrame(list(rules), "rule string, verdict string")


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """``<id>, host, path, rule, verdict`` for every row of ``pages``.

    A rule fits its host and all subdomains when the path starts with the rule's path.  The longest
    fitting rule wins; between equally long ones the one with the longer host, then ``block``.
    Rules without a slash, or NULL, fit nothing.  Without a fitting rule, ``rule`` is NULL and the
    verdict ``allow``.  A NULL address, or one without ``://``, has an empty host and path.  Repeated
    rows, and rows without an id, are judged one by one; an empty table gives an empty result.
    """
    host_of_rule, path_of_rule = F.substring_index("rule", "/", 1), F.expr("substr(rule, instr(rule, '/'))")
    rules = rules.where(F.col("rule").contains("/")).select(
        "rule", "verdict", host_of_rule.alias("rule_host"), F.length(path_of_rule).alias("path_length"),
        F.size(F.split(host_of_rule, r"\.")).alias("labels"), F.sha2("rule", 256).alias("rule_digest"),
    )
    # The shapes rules have: few, since hosts have at most 127 labels and paths a bounded length.
    shapes = rules.select("labels", "path_length").distinct().collect()
    rules = rules.groupBy("rule", "rule_host", "rule_digest").agg(F.max("verdict").alias("verdict"))
    rules = rules.withColumn("digest_prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))
    if rules.limit(SMALL_TABLE_ROWS + 1).count() <= SMALL_TABLE_ROWS:
        rules = F.broadcast(rules)

    host, path = host_and_path(F.col(url_column))
    urls = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("row", F.monotonically_increasing_id())
    n_labels, expressions = F.size(F.split("host", r"\.")), []
    for labels, path_length in shapes:
        fits = (n_labels >= labels) & (F.length("path") >= path_length)
        text = F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, path_length))
        expressions.append(F.when(fits, text))
    expressions = F.array_compact(F.array(*expressions)) if expressions else F.array().cast("array<string>")
    expanded = urls.select("row", F.explode(expressions).alias("expression"))
    expanded = expanded.withColumn("digest", F.sha2("expression", 256))
    expanded = expanded.withColumn("digest_prefix", F.substring("digest", 1, PREFIX_DIGITS))
    found = expanded.join(rules, "digest_prefix").where(F.col("digest") == F.col("rule_digest"))
    rank = F.struct(F.length("rule"), F.length("rule_host"), F.col("verdict"))
    best = found.groupBy("row").agg(F.max_by(F.struct("rule", "verdict"), rank).alias("best"))
    return urls.join(best, "row", "left").select(
        F.col("id").alias(id_column), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's address judged by ``RULES``."""
    return judge_urls(read_table(spark, source_dir, "pages"), rule_table(spark, RULES))


PAGE_VERDICTS_SQL = r"""
WITH parts AS (
  SELECT page_id, CASE WHEN instr(url, '://') > 0 THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest FROM pages
), urls AS (
  SELECT page_id,
         translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
  FROM parts
), rules(rule, rule_host, rule_path, verdict) AS (
  VALUES ('net/', 'net', '/', 'block'), ('example.net/en/', 'example.net', '/en/', 'allow'),
         ('example.com/de/', 'example.com', '/de/', 'block'), ('org/fr/', 'org', '/fr/', 'allow')
)
SELECT page_id, host, path,
       (SELECT max_by(rule, length(rule)) FROM rules
        WHERE (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)) AS rule,
       coalesce((SELECT max_by(verdict, length(rule)) FROM rules
        WHERE (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)), 'allow') AS verdict
FROM urls
"""
