"""Allow and block rules on URLs, matched through hashed host-suffix and path-prefix expressions."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
HASH_PREFIX = 8  # hexadecimal digits of the digest that the join compares first

#: verdict, rule
SITE_RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower-case ASCII; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 2)


def host_suffixes(host: Column) -> Column:
    """``a.b.c`` gives ``a.b.c``, ``b.c`` and ``c``."""
    labels = F.split(host, r"\.")
    return F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))


def path_prefixes(path: Column) -> Column:
    """``/a/b`` gives ``/``, ``/a/`` and ``/a/b``: every start that ends in a slash, and the whole path."""
    parts = F.split(path, "/")
    folders = F.transform(
        F.slice(parts, 1, F.size(parts) - 1), lambda _, i: F.concat(F.array_join(F.slice(parts, 1, i + 1), "/"), F.lit("/"))
    )
    return F.array_distinct(F.concat(folders, F.array(path)))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict.

    ``rules`` has the columns verdict and rule; a rule is a host, then a path
    that begins and ends with a slash. It fits its host and all subdomains when
    the URL's path starts with its path. The longest fitting rule decides (of
    equally long ones the one with the longer host, then ``block``); without one
    the verdict is ``default`` and the rule is null. A null URL or one without
    ``://`` has an empty host and path and fits no rule. Repeated pages each get
    their row; other columns are ignored, whatever their names.
    """
    located = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    lists = rules.where(F.col("rule").isNotNull()).select("verdict", "rule", F.sha2("rule", 256).alias("rule_digest"))
    lists = lists.withColumn("prefix", F.substring("rule_digest", 1, HASH_PREFIX))

    expressions = (
        located.select("host", "path")
        .where("path != ''")
        .distinct()
        .withColumn("suffix", F.explode(host_suffixes(F.col("host"))))
        .withColumn("start", F.explode(path_prefixes(F.col("path"))))
        .withColumn("digest", F.sha2(F.concat("suffix", "start"), 256))
        .withColumn("prefix", F.substring("digest", 1, HASH_PREFIX))
    )
    fitting = expressions.join(lists, "prefix").where("digest = rule_digest")
    best = F.max(F.struct(F.char_length("rule"), F.char_length("suffix"), F.col("verdict") == "block", "rule", "verdict"))
    decided = fitting.groupBy("host", "path").agg(best.alias("best"))
    return located.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be crawled, by the site rules."""
    rules = spark.createDataFrame(SITE_RULES, "verdict string, rule string")
    return judge_urls(read_table(spark, tables_dir, "pages"), rules)
