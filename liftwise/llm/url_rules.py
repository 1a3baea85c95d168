"""URL rules: allow or block pages by host suffix and path prefix.

Each URL is expanded into the expressions that a rule could name: suffixes of its
host with prefixes of its path that end in a slash, as long as those of the rules. The expressions
meet the rules in an equi-join on a short hash, and the full digest and the
rest of the rule's path are confirmed afterwards, so the rule list may be as
long as the page table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwise.llm.tables import read_corpus

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Host, path prefix and verdict of the site rules applied to crawled pages.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def folder_of(path: Column) -> Column:
    """The path up to its last slash; a rule's other characters are compared after the join."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 1)


def occurrences(text: str, character: str) -> Column:
    return F.length(text) - F.length(F.replace(F.col(text), F.lit(character), F.lit("")))


def url_key(url: Column) -> Column:
    return F.unhex(F.md5(url))


def expression_digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), folder), 256)


def short_hash(digest: Column) -> Column:
    """The digest's first 32 bits: the join key."""
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    ``rules`` has host, path and verdict (allow or block). A rule fits its host
    and all subdomains if the URL's path starts with the rule's path. The
    longest fitting rule wins; of equally long ones that with the longer host;
    of equal rules with both verdicts, block. A page that no rule fits gets a
    null rule and ``default``. A null URL, or one without ``://``, has an empty
    host and path. Rules with a null host, path or verdict are ignored. Repeated
    pages each get a row; other columns are ignored. URLs may have any length: the
    work for one grows with the number of different shapes (labels of the host,
    slashes of the path) that rules have.
    """
    known = (rules.select(F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"),
                          F.col("verdict").alias("rule_verdict")).dropna()
             .withColumn("folder", folder_of(F.col("rule_path")))
             .withColumn("rule_digest", expression_digest(F.col("rule_host"), F.col("folder")))
             .withColumn("short", short_hash(F.col("rule_digest"))))
    # A long URL has only as many expressions as there are shapes of rules, and none of them carries the URL.
    shapes = known.select((occurrences("rule_host", ".") + 1).alias("labels"), occurrences("folder", "/").alias("steps")).distinct()
    shapes = F.array(*(F.struct(F.lit(row["labels"]).alias("labels"), F.lit(row["steps"]).alias("steps"))
                       for row in shapes.collect())).cast("array<struct<labels:int,steps:int>>")
    urls = pages.select(url_key(F.col("url")).alias("key"), url_host(F.col("url")).alias("host"),
                        url_path(F.col("url")).alias("path")).where(F.col("path") != "").distinct()
    expressions = (urls.withColumns({"labels": occurrences("host", ".") + 1, "steps": occurrences("path", "/")})
                   .withColumn("shape", F.explode(shapes))
                   .where((F.col("shape.labels") <= F.col("labels")) & (F.col("shape.steps") <= F.col("steps")))
                   .withColumns({"suffix": F.expr("substring_index(host, '.', -shape.labels)"),
                                 "prefix": F.expr("if(shape.steps = 0, '', substring_index(path, '/', shape.steps) || '/')")})
                   .select("key", expression_digest(F.col("suffix"), F.col("prefix")).alias("digest"),
                           F.expr("substring_index(substring(path, length(prefix) + 1), '/', 1)").alias("next_step"))
                   .withColumn("short", short_hash(F.col("digest"))))
    best = F.max(F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("length"), F.length("rule_host").alias("host_length"),
        (F.col("rule_verdict") == "block").alias("blocks"),
        F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict")))
    fitting = (expressions.join(known, "short")
               .where((F.col("digest") == F.col("rule_digest"))
                      & F.expr("startswith(next_step, substring(rule_path, length(folder) + 1))"))
               .groupBy("key").agg(best.alias("best")))
    url = F.col("url")
    return (pages.select("page_id", "url").withColumn("key", url_key(url)).join(fitting, "key", "left")
            .select("page_id", url_host(url).alias("host"), url_path(url).alias("path"),
                    F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The site rules' verdict on every crawled page."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(read_corpus(spark, sf_dir, "pages"), rules)
