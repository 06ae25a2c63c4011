"""URL filters in DataFrame operations only: a list of host and path rules, then mined token rules.

URLs that the list decides serve as labels. FP-growth finds combinations of URL tokens that nearly
always go with one verdict; these association rules, looked up by one of their tokens, judge the
URLs that the list says nothing about.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Verdict, host and beginning of the path. A rule also holds for subdomains; the longest one wins.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/"))
#: Share of the labelled URLs that a mined rule must cover, and of those that must have its verdict.
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.9
DEFAULT = "allow"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null or without ``://``."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return F.translate(part("://([^/?#]*)"), string.ascii_uppercase, string.ascii_lowercase), part("://[^/?#]*([^?#]*)")


def listed_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest fitting rule as a struct of its text and verdict; null if none fits."""
    found = [
        F.when(F.endswith(F.concat(F.lit("."), host), F.lit(f".{of}")) & F.startswith(path, F.lit(start)), F.struct(F.lit(of + start).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, of, start in sorted(rules, key=lambda r: -len(r[1] + r[2]))
    ]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: parts of its host, words of its path and names in its query.

    Each has a mark for where it stood. Numbers are left out, as they name single pages.
    """
    words = lambda text, pattern, mark: F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda x: F.concat(F.lit(mark), x))
    query = F.coalesce(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit(""))
    return F.array_distinct(F.concat(words(host, r"[^.:]*[^.:\d][^.:]*", "host "), words(path, r"[^/.\d]+", "path "), words(query, r"[^&=]+(?==)", "query ")))


def alike_tokens(labelled: DataFrame, min_support: float = MIN_SUPPORT) -> Column:
    """A map from frequent tokens that occur in exactly the same URLs to one that stands for them all.

    Any selection of such tokens makes the same rule, so their number would double the rules each time.
    """
    url = F.xxhash64("tokens").alias("url")
    seen = labelled.select(F.explode("tokens").alias("token"), url).groupBy("token").agg(
        F.count("*").alias("n"), *(F.sum(F.xxhash64("url", F.lit(i)).cast("decimal(38,0)")).alias(f"urls{i}") for i in (1, 2))
    )
    frequent = seen.where(F.col("n") >= min_support * labelled.agg(F.count("*")).scalar())
    groups = frequent.groupBy("n", "urls1", "urls2").agg(F.min("token").alias("one"), F.collect_list("token").alias("tokens"))
    pairs = groups.where(F.size("tokens") > 1).select(F.explode("tokens").alias("token"), "one")
    return pairs.agg(F.map_from_entries(F.collect_list(F.struct("token", "one")))).scalar()


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules (``tokens``, ``verdict``, ``confidence``, ``support``) from URLs with ``tokens`` and ``verdict``."""
    mark = "verdict "
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit(mark), "verdict")).alias("items"))
    mined = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets).associationRules
    return mined.where(F.startswith(F.col("consequent")[0], F.lit(mark))).select(
        F.array_sort("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], len(mark) + 1, 100).alias("verdict"), "confidence", "support"
    )


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to every row.

    ``rule`` is the listed rule that decided, such as ``org/``, or null where mined rules did; among
    those that fit, the one of highest confidence counts, then of highest support. Where none fits
    the verdict is ``allow``. Columns of these names are replaced. Null URLs have an empty host and
    path. An empty table gives an empty result.
    """
    host, path = split_url(F.col("url"))
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parsed = pages.select(F.struct(*kept).alias("row"), F.col(url).alias("url")).withColumns({"host": host, "path": path})
    parsed = parsed.withColumns({"listed": listed_rule(F.col("host"), F.col("path"), rules), "tokens": url_tokens(F.col("url"), F.col("host"), F.col("path"))})
    labelled = lambda: parsed.where("listed is not null").select("tokens", F.col("listed.verdict").alias("verdict"))
    parsed = parsed.withColumn("alike", alike_tokens(labelled()))
    parsed = parsed.withColumn("tokens", F.array_distinct(F.transform("tokens", lambda t: F.coalesce(F.element_at("alike", t), t))))
    mined = mine_rules(labelled())
    # The support limit bounds the rules, whatever the number of URLs. A rule is filed under its first token.
    filed = mined.groupBy(F.col("tokens")[0].alias("token")).agg(F.collect_list(F.struct("confidence", "support", "verdict", "tokens")).alias("rules"))
    index = filed.agg(F.map_from_entries(F.collect_list(F.struct("token", "rules")))).scalar()
    candidates = F.flatten(F.filter(F.transform("tokens", lambda t: F.element_at("index", t)), lambda r: r.isNotNull()))
    fitting = F.filter(candidates, lambda r: F.size(F.array_except(r["tokens"], F.col("tokens"))) == 0)
    verdict = F.coalesce(F.col("listed.verdict"), F.array_max(fitting)["verdict"], F.lit(DEFAULT))
    return parsed.withColumn("index", index).select("row.*", "host", "path", F.col("listed.rule").alias("rule"), verdict.alias("verdict"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")).drop("url")
