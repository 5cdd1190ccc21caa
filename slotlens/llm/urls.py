"""URL filters: rules written by hand, and rules mined from the URLs that those decide.

Hand-written rules name a host and the start of a path. The URLs they decide
are labelled examples. FP-growth mines from them which combinations of URL
tokens (host labels, words of the path and query) go with one verdict, and the
other URLs are matched with those combinations through an inverted index.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlens.llm.storage import saved

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
DEFAULT = "allow"
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.9
VERDICT = "="  # starts the item that stands for a verdict; tokens start otherwise


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """The host in lower case (A-Z) and the path; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(rules: Mapping[str, str]) -> Column:
    """The longest of the rules that fits columns host and path; null without one."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def tokens(url: str = "url") -> Column:
    """Distinct host labels and words of the rest, each marked with where it stands."""
    rest = F.regexp_replace(url, r"(?s)^.*?://[^/?#]*", "")
    words = F.regexp_extract_all(F.lower(rest), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    labels = F.transform(F.split("host", r"\."), lambda t: F.concat(F.lit("host "), t))
    return F.array_distinct(F.concat(labels, F.transform(words, lambda t: F.concat(F.lit("word "), t))))


def _common_tokens(examples: DataFrame, min_support: float) -> list[str]:
    """Tokens in a large enough share of the examples, one for each set that always occurs together.

    There are at most as many as an example has tokens on average, divided by
    ``min_support``. Naming one of a set keeps combinations from multiplying.
    """
    total = examples.count()
    each = examples.select(F.explode("tokens").alias("token"), F.xxhash64("url").alias("_at"))
    each = each.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.bit_xor("_at").alias("_xor"), F.sum(F.shiftright("_at", 24)).alias("_sum"))
    each = each.where(F.col("n") >= min_support * total).groupBy("n", "_xor", "_sum").agg(F.min("token").alias("token"))
    return sorted(r["token"] for r in each.select("token").collect())


def mine_rules(spark: SparkSession, examples: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Combinations of tokens that go with one verdict, from examples (items, verdict).

    Returns number, verdict, confidence, support and tokens. A combination must
    occur in a share of ``min_support`` of the examples and be right for
    ``min_confidence`` of them, and more often than the verdict is overall.
    """
    baskets = examples.select(F.array_append("items", F.concat(F.lit(VERDICT), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    verdict = F.get("consequent", F.lit(0))
    found = model.associationRules.where(verdict.startswith(VERDICT) & (F.col("lift") > 1))
    found = found.select(
        F.substring(verdict, F.lit(2), F.length(verdict)).alias("verdict"), "confidence", "support", F.array_sort("antecedent").alias("tokens")
    )
    return saved(spark, found.withColumn("number", F.monotonically_increasing_id()), "url-rules")


def match_rules(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """The best rule's verdict for every distinct set of items of ``urls``: items, mined.

    The most confident rule wins, then the best supported, then the most
    specific; among equals "allow" comes first. Sets without a fitting rule are left out.
    """
    index = rules.select("*", F.size("tokens").alias("_size"), F.explode("tokens").alias("token")).drop("tokens")
    sets = urls.select("items").distinct().select("items", F.explode("items").alias("token"))
    hits = sets.join(index, "token").groupBy("items", "number", "verdict", "confidence", "support", "_size").count()
    rank = F.struct((-F.col("confidence")).alias("a"), (-F.col("support")).alias("b"), (-F.col("_size")).alias("c"), "verdict")
    return hits.where(F.col("count") == F.col("_size")).groupBy("items").agg(F.min(rank)["verdict"].alias("mined"))


def filter_urls(
    spark: SparkSession,
    pages: DataFrame,
    rules: Mapping[str, str] = RULES,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Whether to keep every page (page_id, url), one row per row.

    Returns page_id, host, path, rule and verdict. A rule fits its host and all
    subdomains, where the path starts with the rule's; the longest one decides.
    Mined rules judge the other URLs; where none fits, the page is allowed.
    Null URLs and those without ``://`` have an empty host and path. Without
    any URL that a rule decides nothing is mined; an empty table gives no rows.
    """
    host, path = host_and_path()
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", fitting_rule(rules)).withColumn("tokens", F.coalesce(tokens(), F.array().cast("array<string>")))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    urls = urls.withColumn("verdict", by_rule)
    decided = urls.where(F.col("rule").isNotNull())
    common = F.lit(_common_tokens(decided, min_support)).cast("array<string>")
    urls = urls.withColumn("items", F.array_sort(F.array_intersect("tokens", common)))
    mined = mine_rules(spark, urls.where(F.col("rule").isNotNull()), min_support, min_confidence)
    found = match_rules(mined, urls.where(F.col("rule").isNull()))
    return urls.join(found, "items", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "mined", F.lit(DEFAULT)).alias("verdict")
    )
