"""Block lists that also reach the other addresses of a blocked page.

Rules name a host and the beginning of a path. A rule fits its host and all
subdomains; the longest fitting rule decides. A page that no rule names shares the
fate of its aliases: pages it redirects to, or names as its canonical address, and
those that do so to it, over any number of steps. If one of them is blocked by a
rule, so is the page. A rule that allows a page outweighs what its aliases say.

Addresses that differ only in scheme, fragment, tracking parameters or a slash at
the end are one page. Null addresses and those without ``://`` have an empty host
and path, fit no rule and are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import materialize

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]
TRACKING = r"(?:utm_[a-z]+|ref|gclid|fbclid)=[^&]*"


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def page_address(url: Column) -> Column:
    """One text for all addresses of a page that differ only in scheme, fragment, tracking or a slash at the end."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1), rf"(?:^|&){TRACKING}", "")
    query = F.ltrim(query, F.lit("&"))
    address = F.concat(url_host(url), F.rtrim(url_path(url), F.lit("/")), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(url_host(url) != "", address)


def with_rule(urls: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``urls`` plus ``host``, ``path`` and ``rule``, a struct of the rule's text and verdict or null.

    Rules are looked up once for each distinct host, by its own name and those of its parent domains.
    """
    urls = urls.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    parts = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    hosts = urls.where(F.col("host") != "").select("host").distinct().select("host", F.explode(parents).alias("domain"))
    named = rules.select(F.lower("host").alias("domain"), F.struct(
        F.length(F.concat("host", "path")).alias("size"), (F.col("verdict") == "allow").alias("allow"),
        F.concat("host", "path").alias("text"), "verdict", F.col("path").alias("prefix")).alias("rule"))
    known = materialize(hosts.join(named, "domain").groupBy("host").agg(F.collect_set("rule").alias("rules")), "host_rules")
    fitting = F.filter("rules", lambda r: F.startswith(F.col("path"), r["prefix"]))
    return urls.join(known, "host", "left").withColumn("rule", F.array_max(fitting)).drop("rules")


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(source, target) addresses of a page's first canonical link and of the first redirect that it names itself.

    Whole tags are cut out first and their attributes read then, so the work grows with the length of the page, however
    many tags are left open.
    """
    canonical = r"(?is)^<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
    jump = r"(?is)^<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"
    tags = pages.select(F.col(url).alias("source"), F.regexp_extract_all(html, F.lit(r"(?i)<(?:link|meta)\b[^<>]*>"), F.lit(0)).alias("tags"))
    first = lambda pattern: F.get(F.filter(F.transform("tags", lambda t: F.regexp_extract(t, pattern, 1)), lambda t: t != ""), F.lit(0))
    found = tags.where(F.size("tags") > 0).select("source", F.explode(F.array(first(canonical), first(jump))).alias("to")).where(F.col("to").isNotNull())
    scheme, site = F.regexp_extract("source", r"^(.*?:)//", 1), F.regexp_extract("source", r"^(.*?://[^/?#]*)", 1)
    folder = F.concat(site, F.regexp_extract(url_path(F.col("source")), r"^(.*/)?", 0))
    target = (F.when(F.col("to").contains("://"), F.col("to")).when(F.startswith("to", F.lit("//")), F.concat(scheme, "to"))
              .when(F.startswith("to", F.lit("/")), F.concat(site, "to")).otherwise(F.concat(folder, "to")))
    return found.select("source", target.alias("target"))


def judge(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None, key: str = "page_id", url: str = "url",
          html: str = "html") -> DataFrame:
    """(key, host, path, rule, verdict) of every page. ``redirects`` adds known jumps (source, target)."""
    links = page_links(pages, url, html)
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    links = materialize(links, "page_links")
    groups = materialize(connected_components(links.select(page_address(F.col("source")).alias("a"), page_address(F.col("target")).alias("b")))
                         .withColumnRenamed("node", "address"), "page_groups")
    judged = with_rule(pages.select(F.col(key).alias("page"), F.col(url).alias("url")), rules)
    judged = judged.withColumn("address", page_address(F.col("url"))).join(groups, "address", "left").withColumn(
        "group", F.coalesce("component", "address"))
    targets = with_rule(links.select(F.col("target").alias("url")).distinct(), rules).withColumn("address", page_address(F.col("url")))
    blocked = (judged.where(F.col("rule.verdict") == "block").select("group").unionByName(
        targets.where(F.col("rule.verdict") == "block").join(groups, "address").select(F.col("component").alias("group"))).distinct())
    blocked = materialize(blocked.where(F.col("group").isNotNull()).withColumn("by_alias", F.lit(True)), "blocked_groups")
    verdict = F.coalesce("rule.verdict", F.when(F.col("by_alias"), "block"), F.lit("allow"))
    return judged.join(blocked, "group", "left").select(
        F.col("page").alias(key), "host", "path", F.col("rule.text").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page: host, path, the rule that fits best, and whether the page may be used."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge(spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url", "html"), rules)
