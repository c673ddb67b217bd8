"""Judge URLs by pattern rules, running only the patterns whose rarest token a URL holds."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BREAK = "[^0-9A-Za-z]+"


@dataclass(frozen=True)
class Rule:
    """A regular expression over host and path, with literal tokens that every match holds.

    Rules of a higher rank win, then longer names.
    """

    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    rank: int = 1


def site_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for a host and its subdomains below a path prefix."""
    end = re.escape(path) if path else r"(?=/|\z)"
    whole = path[:re.search(r"[0-9A-Za-z]*\Z", path).start()]
    tokens = [t for t in re.split(_BREAK, f"{host}/{whole}") if t]
    return Rule(host + path, rf"\A(?:[^/]*\.)?{re.escape(host)}{end}", tuple(tokens), verdict)


def token_rule(token: str, verdict: str) -> Rule:
    """A fallback rule for URLs that hold a token anywhere; any site rule overrides it."""
    return Rule(token, rf"(?<![0-9A-Za-z]){token}(?![0-9A-Za-z])", (token,), verdict, rank=0)


SITE_RULES = (
    site_rule("com", "/", "allow"),
    site_rule("example.com", "/en/", "block"),
    site_rule("www.example.com", "/en/", "allow"),
    site_rule("net", "/es/", "block"),
    site_rule("net", "/fr/", "block"),
)
#: Words in a URL that mark advertising and tracking.
TRACKING_RULES = tuple(token_rule(t, "block") for t in ("ads", "adserver", "doubleclick", "tracker"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], default: str = "allow") -> DataFrame:
    """Verdict of the best matching rule for every page_id and url.

    Each rule is filed under the one of its tokens that is rarest in all URLs;
    a URL fetches the rules filed under its own tokens and tests only those.
    The rule list travels as part of the plan, so its size is the caller's.

    Returns page_id, host, path, rule and verdict; rule is NULL where a
    fallback rule or the default decides. A NULL url or one without "://" has
    an empty host and path. Exact repeats of a row are judged once; equal ids
    with different URLs keep a row each. Other columns are ignored.
    """
    spark = pages.sparkSession
    rest = F.regexp_extract("url", r"(?s)\A.*?://(.*)\z", 1)
    address = F.coalesce(F.regexp_extract(rest, r"\A([^?#]*)", 1), F.lit(""))
    host = F.translate(F.regexp_extract(address, r"\A([^/]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    urls = (pages.select("page_id", host.alias("host"),
                         F.regexp_extract(address, r"(?s)\A[^/]*(.*)\z", 1).alias("path"))
            .withColumn("site", F.concat("host", "path")))
    tokens = F.array_distinct(F.concat(F.split("site", _BREAK), F.array(F.lit(""))))
    seen = urls.select("page_id", "host", "path", "site", F.explode(tokens).alias("token"))

    listed = spark.createDataFrame(
        [(r.name, r.pattern, r.verdict, r.rank, list(r.tokens) or [""]) for r in rules],
        "name string, pattern string, verdict string, rank int, tokens array<string>")
    by_token = listed.withColumn("token", F.explode("tokens")).drop("tokens")
    literals = sorted({t for r in rules for t in r.tokens or ("",)})
    counts = seen.where(F.col("token").isin(literals)).groupBy("token").agg(F.count("*").alias("urls"))
    filed = (by_token.join(counts, "token", "left").groupBy("name", "pattern", "verdict", "rank")
             .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)), "token"))["token"].alias("token")))

    best = F.max(F.when(F.col("name").isNotNull(), F.struct("rank", F.length("name").alias("size"), "name", "verdict")))
    judged = (seen.join(filed, (seen.token == filed.token) & F.expr("site rlike pattern"), "left")
              .groupBy("page_id", "host", "path").agg(best.alias("best")))
    return judged.select("page_id", "host", "path",
                         F.when(F.col("best.rank") > 0, F.col("best.name")).alias("rule"),
                         F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages to keep, by site rules first and tracking words second."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), SITE_RULES + TRACKING_RULES)
