r"""Allow and block rules for URLs, each found through its rarest literal token.

A rule is a pattern over ``host/path``. It fits its host and all subdomains, and every path that starts
with the rule's path; ``*`` stands for any characters within the host or, after the first slash, within
the path. Testing every URL against every rule costs too much for long lists. So each rule is filed
under one literal token that any fitting URL must hold, the one that the fewest URLs hold. A URL's own
tokens then fetch its candidate rules, and only those run their regular expressions.

Rules without a wildcard go before those with one; among equals the longest wins.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import literal_table, lower_ascii, read_table, written
from crashlens.operators.skew import join_one_per_key

ALLOW, BLOCK = "allow", "block"
TOKEN = "[a-z0-9]+"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    pattern: str
    verdict: str


#: Site rules of the page crawl.
SITE_RULES = (
    UrlRule("net/", BLOCK),
    UrlRule("example.net/en/", ALLOW),
    UrlRule("example.com/de/", BLOCK),
    UrlRule("org/fr/", ALLOW),
)

#: Hosts that sell gambling or medicines under ever new names.
SPAM_HOST_RULES = tuple(
    UrlRule(pattern, BLOCK)
    for pattern in (
        "casino-*/", "*-casino.*/", "casino.*/", "poker-*/", "free-bets.*/", "*-bets.*/",
        "cheap-pills.*/", "*-pills.*/", "*-pharmacy.*/", "payday-*/",
    )
)


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, _URL, 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def rule_regex(pattern: str) -> str:
    """The regular expression of a rule over host and path joined."""
    host, slash, path = pattern.partition("/")
    quoted = lambda text, gap: gap.join(re.escape(part) for part in text.split("*"))
    return r"(?s)^(?:[^/]*\.)?" + quoted(host, "[^/]*") + ("/" + quoted(path, ".*") if slash else "(?:/|$)")


def literal_tokens(pattern: str) -> list[str]:
    """Tokens that every fitting URL holds whole: runs of letters and digits with a known end on both sides."""
    closed = pattern if "/" in pattern else pattern + "/"
    return [m[0] for m in re.finditer(TOKEN, closed.lower()) if closed[m.start() - 1 : m.start()] != "*" and closed[m.end() : m.end() + 1] not in ("", "*")]


def judge_urls(urls: DataFrame, rules: Sequence[UrlRule], url: str = "url", default: str = ALLOW) -> DataFrame:
    """One row per distinct URL: ``url``, ``pattern`` of the winning rule (NULL: none fits), ``verdict`` and ``n``, its rows.

    NULL and URLs without ``://`` have an empty host and path, fit no rule and get ``default``. The rule
    list comes from the caller's memory, which bounds the broadcast index. No rules: all ``default``.
    """
    spark = urls.sparkSession
    each = urls.groupBy(F.col(url).alias("url")).agg(F.count(F.lit(1)).alias("n"))
    target = F.concat(host_of(F.col("url")), path_of(F.col("url")))
    found = F.regexp_extract_all(lower_ascii(target), F.lit(TOKEN), F.lit(0))
    # The empty token fetches the rules that have no literal token of their own.
    tokens = each.select("url", target.alias("target"), F.explode_outer(F.array_union(F.array(F.lit("")), found)).alias("token"))

    known = sorted({token for rule in rules for token in literal_tokens(rule.pattern)})
    wanted = literal_table(spark, [{"token": token} for token in known], "token string")
    counted = tokens.join(F.broadcast(wanted), "token").groupBy("token").count()
    seen = {row["token"]: row["count"] for row in counted.collect()} if known else {}  # a row per rule token at most

    index = [
        {
            "token": min(literal_tokens(rule.pattern), key=lambda token: (seen.get(token, 0), token), default=""),
            "regex": rule_regex(rule.pattern),
            "rank": {"plain": "*" not in rule.pattern, "length": len(rule.pattern), "pattern": rule.pattern, "verdict": rule.verdict},
        }
        for rule in rules
    ]
    ranked = literal_table(spark, index, "token string, regex string, rank struct<plain: boolean, length: int, pattern: string, verdict: string>")
    fitting = tokens.join(F.broadcast(ranked), "token").where(F.expr("target rlike regex"))
    best = fitting.groupBy("url").agg(F.max("rank").alias("best"))
    return each.join(best, "url", "left").select("url", F.col("best.pattern").alias("pattern"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"), "n")


def page_verdicts(pages: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict, pattern`` for every row of ``pages``, repeated rows included.

    ``rule`` names the site rule that decided, if one did; ``pattern`` any rule that did. Pages of a URL with over a
    thousandth of all pages get their verdict where they lie, the others through a join.
    """
    rows = pages.select("page_id", "url")
    judged = written(judge_urls(rows, [*SITE_RULES, *SPAM_HOST_RULES]), "url_verdicts")
    hot = judged.where(F.col("n") > 0.001 * judged.select(F.sum("n")).scalar()).select("url")
    return join_one_per_key(rows, judged, "url", how="left", hot=hot).select(
        "page_id",
        host_of(F.col("url")).alias("host"),
        path_of(F.col("url")).alias("path"),
        F.when(F.col("pattern").isin([rule.pattern for rule in SITE_RULES]), F.col("pattern")).alias("rule"),
        F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"),
        "pattern",
    )


def run_page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return page_verdicts(read_table(spark, root, "pages"))
