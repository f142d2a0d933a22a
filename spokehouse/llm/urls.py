"""URL allow and block rules, matched through an inverted index so each URL is tested against only a few rules.

Each rule is indexed by its literal token with the lowest frequency in the input URLs. URLs are joined to the index
by token, and only the candidate rules' regexes are evaluated. The index is a DataFrame, so it scales to any size.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokehouse.llm.expressions import all_matches, ascii_lower
from spokehouse.operators.joins import lookup_join
from spokehouse.sources.scratch import materialize

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
TOKEN = "[a-z0-9]+"

# A token next to a wildcard may match only part of a URL token, so it cannot be used as an index key.
WHOLE_TOKEN = re.compile(
    r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])", re.ASCII | re.IGNORECASE
)

# Sentinel token added to every URL. It is the index key for rules that have no whole token.
ANY_URL = ""

RULE_SCHEMA = (
    "name string, verdict string, is_site boolean, regex string, tokens array<string>"
)

# Hosts typical of gambling, pharmacy, adult, piracy, advertising and spam sites, and paths of non-content pages.
BLOCKED_HOST_PATTERNS = (
    "casino",
    "casinos",
    "poker",
    "bets",
    "betting",
    "jackpot",
    "slots",
    "pills",
    "viagra",
    "cialis",
    "payday*loans",
    "porn",
    "porno",
    "xxx",
    "adult",
    "escorts",
    "warez",
    "keygen",
    "torrents",
    "ads",
    "adserver",
    "adservice",
    "popunder",
    "spam",
    "link*farm",
)
BLOCKED_PATH_PATTERNS = ("/wp-admin/", "/wp-login.php", "/cgi-bin/", "/add-to-cart")


class UrlRule(NamedTuple):
    """A regular expression over a URL's host and path, with the tokens that any matching URL must contain."""

    name: str
    verdict: str
    is_site: bool
    regex: str
    tokens: list[str]


def site_rule(verdict: str, site: str) -> UrlRule:
    """Return a rule such as ``example.org/en/`` for a host, its subdomains, and the paths that start as given."""
    host, slash, path = site.partition("/")
    path_regex = re.escape(slash + path) if slash else r"(?:/|\z)"
    regex = rf"\A(?:[^/]*\.)?(?i:{re.escape(host)}){path_regex}"
    return UrlRule(site, verdict, True, regex, _required_tokens(f"{host}/{path}*"))


def pattern_rule(verdict: str, pattern: str) -> UrlRule:
    """Build a case-insensitive rule for whole tokens, where ``*`` matches any characters except a slash.

    Patterns that start with a slash match anywhere in the path. All others match against the host.
    """
    body = "[^/]*".join(map(re.escape, pattern.split("*")))
    prefix = (
        ""
        if pattern.startswith("/")
        else r"\A[^/]*?" + "(?<![a-z0-9])" * pattern[0].isalnum()
    )
    suffix = "(?![a-z0-9])" * pattern[-1].isalnum()
    return UrlRule(
        pattern,
        verdict,
        False,
        f"(?i){prefix}{body}{suffix}",
        _required_tokens(pattern),
    )


def default_block_rules() -> list[UrlRule]:
    """Return block rules for common kinds of spam sites and non-content pages."""
    return [
        pattern_rule("block", pattern)
        for pattern in (*BLOCKED_HOST_PATTERNS, *BLOCKED_PATH_PATTERNS)
    ]


def rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Convert rules to the DataFrame expected by :func:`classify_urls`."""
    rows = [rule._asdict() for rule in rules]
    if invalid_verdicts := {row["verdict"] for row in rows} - {"allow", "block"}:
        raise ValueError(f"a verdict is allow or block, not {invalid_verdicts.pop()!r}")
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(RULE_SCHEMA)))
    )


def classify_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(page_id, host, path, rule, is_site, verdict)`` for each row of ``(page_id, url)``.

    Site rules take precedence over patterns, with ties going to the longer rule, then to ``block``. Unmatched URLs
    are allowed. URLs that are null or lack ``://`` get an empty host and path. Duplicate rows are preserved.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", HOST_AND_PATH, group), F.lit(""))
        for group in (1, 2)
    )
    parsed = pages.select(
        "page_id", ascii_lower(host).alias("host"), path.alias("path")
    )
    parsed = parsed.withColumn("address", F.concat("host", "path"))

    precedence = F.struct(
        "is_site", F.length("name"), "verdict", F.col("name").alias("rule")
    )
    best_matches = (
        candidate_rules(parsed, rules)
        .where(F.regexp_like("address", "regex"))
        .groupBy("address")
        .agg(F.max(precedence).alias("winner"))
    )
    verdict = F.coalesce("winner.verdict", F.lit("allow")).alias("verdict")
    classified = lookup_join(parsed, best_matches, ["address"], "left")
    return classified.select(
        "page_id", "host", "path", "winner.rule", "winner.is_site", verdict
    )


def candidate_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``address`` (host followed by path) to the rules indexed by any of its tokens."""
    token_array = F.array_append(
        F.array_distinct(all_matches(ascii_lower(F.col("address")), TOKEN)), ANY_URL
    )
    url_tokens = addresses.select("address", F.explode(token_array).alias("token"))

    rule_tokens = rules.withColumn("token", F.explode("tokens")).drop("tokens")
    matched = lookup_join(
        url_tokens.select("token"),
        rule_tokens.select("token").distinct(),
        ["token"],
        "left_semi",
    )
    index = (
        lookup_join(rule_tokens, matched.groupBy("token").count(), ["token"], "left")
        .groupBy("name", "verdict", "is_site", "regex")
        .agg(F.min_by("token", F.struct(F.zeroifnull("count"), "token")).alias("token"))
    )
    return lookup_join(url_tokens, materialize(index), ["token"])


def _required_tokens(pattern: str) -> list[str]:
    return sorted({token.lower() for token in WHOLE_TOKEN.findall(pattern)}) or [
        ANY_URL
    ]
