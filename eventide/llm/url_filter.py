"""Block or allow web addresses by pattern rules that are indexed by their rarest word.

Running every rule's regular expression on every address costs rules times addresses.
Instead each rule is filed under one word that any matching address must contain: the
one that the fewest addresses of the table have. An address looks up its own words, and
only the rules found that way run. All of it is built-in column functions.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A rule: ``words`` are literal words (a-z, 0-9) that every address matched by ``pattern`` has.

    ``pattern`` is searched in the host in lower case followed by the rest of the
    address. Of several rules that match, the highest ``rank`` decides.
    """

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    rank: int


def site_rule(name: str, verdict: str) -> UrlRule:
    """A rule such as ``example.net/en/``: a host with its subdomains, and the start of a path.

    Longer rules go before shorter ones and before every pattern rule.
    """
    host, _, path = name.partition("/")
    escaped = "".join(c if c.isalnum() or c in "/_-" else "\\" + c for c in host + "/" + path)
    words = tuple(w for w in "".join(c if c.isalnum() else " " for c in host).split())
    return UrlRule(name, verdict, r"^(?:[^/?#]*\.)?" + escaped, words, 1000 + len(name))


# Addresses that rarely lead to prose: pictures and downloads, sign-in and shop pages, advertisements,
# searches and calendars that never end.
PATTERN_RULES = (
    UrlRule("login", "block", r"^[^/?#]*/(?:[^?#]*/)?login(?:[/?#.]|$)", ("login",), 1),
    UrlRule("signup", "block", r"^[^/?#]*/(?:[^?#]*/)?signup(?:[/?#.]|$)", ("signup",), 1),
    UrlRule("cart", "block", r"^[^/?#]*/(?:[^?#]*/)?cart(?:[/?#.]|$)", ("cart",), 1),
    UrlRule("checkout", "block", r"^[^/?#]*/(?:[^?#]*/)?checkout(?:[/?#.]|$)", ("checkout",), 1),
    UrlRule("ad server", "block", r"^(?:[^/?#]*\.)?adserver\.", ("adserver",), 1),
    UrlRule("banner", "block", r"/banner/[^?#]*\.(?:gif|png|jpg)", ("banner",), 1),
    UrlRule("site search", "block", r"^[^/?#]*/search[/?]", ("search",), 1),
    UrlRule("calendar", "block", r"/calendar/\d{4}/", ("calendar",), 1),
    UrlRule("archive file", "block", r"\.zip(?:[?#]|$)", ("zip",), 1),
    UrlRule("installer", "block", r"\.exe(?:[?#]|$)", ("exe",), 1),
    UrlRule("session", "block", r"[?&]sessionid=", ("sessionid",), 1),
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(rest, F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_words(text: Column) -> Column:
    """Distinct runs of a-z and 0-9, upper case read as lower case."""
    return F.array_remove(F.array_distinct(F.split(F.translate(text, UPPER, LOWER), "[^a-z0-9]+")), "")


def _rarest_words(rules: Sequence[UrlRule], words: DataFrame) -> dict[str, str]:
    """For each rule, the one of its words that the fewest addresses have."""
    wanted = sorted({word for rule in rules for word in rule.words})
    seen = words.select(F.explode("words").alias("word")).where(F.col("word").isin(wanted)).groupBy("word").count()
    counts = {row["word"]: row["count"] for row in seen.collect()}  # at most one row for each rule word
    return {rule.name: min(rule.words, key=lambda w: (counts.get(w, 0), w)) for rule in rules}


def _index(rules: Sequence[UrlRule], filed: dict[str, str]) -> tuple[Column, int]:
    """The rules as a constant hash table: an array of slots, each an array of rules."""
    size = 2 * len(rules) + 1
    slots: list[list[dict]] = [[] for _ in range(size)]
    for rule in rules:
        word = filed[rule.name]
        entry = {"word": word, "rank": rule.rank, "name": rule.name, "verdict": rule.verdict, "pattern": rule.pattern}
        slots[zlib.crc32(word.encode()) % size].append(entry)
    kind = "array<array<struct<word string, rank int, name string, verdict string, pattern string>>>"
    return F.from_json(F.lit(json.dumps(slots)), kind), size


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    url: str = "url",
    default: str = "allow",
    most_rules: int = 10_000,
) -> DataFrame:
    """Return ``row`` (the input row) and ``found``: ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` names the matching rule of the highest rank (the last name among equals),
    or is NULL, and then the verdict is ``default``. An address that is NULL, or has no
    ``://``, has an empty host and path and matches no rule. Repeated rows stay, each
    judged alone. The rules travel inside the query; ``most_rules`` bounds them.
    """
    if not 0 < len(rules) <= most_rules:
        raise ValueError(f"{len(rules)} rules; there must be 1 to {most_rules}")
    address = F.col(f"row.`{url}`")
    rest = F.coalesce(F.regexp_extract(address, r"(?s)^.*?://[^/?#]*(.*)", 1), F.lit(""))
    parts = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row")).select(
        "row", url_host(address).alias("host"), url_path(address).alias("path"), rest.alias("rest")
    )
    parts = parts.withColumn("target", F.concat("host", "rest")).withColumn("words", url_words(F.col("target")))
    index, size = _index(rules, _rarest_words(rules, parts.select("words")))

    def filed_under(word: Column) -> Column:
        slot = F.get(index, F.pmod(F.crc32(word.cast("binary")), F.lit(size)).cast("int"))
        return F.filter(slot, lambda rule: rule["word"] == word)

    candidates = F.flatten(F.transform("words", filed_under))
    matched = F.filter(candidates, lambda rule: F.rlike(F.col("target"), rule["pattern"]))
    best = F.array_max(F.transform(matched, lambda rule: F.struct(rule["rank"].alias("rank"), rule["name"].alias("name"), rule["verdict"].alias("verdict"))))
    decided = parts.withColumn("best", best)
    return decided.select(
        "row",
        F.struct(
            "host", "path", F.col("best.name").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
        ).alias("found"),
    )
