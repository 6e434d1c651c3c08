"""URL filtering with pattern rules indexed by a literal token.

A rule is a regular expression with the literal tokens that every URL it fits
must hold. It is filed under the one of them that is rarest among all rules.
The tokens of a URL fetch the rules filed under them, and only those run their
expressions. Of several that fit, the longest host and path wins; rules for
hosts win over general patterns, and of these an allowing one wins.

``read_rules`` loads a list of patterns, one a line: ``||`` before a host, ``*``
for any text, ``^`` for a separator or the end, ``|`` for the start or end of
the address, ``@@`` before patterns that allow. A pattern without a whole token
(``*ads*``) is tried on every URL.

A null URL, or one without ``://``, has an empty host and path. No host rule
fits it, and it is judged by the general patterns like any other text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.sources.tables import read_table

_TOKEN = re.compile(r"[a-z0-9]+")
_UPPER_TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

HOST_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]
# Words that mark unwanted sites when they stand alone in the host.
BLOCKED_HOST_WORDS = ["adult", "casino", "pills", "porn", "torrent", "viagra", "xxx"]

MOST_RULES = 1_000_000  # in a list, since every worker holds it
_SIGNS = {
    "*": ".*",
    "^": r"(?:[\x00-\x24\x26-\x2C/\x3A-\x40\x5B-\x5E\x60\x7B-\x7F]|\Z)",  # ASCII but letters, digits and _.%-
}


@dataclass
class Rule:
    """``tokens`` must all be whole tokens of any URL that ``expression`` fits."""

    verdict: str
    expression: str
    tokens: list[str]
    rule: str | None = None  # as listed, for host rules

    @cached_property
    def pattern(self) -> re.Pattern:
        """Compiled when a URL first fetches the rule: of a long list few rules are."""
        return re.compile(self.expression)


def host_rule(verdict: str, rule: str) -> Rule:
    """A rule for a host, its subdomains, and the paths that begin with the rule's path."""
    host, slash, rest = rule.partition("/")
    # The path may end within a token of the URL, so its last token is no whole one unless something follows it.
    closed = rest[: len(rest) - len(re.search(r"[A-Za-z0-9]*$", rest)[0])]
    tokens = _TOKEN.findall(host) + _TOKEN.findall(closed.translate(_UPPER_TO_LOWER))
    return Rule(verdict, rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + rest)}", tokens, rule)


def split_url(url: str | None) -> tuple[str, str]:
    """The host in lower case and the path of ``url``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    return host.translate(_UPPER_TO_LOWER), path


@dataclass
class RuleIndex:
    rules: list[Rule]
    filed: dict[str, list[Rule]] = field(init=False, default_factory=dict)

    def __post_init__(self):
        uses = Counter(token for rule in self.rules for token in set(rule.tokens))
        for rule in self.rules:
            rarest = min(rule.tokens, key=lambda t: (uses[t], -len(t), t), default="")
            self.filed.setdefault(rarest, []).append(rule)

    def judge(self, host: str, path: str) -> tuple[str | None, str]:
        """The host rule that decides, if any, and the verdict."""
        address = host + path
        tokens = {"", *_TOKEN.findall(address.translate(_UPPER_TO_LOWER))}  # rules without a token are filed under ""
        fitting = [r for token in tokens for r in self.filed.get(token, ()) if r.pattern.match(address)]
        if not fitting:
            return None, "allow"
        best = max(fitting, key=lambda r: (r.rule is not None, len(r.rule or ""), r.rule or "", r.verdict == "allow"))
        return best.rule, best.verdict


def host_word_rule(word: str) -> Rule:
    """A rule against hosts with ``word`` between dots or hyphens."""
    return Rule("block", rf"(?:[^/]*[.-])?{word}(?![a-z0-9])", [word])


def listed_rule(line: str) -> Rule | None:
    """The rule that a line of a pattern list states; letters fit in either case.

    None for blank lines, comments (``!``), and rules for parts of a page (``##``)
    or for kinds of requests (``$``), which say nothing about whole pages.
    """
    line = line.strip()
    if not line or line.startswith("!") or "#" in line or "$" in line:
        return None
    pattern = line.removeprefix("@@")
    verdict = "block" if pattern == line else "allow"
    if pattern.startswith("||"):
        start, pattern = r"(?:[^/]*\.)?", pattern[2:]
    elif pattern.startswith("|"):
        start, pattern = "", pattern[1:]
    else:
        start, pattern = "", "*" + pattern
    ended = pattern.endswith("|")
    pattern = pattern.removesuffix("|") if ended else pattern + "*"
    expression = "(?ais)" + start + "".join(_SIGNS.get(sign) or re.escape(sign) for sign in pattern) + (r"\Z" if ended else "")
    # Text beside a * may go on within the same token of the URL.
    whole = re.findall(r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])", pattern.translate(_UPPER_TO_LOWER))
    return Rule(verdict, expression, whole)


def read_rules(spark: SparkSession, path: str) -> RuleIndex:
    """The rules of the pattern lists at ``path``, a file or folder of text."""
    lines = spark.read.text(path).limit(MOST_RULES + 1).collect()
    if len(lines) > MOST_RULES:
        raise ValueError(f"{path} has over {MOST_RULES} lines")
    return RuleIndex([rule for line in lines if (rule := listed_rule(line.value))])


def default_rules() -> RuleIndex:
    return RuleIndex([host_rule(*rule) for rule in HOST_RULES] + [host_word_rule(word) for word in BLOCKED_HOST_WORDS])


def judge_urls(spark: SparkSession, rules: RuleIndex, url: Column) -> Column:
    """A struct column for ``url``: ``host, path, rule, verdict``."""
    shared = spark.sparkContext.broadcast(rules)  # as large as the rule list, not the pages

    @F.arrow_udf("struct<host:string,path:string,rule:string,verdict:string>")
    def judge(urls: pa.Array) -> pa.Array:
        places = [split_url(u) for u in urls.to_pylist()]
        rows = [(*place, *shared.value.judge(*place)) for place in places]
        return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], ["host", "path", "rule", "verdict"])

    return judge(url)


def keep_allowed_pages(pages: DataFrame, rules: RuleIndex, url: str = "url") -> DataFrame:
    """The pages whose URL is allowed."""
    judged = pages.withColumn("_judged", judge_urls(pages.sparkSession, rules, F.col(url)))
    return judged.where(F.col("_judged.verdict") == "allow").select(pages.columns)


def run_judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's host, path, deciding host rule and verdict."""
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", judge_urls(spark, default_rules(), F.col("url")).alias("judged")).select(
        "page_id", "judged.*"
    )
