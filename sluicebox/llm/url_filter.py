"""Filter URLs with explicit rules, falling back to path templates learned per host."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.base import ColumnLike, as_column, named, fill_null
from sluicebox.llm.text import ascii_lower
from sluicebox.llm.url_templates import TemplateTree
from sluicebox.storage import materialize

HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Keywords that are common in the URLs of adult, gambling, pharmacy, advertising and spam pages.
SUSPECT_WORDS = (
    *("adult", "escort", "porn", "xxx"),
    *("bet", "betting", "casino", "jackpot", "poker"),
    *("cialis", "pill", "viagra"),
    *("ads", "adserver", "clickbait", "popunder", "spam", "warez"),
)


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def has_suspect_word(url: ColumnLike) -> Column:
    """Flag suspect keywords as a weak label for unlabelled URLs. Templates smooth out the noise."""
    return F.lower(url).rlike(f"(?<![a-z])(?:{'|'.join(SUSPECT_WORDS)})s?(?![a-z])")


def classify_urls(
    pages: DataFrame,
    is_bad: ColumnLike,
    rules: Sequence[Rule] = (),
    tree: TemplateTree = TemplateTree(),
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Classify each row's URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    The longest matching rule applies; ties prefer the longer host, then a block rule. Unmatched
    URLs are blocked if ``tree`` rejects their ``template`` based on its ``purity``. The tree uses
    rule verdicts as labels, falling back to ``is_bad``, which may be null. Rules are embedded in
    the query plan as a literal, which scales to a few thousand rules.

    The host follows the first '://' and is ASCII-lowercased; the path ends before '?' or '#'. Both
    are empty if the URL is null or has no '://'. Duplicate rows are each classified and counted as
    a label. Ids are passed through unchanged and may be null.
    """
    url = fill_null(named(url_column), "")
    parsed = pages.select(
        named(id_column).alias("page_id"),
        ascii_lower(F.regexp_extract(url, HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, HOST_AND_PATH, 2).alias("path"),
        as_column(is_bad).cast("boolean").alias("is_bad"),
    )
    with_rule = parsed.withColumn(
        "rule", _match_rule(F.col("host"), F.col("path"), rules)
    )
    label = F.coalesce(F.col("rule.verdict") == "block", "is_bad")
    scored = tree.judge(materialize(with_rule.withColumn("is_bad", label)))

    template_verdict = F.when(F.col("rejected"), "block").otherwise("allow")
    return scored.select(
        "page_id",
        "host",
        "path",
        F.concat("rule.host", "rule.path").alias("rule"),
        F.coalesce("rule.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def _match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"a rule either allows or blocks: {sorted(invalid_verdicts)}")

    def precedence(rule: Rule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == "block"

    def matches_url(rule: Column) -> Column:
        is_subdomain = host.endswith(F.concat(F.lit("."), rule["host"]))
        return ((host == rule["host"]) | is_subdomain) & path.startswith(rule["path"])

    rules_json = json.dumps(
        [rule._asdict() for rule in sorted(rules, key=precedence, reverse=True)]
    )
    rules_array = F.from_json(
        F.lit(rules_json), "array<struct<verdict string, host string, path string>>"
    )
    return F.get(F.filter(rules_array, matches_url), 0)
