"""Judge URLs by rules on host and path, and by how they are written where no rule fits.

The URLs that a rule does judge train boosted trees on lexical features, and these
judge the others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.boosted import fit_trees

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FEATURES = ["n_chars", "depth", "digit_share", "entropy", "n_parameters", "n_labels", "n_dashes", "path_chars", "suffix_urls", "suffix_blocked"]
#: A host suffix counts as if it had so many more judged URLs, blocked as often as all.
SUFFIX_PRIOR = 10
#: Without a rule, a URL is blocked from this score on.
BLOCK_SCORE = 0.7


@dataclass(frozen=True)
class Rule:
    """``text`` is a host and the beginning of a path, as in ``example.org/es/``."""

    verdict: str
    text: str


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A to Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule, as a struct of ``rule`` and ``verdict``, that holds for the host or a domain above it; else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        domain, slash, rest = rule.text.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _entropy(url: Column) -> Column:
    """Bits per character."""
    n = F.length(url)
    share = lambda c: (n - F.length(F.replace(url, c, F.lit("")))) / n
    return F.aggregate(F.array_distinct(F.filter(F.split(url, ""), lambda c: c != "")), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))


def _described(urls: DataFrame) -> DataFrame:
    """Lexical features; those of the host's last two labels come from all URLs under them."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    rows = urls.withColumns(
        {
            "n_chars": F.length(url),
            "depth": F.size(F.filter(F.split("path", "/"), lambda x: x != "")),
            "digit_share": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(F.length(url), F.lit(1)),
            "entropy": _entropy(url),
            "n_parameters": F.when(F.contains(url, F.lit("?")), F.size(F.split(F.substring_index(url, "?", -1), "&"))).otherwise(0),
            "n_labels": F.size(F.split("host", r"\.")),
            "n_dashes": F.length("host") - F.length(F.translate("host", "-", "")),
            "path_chars": F.length("path"),
            "suffix": F.substring_index("host", ".", -2),
            "blocked": F.when(F.col("rule").isNotNull(), (F.col("verdict") == "block").cast("double")),
        }
    )
    overall = rows.agg(F.avg("blocked")).first()[0] or 0.0
    suffixes = rows.groupBy("suffix").agg(
        F.log1p(F.count("*")).alias("suffix_urls"),
        ((F.coalesce(F.sum("blocked"), F.lit(0.0)) + SUFFIX_PRIOR * overall) / (F.count("blocked") + SUFFIX_PRIOR)).alias("suffix_blocked"),
    )
    return rows.join(suffixes, "suffix")


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``block_score``.

    ``rule`` is null where none fits; the trees then decide, and allow everything if
    the rules judge no URL or all alike.  ``pages`` has ``page_id`` and ``url``; other
    columns are ignored.  A null URL has an empty host and path.  Repeated rows are
    judged one by one.
    """
    urls = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = urls.withColumn("_rule", fitting_rule(rules, F.col("host"), F.col("path"))).select("page_id", "url", "host", "path", "_rule.*")
    rows = _described(judged).checkpoint()
    trees = fit_trees(rows.where("blocked IS NOT NULL"), _FEATURES, "blocked", "url")
    by_trees = F.when(F.col("block_score") >= BLOCK_SCORE, "block").otherwise("allow")
    return trees.score(rows, "block_score").select("page_id", "host", "path", "rule", F.coalesce("verdict", by_trees).alias("verdict"), "block_score")
