"""Allow or block URLs by rule, falling back to a model fitted on rule-matched URLs. Uses only built-in functions."""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blottermap.llm.corpus import string_or_empty, materialize_with_row_ids
from blottermap.llm.url_models import UrlModel, fit_url_model

ALLOW, BLOCK = "allow", "block"


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio``, ``reject_probability``.

    The host extends from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with ASCII letters lowercased.
    The path extends from there to ``?``, ``#`` or the end. Both are empty if ``url`` is null or has no ``://``.

    ``rules`` maps a host and path prefix, such as ``example.com/en/``, to ``allow`` or ``block``. A rule matches URLs
    on its host or any subdomain whose path starts with the prefix. The longest rule takes precedence, with ties broken
    by the longer host. An unmatched URL is blocked if its ``reject_probability`` exceeds ``threshold``. If no ``model``
    is given, one is fitted on all URLs that match a rule.

    URLs are not truncated, and null is scored as an empty string. Duplicate rows and rows with null ids each get a
    result, extra columns may have any name, and empty input gives an empty result.
    """
    if any(
        "/" not in rule or verdict not in (ALLOW, BLOCK)
        for rule, verdict in rules.items()
    ):
        raise ValueError(
            f"A rule is a host and a path that begins with /, and its verdict is {ALLOW} or {BLOCK}"
        )
    url = string_or_empty("url")
    host = F.translate(
        F.regexp_extract(url, "://([^/?#]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    path = F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)
    parsed_urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    urls = materialize_with_row_ids(
        parsed_urls.withColumn("rule", _longest_matching_rule(rules)), "row_no", "urls"
    )

    block_rules = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    is_blocked_by_rule = F.when(
        F.col("rule").isNotNull(), F.col("rule").isin(block_rules)
    )
    model = model or fit_url_model(urls.withColumn("is_rejected", is_blocked_by_rule))
    verdict = F.when(
        F.coalesce(is_blocked_by_rule, F.col("reject_probability") > threshold), BLOCK
    ).otherwise(ALLOW)
    return urls.join(model.score(urls), "row_no").select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "log_ratio",
        "reject_probability",
    )


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    def matches_rule(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        return F.concat(F.lit("."), "host").endswith(f".{host}") & F.col(
            "path"
        ).startswith(slash + path)

    rules_by_priority = sorted(
        rules, key=lambda rule: (len(rule), rule.index("/")), reverse=True
    )
    return F.coalesce(
        *(F.when(matches_rule(rule), rule) for rule in rules_by_priority),
        F.lit(None).cast("string"),
    )
