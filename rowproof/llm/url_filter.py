"""Block pages by URL rules and propagate blocks to aliases found through redirects and canonical links.

A page blocked at one URL may still be available at another. URLs linked by redirects or canonical links therefore
form a connected component, and a block on any member, even one that was never crawled, applies to the whole
component. Only an allow rule that matches the member itself overrides this.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from rowproof.functions.names import column
from rowproof.functions.text import ascii_lower
from rowproof.llm.documents import text_or_empty
from rowproof.operators.components import connected_components
from rowproof.operators.joins import lookup_join, measured
from rowproof.sources.scratch import stage

RULE_SCHEMA = "host string, path string, verdict string"
_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(\?[^#]*)?"
_COMMENTS_AND_SCRIPTS = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_LINK_PATTERN = r"""(?i)<link\b(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*\shref\s*=\s*["']?\s*([^"'\s<>]+)"""
_META_REFRESH_PATTERN = r"""(?i)<meta\b(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*[;,]\s*url\s*=\s*["']?([^"'\s<>]+)"""


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` up to ``/``, ``?`` or ``#``, or an empty string if absent."""
    return ascii_lower(regexp_extract(url, _URL_PARTS_PATTERN, 1))


def extract_path(url: Column) -> Column:
    return regexp_extract(url, _URL_PARTS_PATTERN, 2)


def _normalize_url(url: Column) -> Column:
    """Normalize a URL to host, path and query, dropping the scheme and fragment. Return null if it has no host."""
    path = coalesce(nullif(extract_path(url), lit("")), lit("/"))
    return concat(
        nullif(extract_host(url), lit("")),
        path,
        regexp_extract(url, _URL_PARTS_PATTERN, 3),
    )


def _resolve_link(link: Column, base: Column) -> Column:
    """Resolve a link to an absolute URL, following RFC 3986 reference resolution for web pages."""
    link = replace(link, lit("&amp;"), lit("&"))
    origin = concat(lit("http://"), extract_host(base))
    base_dir = regexp_replace(
        concat(lit("/"), substring(extract_path(base), 2, 2**30)), r"[^/]*\z", ""
    )
    absolute_url = (
        when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(lit("http:"), link))
        .when(link.startswith("/"), concat(origin, link))
        .when(link.startswith("#"), base)
        .when(link.startswith("?"), concat(origin, extract_path(base), link))
        .otherwise(concat(origin, base_dir, link))
    )
    absolute_url = regexp_replace(absolute_url, r"/\.(?=/)", "")
    iterations = sequence(lit(0), regexp_count(link, lit(r"\.\./")))
    parent_segment_pattern = (
        r"^([^?#]*?://[^/?#]*(?:/[^?#]*?)??)(?:/(?!\.\./)[^/?#]*)?/\.\.(?=/)"
    )
    return aggregate(
        iterations,
        absolute_url,
        lambda url, _: regexp_replace(url, parent_segment_pattern, "$1"),
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``ruling`` for each matched ``url``. Ties resolve to allow."""
    valid_rules = rules.where(
        col("host").isNotNull() & col("verdict").isin("allow", "block")
    ).select(
        ascii_lower(col("host")).alias("domain"),
        text_or_empty("path").alias("prefix"),
        "verdict",
    )
    labels = split(extract_host(col("url")), r"\.")
    parsed_urls = urls.select(
        "url", extract_path(col("url")).alias("path"), labels.alias("labels")
    )
    domain_suffixes = transform(
        "labels", lambda _, i: array_join(F.slice("labels", i + 1, size("labels")), ".")
    )
    candidates = lookup_join(
        parsed_urls.select("url", "path", explode(domain_suffixes).alias("domain")),
        valid_rules.distinct(),
        ["domain"],
        "inner",
    )
    rule = concat("domain", "prefix")
    priority = struct(
        length(rule),
        col("verdict") == "allow",
        rule.alias("rule"),
        col("verdict").alias("ruling"),
    )
    matches = candidates.where(col("path").startswith(col("prefix")))
    return (
        matches.groupBy("url")
        .agg(F.max(priority).alias("best"))
        .select("url", "best.rule", "best.ruling")
    )


def _extract_alias_urls(html: Column, url: Column) -> Column:
    cleaned_html = regexp_replace(html, _COMMENTS_AND_SCRIPTS, "")
    links = concat(
        *(
            regexp_extract_all(cleaned_html, lit(pattern), 1)
            for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
        )
    )
    return transform(links, lambda link: _resolve_link(link, url))


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str | None = "html",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matching ``rule``, ``verdict`` and ``blocked_by`` for each row.

    A rule (``RULE_SCHEMA``) matches its host and all subdomains by path prefix, and the longest match takes
    precedence. A page with no matching rule is blocked if any alias is blocked, with ``blocked_by`` set to the
    lexicographically smallest blocked alias; otherwise it is allowed. Aliases come from canonical links, meta refresh
    tags and the ``redirects`` table (``source``, ``target``). Cycles and chains of any length are supported.

    A null URL, or one without ``://``, has an empty host and path, has no aliases, and is allowed. Null HTML adds no
    aliases, duplicate rows get the same verdict, and rules with a null host or an unknown verdict are ignored.
    """
    url = text_or_empty(url_column)
    targets = (
        _extract_alias_urls(text_or_empty(html_column), url)
        if html_column
        else array().cast("array<string>")
    )
    crawled = stage(
        pages.select(
            column(id_column).alias("page_id"),
            url.alias("url"),
            targets.alias("targets"),
        ),
        "urls",
    )
    links = crawled.select(
        col("url").alias("source"), explode("targets").alias("target")
    )
    links = (
        links
        if redirects is None
        else links.union(redirects.select("source", "target"))
    )

    all_urls = crawled.select("url").union(
        links.select(explode(array("source", "target")))
    )
    rule_matches = measured(_match_rules(all_urls.distinct(), rules))
    edges = links.select(
        _normalize_url(col("source")).alias("a"),
        _normalize_url(col("target")).alias("b"),
    )
    components = measured(connected_components(edges))
    blocked_nodes = rule_matches.table.where(col("ruling") == "block").select(
        _normalize_url(col("url")).alias("node")
    )
    blocked_components = (
        components.joined_to(blocked_nodes, ["node"], "inner")
        .groupBy("root")
        .agg(F.min("node").alias("blocked_by"))
    )
    inherited_blocks = lookup_join(
        components.table, blocked_components, ["root"], "inner"
    ).drop("root")

    pages_with_rules = rule_matches.joined_to(
        crawled.select("page_id", "url"), ["url"]
    ).withColumn("node", _normalize_url(col("url")))
    blocking_alias = when(col("rule").isNull(), col("blocked_by"))
    return lookup_join(pages_with_rules, inherited_blocks, ["node"]).select(
        "page_id",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
        "rule",
        coalesce(
            "ruling", when(blocking_alias.isNull(), "allow").otherwise("block")
        ).alias("verdict"),
        blocking_alias.alias("blocked_by"),
    )
