from __future__ import annotations

import random
import re

from rowproof.llm import queries, queries_sql
from rowproof.llm.url_filter import RULE_SCHEMA, evaluate_urls
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
)

PAGE_SCHEMA = "page_id bigint, url string, html string, host string, rule string"


def _run_url_filter(spark, pages, redirects=(), rules=queries.URL_RULES):
    return evaluate_urls(
        create_df(spark, PAGE_SCHEMA, *[(*page, "clash", "clash") for page in pages]),
        create_df(spark, RULE_SCHEMA, *rules),
        create_df(spark, "source string, target string", *redirects),
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://x.net?q=/a", "x.net", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        (
            "x://example.com/de/a://b",
            "example.com",
            "/de/a://b",
            "example.com/de/",
            "block",
        ),
        ("http://tie.org/", "tie.org", "/", "tie.org/", "allow"),
        ("example.net/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rules = [
        *queries.URL_RULES,
        ("tie.org", "/", "block"),
        ("TIE.org", "/", "allow"),
        (None, "/", "block"),
        ("org", None, None),
    ]
    verdicts_df = _run_url_filter(
        spark, [(None, case[0], None) for case in cases], rules=rules
    )
    assert_same_rows(
        collect_sorted_rows(verdicts_df, "host", "path", "rule", "verdict"),
        [case[1:] for case in cases],
    )


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    pages = [
        (1, "https://a.com/1", "<LINK href='http://spam.net/x' rel=canonical>"),
        (
            2,
            "https://a.com/d/e/2#top",
            '<meta http-equiv="refresh" content="0; URL=../.././1">',
        ),
        (3, "http://example.net/en/3", '<link rel="canonical" href="//a.com/1">'),
        (4, "http://b.com/30", "x" * 200_000),
        (
            5,
            "http://c.com/",
            '<!-- <link rel="canonical" href="http://spam.net/x"> -->',
        ),
        (6, "http://c.com/6", '<link rel="canonical" href="/">'),
        (7, "http://a.com/1?page=2", None),
    ]
    chain = [(f"http://b.com/{step + 1}", f"http://b.com/{step}") for step in range(30)]
    redirects = [
        *chain,
        ("http://b.com/0", "http://b.com/30"),
        ("http://b.com/0", "http://example.net/en/3"),
        (None, "x"),
    ]
    blocked = ("block", "spam.net/x")
    allowed = ("allow", None)
    assert collect_sorted_rows(
        _run_url_filter(spark, pages, redirects), "page_id", "verdict", "blocked_by"
    ) == [
        (1, *blocked),
        (2, *blocked),
        (3, *allowed),
        (4, *blocked),
        (5, *allowed),
        (6, *allowed),
        (7, *allowed),
    ]


def union_find_verdicts(pages: list[tuple], redirects: list[tuple]) -> list[tuple]:
    """Return each page's ID, verdict and blocking alias under the sample rules. Assumes well-formed URLs."""
    parents, rule_verdicts = {}, {}

    def register_url(url: str) -> str:
        host, path, query = re.search(r"://([^/?#]*)([^?#]*)([^#]*)", url).groups()
        matches = [
            r
            for r in queries.URL_RULES
            if f".{host.lower()}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        node = host.lower() + (path or "/") + query
        rule_verdicts[node] = (
            max(matches, key=lambda rule: len(rule[0] + rule[1]))[2]
            if matches
            else None
        )
        return node

    def find_root(node: str) -> str:
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for source, target in redirects:
        parents[find_root(register_url(source))] = find_root(register_url(target))
    blockers = {
        find_root(node): node
        for node in sorted(parents, reverse=True)
        if rule_verdicts[node] == "block"
    }
    evaluated = [
        (
            page_id,
            rule_verdicts[register_url(url)],
            blockers.get(find_root(register_url(url))),
        )
        for page_id, url in pages
    ]
    return [
        (i, verdict, None) if verdict else (i, "block" if alias else "allow", alias)
        for i, verdict, alias in evaluated
    ]


def test_random_redirect_graph_matches_union_find_reference(spark):
    rng = random.Random(0)
    sites = ["a.com/"] * 20 + ["spam.net/", "example.net/en/"]
    urls = [f"http://{rng.choice(sites)}{i}" for i in range(400)]
    pages = list(enumerate(urls[:300]))
    redirects = [tuple(rng.choices(urls, k=2)) for _ in range(200)]
    actual = collect_sorted_rows(
        _run_url_filter(spark, [(*page, None) for page in pages], redirects),
        "page_id",
        "verdict",
        "blocked_by",
    )
    assert_same_rows(actual, union_find_verdicts(pages, redirects))


def test_empty_input_returns_no_verdicts(spark):
    assert _run_url_filter(spark, [], rules=[]).count() == 0


def test_sample_verdicts_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, sample_dir), queries_sql.URL_VERDICTS, sample_dir
    )
