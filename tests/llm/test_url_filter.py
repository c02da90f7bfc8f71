import re

from tests.llm.support import collect_sorted_rows, uses_python, with_conflicting_columns
from vitalstrata.llm import queries
from vitalstrata.llm.corpus import URL_RULES
from vitalstrata.llm.url_filter import RULES_SCHEMA, apply_url_rules
from vitalstrata.operators.frames import literal_table

# All URLs in these tests are synthetic.
BLOCKED_URL = "https://a.example.net/es/1"


def run_url_filter(spark, pages, rules=URL_RULES, redirects=()):
    return apply_url_rules(
        with_conflicting_columns(
            literal_table(spark, pages, "page_id bigint, url string, html string")
        ),
        literal_table(spark, rules, RULES_SCHEMA),
        literal_table(spark, redirects, "url string, target string"),
    )


def reference_verdict(url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_rule = max(
        matching_rules, key=lambda rule: len(rule[0] + rule[1]), default=None
    )
    return (
        host,
        path,
        best_rule and best_rule[0] + best_rule[1],
        best_rule[2] if best_rule else "allow",
    )


def make_canonical_html(link: str) -> str:
    return f'<head><link rel="canonical" href="{link}"></head>'


def test_sample_page_verdicts_match_reference(spark, corpus_dir):
    pages = collect_sorted_rows(
        spark.read.parquet(f"{corpus_dir}/pages.parquet"), "page_id", "url"
    )
    verdicts_df = queries.url_verdicts(spark, corpus_dir)
    assert [row[:5] for row in collect_sorted_rows(verdicts_df)] == [
        (page_id, *reference_verdict(url)) for page_id, url in pages
    ]
    assert not uses_python(verdicts_df)


def test_edge_case_url_verdicts_match_reference(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "x://com/",
        "http://example.com",
        "http://example.com?q=/en/",
    ]
    urls += [
        "HTTP://WWW.Example.COM/en/a#b",
        "http://É.example.com/en/",
        "http://notexample.com/en/",
        "a://net/FR/",
    ]
    urls += [
        "http://example.com:8080/en/",
        "http://a.net/es/?u=http://b.com/",
        "http://a.net/fr/" + "x/" * 5000,
    ]
    pages = [(page_id, url, None) for page_id, url in enumerate(urls)]
    pages += [pages[-1], (None, BLOCKED_URL, "")]
    assert [row[:5] for row in collect_sorted_rows(run_url_filter(spark, pages))] == [
        (page_id, *reference_verdict(url)) for page_id, url, _ in pages
    ]


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    pages = [
        (
            1,
            "http://m.example.org/1",
            "<p>filler</p>" * 100_000
            + make_canonical_html(BLOCKED_URL + "/?utm_source=x#top"),
        ),
        (
            2,
            "http://m.example.org/d/2",
            "<META content='0; URL=../1' HTTP-EQUIV=refresh>",
        ),
        (3, "https://M.example.org:443/d/2/", None),
        (4, "http://short.example.org/4", ""),
        (5, "http://www.example.com/en/5", make_canonical_html("//m.example.org/1")),
        (
            6,
            "http://m.example.org/6",
            make_canonical_html("http://www.example.com/en/5"),
        ),
        (
            7,
            "http://m.example.org/7",
            f"<!-- {make_canonical_html(BLOCKED_URL)} --><script>'{make_canonical_html(BLOCKED_URL)}'</script>",
        ),
        (
            8,
            "http://m.example.org/8",
            f'<link rel="stylesheet" href="{BLOCKED_URL}">' + make_canonical_html("/7"),
        ),
        (9, "http://m.example.org/1?page=2", None),
    ]
    hop_a = "http://hop.example.org/a"
    hop_b = "http://hop.example.org/b"
    redirects = [
        (pages[3][1], hop_a),
        (hop_a, "b"),
        (hop_b, hop_a),
        (hop_b, pages[1][1]),
        (hop_a, None),
        (None, hop_a),
    ]
    rows = collect_sorted_rows(
        run_url_filter(spark, pages, redirects=redirects),
        "page_id",
        "verdict",
        "blocked_by",
        "alias_group",
    )
    assert [page_id for page_id, verdict, *_ in rows if verdict == "block"] == [
        1,
        2,
        3,
        4,
        6,
    ]
    assert all(
        (blocked_by or "").startswith(BLOCKED_URL) == (verdict == "block")
        for _, verdict, blocked_by, _ in rows
    )
    assert [row[3] for row in rows] == ["a.example.net/es/1"] * 6 + [
        "m.example.org/7"
    ] * 2 + ["m.example.org/1?page=2"]


def test_allow_rule_wins_ties_and_invalid_rules_are_ignored(spark):
    rules = [
        ("org", "/abc", "allow"),
        ("X.org", "/a", "block"),
        ("x.org", None, "block"),
        ("x.org", "/abc", "maybe"),
    ]
    pages = [(1, "http://x.org/abc", None), (2, "http://x.org/a", None)]
    assert collect_sorted_rows(
        run_url_filter(spark, pages, rules * 2), "rule", "verdict"
    ) == [("org/abc", "allow"), ("x.org/a", "block")]


def test_empty_tables(spark):
    assert run_url_filter(spark, [], []).count() == 0
