from itertools import pairwise
from random import Random
from urllib.parse import urljoin

from farelake.llm import url_filters
from farelake.llm.components import connected_components
from farelake.llm.queries import URL_RULES
from farelake.sources.tables import literal_table
from tests.helpers import assert_same_rows, rows
from tests.llm.helpers import (
    assert_extra_columns_preserved,
    find_connected_components,
    with_extra_columns,
)

EXTRA_COLUMNS = ("row", "address", "best", "family", "root")


def run_url_filters(spark, urls, links=(), rules=URL_RULES):
    return url_filters.apply_url_rules(
        with_extra_columns(
            literal_table(spark, [(url,) for url in urls], "url string"),
            *EXTRA_COLUMNS,
            "verdict",
        ),
        literal_table(spark, rules, "host string, path string, action string"),
        literal_table(spark, list(links), "url string, target string"),
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(0)
    edges = [
        *pairwise(rng.sample(range(60), 60)),
        *((500, leaf) for leaf in range(100, 400)),
    ]
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(60)]
    root_by_node = find_connected_components(range(700), edges)
    result = connected_components(
        literal_table(spark, [*edges, (None, 1), (800, 800)], "node int, other int")
    )
    assert_same_rows(
        result, [(node, root) for node, root in root_by_node.items() if node != root]
    )


def test_longest_matching_rule_applies_and_malformed_urls_are_unmatched(spark):
    long_path = "/" + "x/" * 50_000
    expected = [
        (
            "http://A.Example.NET/en/1?x=/#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?to=http://x.org/fr/", "example.net", "", None, "allow"),
        ("http://Ünet/de/", "Ünet", "/de/", None, "allow"),
        ("http://tie.test/a", "tie.test", "/a", "tie.test", "allow"),
        (f"http://net{long_path}", "net", long_path, "net/", "block"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rules = [*URL_RULES, ("tie.test", None, "block"), ("TIE.test", "", "allow")]
    rules += [(None, "/", "block"), ("test", "", None)]
    result = run_url_filters(spark, [row[0] for row in expected], rules=rules)
    assert_same_rows(result.select("url", "host", "path", "rule", "verdict"), expected)
    assert_extra_columns_preserved(result, *EXTRA_COLUMNS)
    assert rows(run_url_filters(spark, [], rules=[])) == []


def test_blocks_propagate_to_transitive_aliases_unless_one_is_explicitly_allowed(
    spark, assert_native
):
    blocked_chain = [
        "http://a.test/",
        "https://hop.test/",
        "http://b.test/#top",
        "http://spam.net/",
    ]
    mixed_chain = ["http://c.test/", "http://example.com/de/", "http://example.org/fr/"]
    links = [
        *pairwise(blocked_chain),
        *pairwise(mixed_chain),
        ("https://B.test/", "http://d.test/"),
        (None, blocked_chain[0]),
    ]
    expected = [
        ("http://a.test/", "block", "net/"),
        ("http://d.test/", "block", "net/"),
        ("http://d.test/other", "allow", None),
        ("http://c.test/", "allow", "org/fr/"),
        ("http://example.com/de/", "block", None),
        (None, "allow", None),
    ]
    result = run_url_filters(spark, [row[0] for row in expected], links)
    assert_same_rows(result.select("url", "verdict", "alias_rule"), expected)
    assert_native(result)


def test_canonical_links_and_meta_refreshes_resolve_against_base_url(spark):
    base_url = "https://site.test/a/b/page?x=1"
    hrefs = [
        "http://other.test/",
        "//other.test/c",
        "/c",
        "c?y=2",
        "../c",
        "../../../c",
        "./",
        "..",
        "?y=2",
    ]
    pages = [(base_url, f"<LINK href='{href}' Rel=canonical>") for href in hrefs]
    pages.append(
        (base_url, '<meta http-equiv="Refresh" content="0; URL=/moved?a=1&amp;b=2">')
    )
    ignored_html = '<!-- <link rel="canonical" href="/x"> --><script><link rel="canonical" href="/y"></script><link href="/z">'
    pages += [(base_url, ignored_html), (base_url, None)]
    result = url_filters.extract_declared_links(
        literal_table(spark, pages, "url string, html string")
    )
    assert_same_rows(
        result,
        [(base_url, urljoin(base_url, href)) for href in [*hrefs, "/moved?a=1&b=2"]],
    )


def test_normalizes_mirror_hosts_index_pages_and_tracking_parameters(spark):
    expected = [
        (
            "http://www.site.test:80/a/index.html?utm_source=x&id=3#top",
            "https://site.test/a?id=3",
        ),
        ("http://m.test", "https://m.test/"),
    ]
    pages_df = literal_table(spark, [row[:1] for row in expected], "url string")
    assert_same_rows(url_filters.derive_normalized_links(pages_df), expected)
