"""All pages and addresses here are made up for the tests."""

import random
import re
from urllib.parse import urljoin

from pyspark.sql import functions as F

from formsift.llm.queries import URL_RULES, url_verdicts
from formsift.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from formsift.llm.urls import normalize_address, resolve_link
from formsift.sources.tables import create_small_table
from tests.comparing import collect_sorted_rows, read_input_rows
from tests.llm.corpora import sort_rows


def pages(spark, rows):
    df = create_small_table(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(3)
    return df.selectExpr(
        "*",
        *(
            f"1 AS {name}"
            for name in ("host", "node", "component", "rule", "links", "own")
        ),
    )


def reference_url_verdict(url, rules=URL_RULES):
    without_scheme = url.split("://", 1)[1] if url and "://" in url else ""
    host, slash, path = re.split("[?#]", without_scheme)[0].partition("/")
    host, path = re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + path
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return host, path, rule and rule.host + rule.path, rule.verdict if rule else ALLOW


def make_canonical_link_html(link):
    return f'<head><LINK href="{link}" Rel=canonical></head>'


def test_longest_matching_rule_takes_precedence(spark):
    urls = [
        None,
        "",
        "example.org/es/1",
        "://",
        "HTTP://WWW.Example.ORG/es/1?a=/b#c",
        "http://example.org/ES/1",
        "http://example.org/en/10",
        "http://example.org/en/2",
        "http://notexample.org/es/",
        "http://example.org",
        "http://example.org?x=/es/",
        "http://com/de/",
        "http://telecom/de/",
        "http://É.com/fr/\n",
        "http://a.net/go?to=http://example.org/es/",
    ]
    rows = [
        (page_id, url, None)
        for page_id, url in [*enumerate(urls), (None, urls[4]), (4, urls[4])]
    ]
    actual_df = filter_urls(pages(spark, rows), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert collect_sorted_rows(actual_df) == sort_rows(
        (page_id, *reference_url_verdict(url)) for page_id, url, _ in rows
    )


def test_resolve_link_matches_urljoin(spark):
    links = [
        "x",
        "./x?y=1#z",
        "../../../x",
        "..",
        "/a/./b/../c",
        "?q",
        "//other.test/x",
        "https://other.test/",
    ]
    df = create_small_table(
        spark, enumerate([*links, "#top", "mailto:a@b.test"]), "place int, link string"
    )
    actual = collect_sorted_rows(
        df.select("place", resolve_link(F.lit("host.test/a/b/c?old"), F.col("link")))
    )
    expected = [
        urljoin("https://host.test/a/b/c?old", link)
        .split("#")[0]
        .removeprefix("https://")
        for link in links
    ]
    assert [address for _, address in actual] == [*expected, None, None]


def test_normalize_address(spark):
    expected = {
        "www.a.test/b/?utm_source=x&page=2&gclid=y": "a.test/b?page=2",
        "m.a.test/b/index.html": "a.test/b",
        "m.test/": "m.test/",
    }
    df = create_small_table(spark, zip(expected), "address string")
    assert (
        dict(df.select("address", normalize_address("address")).collect()) == expected
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(
    spark, as_on_a_large_corpus
):
    rules = [
        Rule(BLOCK, "bad.test"),
        Rule(ALLOW, "good.test"),
        Rule(BLOCK, "tie.test"),
        Rule(ALLOW, "tie.test"),
    ]
    verdicts = {
        (
            "http://a.test/1",
            make_canonical_link_html("https://bad.test/never-crawled"),
        ): BLOCK,
        ("http://a.test/2", "<meta http-equiv='Refresh' content='0; URL=1'>"): BLOCK,
        ("https://www.a.test/2/#top", None): BLOCK,
        ("http://short.test/x", ""): BLOCK,
        ("http://good.test/", make_canonical_link_html("http://a.test/1")): ALLOW,
        (
            "http://bad.test/own",
            make_canonical_link_html("http://mirror.test/?a=1&amp;b=2"),
        ): BLOCK,
        ("http://mirror.test/?a=1&b=2", "<p>" * 300_000): BLOCK,
        ("http://user@bad.test:80", None): BLOCK,
        (
            "http://b.test/",
            f"<!-- {make_canonical_link_html('//bad.test/')} --><script>{make_canonical_link_html('//bad.test/')}</script>",
        ): ALLOW,
        (
            "http://c.test/",
            '<link rel="icon" href="http://bad.test/"><a href="http://bad.test/">',
        ): ALLOW,
        ("http://tie.test/", None): ALLOW,
        (None, make_canonical_link_html("http://bad.test/")): ALLOW,
        **{
            (
                f"http://farm.test/{i}",
                make_canonical_link_html("http://short.test/x"),
            ): BLOCK
            for i in range(30)
        },
    }
    redirects = [
        ("http://short.test/x", "http://hop.test/"),
        ("http://hop.test/", "//a.test/2"),
        (None, None),
    ]
    pages_df = pages(spark, [(page_id, *page) for page_id, page in enumerate(verdicts)])
    actual = sorted(
        filter_urls(
            pages_df,
            rules,
            create_small_table(spark, redirects, "url string, target string"),
        ).collect()
    )
    assert [row.verdict for row in actual] == list(verdicts.values())
    assert {(row.rule, row.alias_group, row.blocked_by) for row in actual[-30:]} == {
        (None, "a.test/1", "bad.test/")
    }


def test_large_rule_table_with_random_links_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path(n_labels, path_length):
        return ".".join(rng.choices("abc", k=n_labels)), "/" + "".join(
            rng.choices("xyz", k=path_length)
        )

    rules = [
        Rule(
            rng.choice([ALLOW, BLOCK]),
            *generate_host_and_path(rng.randint(1, 3), rng.randint(2, 3)),
        )
        for _ in range(25)
    ]
    urls = sorted(
        {"http://" + "".join(generate_host_and_path(3, 3)) for _ in range(150)}
    )
    links = {url: rng.choice(urls) for url in rng.sample(urls, 60)}
    blocked = {url for url in urls if reference_url_verdict(url, rules)[3] == BLOCK}
    for _ in urls:
        blocked |= {
            url for link in links.items() if blocked.intersection(link) for url in link
        }
    direct_verdicts = [reference_url_verdict(url, rules) for url in urls]
    expected = [
        (*verdict[:3], BLOCK) if not verdict[2] and url in blocked else verdict
        for url, verdict in zip(urls, direct_verdicts)
    ]

    unmatched_rules_df = spark.range(200_000).selectExpr(
        "'block'", "if(id % 2 = 0, 'a', concat(id, '.b'))", "concat('/x', id)"
    )
    rules_df = create_small_table(
        spark, rules, "verdict string, host string, path string"
    ).union(unmatched_rules_df)
    rows = [
        (page_id, url, make_canonical_link_html(links.get(url, url)))
        for page_id, url in enumerate(urls)
    ]
    pages_df = pages(spark, [*rows, (999, None, None)])
    assert [
        row[1:5] for row in collect_sorted_rows(filter_urls(pages_df, rules_df))
    ] == [*expected, reference_url_verdict(None)] and expected != direct_verdicts


def test_empty_pages_and_rules_return_no_rows(spark):
    assert filter_urls(pages(spark, []), []).collect() == []


def test_url_verdicts_match_reference(spark, small_data):
    expected = sorted(
        (page["page_id"], *reference_url_verdict(page["url"]))
        for page in read_input_rows(small_data, "pages")
    )
    assert [
        row[:5] for row in collect_sorted_rows(url_verdicts(spark, small_data))
    ] == expected
