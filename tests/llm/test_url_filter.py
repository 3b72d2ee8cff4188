from urllib.parse import urljoin, urlsplit

from pyspark.sql.functions import col

from tests.helpers import assert_same_rows
from tests.llm.corpus import make_df
from trailmart.llm import queries
from trailmart.llm.tables import PAGES, literal_table
from trailmart.llm.url_filter import REDIRECTS, RULES, filter_urls
from trailmart.llm.urls import extract_aliases, normalize_url


def make_canonical_link(target):
    return f'<link rel="canonical" href="{target}">'


def run_url_filter(spark, pages, rules, redirects=()):
    tables = make_df(spark, pages, PAGES.ddl()), make_df(spark, rules, RULES.ddl())
    return filter_urls(*tables, literal_table(spark, REDIRECTS, redirects))


def test_rule_matching_and_edge_cases(spark):
    edge_case_rules = [
        ("TIE.net", None, "block"),
        ("tie.net", "", "allow"),
        (None, "/", "block"),
        ("net", "/", None),
    ]
    cases = [
        (
            "https://A.Example.ORG/en/12?q=/es/",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/2#/es/", "example.org", "/en/2", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?x://y", "example.org", "", None, "allow"),
        ("http://É.com/DE/", "É.com", "/DE/", None, "allow"),
        ("http://x.com:8080/de/", "x.com:8080", "/de/", None, "allow"),
        ("http://tie.net", "tie.net", "", "tie.net", "allow"),
        *[("://com/de/a\nb", "com", "/de/a\nb", "com/de/", "block")] * 2,
        ("x.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    result_df = run_url_filter(
        spark,
        [(None, case[0], None) for case in cases],
        [*queries.URL_RULES, *edge_case_rules],
    )
    assert_same_rows(
        result_df.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases],
    )


def test_block_propagates_to_all_aliases_unless_one_is_allowed(spark, either_size):
    rules = [("spam.test", "/", "block"), ("good.test", "/", "allow")]
    redirects = [
        (f"http://hop.test/{hop}", f"https://www.hop.test/{hop + 1}/")
        for hop in range(12)
    ]
    pages = [
        (
            1,
            "http://a.test/x",
            "<p>filler</p>" * 100_000 + make_canonical_link("//spam.test/offer"),
        ),
        (
            2,
            "http://b.test/",
            "<META content='0; URL=http://a.test/x?utm_source=b' HTTP-EQUIV=Refresh>",
        ),
        (3, "http://hop.test/0", ""),
        (
            4,
            "http://c.test/",
            f"<!-- {make_canonical_link('http://spam.test/offer')} -->",
        ),
        (5, "http://spam.test/mirror", make_canonical_link("http://good.test/story")),
        (6, "http://d.test/", make_canonical_link("http://spam.test/mirror")),
        (7, "http://good.test/story", None),
    ]
    redirects += [
        ("http://hop.test/12", "http://spam.test/end"),
        (None, "http://c.test/"),
    ]
    result_df = run_url_filter(spark, pages, rules, redirects)
    blocked_by_alias = [(page_id, "block", "spam.test/") for page_id in (1, 2, 3)]
    other_verdicts = [
        (4, "allow", None),
        (5, "block", None),
        (6, "allow", "good.test/"),
        (7, "allow", None),
    ]
    assert_same_rows(
        result_df.select("page_id", "verdict", "alias_rule"),
        blocked_by_alias + other_verdicts,
    )


def test_relative_link_resolution_matches_urljoin(spark):
    base_url = "http://site.test/a/b/c?x=1"
    links = [
        "d",
        "./d/",
        "../d",
        "../../../d",
        "/d",
        "?y=2",
        "#top",
        "//other.test",
        "https://other.test/d",
    ]
    cases = [
        (base_url, make_canonical_link(link), urljoin(base_url, link)) for link in links
    ]
    cases_df = make_df(spark, cases, "url string, html string, target string")
    resolved_url = normalize_url(extract_aliases(col("url"), col("html"))[0])
    assert all(
        actual == expected
        for actual, expected in cases_df.select(
            resolved_url, normalize_url(col("target"))
        ).collect()
    )


def test_empty_tables(spark):
    assert run_url_filter(spark, [], list(queries.URL_RULES)).collect() == []
    assert (
        run_url_filter(spark, [(1, "http://x.com/de/", "")], []).first().verdict
        == "allow"
    )


def test_url_verdicts_is_native_and_matches_brute_force(
    spark, sample_dir, assert_native
):
    result_df = queries.url_verdicts(spark, sample_dir)
    assert_native(result_df)
    expected = []
    for page in spark.read.parquet(f"{sample_dir}/pages.parquet").collect():
        url = urlsplit(page.url)
        host_rules = [
            rule
            for rule in queries.URL_RULES
            if f".{url.hostname}".endswith(f".{rule[0]}")
        ]
        matching_rules = [
            (host + path, verdict)
            for host, path, verdict in host_rules
            if url.path.startswith(path)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        expected.append((page.page_id, url.hostname, url.path, *longest_match))
    assert_same_rows(
        result_df.select("page_id", "host", "path", "rule", "verdict"), expected
    )
