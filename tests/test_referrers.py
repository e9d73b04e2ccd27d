"""Tests for search engine matching and registered domain extraction."""

import random

import pytest
from pyspark.sql import functions as F

from keytrail import schema
from keytrail.operators.domains import SuffixRules
from keytrail.operators.engines import DEFAULT_ENGINES, ReferrerParser, SearchEngines
from keytrail.sources.suffix_list import read_suffix_list
from keytrail.sources.tables import Tables
from tests import samples

DOMAINS = {
    "www.Seek.EXAMPLE": "Seek.EXAMPLE",
    "a.b.co.test": "b.co.test",
    "co.test": "",
    "isle.test": "isle.test",
    "north.isle.test": "",
    "x.y.north.isle.test": "y.north.isle.test",
    "port.isle.test": "port.isle.test",
    "x.port.isle.test": "port.isle.test",
    "w.x.a.any.deep.test": "x.a.any.deep.test",
    "x.b.any.deep.test": "deep.test",
    "w.x.BÜROW.test": "x.BÜROW.test",
    "w.x.it's\\${odd}.test": "x.it's\\${odd}.test",
    "192.0.2.1": "",
    "localhost": "",
    "": "",
    None: None,
}


@pytest.mark.parametrize("max_inline", [100, 2], ids=["inline", "joined"])
def test_registered_domains(spark, max_inline):
    rules = [
        (rule, False)
        for rule in (*samples.PUBLIC_SUFFIXES, "CO.test", "it's\\${odd}.test")
    ]
    rules.append(("seek.example", True))
    suffixes = SuffixRules(
        spark.createDataFrame(rules, schema.SUFFIX_RULES), max_inline
    )
    hosts_df = spark.createDataFrame([(host,) for host in DOMAINS], "host string")
    actual = suffixes.with_domain(hosts_df, F.col("host"), "domain").collect()
    assert dict(actual) == DOMAINS and len(actual) == len(DOMAINS)


@pytest.mark.parametrize("max_inline", [100, 2], ids=["inline", "joined"])
def test_registered_domains_match_brute_force(spark, max_inline):
    rng = random.Random(0)
    rules = {
        rng.choice(("", "", "", "!"))
        + ".".join(rng.choices("abc*", k=rng.randint(1, 3)))
        for _ in range(14)
    }
    hosts = {
        ".".join(rng.choices((*"abcdAB*", "!a"), k=rng.randint(1, 5)))
        for _ in range(2000)
    }

    def matches(rule, labels):
        pattern = rule.removeprefix("!").split(".")
        pairs = zip(reversed(pattern), reversed(labels), strict=False)
        return len(pattern) <= len(labels) and all(
            rule_label in ("*", label.lower()) for rule_label, label in pairs
        )

    def get_registered_domain(labels):
        matched_rules = [
            (rule.startswith("!"), rule.count(".") + 1)
            for rule in rules
            if matches(rule, labels)
        ]
        is_exception, length = max(matched_rules, default=(False, len(labels)))
        length += not is_exception
        return ".".join(labels[-length:]) if length <= len(labels) else ""

    suffixes = SuffixRules(
        spark.createDataFrame([(rule, False) for rule in rules], schema.SUFFIX_RULES),
        max_inline,
    )
    hosts_df = spark.createDataFrame([(host,) for host in hosts], "host string")
    actual = dict(suffixes.with_domain(hosts_df, F.col("host"), "domain").collect())
    assert actual == {host: get_registered_domain(host.split(".")) for host in hosts}


def test_domain_is_empty_without_suffix_rules(spark):
    suffixes = SuffixRules(spark.createDataFrame([], schema.SUFFIX_RULES))
    assert (
        suffixes.with_domain(spark.range(1), F.lit("a.test"), "domain").first().domain
        == ""
    )


def test_engine_match_is_unanchored_and_case_sensitive(spark):
    cases = {
        "http://notseek.example": True,
        "a/seek-example": True,
        "SEEK.EXAMPLE": False,
        "seek\nexample": False,
    }
    cases |= {"c++.test": True, "cc.test": False, "": False, None: None}
    df = spark.createDataFrame([(referrer,) for referrer in cases], "referrer string")
    engines = SearchEngines({"seek.example": "q", "c++.test": "q"})
    assert dict(df.select("referrer", engines.matches("referrer")).collect()) == cases
    assert df.filter(SearchEngines({}).matches("referrer")).isEmpty()


def test_default_engines_with_public_suffix_list(spark):
    # The search engines are real, but the URLs are synthetic.
    cases = {
        "http://www.google.com/search?hl=en&q=Garden+Hose&oq=": (
            "google.com",
            "garden hose",
        ),
        "http://search.yahoo.com/search?q=no&p=rake": ("yahoo.com", "rake"),
        "http://www.bing.com/#q=spade": ("bing.com", "<error>"),
        "https://www.google.com.au/?q=a&q=b": ("google.com.au", "b"),
        "http://tw.yahoo.com.tw/?p=rake": ("yahoo.com.tw", "<error>"),
        "http://me.blogspot.com/google.com?q=x": ("blogspot.com", "x"),
        "http://google.com.xn--p1ai/?q=x": ("com.xn--p1ai", "x"),
    }
    parser = ReferrerParser(DEFAULT_ENGINES, SuffixRules(read_suffix_list(spark)))
    searches_df = parser.searches(
        spark.createDataFrame([(url,) for url in cases], "referrer string")
    )
    assert {url: tuple(parsed) for url, *parsed in searches_df.collect()} == cases


@pytest.fixture
def turkish(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    yield
    locale.setDefault(original_locale)


def test_lowercasing_is_locale_independent(spark, turkish):
    rules = SuffixRules(
        spark.createDataFrame([("île.fi", False), ("ÉIRE", False)], schema.SUFFIX_RULES)
    )
    urls = [("//seek.ÎLE.FI/?q=IRIS+%C3%89",), ("//seek.éire/?q=%C4%B0",)]
    df = ReferrerParser({}, rules).with_keyword(
        spark.createDataFrame(urls, "referrer string")
    )
    assert [row[1:] for row in df.collect()] == [
        ("seek.ÎLE.FI", "iris é"),
        ("seek.éire", "i̇"),
    ]


def test_matches_against_large_engine_list(spark, tmp_path):
    engines = [(f"engine{i}.example", f"p{i % 3}") for i in range(1500)]
    spark.createDataFrame(engines, schema.SEARCH_ENGINES).write.parquet(
        f"{tmp_path}/search_engines.parquet"
    )
    df = spark.createDataFrame(
        [("//engine1499.example",), ("//engine1500.example",)], "referrer string"
    )
    assert [
        row[0]
        for row in df.select(
            Tables(spark, str(tmp_path)).engines.matches("referrer")
        ).collect()
    ] == [1, 0]
