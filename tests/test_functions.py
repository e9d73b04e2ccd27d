"""Tests for column expressions, checked against known values and Python's standard library parsers."""

import csv
import io
import random
import re
from urllib.parse import parse_qsl

import pytest
from pyspark.sql import functions as F

from keytrail.functions import (
    events,
    keywords,
    money,
    object_keys,
    products,
    times,
    tsv,
    urls,
)
from keytrail.functions.digests import fingerprint
from keytrail.operators.referrers import explode_params
from keytrail.sinks.objects import path_to_key, key_to_path
from tests.support import assert_same_rows

TEXT = "text"


@pytest.fixture
def check(spark):
    def assert_cases(column, cases, data_type="string"):
        df = spark.createDataFrame([(value,) for value in cases], f"{TEXT} {data_type}")
        assert dict(df.select(TEXT, column).collect()) == cases

    return assert_cases


def test_is_purchase_matches_entire_event_list(check):
    matching = ("1", " 1", "1\n", "01", "+1", "1.", "1.0", "1.9")
    non_matching = (
        None,
        "",
        "12",
        "11",
        "-1",
        "1e0",
        "1,",
        "1,204",
        "0.1",
        "١",
        "1\u00a0",
    )
    check(
        events.is_purchase(TEXT),
        dict.fromkeys(matching, True) | dict.fromkeys(non_matching, False),
    )


def test_finds_event_code_in_multi_event_list(check):
    check(
        events.has_purchase_event(TEXT),
        {
            "1,204": True,
            "11, 1": True,
            "1,": True,
            "12": False,
            "201,11": False,
            None: False,
        },
    )
    check(
        events.has_event(TEXT, "2"),
        {
            "2": True,
            "210, 2 ": True,
            "12": False,
            "02": False,
            "2\n": False,
            None: False,
        },
    )


def test_timestamp_requires_exactly_ten_digits(check):
    check(
        times.seconds(TEXT),
        {
            "0000000001": 1,
            "1709251200": 1709251200,
            "1709251200\n": None,
            "170925120": None,
        },
    )
    check(
        times.seconds(TEXT),
        dict.fromkeys(
            ("+170925120", " 170925120", "-170925120", "17092512.0", "1709251e03")
        ),
    )


def test_order_value(check):
    cases = {
        "a;b;2;249.99;;": 499.98,
        "a;b;1;290;,a;c;.5;64.": 322.0,
        "a;b; 2 ;1e1,": 20.0,
        "a;b;1;-5": -5.0,
    }
    unparseable = (
        None,
        "",
        "a;b",
        "a;b;;5;",
        "a;b;x;5;",
        "a;b;1;1.5f;",
        "a;b;1;NaN",
        "a;b;1;1e999",
        "a;b;1;\t5",
    )
    check(products.order_value(TEXT), cases | dict.fromkeys(unparseable, 0.0))


def test_empty_products_are_not_malformed(check):
    check(
        products.has_malformed(TEXT),
        {
            None: False,
            "": False,
            "a;b;1;2;,": False,
            "a;b;1;2;, ": True,
            "a;b;1;;": True,
        },
    )


def test_extracts_host(check):
    cases = {
        "http://a@b@WWW.x.test.:80/p@q": "WWW.x.test",
        "//x.test?a/b": "x.test",
        "a+b://[2001:db8::7]:8080": "[2001:db8::7]",
        "http://x.test:port/": "x.test:port",
        "x.test/http://y.test": "",
        " http://x.test": "",
    }
    check(urls.host(TEXT), cases)


def test_host_matches_reference_implementation(check):
    rng = random.Random(0)
    authorities = {
        "".join(rng.choices("a1.:@\n", k=rng.randrange(9))) for _ in range(5000)
    }
    authorities |= {token * 50_000 + "x" for token in (".", ":1", "@", "a.")}
    cases = {
        f"//{text}/@:1": re.sub(r":[0-9]*\Z", "", text.split("@")[-1]).rstrip(".")
        for text in authorities
    }
    check(urls.host(TEXT), cases)


def test_query_string_excludes_fragment(check):
    check(urls.query(TEXT), {"a?b?c#d": "b?c", "a#b?c": "", "a": "", "?a\nb": "a\nb"})
    check(
        urls.raw_param(TEXT, "q"),
        {"a?q=b#&q=c": "b", "a#?q=b": "", "a&q=b": "", "a?x?q=b": "", None: None},
    )


def test_query_params_match_parse_qsl(spark):
    rng = random.Random(0)
    tokens = (
        *"q=&+%a é\n",
        "q=",
        "&q=",
        "%71",
        "a+b=",
        "%2B",
        "%26",
        "%C3",
        "%A9",
        "%e9",
        "%ED%A0%80",
        "%F0%9F",
        "%-1",
    )
    queries = sorted(
        {"".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(3000)}
    )
    df = spark.createDataFrame(
        [(query, f"?{query}") for query in queries], "query string, url string"
    )
    expected = [
        (query, name, value)
        for query in queries
        for name, value in dict(parse_qsl(query)).items()
    ]

    assert_same_rows(explode_params(df, "url").drop("url"), expected)
    for name in ("q", "a b", "é", "+", "%", ""):
        actual_df = df.select(
            "query",
            F.lit(name),
            urls.form_decode(urls.raw_param("url", name)).alias("value"),
        )
        assert_same_rows(
            actual_df.filter("value != ''"), [row for row in expected if row[1] == name]
        )


def test_keywords_are_lowercased_and_trimmed(check):
    check(
        keywords.normalize_keyword(TEXT),
        {
            "\u00a0\tSun  HAT\u3000\n": "sun  hat",
            "ΟΔΟΣ İ": "ΟΔΟΣ İ".lower(),
            " \u2003": "",
        },
    )


def test_long_strings_are_parsed_without_truncation(check):
    padding = "x=y&" * 50_000
    check(
        urls.raw_param(TEXT, "q"),
        {f"?q=first&{padding}": "first", f"?{padding}q=last": "last"},
    )
    check(
        F.length(tsv.value(tsv.fields(F.col(TEXT))[0])),
        {'"' + 'a""\t' * 50_000 + '"\tb': 150_000},
    )


def test_cents_round_half_up_despite_float_error(check):
    check(
        money.cents(F.col(TEXT)),
        {1.005: 101.0, 12.494999999999997: 1250.0, 12.4949: 1249.0, -0.005: -1.0},
        "double",
    )


def test_splits_tsv_line_into_fields(check):
    cases = {
        'a\t\t""\t"b\t""c"""\t': ["a", None, None, 'b\t"c"', None],
        'x 10"\t \\t': ['x 10"', " \\t"],
    }
    check(F.transform(tsv.fields(F.col(TEXT)), tsv.value), cases)


def test_parses_fields_written_by_csv_module(check):
    rng = random.Random(0)
    cases = {}
    for _ in range(3000):
        values = [
            "".join(rng.choices('a"\t ', k=rng.randrange(4)))
            for _ in range(rng.randint(1, 4))
        ]
        buffer = io.StringIO()
        quoting = rng.choice((csv.QUOTE_ALL, csv.QUOTE_MINIMAL))
        csv.writer(buffer, delimiter="\t", quoting=quoting).writerow(values)
        cases[buffer.getvalue().removesuffix("\r\n")] = [
            value or None for value in values
        ]
    check(F.transform(tsv.fields(F.col(TEXT)), tsv.value), cases)


def test_staged_key(check):
    check(
        object_keys.staged_key(F.col(TEXT)),
        {"input/a/my file+é🎁½.tsv": "staging/my_file_é_½.tsv"},
    )


def test_object_keys_round_trip_through_safe_paths(spark):
    rng = random.Random(0)
    tokens = (*"/._~!$@*:%+ \n\\", "..", ".tsv", "input/", "長" * 30, "x" * 67)
    keys = {"".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(3000)}
    df = spark.createDataFrame([(key,) for key in keys], "key string").withColumn(
        "path", key_to_path(F.col("key"))
    )
    rows = df.withColumn("again", path_to_key(F.col("path"))).collect()

    parent_dirs = {
        path[:end]
        for _, path, _ in rows
        for end, char in enumerate(path)
        if char == "/"
    }
    for key, path, decoded_key in rows:
        assert decoded_key == key and path not in parent_dirs
        assert all(
            0 < len(name) < 240 and name[0] not in "._" for name in path.split("/")
        )
        assert (path.startswith("input/"), path.endswith(".tsv")) == (
            key.startswith("input/"),
            key.endswith(".tsv"),
        )


def test_fingerprint_preserves_field_boundaries(spark):
    values = (None, "", ":", "1", "1:", "-1", "0:")
    df = spark.createDataFrame(
        [(a, b) for a in values for b in values], "a string, b string"
    )
    assert (
        df.select(fingerprint(F.col("a"), F.col("b"))).distinct().count()
        == len(values) ** 2
    )
