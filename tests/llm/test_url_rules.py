"""Tests that URL verdicts match brute-force rule matching regardless of Bloom filter false positives."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from duecard.llm.blocked_bloom import BlockedBloom
from duecard.llm.queries import URL_RULES, url_verdicts
from duecard.llm.url_rules import drop_blocked, apply_url_rules
from tests.llm.support import CONFLICTING_COLUMN_NAMES, assert_query_matches_sql
from tests.support.tables import get_query_plan, collect_tuples

RULES_SCHEMA = "url string, verdict string"

# All URLs are synthetic test data.
LONG_HOST = "a." * 100_000 + "net"
LONG_PATH = "/es/" + "x" * 1_000_000
CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "://": ("", "", None, "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "HTTP://ÉX.Example.COM/en/A?b#c": (
        "Éx.example.com",
        "/en/A",
        "example.com/en/",
        "block",
    ),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "http://a.www.example.com/en/\n1": (
        "a.www.example.com",
        "/en/\n1",
        "www.example.com/en/",
        "allow",
    ),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "http://example.com./en/": ("example.com.", "/en/", None, "allow"),
    "go?to=x://net/fr/http://com/": ("net", "/fr/http://com/", "net/fr/", "block"),
    f"http://{LONG_HOST}{LONG_PATH}": (LONG_HOST, LONG_PATH, "net/es/", "block"),
}


@pytest.fixture
def rules(spark):
    return spark.createDataFrame(list(URL_RULES.items()), RULES_SCHEMA)


def create_pages_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def match_rule_by_brute_force(host, path, rules):
    matches = [
        (
            len(rule_host + rule_path),
            verdict == "block",
            len(rule_host),
            rule_host + rule_path,
            verdict,
        )
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return max(matches)[3:] if matches else (None, "unlisted")


def test_parses_and_classifies_edge_case_urls(spark, rules):
    assert {
        url: tuple(rest)
        for url, *rest in collect_tuples(
            apply_url_rules(create_pages_df(spark, CASES), rules)
        )
    } == CASES


@pytest.mark.parametrize("max_filter_bytes", [64, 1 << 20])
def test_verdicts_match_brute_force(spark, many_partitions, max_filter_bytes):
    rng = Random(5)

    def generate_host_and_path(min_labels):
        host = ".".join(
            rng.choices(["a", "b", "ab", "c", "d", "e"], k=rng.randint(min_labels, 4))
        )
        return host, "".join(["/", *rng.choices("/xy🦌", k=5)])[: rng.randint(0, 6)]

    rule_rows = [
        (*generate_host_and_path(2), rng.choice(["allow", "block"])) for _ in range(500)
    ]
    page_rows = [generate_host_and_path(1) for _ in range(2_000)] + [
        rule_rows[0][:2]
    ] * 1_000
    pages_df = create_pages_df(
        spark, (f"http://{host}{path}" for host, path in page_rows)
    )
    rules_df = spark.createDataFrame(
        [(host + path, verdict) for host, path, verdict in rule_rows], RULES_SCHEMA
    )

    verdicts_df = apply_url_rules(
        pages_df, rules_df, default="unlisted", max_filter_bytes=max_filter_bytes
    )

    expected = Counter(
        (*page, *match_rule_by_brute_force(*page, rule_rows)) for page in page_rows
    )
    assert Counter(collect_tuples(verdicts_df.drop("url"))) == expected
    assert {verdict for *_, verdict in expected} == {"allow", "block", "unlisted"}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloom.sized(20_000, bits_per_key=16, max_bytes=1 << 20)
    probe_df = spark.range(120_000).withColumn(
        "words", bloom.words(spark.range(20_000), F.col("id"))
    )

    matched_keys = [
        key
        for (keys,) in collect_tuples(
            probe_df.select(bloom.passing(probe_df.words, F.array("id")))
        )
        for key in keys
    ]

    assert set(range(20_000)) <= set(matched_keys) and len(matched_keys) < 20_200
    assert (
        BlockedBloom.sized(10**12, bits_per_key=16, max_bytes=1 << 20).blocks == 1 << 14
    )


def test_normalizes_rules_and_ignores_invalid_ones(spark):
    rule_rows = [
        ("HTTPS://A.org/x?q", "block"),
        ("a.org/x", "allow"),
        (None, "block"),
        ("/", "block"),
        ("org", None),
    ]
    pages_df = create_pages_df(spark, ["http://a.org/xy", "http:///", "http://b.org/"])
    verdicts_df = apply_url_rules(
        pages_df, spark.createDataFrame(rule_rows, RULES_SCHEMA)
    )
    assert {
        row.url: row.rule for row in verdicts_df.where("verdict = 'block'").collect()
    } == {"http://a.org/xy": "a.org/x"}


def test_empty_input_returns_no_rows_and_empty_rules_use_default_verdict(spark, rules):
    pages_df = create_pages_df(spark, ["http://net/es/"])
    assert apply_url_rules(pages_df.limit(0), rules).isEmpty()
    assert collect_tuples(
        apply_url_rules(pages_df, rules.limit(0)).select("rule", "verdict")
    ) == [(None, "allow")]


def test_preserves_extra_columns_with_conflicting_names(spark, rules):
    extra_columns = [
        *CONFLICTING_COLUMN_NAMES,
        "possible_hits",
        "filter_words",
        "hits",
        "page",
        "n",
    ]
    pages_df = create_pages_df(spark, ["http://net/es/", "http://org/", "http://org/"])
    pages_df = pages_df.withColumns(
        dict.fromkeys([*extra_columns, "host", "verdict"], F.lit("mine"))
    )

    verdicts_df = apply_url_rules(pages_df, rules)
    allowed_df = drop_blocked(pages_df, rules)

    assert verdicts_df.columns == [*pages_df.columns, "path", "rule"]
    assert Counter(
        (row.verdict, *(row[name] for name in extra_columns))
        for row in verdicts_df.collect()
    ) == {
        ("block", *["mine"] * len(extra_columns)): 1,
        ("allow", *["mine"] * len(extra_columns)): 2,
    }
    assert (
        allowed_df.columns == pages_df.columns
        and collect_tuples(allowed_df) == collect_tuples(pages_df)[1:]
    )


def test_sample_page_verdicts_match_sql(spark, sample_folder):
    assert_query_matches_sql(spark, url_verdicts, sample_folder, "pages")


def test_plan_has_no_python_operators_or_per_row_bloom_filter(spark, sample_folder):
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|filter_words",
        get_query_plan(url_verdicts(spark, sample_folder)),
    )
