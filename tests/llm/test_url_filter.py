"""Test the digest index against brute-force matching of every rule on every URL. All hosts are synthetic."""

import random

import pytest
from pyspark.errors import PySparkException

from clickmill.llm import url_filter
from clickmill.llm.queries import URL_RULES
from tests.llm.corpus import assert_preserves_extra_columns, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, collect_tuples


def make_rule_index(spark, rules, **options):
    return url_filter.build_index(
        spark.createDataFrame(rules, "host string, path string, verdict string"),
        **options,
    )


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/en/" + "x" * 200_000
    expected = [
        (
            "https://WWW.Example.COM/en/a?b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("://net/fr/x://com/", "net", "/fr/x://com/", "net/fr/", "block"),
        ("http://É.NET/es/é", "É.net", "/es/é", "net/es/", "block"),
        ("http://a.net/ééé", "a.net", "/ééé", None, "allow"),
        ("http://planet/es/", "planet", "/es/", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    urls_df = with_conflicting_columns(
        make_urls_df(spark, [row[0] for row in expected]), "HOST", "rule", "verdict"
    )
    classified_df = url_filter.classify_urls(urls_df, make_rule_index(spark, URL_RULES))
    assert "Exchange" not in get_physical_plan(classified_df)
    assert_same_rows(
        collect_tuples(classified_df, "url", "host", "path", "rule", "verdict"),
        expected,
    )
    assert_preserves_extra_columns(classified_df)


@pytest.mark.parametrize("digest_bits", [64, 3])
def test_digest_collisions_and_sharding_do_not_change_verdicts(spark, digest_bits):
    rng = random.Random(digest_bits)

    def generate_host_and_path():
        labels = rng.choices(["a", "b", "cc"], k=rng.randint(1, 4))
        segments = rng.choices(["/", "/x", "/é"], k=2)
        return ".".join(labels), "".join(segments[: rng.randint(0, 2)])

    rules = [
        (*generate_host_and_path(), rng.choice(url_filter.VERDICTS)) for _ in range(60)
    ]
    expected = []
    for host, path in (generate_host_and_path() for _ in range(400)):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best = max(
            matches,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        expected.append(
            (
                f"http://{host}{path}",
                *((best[0] + best[1], best[2]) if best else (None, "block")),
            )
        )
    index = make_rule_index(spark, rules, rules_per_shard=20, digest_bits=digest_bits)
    classified_df = url_filter.classify_urls(
        make_urls_df(spark, [row[0] for row in expected]), index, default="block"
    )
    assert len(index.shards) == 3
    assert_same_rows(collect_tuples(classified_df, "url", "rule", "verdict"), expected)


def test_rules_with_nulls_and_conflicts(spark):
    rules = [
        ("A.org", None, "allow"),
        ("a.org", "", "block"),
        (None, "/", "block"),
        ("b.org", "/", None),
    ]
    classified_df = url_filter.classify_urls(
        make_urls_df(spark, ["x://a.org", "x://b.org/"]), make_rule_index(spark, rules)
    )
    assert collect_tuples(classified_df, "rule", "verdict") == [
        ("a.org", "block"),
        (None, "allow"),
    ]


def test_empty_rules_and_empty_input(spark):
    index = make_rule_index(spark, [])
    assert collect_tuples(
        url_filter.classify_urls(make_urls_df(spark, ["x://a/"]), index), "verdict"
    ) == [("allow",)]
    assert url_filter.classify_urls(make_urls_df(spark, []), index).isEmpty()


@pytest.mark.parametrize(
    "rule",
    [("a.org/x", "/", "block"), ("a.org", "x", "block"), ("a.org", "/", "maybe")],
)
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(PySparkException, match="host name|slash|allow or block"):
        make_rule_index(spark, [rule])
