"""Test URL rule matching against a brute-force reference that tries every rule on every URL."""

from __future__ import annotations

import random
import re

import pytest

from recordflow.llm import queries
from recordflow.llm.url_filter import apply_url_rules, create_rule_table
from tests.llm.corpus import with_clashing_columns
from tests.support import (
    NO_BROADCAST,
    to_multiset,
    make_df,
    run_sql,
    settings,
    to_tuples,
)

RULES_SCHEMA = "verdict string, host string, path string"
MANY_PARTITIONS = {
    **NO_BROADCAST,
    "spark.sql.shuffle.partitions": "23",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def pages(spark, urls):
    return make_df(spark, "url string", [(url,) for url in urls])


def brute_force_match(url: str, rules) -> tuple:
    host, path = re.match(r".*?://([^/?#]*)([^?#]*)", url).groups()
    matches = [
        (len(rule_host + prefix), len(rule_host), verdict, rule_host + prefix)
        for verdict, rule_host, prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    *_, verdict, rule_name = max(matches, default=("allow", None))
    return url, host, path, rule_name, verdict


def test_parses_and_matches_example_urls(spark):
    long_path = "/en/" + "x" * 200_000
    cases = [
        (
            "HTTP://WWW.Example.COM/en/A?q=/",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
        ),
        (
            "x://a.www.example.com/en/#top",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        ("http://awww.example.com/en/", "awww.example.com", "/en/", "example.com/en/"),
        (f"http://example.com{long_path}", "example.com", long_path, "example.com/en/"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/"),
        ("http://my-example.com/en/", "my-example.com", "/en/", "com/"),
        ("http://example.com?to=http://a.net/es/", "example.com", "", None),
        ("http://net/fr/", "net", "/fr/", "net/fr/"),
        ("http://net/fr/", "net", "/fr/", "net/fr/"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None),
        ("http://com.org/", "com.org", "/", None),
        ("example.com/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    verdicts = {host + path: verdict for verdict, host, path in queries.URL_RULES}
    urls_df = with_clashing_columns(pages(spark, [case[0] for case in cases]))
    result_df = apply_url_rules(urls_df, create_rule_table(spark, queries.URL_RULES))
    assert to_multiset(
        result_df.select("url", "host", "path", "rule", "verdict", "stack")
    ) == to_multiset((*case, verdicts.get(case[3], "allow"), "extra") for case in cases)


@pytest.mark.parametrize("session", [{}, MANY_PARTITIONS])
def test_nested_rules_match_brute_force_across_range_partitions(spark, session):
    rng = random.Random(1)

    def random_host(max_labels: int) -> str:
        return ".".join(
            rng.choices(["a", "ab", "a-b", "b", "é"], k=rng.randint(1, max_labels))
        )

    def random_path() -> str:
        return "".join(rng.choices(["/", "/x", "/y"], k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), random_host(4), random_path())
        for _ in range(150)
    ]
    urls = [f"https://{random_host(5)}{random_path()}" for _ in range(2000)] + [
        "https://b.a/x"
    ] * 1000
    with settings(spark, session):
        result_df = apply_url_rules(
            pages(spark, urls), make_df(spark, RULES_SCHEMA, rules)
        )
        assert to_multiset(result_df) == to_multiset(
            brute_force_match(url, rules) for url in urls
        )


def test_handles_skewed_host_with_many_rules_and_deep_nesting(spark):
    rules = [("block", "wiki.org", f"/page/{n}/") for n in range(0, 60_000, 2)]
    rules += [
        (("allow", "block")[n % 2], "wiki.org", "/" + "a" * n) for n in range(1, 600)
    ]
    flat_cases = {
        f"/page/{n}/x": None if n % 2 else f"wiki.org/page/{n}/" for n in range(60_000)
    }
    nested_cases = {
        f"/{'a' * n}{suffix}": f"wiki.org/{'a' * n}"
        for n in range(1, 600)
        for suffix in "0z🦉"
    }
    urls_df = pages(
        spark, [f"https://en.wiki.org{path}" for path in flat_cases | nested_cases]
    )
    with settings(spark, MANY_PARTITIONS):
        result_df = apply_url_rules(urls_df, make_df(spark, RULES_SCHEMA, rules))
        assert to_multiset(result_df.select("path", "rule")) == to_multiset(
            (flat_cases | nested_cases).items()
        )


def test_handles_incomplete_and_conflicting_rules(spark):
    rules = [(None, "org", "/"), ("block", None, "/"), ("allow", "NET", None)]
    rules += [("allow", "com", "/"), ("block", "com", "/")]
    urls_df = pages(spark, ["a://x.org/", "a://x.net", "a://x.com/"])
    result_df = apply_url_rules(
        urls_df, make_df(spark, RULES_SCHEMA, rules), default="review"
    )
    assert to_multiset(result_df.select("rule", "verdict")) == to_multiset(
        [(None, "review"), ("net", "allow"), ("com/", "block")]
    )


def test_handles_empty_rules_and_empty_input(spark):
    unmatched_df = apply_url_rules(
        pages(spark, ["a://b/c"]), make_df(spark, RULES_SCHEMA, [])
    )
    assert to_tuples(unmatched_df) == [("a://b/c", "b", "/c", None, "allow")]
    assert (
        to_tuples(
            apply_url_rules(
                pages(spark, []), create_rule_table(spark, queries.URL_RULES)
            )
        )
        == []
    )


def test_query_matches_reference_sql(spark, medium_tables):
    expected = run_sql(medium_tables, queries.URL_VERDICTS_SQL)
    result_df = queries.url_verdicts(spark, medium_tables)
    assert result_df.columns == expected.schema.names and to_multiset(
        result_df
    ) == to_multiset(expected)
