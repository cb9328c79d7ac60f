"""Test URL filtering with hand-written cases and against a brute-force reference."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import col

from daymart.llm.url_filter import build_url_index, classify_urls
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower

RULES_SCHEMA = "host string, path string, verdict string"


def apply_url_rules(spark, urls, rules, **options):
    pages_df = make_df(spark, "url string", [(url,) for url in urls])
    return classify_urls(
        pages_df, build_url_index(make_df(spark, RULES_SCHEMA, rules), **options)
    )


def brute_force_url_verdict(url: str | None, rules: list[tuple]) -> tuple:
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (url, host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:])


def test_applies_longest_matching_rule_for_host_or_parent_domain(spark):
    rules = [
        ("org", "/", "allow"),
        ("Example.org", "/es/", "block"),
        ("bad.test", None, "block"),
    ]
    invalid_rules = [(None, "/", "block"), ("", "/", "block"), ("org", "es", "block")]
    invalid_rules += [("org", "/e", None)]
    expected = [
        (
            "HTTP://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?next=http://bad.test/", "example.org", "", None, "allow"),
        ("ftp://É.bad.test#/", "É.bad.test", "", "bad.test", "block"),
        ("bad.test/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    assert_same_rows(
        apply_url_rules(spark, [row[0] for row in expected], rules + invalid_rules),
        expected,
    )


@pytest.mark.parametrize("options", [{}, {"digest_bits": 2, "rules_per_file": 10}])
def test_verdicts_match_brute_force_despite_hash_collisions(spark, options):
    rng = random.Random(7)

    def random_host() -> str:
        return ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))

    def random_path() -> str:
        return "".join(["/", *rng.choices("/xü", k=4)][: rng.randint(0, 5)])

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(80)
    ]
    rules += [(domain, prefix, "allow") for domain, prefix, _ in rules[:20]]
    urls = [f"https://{random_host()}{random_path()}" for _ in range(800)]
    urls += [*EDGE_CASE_TEXTS, "://", f"http://{'a.' * 50_000}b/{'x' * 100_000}"]
    result_df = apply_url_rules(spark, urls, rules, **options)
    assert_same_rows(result_df, [brute_force_url_verdict(url, rules) for url in urls])


def test_empty_rules_use_default_verdict_and_empty_input_returns_no_rows(spark):
    pages_df = make_df(
        spark, "rule string, host string, keys int", [("x", "http://a.test/b", 1)]
    )
    result_df = classify_urls(
        pages_df,
        build_url_index(make_df(spark, RULES_SCHEMA, [])),
        "host",
        default="block",
    )
    assert collect_sorted_rows(result_df) == [(None, "a.test", 1, "/b", "block")]
    assert apply_url_rules(spark, [], [("org", "/", "block")]).collect() == []


def test_classification_evaluates_udf_once_without_shuffle(spark, capsys):
    result_df = apply_url_rules(spark, ["http://a.org/"], [("org", "/", "block")])
    result_df.filter(col("url").isNotNull()).explain()
    plan = capsys.readouterr().out
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)
