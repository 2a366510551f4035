"""Tests for URL rules and trust propagation. All hosts and pages are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import jobs
from millrace.llm.url_filter import (
    PropagationConfig,
    classify_pages,
    propagate_reputation,
)
from tests.llm.support import load_column_by_id
from tests.support import assert_rows_equal, get_executed_plan

PAGES_SCHEMA = "url string, html string"
RULES_SCHEMA = "host string, path string, verdict string"


def by_rules(url: str | None, rules=jobs.URL_RULES) -> tuple:
    """Return the host, path, longest matching rule and verdict (the last two None if unmatched)."""
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]+", lambda match: match[0].lower(), host)
    matching_rules = [
        (domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def test_propagation_solves_pagerank_equations(table):
    rng = random.Random(0)
    links = [(rng.randrange(12), rng.randrange(14)) for _ in range(40)]
    seeds = {"h0": (1.0, 0.0), "h1": (0.5, 0.25), "h13": (0.0, 1.0)}
    result_df = propagate_reputation(
        table(
            "source string, target string",
            *[(f"h{src}", f"h{dst}") for src, dst in links * 2],
        ),
        table(
            "host string, trust double, distrust double",
            *[(h, *w) for h, w in seeds.items()],
        ),
        PropagationConfig(damping=0.3, tolerance=1e-5),
    )
    ranks = np.zeros((14, 2))
    for host, *scores in result_df.collect():
        ranks[int(host[1:])] = scores

    adjacency = np.zeros((14, 14))
    for src, dst in links:
        adjacency[src, dst] = src != dst
    for score_index, transitions in enumerate([adjacency, adjacency.T]):
        transitions = transitions / np.maximum(
            transitions.sum(axis=1, keepdims=True), 1
        )
        seed_vector = [seeds.get(f"h{n}", (0, 0))[score_index] for n in range(14)]
        expected = 0.7 * np.linalg.solve(np.eye(14) - 0.3 * transitions.T, seed_vector)
        assert ranks[:, score_index] == pytest.approx(expected, abs=1e-4)


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trusted(table):
    rules_df = table(
        RULES_SCHEMA,
        ("good.test", None, "allow"),
        ("Bad.test", "/", "block"),
        (None,) * 3,
    )
    html_by_host = {
        "good.test": '<a href="https://friend.test/a">x</a>',
        "friend.test": "<a href=http://bad.test>x</a>",
        "farm.test": "x" * 500_000 + "<A class='c' HREF = '//BAD.test/buy'>x</A>",
        "feeder.test": '<a href="http://farm.test">x</a><a href="/home">x</a>',
        "bad.test": '<a href="http://victim.test/">x</a>',
        "victim.test": 'http://bad.test <img src="//bad.test/i"><a data-href="//bad.test">',
        "alone.test": None,
    }
    pages_df = table(
        PAGES_SCHEMA,
        *[(f"http://{host}/", html) for host, html in html_by_host.items()],
    )
    blocked_df = (
        classify_pages(pages_df, rules_df)
        .where("verdict = 'block'")
        .select("host", "rule")
    )
    assert_rows_equal(
        blocked_df,
        [("bad.test", "bad.test/"), ("farm.test", None), ("feeder.test", None)],
    )


def test_unrelated_seeds_do_not_stop_propagation_early(table):
    links_df = table(
        "source string, target string", ("farm", "bad"), ("feeder", "farm")
    )
    seeds = [("bad", 0.0, 1.0)] + [(f"unrelated{n}", 1.0, 1.0) for n in range(2000)]
    result_df = propagate_reputation(
        links_df, table("host string, trust double, distrust double", *seeds)
    )
    distrust = dict(result_df.select("host", "distrust").collect())
    assert distrust.get("feeder") == pytest.approx(0.15 * 0.85**2)


def test_handles_edge_case_urls_duplicate_rows_and_conflicting_columns(table):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "x://org/",
        "http://org",
        "http://borg/",
    ]
    urls += [
        "HTTP://WWW.Example.ORG/es/1?a#b",
        "http://example.org/ES/",
        "http://É.org/en/1",
    ]
    urls += [
        "http://notexample.org/es/",
        "http://a.example.org/en/12",
        "http://a.com?x=/de/",
    ]
    urls += [
        "http://a.com/de/",
        "http://a.com/de/",
        "http://a.com:80/de/",
        "a?b://c.com/fr/\n://x",
    ]
    urls += ["http://" + "a." * 20_000 + "example.org/es/"]
    conflicting_columns = {
        name: F.lit("x") for name in ("host", "verdict", "page", "rules", "a.b")
    }
    pages_df = table(PAGES_SCHEMA, *[(url, "") for url in urls]).withColumns(
        conflicting_columns
    )
    classified_df = classify_pages(pages_df, table(RULES_SCHEMA, *jobs.URL_RULES))
    assert classified_df.columns[:5] == ["url", "html", "page", "rules", "a.b"]
    rule_verdicts_df = classified_df.withColumn(
        "verdict", F.when(F.col("rule").isNotNull(), F.col("verdict"))
    )
    assert_rows_equal(
        rule_verdicts_df.select("host", "path", "rule", "verdict"), map(by_rules, urls)
    )


def test_prefers_block_rule_on_tie_and_handles_empty_inputs(table):
    rules_df = table(RULES_SCHEMA, ("a.test", "/", "allow"), ("test", "/ab", "block"))
    page_df = table(PAGES_SCHEMA, ("http://a.test/abc", None))
    assert classify_pages(page_df, rules_df).first().rule == "test/ab"
    assert classify_pages(page_df, table(RULES_SCHEMA)).first().verdict == "allow"
    assert classify_pages(table(PAGES_SCHEMA), rules_df).collect() == []


def test_job_applies_rules_without_python_udfs(spark, corpus_dir):
    urls = load_column_by_id(corpus_dir, "pages", "url")
    result_df = jobs.page_verdicts(spark, corpus_dir)
    rows = result_df.collect()
    assert len(rows) == len(urls)
    for row in rows:
        *expected_fields, verdict = by_rules(urls[row.page_id])
        assert [row.host, row.path, row.rule] == expected_fields
        assert row.verdict in ([verdict] if verdict else ["allow", "block"])
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
