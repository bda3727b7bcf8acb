"""Test URL rules on handwritten cases and trust propagation against an exact solution. Hosts are fictitious."""

from __future__ import annotations

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import pages, with_conflicting_columns
from tripmart.llm.queries import URL_RULES
from tripmart.llm.url_filters import filter_urls, propagate_trust
from tripmart.sources.schemas import create_summary_df


def make_rules_df(spark, *rules):
    return create_summary_df(spark, rules, "verdict string, host string, path string")


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.COM/en/1?x=/y#z": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?next=http://b.net/es/": ("example.com", "", None, "allow"),
        "http://net/fr/a\nb": ("net", "/fr/a\nb", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "http://tie.org/": ("tie.org", "/", "tie.org", "block"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        f"x://{'a.' * 100_000}com/": ("a." * 100_000 + "com", "/", "com/", "allow"),
    }
    edge_case_rules = [
        ("allow", "TIE.org", None),
        ("block", "tie.org", ""),
        ("block", None, "/"),
        (None,) * 3,
    ]
    pages_df = with_conflicting_columns(pages(spark, ((url, None) for url in expected)))
    verdicts_df = filter_urls(
        pages_df.union(pages_df),
        make_rules_df(spark, *URL_RULES, *URL_RULES, *edge_case_rules),
    )
    assert [row[1:5] for row in collect_sorted_rows(verdicts_df)] == [
        v for v in expected.values() for _ in range(2)
    ]


def test_hosts_are_penalised_for_outbound_but_not_inbound_links(spark):
    def make_page(host, *targets):
        anchors = "".join(
            f"<A class=x HREF='//{target}/page'>x</a>" for target in targets
        )
        return f"https://{host}/", "filler " * 50_000 + anchors + '<a href="/own">x</a>'

    rows = [
        make_page("good.test", "Reporter.test"),
        make_page("bad.test", "victim.test"),
        make_page("farm.test", "bad.test", "good.test"),
        make_page("feeder.test", "farm.test"),
        make_page("reporter.test", "bad.test"),
        *map(
            make_page, ("victim.test", "alone.test", "cheap-pills.test", "spills.test")
        ),
    ]
    rules_df = make_rules_df(
        spark, ("allow", "good.test", "/"), ("block", "bad.test", "/")
    )
    blocked_df = filter_urls(pages(spark, rows), rules_df).filter("verdict = 'block'")
    assert {row.host[:-5] for row in blocked_df.collect()} == {
        "bad",
        "farm",
        "feeder",
        "cheap-pills",
    }


@pytest.mark.usefixtures("as_if_large")
def test_propagation_solves_personalised_pagerank(spark, rng):
    edges = [(rng.randrange(30), rng.choice([0, rng.randrange(30)])) for _ in range(90)]
    adjacency = np.zeros((30, 30))
    adjacency[tuple(zip(*edges))] = 1
    np.fill_diagonal(adjacency, 0)

    def solve_pagerank(graph, seed):
        transition_matrix = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(
            np.eye(30) - 0.5 * transition_matrix.T, 0.5 * np.eye(30)[seed]
        )

    edge_rows = [(str(a), str(b)) for a, b in edges] + [(None, "1"), ("3", "")]
    seeds = [("3", 1.0, 0.0), ("0", None, 1.0)]
    ranks_df = propagate_trust(
        create_summary_df(spark, edge_rows, "source string, target string"),
        create_summary_df(spark, seeds, "host string, trust double, distrust double"),
        damping=0.5,
    )
    actual = np.zeros((30, 2))
    for host, *scores in ranks_df.collect():
        actual[int(host)] = scores
    assert actual.T == pytest.approx(
        np.array([solve_pagerank(adjacency, 3), solve_pagerank(adjacency.T, 0)]),
        abs=2e-4,
    )


def test_empty_pages_and_rules_return_no_rows(spark):
    assert filter_urls(pages(spark, []), make_rules_df(spark)).isEmpty()
