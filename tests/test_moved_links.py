"""Steps over all links of a crawl read each link once and move only those they need."""

import pytest

from linkrank.operators.graph import LinkGraph, numbered_edges
from linkrank.plans import link_jobs


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def table(spark):
    """A made-up page with one link to itself and two that lead to no ranked page."""
    return spark.createDataFrame(
        [("http://a/", None, 1, 4), ("http://a/", "http://a/", 2, None), ("http://a/", "/b", 1, None),
         ("http://a/", "http://B:80/c", 1, None)], "src STRING, dst STRING, n LONG, n_links INT")


def test_links_to_no_ranked_page_are_dropped_before_they_move(spark, table):
    pages = spark.createDataFrame([(7, "http://a/", 4)], "id LONG, url STRING, n_links INT")
    edges = numbered_edges(pages, LinkGraph(table).counts)
    assert [tuple(r) for r in edges.collect()] == [(7, 7, 2, 4)]
    assert "StartsWith(dst" in optimized(edges)


def test_hosts_of_a_link_are_found_once(table):
    links = link_jobs._host_links(LinkGraph(table))
    assert sorted(map(tuple, links.collect())) == [("a", "a", 2), ("a", "b:80", 1)]
    assert optimized(links.where("src <> dst")).count("regexp_extract(dst") == 1
