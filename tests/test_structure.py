"""Hubs, surroundings, triangles and cores against plain-Python models."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import brute_force
from linkrank.operators import farms
from test_link_jobs import crawl_of


def hub_graph():
    """A made-up graph with a hub that all pages link to, a dense group and a chain."""
    pick = random.Random(12)
    names = [f"http://{n:02d}" for n in range(50)]
    pages = {u: [names[0], "http://gone", u] for u in names}
    for a, b in combinations(names[5:12], 2):
        pages[a] += [b, b]
    for a, b in zip(names[20:40], names[21:41]):
        pages[a].append(b)
    for _ in range(60):
        pages[pick.choice(names)].append(pick.choice(names))
    return {**pages, "http://alone": [], "ftp://x": names}


@pytest.fixture(scope="module", params=["odd", "hub"])
def crawl(request, spark, data_dir):
    """A table folder and its ranked pages with their links."""
    if request.param == "hub":
        pages = hub_graph()
        folder = crawl_of(spark, pages.items())
    else:
        folder = f"{data_dir}/odd"
        pages, _ = brute_force.ingest(map(tuple, spark.read.parquet(
            f"{folder}/crawl_records.parquet").select("url", "json").collect()))
    return folder, {u: links for u, links in pages.items() if u.startswith("http")}


def neighbours(pages):
    near = {u: set() for u in pages}
    for u, links in pages.items():
        for t in links:
            if t in pages and t != u:
                near[u].add(t)
                near[t].add(u)
    return near


def rows(frame, *names):
    return {r["url"]: tuple(r[n] for n in names) for r in frame.collect()}


def distances(pages):
    """How many pages lead to each page, by their distance."""
    sources = {u: set() for u in pages}
    for u, found in pages.items():
        for t in found:
            if t in pages and t != u:
                sources[t].add(u)
    near = {}
    for u in pages:
        seen, edge, near[u] = {u}, {u}, []
        while edge := {s for t in edge for s in sources[t]} - seen:
            seen |= edge
            near[u].append(len(edge))
    return near


def check_closeness(found, pages, clicks):
    errors = []
    assert set(found) == set(pages)
    for u, sizes in distances(pages).items():
        want = (sum(n / d for d, n in enumerate(sizes, 1)), sum(sizes[:clicks]))
        if not sizes:
            assert found[u] == (0, 0)
        errors += [abs(a - b) / b for a, b in zip(found[u], want) if b]
    assert max(errors) < 0.15 and sum(errors) / len(errors) < 0.05


def mirrored_graph():
    """Made-up farms: nearly equal link lists, chains of them, equal ones and close misses."""
    pick = random.Random(8)
    menu = [f"http://menu/{n}" for n in range(40)]
    pages = {f"http://farm/{n:02d}": menu + [f"own{n}-{i}" for i in range(n % 6)] for n in range(60)}
    for n in range(12):
        pages[f"http://chain/{n:02d}"] = [f"c{i}" for i in range(n, n + 10)]
    for n in range(80):
        pages[f"http://mixed/{n:02d}"] = pick.sample(menu[:9], pick.randint(1, 6)) * 2
        pages[f"http://few/{n:02d}"] = ["http://menu/0"] + [f"f{pick.randrange(6)}" for _ in range(n % 5)]
    return {**pages, "http://none": [], "http://nothing": [], "ftp://farm": menu}


def test_sets_that_share_little_are_dropped_where_they_meet(spark):
    """Made-up pages: any two of 0 to 20 share one rare target and no other, 30 and 31 all but one."""
    owned = [(u, 100 * a + b) for a, b in combinations(range(21), 2) for u in (a, b)]
    owned += [(u, 9000 + t) for u in (30, 31) for t in range(19)] + [(30, 9100), (31, 9101)]
    links, share = spark.createDataFrame(owned, "url LONG, target LONG"), Fraction("0.8")
    sets = links.join(farms.page_sets(links).drop("a", "b"), "url")
    met = farms.meeting_places(sets, share).withColumn("group", F.col("url"))
    pairs = farms.pairs_to_compare(met, F.lit(True), share).select("url1", "url2").collect()
    assert {frozenset(pair) for pair in pairs} == {frozenset((30, 31))}


@pytest.fixture
def ring(spark):
    """Made-up neighbours: 150 pages in a dense ring, and a tail of 12 that falls page by page."""
    ends = {(a, (a + b) % 150) for a in range(150) for b in (1, 2, 3)} | {(n, n + 1) for n in range(149, 161)}
    pairs = spark.createDataFrame(sorted(ends | {(b, a) for a, b in ends}), "url LONG, other LONG")
    return spark.range(162).select(F.col("id").alias("url"), F.col("id").cast("string").alias("name")), pairs
