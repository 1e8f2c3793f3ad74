"""Communities of hosts against a plain Louvain search, one node after the other."""

import random
import re
from collections import Counter, defaultdict

import pytest

import brute_force
from linkrank.plans import link_jobs
from test_link_jobs import crawl_of


def modularity(weights, group):
    total = sum(weights.values())
    inside, strength = 0, Counter()
    for (a, b), n in weights.items():
        inside += n * (group[a] == group[b])
        strength[group[a]] += n
    return inside / total - sum((k / total) ** 2 for k in strength.values())


def louvain(weights):
    """The group of every node; ``weights`` holds each pair both ways round."""
    total, strength, near = sum(weights.values()), Counter(), defaultdict(dict)
    for (a, b), n in weights.items():
        strength[a] += n
        if a != b:
            near[a][b] = n
    group, held, moved = {a: a for a in strength}, Counter(strength), True
    while moved:
        moved = False
        for a in sorted(strength):
            held[group[a]] -= strength[a]
            shared = Counter({group[a]: 0})
            for b, n in near[a].items():
                shared[group[b]] += n
            gain = {g: n - strength[a] * held[g] / total for g, n in shared.items()}
            best = max(gain, key=gain.get)
            if gain[best] > gain[group[a]] + 1e-9:
                group[a], moved = best, True
            held[group[a]] += strength[a]
    if all(a == g for a, g in group.items()) or len(set(group.values())) == len(group):
        return group
    merged = Counter()
    for (a, b), n in weights.items():
        merged[group[a], group[b]] += n
    above = louvain(merged)
    return {a: above[g] for a, g in group.items()}


def host(url):
    found = re.match("https?://([^/?#]*)", url, re.I)
    return re.sub("[A-Z]+", lambda m: m[0].lower(), found[1]) if found else ""


def planted():
    """A made-up web of 12 groups of 10 hosts, each page linking mostly within its group."""
    pick = random.Random(3)
    for n in range(120):
        inside = [f"http://h{n // 10 * 10 + pick.randrange(10):03d}/" for _ in range(6)]
        yield f"http://h{n:03d}/", [*inside, f"http://h{pick.randrange(120):03d}/x", "http://gone/"]
    yield "http://alone/", ["http://alone/x"]


def scattered():
    """A made-up web of 600 hosts linked at random, a few of them linked to very often."""
    pick = random.Random(6)
    for n in range(600):
        yield f"http://h{n:03d}/", [f"http://h{int(600 * pick.random() ** 2):03d}/" for _ in range(3)]


@pytest.mark.parametrize("source", [planted, scattered, "odd"])
def test_communities_of_hosts(spark, data_dir, source):
    if callable(source):
        pages = dict(source())
        folder = crawl_of(spark, pages.items())
    else:
        folder = f"{data_dir}/{source}"
        pages, _ = brute_force.ingest(map(tuple, spark.read.parquet(
            f"{folder}/crawl_records.parquet").select("url", "json").collect()))
    pages = {u: links for u, links in pages.items() if u.startswith("http")}
    hosts, weights = {host(u) for u in pages} - {""}, Counter()
    for u, links in pages.items():
        for a, b in ((host(u), host(t)) for t in links):
            if a != b and {a, b} <= hosts:
                weights[a, b] += 1
                weights[b, a] += 1
    found = {r["host"]: (r["community"], r["hosts"]) for r in link_jobs.host_communities(spark, folder).collect()}
    assert set(found) == hosts
    group = {h: c for h, (c, _) in found.items()}
    assert found == {h: (min(same), len(same)) for c in set(group.values())
                     for same in [[h for h in group if group[h] == c]] for h in same}
    best = modularity(weights, louvain(weights))
    assert modularity(weights, group) > best - 0.03
    for start in set(group.values()):  # each community hangs together
        seen, edge = {start}, [start]
        while edge:
            a = edge.pop()
            more = {b for b in hosts if (a, b) in weights and group[b] == start} - seen
            seen |= more
            edge += more
        assert len(seen) == found[start][1]
