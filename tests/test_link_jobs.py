"""Anchor texts, link changes, host ranks and regions against plain Python."""

import json
import os
import random
import re
from collections import Counter, defaultdict

import pytest

import brute_force
from linkrank.plans import link_jobs
from linkrank.session import fresh_dir
from linkrank.sources.shards import read_crawl_metadata, read_shard_files

SCHEMA = "url STRING, json STRING, segment_id BIGINT, shard INT"


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def rows(spark, odd):
    return [tuple(r) for r in spark.read.parquet(f"{odd}/crawl_records.parquet")
            .select("url", "json", "segment_id", "shard").collect()]


def crawl_of(spark, pages):
    """A folder with one made-up record for each (url, links)."""
    folder = fresh_dir(spark, "test-crawl")
    spark.createDataFrame([(url, json.dumps({"disposition": "SUCCESS", "content": {
        "type": "html-doc", "links": [{"href": t} for t in links]}}), 1, 0)
        for url, links in pages], SCHEMA).write.parquet(f"{folder}/crawl_records.parquet")
    return folder


def anchors_of(rows):
    uses, pages = Counter(), defaultdict(set)
    for url, text, *_ in rows:
        if not url.startswith("http") or brute_force.classify(text)[0] != "keep":
            continue
        for link in brute_force.load(text)["content"].get("links", []):
            both = [brute_force._trim(brute_force._scalar_text(link.get(k)) or "")
                    for k in ("href", "text")]
            if all(both):
                uses[tuple(both)] += 1
                pages[tuple(both)].add(url)
    return {(*k, n, len(pages[k])) for k, n in uses.items()}


def test_anchor_texts(spark, odd, rows):
    found = link_jobs.anchor_text_index(spark, odd).collect()
    assert len(found) > 0 and set(map(tuple, found)) == anchors_of(rows)


def test_anchor_texts_of_every_kind(spark):
    links = ('{"href":"a","text":1.50},{"href":" a ","text":"1.50 "},{"href":"a","text":true},'
             '{"href":"a","text":null},{"href":"a","text":[1]},{"href":"a","text":{}},'
             '{"href":"a"},{"text":"x"},{"href":" ","text":"x"},{"href":7,"text":"X  y"}')
    text = '{"disposition":"SUCCESS","content":{"type":"html-doc","links":[%s]}}' % links
    folder = fresh_dir(spark, "test-anchors")
    spark.createDataFrame([("http://p", text, 1, 0), ("http://q", text, 1, 0),
                           ("http://q", text, 1, 0), ("ftp://r", text, 1, 0)], SCHEMA) \
        .write.parquet(f"{folder}/crawl_records.parquet")
    assert set(map(tuple, link_jobs.anchor_text_index(spark, folder).collect())) == {
        ("a", "1.50", 6, 2), ("a", "true", 3, 2), ("7", "X  y", 3, 2)}


def test_link_changes(spark, odd, rows):
    start = {r["segment_id"]: (r["started_at"], r["segment_id"]) for r in
             spark.read.parquet(f"{odd}/crawl_segments.parquet").collect()}
    seen = defaultdict(dict)
    for segment in start:
        pages, _ = brute_force.ingest(r[:2] for r in rows if r[2] == segment)
        for url, links in pages.items():
            seen[url][segment] = set(links)
    want = set()
    for url, by_segment in seen.items():
        order = sorted(by_segment, key=start.get)
        for old, new in zip(order, order[1:]):
            want |= {(url, new, old, t, "added") for t in by_segment[new] - by_segment[old]}
            want |= {(url, new, old, t, "removed") for t in by_segment[old] - by_segment[new]}
    found = [tuple(r) for r in link_jobs.page_link_changes(spark, odd).select(
        "url", "segment_id", "previous_segment_id", "target", "change").collect()]
    assert len(found) == len(want) > 0 and set(found) == want


def host(url):
    found = re.match(r"(?:http|https)://([^/?#]+)", url, re.I)
    return found and re.sub("[A-Z]", lambda m: m[0].lower(), found[1])


@pytest.mark.parametrize("made_up", [False, True])
def test_host_ranks(spark, odd, rows, made_up):
    if made_up:
        pages = {"http://A.x/1": ["HTTPS://b.x?q", "http://a.x"], "https://b.x": ["http://a.X#1"],
                 "http://a.x/2": ["mailto:me", "http://gone/"], "http:///none": ["http://a.x/"],
                 "http://c.x:80/": []}
        odd = crawl_of(spark, pages.items())
    else:
        pages, _ = brute_force.ingest(r[:2] for r in rows)
    hosts, count = defaultdict(list), Counter()
    for url, links in pages.items():
        if url.startswith("http") and host(url):
            # The model ranks only names that start with 'http'.
            hosts["http" + host(url)] += ["http" + (host(t) or "/") for t in links]
            count[host(url)] += 1
    ranks = brute_force.pagerank(hosts)
    found = {r["host"]: r for r in link_jobs.rank_hosts(spark, odd).collect()}
    assert set(found) == set(count)
    for name, row in found.items():
        assert row["rank"] == pytest.approx(ranks["http" + name], rel=1e-9)
        assert (row["pages"], row["links"]) == (count[name], len(hosts["http" + name]))


def regions_of(pages):
    """url -> (group_url, group_pages, region), by a search from every page."""
    pages = {u: links for u, links in pages.items() if u.startswith("http")}
    reach = {}
    for url in pages:
        found, todo = {url}, [url]
        while todo:
            new = {t for t in pages[todo.pop()] if t in pages} - found
            found |= new
            todo += new
        reach[url] = found
    group = {u: sorted(v for v in reach[u] if u in reach[v]) for u in pages}
    core = min(group.values(), key=lambda g: (-len(g), g[0]))[0]
    return {u: (group[u][0], len(group[u]), "core" if core in group[u] else
                "in" if core in reach[u] else "out" if u in reach[core] else "apart")
            for u in pages}


@pytest.mark.parametrize("links_per_page", [0, 0.9, 1.3])
def test_regions_of_random_graphs(spark, links_per_page):
    pick = random.Random(7)
    names = [f"http://{n}" for n in range(60)]
    pages = {u: [] for u in names}
    for _ in range(int(60 * links_per_page)):
        pages[pick.choice(names)].append(pick.choice([*names, "http://gone"]))
    found = link_jobs.link_graph_regions(spark, crawl_of(spark, pages.items())).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == regions_of(pages)
    assert len(found) == 60


def test_shard_files_are_read_with_their_segment_and_number(spark):
    crawl = fresh_dir(spark, "test-shards")
    with pytest.raises(FileNotFoundError):
        read_shard_files(spark, crawl)
    want = Counter()
    for segment, shard, pairs in [(5, 0, [("http://é", " {} "), ("", ""), ("", "")]),
                                  (5, 123456, [("a", "\n")]),
                                  (60, 7, [(f"u{n}", "x" * n) for n in range(3000)])]:
        spark.sparkContext.parallelize(pairs, 2).saveAsSequenceFile(
            f"{crawl}/{segment}/metadata-{shard:05d}")
        want.update((*pair, segment, shard) for pair in pairs)
    assert Counter(map(tuple, read_shard_files(spark, crawl).collect())) == want


def test_only_the_chosen_shards_are_opened(spark, scratch):
    for segment, shard in [(5, 0), (5, 1), (5, 2), (6, 0)]:
        spark.sparkContext.parallelize([(f"u{segment}", f"{shard} é"), ("", "\n")], 2) \
            .saveAsSequenceFile(f"{scratch}/{segment}/metadata-{shard:05d}")
    for unreadable in ("5/metadata-00003", "7/metadata-00000"):
        path = os.path.join(scratch, unreadable)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as file:
            file.write("not a sequence file")
    found = read_crawl_metadata(spark, scratch, 5, max_files=2)
    assert Counter(map(tuple, found.collect())) == {("u5", "0 é"): 1, ("u5", "1 é"): 1, ("", "\n"): 2}
    assert read_crawl_metadata(spark, scratch, 6).count() == 2
    with pytest.raises(Exception, match="not a SequenceFile"):
        read_crawl_metadata(spark, scratch, 5).collect()
    with pytest.raises(ValueError):
        read_crawl_metadata(spark, scratch, 5, max_files=0)
    for segment, count in [(5, 5), (8, 1), (8, None)]:
        with pytest.raises(FileNotFoundError):
            read_crawl_metadata(spark, scratch, segment, count)


def whole(doc, name):
    """An integer field of a document, None for anything else."""
    value = doc.get(name)
    if isinstance(value, brute_force._Num) and value.lstrip("-").isdigit() \
            and -2 ** 63 <= int(value) < 2 ** 63:
        return int(value)
    return None


def broken_of(records):
    fetches, links = defaultdict(list), Counter()
    for url, text in records:
        outcome, found = brute_force.classify(text)
        if outcome == "error":
            continue
        doc = brute_force.load(text)
        if whole(doc, "attempt_time") is not None:
            how = brute_force._trim(brute_force._scalar_text(doc.get("disposition")) or "").upper()
            fetches[url].append((whole(doc, "attempt_time"), how, whole(doc, "http_result")))
        if outcome == "keep" and url.startswith("http"):
            links.update((url, t) for t in map(brute_force._trim, found) if t)
    want = {}
    for (src, dst), n in links.items():
        last = max((time for time, *_ in fetches[dst]), default=None)
        ends = [(how, code) for time, how, code in fetches[dst] if time == last]
        if {how for how, _ in ends} & {"FAILURE", "SUCCESS"} == {"FAILURE"}:
            codes = [code for how, code in ends if how == "FAILURE" and code is not None]
            want[src, dst] = (n, last, min(codes, default=None))
    return want


def made_up_fetches():
    """Made-up fetches of pages that link to one another, with odd times and results."""
    times = ["1", "2", "2", "3", "3.0", "4e0", '"9"', "null", "99999999999999999999", "-5"]
    pick = random.Random(4)
    names = [f"http://p{n}" for n in range(60)] + ["ftp://p"]
    for _ in range(400):
        links = json.dumps([{"href": f" {u}"} for u in pick.choices(names, k=4)])
        yield pick.choice(names), (
            f'{{"attempt_time": {pick.choice(times)}, "http_result": {pick.choice(["404", "500", "4.5", "[]"])}, '
            f'"disposition": "{pick.choice(["SUCCESS", " failure", "FAILURE", "moved"])}", '
            f'"content": {{"type": "html-doc", "links": {links}}}}}')


@pytest.mark.parametrize("made_up", [True, False])
def test_broken_links(spark, data_dir, made_up):
    folder = f"{data_dir}/odd"
    if made_up:
        folder = fresh_dir(spark, "test-fetches")
        spark.createDataFrame([(*r, 1, 0) for r in made_up_fetches()], SCHEMA) \
            .write.parquet(f"{folder}/crawl_records.parquet")
    records = spark.read.parquet(f"{folder}/crawl_records.parquet").select("url", "json").collect()
    found = {(r["src"], r["dst"]): tuple(r)[2:] for r in link_jobs.broken_links(spark, folder).collect()}
    assert found == broken_of(map(tuple, records))
    assert found or not made_up
