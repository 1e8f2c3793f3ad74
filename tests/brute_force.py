"""Plain-Python model of the crawl jobs, row by row, for comparisons.

It follows the written rules directly (JSON parsed with the standard
library, ranks summed in dictionaries) and shares no code with the package.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict


class _Num(str):
    """A JSON number, kept as its text."""


def _reject_constant(text):
    raise ValueError(f"non-standard constant {text}")


def load(text):
    return json.loads(text, parse_float=_Num, parse_int=_Num,
                      parse_constant=_reject_constant)


def _trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def _scalar_text(v):
    """Text of a string, number or boolean; None marks a wrong kind."""
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return str(v)
    return None


class _Error(Exception):
    pass


def classify(text: str):
    """Return (outcome, hrefs) for one record's JSON text."""
    try:
        doc = load(text)
    except (ValueError, RecursionError):
        return "error", None
    try:
        if not isinstance(doc, dict):
            raise _Error
        if "disposition" not in doc:
            return "drop", None
        disp = _scalar_text(doc["disposition"])
        if disp is None:
            raise _Error
        if _trim(disp).upper() != "SUCCESS":
            return "drop", None
        if "content" not in doc:
            return "drop", None
        content = doc["content"]
        if not isinstance(content, dict):
            raise _Error
        if "type" not in content:
            return "drop", None
        ctype = _scalar_text(content["type"])
        if ctype is None:
            raise _Error
        if _trim(ctype).lower() != "html-doc":
            return "drop", None
        if "links" not in content:
            return "keep", []
        links = content["links"]
        if not isinstance(links, list):
            raise _Error
        hrefs = []
        for link in links:
            if not isinstance(link, dict):
                raise _Error
            if "href" in link:
                h = _scalar_text(link["href"])
                if h is None:
                    raise _Error
                hrefs.append(h)
        return "keep", hrefs
    except _Error:
        return "error", None


def ingest(records):
    """records: iterable of (url, json). Returns (pages, errors).

    pages maps url -> sorted list of cleaned links (repeats kept).
    """
    pages: dict[str, list[str]] = {}
    errors = 0
    for url, text in records:
        outcome, hrefs = classify(text)
        if outcome == "error":
            errors += 1
        if outcome != "keep":
            continue
        links = [t for t in (_trim(h) for h in hrefs) if t != ""]
        pages.setdefault(url, []).extend(links)
    for url in pages:
        pages[url].sort(key=lambda s: s.encode("utf-8"))
    return pages, errors


def pagerank(pages, iterations=5, damping=0.85, divisor=len, start=None):
    """Synchronous damped ranking over url -> links (repeats counted).

    Only urls starting with 'http' take part; ``divisor(links)`` is what a
    page's rank is divided by (0 sends +Infinity).
    """
    ranked = {u: l for u, l in pages.items() if u.startswith("http")}
    ranks = {u: (1.0 if start is None else start[u]) for u in ranked}
    floor = round(1.0 - damping, 12)
    for _ in range(iterations):
        inbound = defaultdict(float)
        for u, links in ranked.items():
            d = divisor(links)
            for target, n in Counter(links).items():
                if target in ranked and target != "":
                    share = float("inf") if d == 0 else ranks[u] * n / d
                    inbound[target] += share
        ranks = {u: floor + damping * inbound.get(u, 0.0) for u in ranked}
    return ranks


def escape(text: str) -> str:
    """Backslash escapes for quotes, backslashes, controls and non-ASCII text."""
    short = {'"': '\\"', "\\": "\\\\", "\b": "\\b", "\t": "\\t", "\n": "\\n",
             "\f": "\\f", "\r": "\\r"}
    return "".join(short.get(c) or (c if " " <= c <= "\x7f" else "".join(
        f"\\u{unit:04X}" for unit in memoryview(c.encode("utf-16-le")).cast("H")))
        for c in text)


def slots(records):
    """url -> link slots of the original job, over its kept captures.

    Each capture is its escaped hrefs with a comma after each; captures are
    joined by commas in byte order, empty ones last.
    """
    captures = defaultdict(list)
    for url, text in records:
        outcome, hrefs = classify(text)
        if outcome == "keep":
            captures[url].append("".join(escape(_trim(h)) + "," for h in hrefs))
    joined = {url: ",".join(sorted(found, key=lambda c: (not c, c.encode()))).rstrip(",")
              for url, found in captures.items()}
    return {url: text.split(",") if text else [] for url, text in joined.items()}
